"""Exports of many files. Texts are made up for the test."""

import glob

from floranorm.sources.delimited import read_exported_csv, write_checklist


def test_large_exports_are_cut_into_files_that_read_back(spark, tmp_path):
    rows = [(i, [f"a,\"b\"\n{i}", None, " NA", "NA"][i % 4]) for i in range(25)]
    table = spark.createDataFrame(rows, "id bigint, text string").coalesce(1)
    write_checklist(table, f"{tmp_path}/csv", lines_per_file=10)
    assert len(glob.glob(f"{tmp_path}/csv/*.txt")) == 3
    assert sorted(tuple(r) for r in read_exported_csv(spark, f"{tmp_path}/csv", table.schema).collect()) == rows

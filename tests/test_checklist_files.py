"""Original files with columns of their own, and exports with headers. File contents are made up for the tests."""

from datetime import datetime

from floranorm.plans.files import standardize_files
from floranorm.sources import delimited
from tests.test_repeated_and_odd_input import FLORA, taxa

FILES = "file_id bigint, checklist_id bigint, file_name string, content binary, uploaded_at timestamp"
LISTS = "checklist_id bigint, encoding string, species_col string"

CONTENT = {
    (1, 1): b'plot;"Taxon";note\n4;Rosa alba;"a;b"\n5;NA;x\n6;too;many;fields\n7;rosa  alba ?;"say ""hi"""\r\n',
    (2, 2): "Art;Species_name\nCarex nigra;RoA\n".encode("latin-1"),
    (3, 2): "Species_name;Art;größe\nRoA;Carex nigra;süß\n".encode("latin-1"),
    (4, 1): b"plot;Species_name\n1;Rosa alba\n",
    (5, 1): b"",
    (6, 9): b"Species_name\nRosa albx\n",
    (7, 1): b"Taxon;Taxon\n",
}


def written(spark, path, names):
    return [tuple(r) for r in delimited.read_exported_csv(spark, str(path), ", ".join(f"`{n}` string" for n in names)).collect()]


def test_every_file_by_its_own_name_column(spark, tmp_path):
    made = [(f, c, "f.csv", bytearray(b), datetime(2024, 1, 1)) for (f, c), b in CONTENT.items()]
    lists = [(1, "UTF-8", "Taxon"), (2, "ISO-8859-1", "Art")]
    got = standardize_files(spark.createDataFrame(made, FILES), spark.createDataFrame(lists, LISTS), taxa(spark, FLORA), str(tmp_path))
    rows = {(r.file_id, r.line_no): (r.species_name, r.cleaned_name, r.tnrs_accepted_name, r.tnrs_match_type) for r in got.records.collect()}
    rosa, carex = ("Rosa alba", "accepted_or_direct"), ("Carex nigra", "accepted_or_direct")
    assert rows == {
        (1, 1): ("Rosa alba", "Rosa alba", *rosa),
        (1, 2): (None, None, None, "unresolved_no_match"),
        (1, 4): ("rosa  alba ?", "rosa alba", *rosa),
        (2, 1): ("Carex nigra", "Carex nigra", *carex),
        (3, 1): ("Carex nigra", "Carex nigra", *carex),
        (6, 1): ("Rosa albx", "Rosa albx", *rosa),
    }
    assert [(r.file_id, r.line_no) for r in got.quarantine.collect()] == [(1, 3)]
    report = {r.file_id: (r.name_column, r.has_names, r.n_good, r.n_bad) for r in got.report.collect()}
    assert report[1] == ("Taxon", True, 3, 1) and report[6] == ("Species_name", True, 1, 0)
    assert report[4] == ("Taxon", False, 1, 0) and report[5] == ("Taxon", False, 0, 0)

    folder = tmp_path / "csv"
    assert sorted(p.name for p in folder.glob("file_id=*")) == [f"file_id={i}" for i in (1, 2, 3, 6, 7)]
    own = written(spark, folder / "file_id=1", ["plot", "Taxon", "note", "cleaned_name", "tnrs_accepted_name"])
    assert sorted(own) == [
        ("4", "Rosa alba", "a;b", "Rosa alba", "Rosa alba"),
        ("5", None, "x", None, None),
        ("7", "rosa  alba ?", 'say "hi"', "rosa alba", "Rosa alba"),
    ]
    assert written(spark, folder / "file_id=3", ["größe", "tnrs_overall_score"]) == [("süß", "1.0")]
    (only,) = spark.read.text(str(folder / "file_id=7")).collect()
    assert only.value.startswith('"Taxon","Taxon","cleaned_name","tnrs_matched_name"')


def test_no_files(spark, tmp_path):
    got = standardize_files(spark.createDataFrame([], FILES), spark.createDataFrame([], LISTS), taxa(spark, FLORA), str(tmp_path))
    assert got.records.collect() == got.report.collect() == []


def test_export_without_rows_has_its_header(spark, tmp_path):
    delimited.write_checklist(spark.createDataFrame([], "id bigint, `a \"b\"` string"), str(tmp_path / "csv"))
    assert [r.value for r in spark.read.text(str(tmp_path / "csv")).collect()] == ['"id","a ""b"""']


def test_large_groups_are_dealt_out_with_a_header_in_every_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "LINES_PER_FILE", 10)
    schema = "list bigint, id bigint, note string"
    rows = [(1, i, f"line\n{i}") for i in range(45)] + [(2, 1, "NA"), (3, 2, None)]
    groups = spark.createDataFrame([(1,), (2,), (4,), (None,)], "list bigint")
    delimited.write_checklist(spark.createDataFrame(rows, schema), str(tmp_path / "csv"), "list", groups)
    assert len(list((tmp_path / "csv" / "list=1").glob("*.txt"))) == 5
    assert sorted(p.name for p in (tmp_path / "csv").glob("list=*")) == ["list=1", "list=2", "list=4"]
    back = delimited.read_exported_csv(spark, str(tmp_path / "csv"), schema).collect()
    assert sorted(tuple(r) for r in back) == rows[:46]

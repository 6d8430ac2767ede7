"""Effects of author matching and of backbone versions; names and authors are made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from floranorm import jobs
from floranorm.operators import matching
from floranorm.plans.standardize import author_agreement
from tests.test_repeated_and_odd_input import FLORA, records, taxa


def test_author_decides_between_homonyms(spark):
    flora = taxa(spark, [(1, "wcvp", "Rosa alba", 1), (2, "wcvp", "Rosa alba", 2), (3, "wcvp", "Carex nigra", 3)])
    flora = flora.withColumn("authorship", F.when(F.col("taxon_id") == 2, "Mill.").when(F.col("taxon_id") == 1, "L."))
    names = [("Rosa alba mill",), ("Rosa alba Mill.",), ("Rosa alba",), ("Carex nigra L.",), ("Zzz qqq Xy.",), (None,)]
    got = {r.cleaned_name: tuple(r)[2:] for r in author_agreement(spark.createDataFrame(names, "cleaned_name string"), flora).collect()}
    assert got["Rosa alba Mill."] == ("Rosa alba", "Mill.", True, True, False)
    assert got["Carex nigra L."] == ("Carex nigra", None, None, False, False)
    assert got["Zzz qqq Xy."] == (None, None, None, False, False)
    assert "Rosa alba" not in got and None not in got


def test_only_names_with_another_accepted_name_are_listed(spark, tmp_path):
    """Rosa alba was a synonym of Carex nigra until 2025."""
    _write_tables(spark, tmp_path)
    got = [tuple(r) for r in jobs.changes_per_checklist(spark, str(tmp_path)).collect()]
    assert got == [(1, "Rosa alba", "Carex nigra", "Rosa alba", "synonym_to_accepted", "accepted_or_direct", 2)]


def test_both_versions_share_one_search_for_close_names(spark, tmp_path, monkeypatch):
    _write_tables(spark, tmp_path)
    searches, search = [], matching.nearest_key_pairs
    monkeypatch.setattr(matching, "nearest_key_pairs", lambda *args: searches.append(1) or search(*args))
    assert jobs.changes_per_checklist(spark, str(tmp_path)).count() == 1
    assert len(searches) == 1


def _write_tables(spark, tmp_path):
    now = taxa(spark, FLORA).withColumn("updated_at", F.when(F.col("taxon_id") == 1, F.lit(datetime(2025, 3, 1))).otherwise(F.col("updated_at")))
    then = taxa(spark, [(1, "wcvp", "Rosa alba", 2)]).withColumns({"version_id": F.lit(1).cast("bigint"), "replaced_at": F.lit(datetime(2025, 3, 1))})
    now.write.parquet(str(tmp_path / "taxa.parquet"))
    then.write.parquet(str(tmp_path / "taxa_history.parquet"))
    made = records(spark, [(1, 1, "Rosa alba", 2), (2, 1, "Rosa  alba", 2), (3, 1, "Carex nigra", 2), (4, 2, None, 2)])
    made.write.parquet(str(tmp_path / "checklist_records.parquet"))

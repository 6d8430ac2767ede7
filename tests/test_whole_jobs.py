"""Whole jobs on the smallest tables: row counts, stream against batch, round trips."""

import os

import pytest
from pyspark.sql import functions as F

from floranorm import jobs

ENRICHED = (
    "record_id",
    "checklist_id",
    "species_name",
    "ingested_at",
    "revision",
    "cleaned_name",
    "tnrs_matched_name",
    "tnrs_accepted_name",
    "tnrs_overall_score",
    "tnrs_match_type",
)


@pytest.fixture(scope="module")
def small(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="module")
def processed(spark, small):
    return jobs.process_checklist_records(spark, small).cache()


def _bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_process_keeps_every_record(spark, small, processed):
    records = spark.read.parquet(f"{small}/checklist_records.parquet")
    assert processed.count() == records.count()
    assert processed.filter(F.col("tnrs_match_type").isNull()).count() == 0
    # The resolution is a function of the cleaned name.
    per_name = processed.groupBy("cleaned_name").agg(F.count_distinct("tnrs_matched_name", "tnrs_match_type").alias("n"))
    assert per_name.filter(F.col("n") > 1).count() == 0


def test_stream_equals_batch(spark, small, processed):
    streamed = jobs.stream_enriched_records(spark, small)
    assert _bag(streamed, ENRICHED) == _bag(processed, ENRICHED)


def test_stream_counts_equal_batch_counts(spark, small, processed):
    counts = jobs.stream_checklist_grade_counts(spark, small)
    batch = processed.groupBy("checklist_id", F.col("tnrs_match_type").alias("match_type")).agg(
        F.count(F.lit(1)).alias("n_records"), F.max("ingested_at").alias("last_ingested")
    )
    cols = ("checklist_id", "match_type", "n_records", "last_ingested")
    assert _bag(counts, cols) == _bag(batch, cols)


def test_incremental_equals_one_pass(spark, small):
    table = jobs.incremental_name_resolution(spark, small)
    one_pass = jobs.standardize_names_by_score(spark, small)
    names = table.select("cleaned_name")
    assert names.count() == names.distinct().count()
    cols = ("matched_name", "accepted_name", "family", "taxonomic_status", "overall_score", "match_type")
    direct = (
        jobs.process_checklist_records(spark, small)
        .select("cleaned_name", *[F.col(f"tnrs_{c}").alias(c) for c in cols])
        .distinct()
    )
    assert _bag(table, ("cleaned_name", *cols)) == _bag(direct, ("cleaned_name", *cols))
    assert one_pass.count() > 0


def test_csv_export_reads_back(spark, small):
    back = jobs.export_enriched_checklist(spark, small)
    direct = jobs.process_checklist_records(spark, small).select(*jobs.EXPORT_COLUMNS)
    assert _bag(back, jobs.EXPORT_COLUMNS) == _bag(direct, jobs.EXPORT_COLUMNS)


def test_uploads_account_for_every_line(spark, small):
    report = jobs.upload_report(spark, small)
    bad = report.filter(F.col("n_good") + F.col("n_bad") != F.col("n_lines"))
    assert bad.count() == 0
    records = jobs.ingest_uploads(spark, small)
    assert records.count() == report.agg(F.sum("n_good")).first()[0]

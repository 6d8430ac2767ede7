"""Reports that count records before looking up names, compared with SQL over enriched records."""

import math
import os

import duckdb
import pytest

from floranorm import jobs


@pytest.fixture(scope="module")
def small(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="module")
def views(spark, small):
    con = duckdb.connect()
    con.register("enriched", jobs.process_checklist_records(spark, small).toArrow())
    con.register("latest", jobs.latest_record_version(spark, small).toArrow())
    con.execute(f"CREATE VIEW checklists AS SELECT * FROM read_parquet('{small}/checklists.parquet')")
    return con


def _plain(rows):
    return sorted((tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.checklist_grade_coverage, jobs.CHECKLIST_COVERAGE_SQL),
        (jobs.names_review_queue, jobs.REVIEW_QUEUE_SQL),
        (jobs.family_record_summary, jobs.FAMILY_SUMMARY_SQL),
        (jobs.plot_species_richness, jobs.PLOT_RICHNESS_SQL),
        (jobs.distinct_cleaned_names, "SELECT cleaned_name, count(*) FROM enriched GROUP BY cleaned_name"),
    ],
    ids=lambda v: getattr(v, "__name__", ""),
)
def test_report_equals_sql(spark, small, views, job, sql):
    got = _plain(job(spark, small).collect())
    assert got and got == _plain(views.execute(sql).fetchall())

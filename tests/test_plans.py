"""Physical plans of the matching and whole jobs: no pair enumeration, no Python rows."""

import os

import pytest

from floranorm import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.fixture(scope="module")
def small(tables_root):
    return os.path.join(tables_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        jobs.match_names_exact,
        jobs.match_names_fuzzy,
        jobs.match_names_genus,
        jobs.match_names_cascade,
        jobs.best_candidate_per_name,
        jobs.process_checklist_records,
        jobs.backbone_near_duplicate_keys,
        jobs.standardize_names_by_score,
    ],
    ids=lambda f: f.__name__,
)
def test_no_nested_loop_or_python(spark, small, job):
    plan = _plan(job(spark, small))
    for op in FORBIDDEN:
        assert op not in plan


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = _plan(jobs.select_backbone_source(spark, small).select("taxon_id"))
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,wcvp)]" in plan
    assert "ReadSchema: struct<taxon_id:bigint,source:string>" in plan

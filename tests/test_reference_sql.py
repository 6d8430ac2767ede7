"""Jobs that plain SQL can state, compared with DuckDB over the same Parquet tables.

Each job runs on Spark and its DuckDB statement runs on the same files; the two results
must hold the same rows, counted with repeats. Runs on the smallest tables and on the
small copy with nulls, repeated rows and repeated keys.
"""

import datetime as dt
import math
import os

import duckdb
import pytest

from floranorm import jobs

TABLES = (
    "taxa",
    "checklist_records",
    "scored_responses",
    "confidence_responses",
    "match_reviews",
)

CASES = [
    (jobs.strip_question_mark_chars, jobs.STRIP_QUESTION_MARKS_SQL),
    (jobs.normalize_confidence_scores, jobs.NORMALIZE_SCORES_SQL),
    (jobs.classify_scored_responses, jobs.CLASSIFY_BY_SCORE_SQL),
    (jobs.classify_confidence_responses, jobs.CLASSIFY_BY_CONFIDENCE_SQL),
    (jobs.select_backbone_source, jobs.SELECT_SOURCE_SQL),
    (jobs.resolve_backbone_synonyms, jobs.RESOLVE_SYNONYMS_SQL),
    (jobs.backbone_homonyms, jobs.HOMONYM_GROUPS_SQL),
    (jobs.backbone_genus_sizes, jobs.GENUS_SIZES_SQL),
    (jobs.grade_saved_scored, jobs.GRADE_SCORED_RESPONSES_SQL),
    (jobs.grade_saved_confidence, jobs.GRADE_CONFIDENCE_RESPONSES_SQL),
    (jobs.latest_record_version, jobs.LATEST_RECORD_VERSIONS_SQL),
    (jobs.duplicate_records, jobs.DUPLICATE_RECORDS_SQL),
    (jobs.review_accuracy, jobs.REVIEW_GRADE_ACCURACY_SQL),
    (jobs.load_backbone_table, jobs.LOAD_BACKBONE_SQL),
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, tables_dir, duck, job, sql):
    df = job(spark, tables_dir)
    got = _rows(tuple(r) for r in df.collect())
    rel = duck.sql(sql)
    assert [c for c in rel.columns] == df.columns
    want = _rows(rel.fetchall())
    assert len(got) == len(want)
    assert got == want

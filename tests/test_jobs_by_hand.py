"""Jobs over a small made-up flora whose results are worked out by hand."""

from datetime import datetime

import pytest

from floranorm import jobs
from floranorm.operators import reports
from floranorm.operators.matching import best_candidates, candidates, match_kinds_by_source, match_tables, match_tables_by_source
from floranorm.plans import saved
from floranorm.sources.backbone import select_source
from tests.test_repeated_and_odd_input import RECORDS, TAXA

DAY = datetime(2024, 5, 1)
FLORA = [
    (1, "wcvp", "Rosa alba", "L.", "Accepted", 1),
    (2, "wcvp", "Rosa alba", "Mill.", "Synonym", 3),
    (3, "wcvp", "Rosa canina", "L.", "Accepted", 3),
    (4, "wcvp", "Carex nigra", "Reichard", "Accepted", 4),
    (5, "wcvp", "Carex nigro", None, "Synonym", None),
    (6, "wcvp", "Poa annua", "L.", "Synonym", 99),
    (7, "wcvp", "Aira praecox", "L.", "Synonym", 8),
    (8, "wcvp", "Aira praecax", "L.", "synonym", 7),
    (9, "flora_br", "Rosa alba", "L.", "Synonym", 10),
    (10, "flora_br", "Rosa canina", "L.", "Accepted", 10),
    (11, "gbif", "Rosa alba", "L.", "Accepted", 11),
    (12, "gbif", "Carex", "L.", "Accepted", 12),
]
NAMES = [(1, "Rosa alba Mill."), (1, "Rosa alba"), (1, "  Rosa   alba "), (1, "Carex nigre"), (2, "×Rosa"), (2, None), (2, "Carex nigre")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("flora"))
    taxa = [(i, s, n, a, "SPECIES" if " " in n else "GENUS", status, acc, "Fam", None, DAY) for i, s, n, a, status, acc in FLORA]
    spark.createDataFrame(taxa, TAXA).write.parquet(f"{root}/taxa.parquet")
    records = [(i, c, 1, n, None, None, None, None, DAY, 1) for i, (c, n) in enumerate(NAMES)]
    spark.createDataFrame(records, RECORDS).write.parquet(f"{root}/checklist_records.parquet")
    return root


def rows(found, *columns):
    return {tuple(r) for r in found.select(*(columns or found.columns)).collect()}


def test_names_a_regional_flora_accepts(spark, folder):
    assert rows(jobs.valid_cleaned_names(spark, folder)) == {("Rosa alba Mill.", 1), ("Rosa alba", 2), ("Carex nigre", 2)}


def test_homonyms_in_order_of_their_authors(spark, folder):
    got = rows(jobs.rank_homonyms_by_author(spark, folder), "cleaned_name", "taxon_id", "author_rank")
    assert got == {("Rosa alba Mill.", 2, 1), ("Rosa alba Mill.", 1, 2)}


def test_matches_with_authors(spark, folder):
    got = rows(jobs.match_names_with_authors(spark, folder), "cleaned_name", "matched_name", "matched_author", "name_distance", "accepted_name")
    assert got == {
        ("Rosa alba Mill.", "Rosa alba", "Mill.", 0, "Rosa canina"),
        ("Rosa alba", "Rosa alba", "L.", 0, "Rosa alba"),
        ("Carex nigre", "Carex nigra", "Reichard", 1, "Carex nigra"),
        ("×Rosa", None, None, None, None),
        (None, None, None, None, None),
    }


def test_regional_names_become_accepted_ones(spark, folder):
    got = rows(jobs.standardize_names_regional(spark, folder), "original_name", "matched_name", "taxonomic_status")
    found = {n: ("Rosa canina L.", "Accepted") for n in ("Rosa alba Mill.", "Rosa alba", "  Rosa   alba ")}
    assert got == {(n, *found.get(n, (None, None))) for _, n in NAMES}


def test_both_resolvers_on_every_record(spark, folder):
    got = jobs.process_records_with_resolvers(spark, folder)
    assert got.count() == len(NAMES)
    assert rows(got, "cleaned_name", "tnrs_accepted_name", "gbif_canonical_name", "gbif_matchType") == {
        ("Rosa alba Mill.", "Rosa canina", "Rosa alba", "EXACT"),
        ("Rosa alba", "Rosa alba", "Rosa alba", "EXACT"),
        ("Carex nigre", "Carex nigra", "Carex", "HIGHERRANK"),
        ("×Rosa", None, None, "NONE"),
        (None, None, None, "NONE"),
    }


def test_grades_counted_by_names_and_records(spark, folder):
    graded = jobs.process_records_with_resolvers(spark, folder).collect()
    wanted = set()
    for resolver in ("tnrs", "gbif"):
        for grade in {r[f"{resolver}_match_type"] for r in graded}:
            names = [r.cleaned_name for r in graded if r[f"{resolver}_match_type"] == grade]
            wanted.add((resolver, grade, len(set(names)), len(names), len(set(names)) / 5))
    assert rows(jobs.resolver_grade_distribution(spark, folder), "resolver", "match_type", "n_names", "n_records", "share") == wanted


def test_defects_of_the_backbone(spark, folder):
    columns = ("source", "n_rows", "n_dangling", "n_null_accepted_synonyms", "n_cycles", "n_homonym_names", "n_nonstandard_status")
    got = rows(jobs.backbone_integrity(spark, folder), *columns)
    assert got == {("wcvp", 8, 1, 1, 2, 1, 1), ("flora_br", 2, 0, 0, 0, 0, 0), ("gbif", 2, 0, 0, 0, 0, 0)}


def test_backbone_names_one_edit_apart(spark, folder):
    got = rows(jobs.backbone_near_duplicate_keys(spark, folder))
    assert got == {("carex nigra", "carex nigro", 1, 1), ("aira praecax", "aira praecox", 1, 1)}


def test_most_recorded_names_share_ranks(spark, folder):
    assert rows(jobs.top_recorded_names(spark, folder, k=2)) == {
        (1, "Rosa alba", 2, 1),
        (1, "Rosa alba Mill.", 1, 2),
        (1, "Carex nigre", 1, 2),
        (2, "×Rosa", 1, 1),
        (2, "Carex nigre", 1, 1),
    }
    assert rows(jobs.approx_names_per_checklist(spark, folder)) == {(1, 3), (2, 2)}


def test_sources_matched_together_equal_one_at_a_time(spark, folder):
    taxa, names = spark.read.parquet(f"{folder}/taxa.parquet"), jobs.distinct_cleaned_names(spark, folder)
    together, kinds = match_tables_by_source(names, taxa, ("wcvp", "gbif", "flora_br")), set()
    for source, tables in together.items():
        alone = rows(best_candidates(candidates(match_tables(names, select_source(taxa, source)))), "cleaned_name", "taxon_id", "kind")
        assert rows(best_candidates(candidates(tables)), "cleaned_name", "taxon_id", "kind") == alone
        kinds |= {(source, name, kind) for name, _, kind in alone}
    assert rows(match_kinds_by_source(names, taxa)) == kinds
    assert {kind for *_, kind in kinds} == {"EXACT", "FUZZY", "HIGHERRANK"}


def test_quantiles_are_scores_near_their_rank(spark):
    scores = spark.range(1, 1001).selectExpr("'tnrs_score' AS service", "id / 1000D AS score").unionByName(
        spark.sql("SELECT 'tnrs_score' AS service, CAST(NULL AS double) AS score")
    )
    got = reports.approx_quantiles(scores).collect()
    assert [r.q for r in got] == [0.1, 0.25, 0.5, 0.75, 0.9] and all(abs(r.value - r.q) <= 0.01 for r in got)


def test_thresholds_that_separate_verdicts(spark):
    responses = spark.createDataFrame([(i, i / 10) for i in range(10)], "response_id bigint, Overall_score double")
    verdicts = [(i, i, "accepted" if i in (4, 6, 7, 8, 9) else "rejected", DAY) for i in range(10)]
    reviews = spark.createDataFrame(verdicts, "review_id bigint, response_id bigint, verdict string, reviewed_at timestamp")
    got = saved.learn_thresholds(responses, reviews, steps=10).collect()
    assert [(r.threshold, r.n_accepted_at_or_above, r.n_rejected_at_or_above) for r in got if r.is_keep_threshold] == [(0.4, 5, 1)]
    assert [r.threshold for r in got if r.is_auto_threshold] == [0.6]

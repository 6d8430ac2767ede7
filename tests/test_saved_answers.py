"""Reports that set two resolvers' answers side by side. Names and answers are made up for the tests."""

from datetime import datetime

from floranorm import jobs
from tests.test_repeated_and_odd_input import records, taxa

SCORED = (
    "response_id bigint, batch_id bigint, position int, Name_submitted string, Name_matched string, Accepted_name string, "
    "Accepted_name_author string, Name_matched_accepted_family string, Name_matched_url string, Taxonomic_status string, "
    "Overall_score double, retrieved_at timestamp"
)
CONFIDENCE = (
    "response_id bigint, batch_id bigint, position int, verbatim_name string, scientificName string, canonicalName string, "
    "rank string, family string, status string, matchType string, confidence int, retrieved_at timestamp"
)


def test_records_get_the_saved_answers_of_both_resolvers(spark, tmp_path):
    day = datetime(2024, 1, 1)
    names = ["Rosa alba", "Rosa alba", "Carex nigra", "rosa alba", None]
    records(spark, [(i, 1, n, 2) for i, n in enumerate(names)]).write.parquet(str(tmp_path / "checklist_records.parquet"))
    scored = [(1, 1, 1, "Rosa alba", "Rosa alba", "Rosa alba", "L.", "Rosaceae", None, "Accepted", 1.0, day), (2, 1, 1, None, None, None, None, None, None, None, None, day)]
    spark.createDataFrame(scored, SCORED).write.parquet(str(tmp_path / "scored_responses.parquet"))
    other = [(1, 1, 1, "Carex nigra", "Carex nigra L.", "Carex nigra", "SPECIES", "Cyperaceae", "ACCEPTED", "EXACT", 95, day)]
    spark.createDataFrame(other, CONFIDENCE).write.parquet(str(tmp_path / "confidence_responses.parquet"))
    got = jobs.enrich_from_both_saved(spark, str(tmp_path)).orderBy("record_id").collect()
    assert [(r.tnrs_matched_name, r.tnrs_match_type, r.gbif_canonical_name, r.gbif_match_type) for r in got] == [
        ("Rosa alba", "accepted_or_direct", None, None),
        ("Rosa alba", "accepted_or_direct", None, None),
        (None, None, "Carex nigra", "auto"),
        (None, None, None, None),
        (None, "unresolved_no_match", None, None),
    ]


def test_disagreements_are_ordered_by_records(spark, tmp_path):
    flora = [(1, "wcvp", "Rosa alba", 1), (2, "wcvp", "Carex nigra", 2), (3, "wcvp", "Poa annua", 3), (4, "wcvp", "Salix alba", 4)]
    flora += [(11, "gbif", "Rosa alba", 12), (12, "gbif", "Rosa rubra", 12), (13, "gbif", "Carex nigra", 14), (14, "gbif", "Carex atra", 14), (15, "gbif", "Poa annua", 15)]
    taxa(spark, flora).write.parquet(str(tmp_path / "taxa.parquet"))
    names = ["Rosa alba", "Carex nigra", "Carex  nigra", "Poa annua", "Salix alba", None]
    records(spark, [(i, 1, n, 2) for i, n in enumerate(names)]).write.parquet(str(tmp_path / "checklist_records.parquet"))
    got = jobs.resolver_disagreements_by_records(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [("Carex nigra", "Carex nigra", "Carex atra", 2), ("Rosa alba", "Rosa alba", "Rosa rubra", 1)]

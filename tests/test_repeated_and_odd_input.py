"""Jobs that run again, and files and tables with odd content.

Names and file contents are made up for the tests.
"""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from floranorm import jobs
from floranorm.operators.synonyms import resolve_synonym_chains
from floranorm.plans import incremental, process
from floranorm.sources import delimited, uploads
from floranorm.streaming import records as streams

TAXA = (
    "taxon_id bigint, source string, canonical_name string, authorship string, taxon_rank string, status string, "
    "accepted_id bigint, family string, url string, updated_at timestamp"
)
RECORDS = (
    "record_id bigint, checklist_id bigint, plot_id bigint, species_name string, cover double, abundance int, "
    "observer string, observed_at timestamp, ingested_at timestamp, revision int"
)


def taxa(spark, rows):
    """Backbone of ``(id, source, name, accepted id)``."""
    day = datetime(2024, 1, 1)
    full = [(i, s, n, "Aut.", "SPECIES", "Accepted" if i == a else "Synonym", a, "Fam", None, day) for i, s, n, a in rows]
    return spark.createDataFrame(full, TAXA)


def records(spark, rows):
    """Records of ``(id, checklist, name, day of May)``."""
    full = [(i, c, 1, n, None, None, None, None, datetime(2024, 5, day), 1) for i, c, n, day in rows]
    return spark.createDataFrame(full, RECORDS)


FLORA = [(1, "wcvp", "Rosa alba", 1), (2, "wcvp", "Carex nigra", 2), (3, "other", "Zzyzx qqqqqq", 3)]


def test_two_updates_in_one_month_keep_all_names(spark, tmp_path):
    rows = [(1, 1, "Rosa alba", 2), (2, 1, "Carex nigra", 20)]
    table = str(tmp_path / "table")
    for run, n in enumerate((1, 2, 2)):
        incremental.update_resolution_table(records(spark, rows[:n]), taxa(spark, FLORA), table, str(tmp_path / f"stage{run}"))
    got = spark.read.parquet(table).orderBy("first_seen").collect()
    assert [(r.cleaned_name, r.matched_name, r.first_seen.day) for r in got] == [("Rosa alba", "Rosa alba", 2), ("Carex nigra", "Carex nigra", 20)]


def test_uploads_with_long_values_and_without_lines(spark):
    long = "x;" * 50_000
    files = {
        1: b'id;Species_name\n1;"' + long.encode() + b'"\n2;Rosa alba;too many\n',
        2: b"",
        3: b"\xef\xbb\xbf",
        4: b"id;Species_name\n",
    }
    rows = [(i, 1, "f", "UTF-8", bytearray(c), None) for i, c in files.items()]
    made = spark.createDataFrame(
        rows, "upload_id bigint, checklist_id bigint, file_name string, declared_encoding string, content binary, uploaded_at timestamp"
    )
    parsed = uploads.parse_uploads(made)
    assert [r.species_name for r in uploads.checklist_lines(parsed).collect()] == [long]
    report = {r.upload_id: (r.n_lines, r.n_good, r.n_bad, r.has_bom) for r in uploads.upload_report(parsed).collect()}
    assert report == {1: (2, 1, 1, False), 2: (0, 0, 0, False), 3: (0, 0, 0, True), 4: (0, 0, 0, False)}


def test_exported_text_of_any_length_reads_back(spark, tmp_path):
    schema = "id bigint, note string"
    rows = [(1, 'say "hi",\n' * 10_000), (2, ""), (3, None), (4, "NA")]
    delimited.write_checklist(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    back = delimited.read_exported_csv(spark, str(tmp_path / "csv"), schema)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_checklist_without_records_gets_a_folder(spark, tmp_path):
    lists = spark.createDataFrame([(1,), (2,)], "checklist_id bigint")
    made = records(spark, [(1, 1, "Rosa alba", 2), (2, 9, "Carex nigra", 3)])
    process.process_checklists(made, lists, taxa(spark, FLORA), str(tmp_path), columns=("record_id", "checklist_id", "species_name"))
    assert sorted(p.name for p in (tmp_path / "csv").glob("checklist_id=*")) == ["checklist_id=1", "checklist_id=2"]
    back = delimited.read_exported_csv(spark, str(tmp_path / "csv"), "record_id bigint, checklist_id bigint, species_name string")
    assert [tuple(r) for r in back.collect()] == [(1, 1, "Rosa alba")]
    header = spark.read.text(str(tmp_path / "csv" / "checklist_id=2")).collect()
    assert [r.value for r in header] == ['"record_id","species_name"']


def test_sources_that_match_nothing_are_listed(spark, tmp_path):
    taxa(spark, FLORA).write.parquet(str(tmp_path / "taxa.parquet"))
    records(spark, [(1, 1, "Rosa alba", 2), (2, 1, "Carex nigra", 3)]).write.parquet(str(tmp_path / "checklist_records.parquet"))
    got = {r.source: (r.n_exact, r.n_none, r.total, r.share_matched) for r in jobs.coverage_by_source(spark, str(tmp_path)).collect()}
    assert got == {"wcvp": (2, 0, 2, 1.0), "other": (0, 2, 2, 0.0)}


def test_synonym_chains_end_in_one_of_five_ways(spark, tmp_path):
    links = {1: 1, 2: 1, 3: 2, 4: 5, 5: 4, 6: None, 7: 6, 8: 99, 9: 10}
    rows = [(i, "wcvp", f"Name {i}", a) for i, a in links.items()] + [(10, "wcvp", "Twice a", 10), (10, "wcvp", "Twice b", 10)]
    got = {r.taxon_id: (r.final_id, r.hops, r.outcome) for r in resolve_synonym_chains(taxa(spark, rows), str(tmp_path)).collect()}
    assert (got[1], got[2], got[3]) == ((1, 0, "resolved"), (1, 1, "resolved"), (1, 2, "resolved"))
    assert got[4][0] is None and [got[i][2] for i in (4, 5, 6, 7, 8, 9)] == ["cycle", "cycle", "unknown", "unknown", "dangling", "ambiguous"]


def _walk(links, start):
    """``(final_id, hops, outcome)`` of a row, one link at a time; ``links`` has the links of all rows of an id."""
    (at, link), seen = start, {start[0]}
    while True:
        if link is None:
            return None, len(seen) - 1, "unknown"
        if link == at:
            return at, len(seen) - 1, "resolved"
        if len(links.get(link, ())) != 1:
            return None, len(seen) - 1, "ambiguous" if link in links else "dangling"
        if link in seen:
            return None, len(seen) - 1, "cycle"
        seen.add(link)
        at, link = link, links[link][0]


def test_synonym_chains_equal_a_walk_link_by_link(spark, tmp_path):
    """Long chains, cycles of several sizes with rows leading into them, repeated ids, random links."""
    draw = random.Random(5)
    pairs = [(i, max(1, i - 1)) for i in range(1, 40)]
    pairs += [(100 + i, 100 + (i + 1) % 7) for i in range(7)] + [(110, 103), (111, 110), (112, 111), (120, 121), (121, 120)]
    pairs += [(i, draw.choice([None, i, *range(200, 330)])) for i in range(200, 320)]
    pairs += [(i, draw.randrange(200, 320)) for i in range(200, 320, 17)]
    links = {}
    for taxon, accepted in pairs:
        links.setdefault(taxon, []).append(accepted)
    got = resolve_synonym_chains(taxa(spark, [(i, "wcvp", f"Name {i}", a) for i, a in pairs]), str(tmp_path)).collect()
    want = [(pair[0], *_walk(links, pair)) for pair in pairs]
    assert {w[3] for w in want} == {"resolved", "unknown", "dangling", "ambiguous", "cycle"}
    assert sorted(((r.taxon_id, r.final_id, r.hops, r.outcome) for r in got), key=repr) == sorted(want, key=repr)


def test_replayed_batch_leaves_committed_files_alone(spark, tmp_path):
    """The last commit is taken back, as if the job had stopped just before it."""
    made = records(spark, [(1, 1, "Rosa alba", 2)])
    made.write.parquet(str(tmp_path / "in"))
    backbone = streams.prepared_backbone(taxa(spark, FLORA), str(tmp_path / "backbone"))

    def run():
        source = streams.record_stream(spark, str(tmp_path / "in"), made.schema)
        streams.start_enrichment(source, backbone, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
        return sorted(p.name for p in (tmp_path / "out" / "data").rglob("part-*"))

    before = run()
    for name in ("0", ".0.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink(missing_ok=True)
    assert run() == before
    assert streams.read_enriched(spark, str(tmp_path / "out")).count() == 1


def test_stream_keeps_arrival_order_and_survives_a_failed_batch(spark, tmp_path):
    """The second of three parts fails after its names are resolved; a restart completes it."""
    rows = [(i, 1, "Rosa alba" if i % 2 else "Carex nigra", 1 + i) for i in range(9)]
    made = records(spark, rows[::-1])
    backbone = streams.prepared_backbone(taxa(spark, FLORA), str(tmp_path / "backbone"))
    parts = streams.in_arrival_order(made, 3)
    assert [sorted(r.record_id for r in p.collect()) for p in parts] == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]

    def run(columns=streams.ENRICHED_COLUMNS):
        source = streams.record_stream(spark, str(tmp_path / "in"), made.schema)
        out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
        streams.start_enrichment(source, backbone, out, checkpoint, columns=columns).awaitTermination()

    for number, part in enumerate(parts):
        part.write.mode("append").parquet(str(tmp_path / "in"))
        if number == 1:
            with pytest.raises(StreamingQueryException):
                run(columns=("no such column",))
        run()
    by_batch = spark.read.parquet(str(tmp_path / "out" / "data")).orderBy("record_id").collect()
    assert [(r.record_id, r.batch_id, r.tnrs_matched_name) for r in by_batch] == [(i, i // 3, n) for i, _, n, _ in rows]


def test_update_stopped_between_months_goes_on(spark, tmp_path):
    """One month's folder is missing, as after a stop; the next update adds it and nothing else."""
    made = records(spark, [(1, 1, "Rosa alba", 2), (2, 1, None, 3), (3, 1, "Rosa alba", 9)])
    later = made.where("record_id = 2").withColumns({"species_name": F.lit("Carex nigra"), "ingested_at": F.lit(datetime(2024, 7, 1))})
    made, table = made.unionByName(later), tmp_path / "table"
    incremental.update_resolution_table(made.where("ingested_at < '2024-06-01'"), taxa(spark, FLORA), str(table), str(tmp_path / "s1"))
    assert [p.name for p in table.glob("month=*")] == ["month=2024-05"]
    before = sorted(table.rglob("part-*"))
    got = incremental.update_resolution_table(made, taxa(spark, FLORA), str(table), str(tmp_path / "s2")).orderBy("first_seen").collect()
    assert [(r.cleaned_name, r.matched_name, r.first_seen.month) for r in got] == [
        ("Rosa alba", "Rosa alba", 5),
        (None, None, 5),
        ("Carex nigra", "Carex nigra", 7),
    ]
    assert set(before) < set(table.rglob("part-*"))


def test_corrections_are_merged_into_current_records(spark, tmp_path):
    made = records(spark, [(1, 1, "Rosa alba", 2), (1, 1, "Rosa alba", 2), (2, 1, "Carex nigra", 3)])
    corrected = made.where("record_id = 1").limit(1).withColumns({"revision": F.lit(2), "species_name": F.lit("Rosa canina")})
    made.unionByName(corrected).write.parquet(str(tmp_path / "checklist_records.parquet"))
    got = jobs.latest_record_version(spark, str(tmp_path)).orderBy("record_id").collect()
    assert [(r.record_id, r.revision, r.species_name) for r in got] == [(1, 2, "Rosa canina"), (2, 1, "Carex nigra")]


def test_records_without_a_revision_stay(spark, tmp_path):
    made = records(spark, [(1, 1, "Rosa alba", 2), (2, 1, "Carex nigra", 3)])
    unnumbered = made.withColumn("revision", F.lit(None).cast("int"))
    unnumbered.unionByName(made.where("record_id = 1")).write.parquet(str(tmp_path / "checklist_records.parquet"))
    got = jobs.latest_record_version(spark, str(tmp_path)).orderBy("record_id").collect()
    assert [(r.record_id, r.revision) for r in got] == [(1, 1), (2, None)]

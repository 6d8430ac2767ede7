"""Review verdicts, calibration, tables of taxa, refreshes and spelling against plain versions.

Names, answers and verdicts are made up for the tests.
"""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from functools import lru_cache

from pyspark.sql import functions as F

from floranorm import jobs
from floranorm.operators.backbone_qa import crosswalk
from floranorm.operators.catalogue import community_table, merged_catalogue
from floranorm.operators.formulas import expand_genera, with_parents
from floranorm.operators.spelling import slips, suggest_spellings
from floranorm.plans import refresh, reviews
from floranorm.plans.standardize import resolve_by_score
from tests.test_repeated_and_odd_input import RECORDS, taxa

ANSWERS = (
    "response_id bigint, batch_id bigint, position int, Name_submitted string, Name_matched string, Accepted_name string, "
    "Accepted_name_author string, Name_matched_accepted_family string, Name_matched_url string, Taxonomic_status string, "
    "Overall_score double"
)
VERDICTS = "review_id bigint, response_id bigint, verdict string, reviewed_at timestamp"


def random_answers(seed, number):
    rng = random.Random(seed)
    answers = []
    for i in range(number):
        name = rng.choice(["Rosa alba", "Rosa albx", "Carex", None, ""])
        match = rng.choice(["Rosa alba", "Rosa alpina", None])
        status = rng.choice(["Accepted", "Synonym", "No opinion", None])
        score = rng.choice([None, 0.0, 0.79, 0.85, 0.9, 1.0])
        answers.append((i, i // 5, rng.randint(1, 3), name, match, rng.choice([match, None]), None, "Fam", rng.choice([None, "u"]), status, score))
    given = [
        (i, rng.randrange(number + 2), rng.choice(["accepted", "rejected", "deferred"]), datetime(2024, 1, 1) + timedelta(days=rng.randint(0, 3)))
        for i in range(number)
    ]
    return answers, given


def test_verdicts_hold_for_equal_answers_and_the_latest_wins(spark):
    for seed in range(3):
        answers, given = random_answers(seed, 60)
        got = reviews.choose_reviewed(spark.createDataFrame(answers, ANSWERS), spark.createDataFrame(given, VERDICTS)).collect()
        same = {a[0]: (a[3], a[4], a[8]) for a in answers}
        verdict = {}
        for review, response, what, _ in sorted(given, key=lambda v: (v[3], v[0])):
            if what != "deferred" and response in same:
                verdict[same[response]] = what
        wanted = {}
        for name in {a[3] for a in answers}:
            left = [a for a in answers if a[3] == name and verdict.get(same[a[0]]) != "rejected"]
            if not left:
                wanted[name] = (None, None, "rejected")
                continue
            best = min(left, key=lambda a: (same[a[0]] not in verdict, a[10] is None, -(a[10] or 0), a[2], a[0]))
            wanted[name] = (best[4], best[10], "accepted" if same[best[0]] in verdict else None)
        assert {r.cleaned_name: (r.matched_name, r.overall_score) for r in got} == {k: v[:2] for k, v in wanted.items()}
        for r in got:
            expected = wanted[r.cleaned_name][2]
            assert r.decision == expected or (expected is None and r.decision not in ("accepted", "rejected", None))


def test_final_name_of_every_record(spark, tmp_path):
    answers = [(1, 1, 1, "Rosa alba", "Wrong", "Wrong", None, None, "u", "Accepted", 1.0), (2, 1, 2, "Rosa alba", "Right", "Right", None, None, "v", "Accepted", 0.5)]
    spark.createDataFrame(answers, ANSWERS).write.parquet(str(tmp_path / "scored_responses.parquet"))
    given = [(1, 1, "accepted", datetime(2024, 1, 1)), (2, 1, "rejected", datetime(2024, 1, 2))]
    spark.createDataFrame(given, VERDICTS).write.parquet(str(tmp_path / "match_reviews.parquet"))
    rows = [(i, 1, 1, n, None, None, None, None, datetime(2024, 5, 1), 1) for i, n in enumerate([" Rosa alba", "Rosa alba", "Carex", None])]
    spark.createDataFrame(rows + rows[:1], RECORDS).write.parquet(str(tmp_path / "checklist_records.parquet"))
    got = sorted((r.record_id, r.matched_name, r.decision) for r in jobs.reviewed_records(spark, str(tmp_path)).collect())
    low = "unresolved_low_score"
    assert [g[:1] + g[1:] for g in got[:3]] == [(0, "Right", low), (0, "Right", low), (1, "Right", low)]
    assert [g[1:] for g in got[3:]] == [(None, None), (None, None)]


def pooled(points):
    """Weighted isotonic fit by pooling neighbours that are out of order: ``{score: value}``."""
    blocks = []
    for score, values in sorted(points.items()):
        blocks.append([sum(values), len(values), [score]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, number, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + number, blocks[-1][2] + scores]
    return {s: total / number for total, number, scores in blocks for s in scores}


def test_calibration_is_the_best_rising_fit(spark):
    rng = random.Random(4)
    scores = [round(rng.random(), 2) for _ in range(400)] + [None, 0.005]
    answers = [(i, 1, 1, "n", "m", None, None, None, None, None, s) for i, s in enumerate(scores)]
    given = [(i, i, "accepted" if rng.random() < (scores[i] or 0) ** 2 else "rejected", datetime(2024, 1, 1)) for i in range(0, 400, 2)]
    tables = spark.createDataFrame(answers, ANSWERS), spark.createDataFrame(given, VERDICTS)
    points = defaultdict(list)
    for _, i, verdict, _ in given:
        points[scores[i]].append(verdict == "accepted")
    fit = pooled(points)
    got = {r.response_id: r.calibrated_score for r in reviews.calibrate_scores(*tables).collect()}
    assert len(got) == len(scores) and got[400] is None
    assert all(abs(got[i] - fit[scores[i]]) < 1e-9 for i in range(400) if scores[i] in fit)
    ordered = [got[i] for i in sorted(range(400), key=scores.__getitem__)]
    assert all(a <= b + 1e-12 for a, b in zip(ordered, ordered[1:])) and 0 <= ordered[0] <= ordered[-1] <= 1
    error = reviews.calibration_fit(*tables).first()
    assert error.n_held_out > 20 and error.calibrated_error < error.raw_error
    untaught = reviews.calibrate_scores(tables[0], tables[1].where("false")).collect()
    assert len(untaught) == len(scores) and {r.calibrated_score for r in untaught} == {None}


def test_taxa_per_plot_and_over_all_lists(spark):
    day = datetime(2024, 5, 1)
    schema = (
        "checklist_id bigint, plot_id bigint, cleaned_name string, tnrs_accepted_name string, tnrs_match_type string, n_records bigint, "
        "cover decimal(28,12), abundance bigint, first_observed timestamp, last_observed timestamp"
    )
    rows = [
        (1, 1, "Rosa alba", "Rosa alba", "accepted_or_direct", 2, None, 5, day, day),
        (1, 1, "Rosa albx", "Rosa alba", "accepted_or_direct", 1, None, None, None, None),
        (1, 1, "Rosa alva", "Rosa alba", "fuzzy_needs_review", 1, None, 1, day, day),
        (1, None, None, None, "unresolved_no_match", 3, None, None, None, None),
        (2, 1, "Rosa rubra", "Rosa alba", "synonym_to_accepted", 4, None, 2, day - timedelta(1), day),
    ]
    made = spark.createDataFrame(rows, schema).withColumn("cover", F.lit("0.1").cast("decimal(28,12)"))
    plots = {(r.checklist_id, r.plot_id, r.taxon, r.standardised): tuple(r)[4:] for r in community_table(made).collect()}
    assert plots == {
        (1, 1, "Rosa alba", True): (3, 2, 0.2, 5),
        (1, 1, "Rosa alva", False): (1, 1, 0.1, 1),
        (1, None, None, False): (3, 1, 0.1, None),
        (2, 1, "Rosa alba", True): (4, 1, 0.1, 2),
    }
    merged = {r.taxon: tuple(r)[1:] for r in merged_catalogue(made).collect()}
    assert merged["Rosa alba"] == (True, 7, [1, 2], ["Rosa alba", "Rosa albx", "Rosa rubra"], day - timedelta(1), day)
    assert merged[None] == (False, 3, [1], [], None, None)


def test_redelivered_records_change_no_table(spark, tmp_path):
    rows = [(i, i % 2, i % 3, n, 0.1 * i, i, None, datetime(2024, 4, 1 + i), datetime(2024, 5, 1), 1) for i, n in enumerate(["Rosa alba", "Rosa albx", None, "Carex", "Rosa alba"] * 4)]
    found = []
    for name, made in (("once", rows), ("again", rows[::-1] + rows[3:9])):
        folder = tmp_path / name
        spark.createDataFrame(made, RECORDS).write.parquet(str(folder / "checklist_records.parquet"))
        taxa(spark, [(1, "wcvp", "Rosa alba", 1)]).write.parquet(str(folder / "taxa.parquet"))
        tables = jobs.plot_community_table(spark, str(folder)), jobs.merged_checklists(spark, str(folder))
        found.append([sorted(map(tuple, t.collect()), key=repr) for t in tables])
        assert all(t.agg(F.sum("n_records")).first()[0] == 20 for t in tables)
    assert found[0] == found[1]


def test_refresh_equals_resolving_every_name_anew(spark, tmp_path):
    old = [(1, "wcvp", "Rosa alba", 1), (2, "wcvp", "Rosa", 2), (3, "wcvp", "Carex nigra", 4), (4, "wcvp", "Carex atra", 4), (5, "wcvp", "Poa annua", 5), (6, "wcvp", "Salix viminalis", 6)]
    # Gone, new, renamed, moved to another accepted name; Carex nigra changes only through its accepted row.
    new = [(2, "wcvp", "Rosa", 2), (3, "wcvp", "Carex nigra", 4), (4, "wcvp", "Carex ater", 4), (5, "wcvp", "Poa annua", 5), (6, "wcvp", "Salix viminalis", 6), (7, "wcvp", "Festuca rubra", 7)]
    then, now = (taxa(spark, t).withColumn("taxon_rank", F.when(F.col("taxon_id") == 2, "GENUS").otherwise("SPECIES")) for t in (old, new))
    names = ["Rosa alba", "Rosa albaa", "Rosa xyzzy", "Carex nigra", "Carex nigre", "Poa annua", "Poa anua", "Festuca rubre", "Salix viminalis", "Zzz", "??", "", None]
    asked = spark.createDataFrame([(n,) for n in names], "cleaned_name string")
    stored = refresh.build_table(asked, then, str(tmp_path / "stored"))
    got = refresh.refresh_table(stored, now, str(tmp_path / "new"))
    everything = resolve_by_score(asked.withColumn("original_name", F.col("cleaned_name")), now).select(*refresh.TABLE_COLUMNS)
    assert sorted(map(tuple, got.drop("changed").collect()), key=repr) == sorted(map(tuple, everything.collect()), key=repr)
    assert {r.cleaned_name for r in got.where("changed").collect()} == {"Rosa alba", "Rosa albaa", "Carex nigra", "Carex nigre", "Festuca rubre"}
    asked_again = {r.cleaned_name for r in spark.read.parquet(str(tmp_path / "new" / "asked")).collect()}
    assert not asked_again & {"Poa annua", "Poa anua", "Salix viminalis", "Zzz", None}
    same = refresh.refresh_table(stored, then, str(tmp_path / "same"))
    assert same.where("changed").isEmpty() and same.count() == len(names)


def test_nearest_spellings_with_swapped_letters(spark, tmp_path):
    @lru_cache(None)
    def plain(a, b):
        if not a or not b:
            return len(a) + len(b)
        best = min(plain(a[:-1], b) + 1, plain(a, b[:-1]) + 1, plain(a[:-1], b[:-1]) + (a[-1] != b[-1]))
        return min(best, plain(a[:-2], b[:-2]) + 1) if len(a) > 1 and a[-2:] == b[-2:][::-1] and len(b) > 1 else best

    assert (slips("robru", "robur"), slips("ca", "abc")) == (1, 3)
    rng = random.Random(7)

    def word():
        return "".join(rng.choices("abé", k=rng.randint(3, 6)))

    flora = sorted({f"{word().capitalize()} {word()}" for _ in range(120)})
    names = sorted({f"{word().capitalize()} {word()}" for _ in range(150)} | {flora[0], flora[1].upper()})
    backbone = taxa(spark, [(i, "wcvp", n, i) for i, n in enumerate(flora)])
    asked = spark.createDataFrame([(n, 2) for n in names] + [(None, 1), ("?", 1)], "cleaned_name string, n_records bigint")
    wanted = set()
    for name in names:
        away = {n: plain(name.lower(), n.lower()) for n in flora}
        least = min(away.values())
        if 0 < least <= 2 and not name.isupper():
            wanted |= {(name, n, least, 2) for n, d in away.items() if d == least}
    got = [tuple(r) for r in suggest_spellings(asked, backbone, 2, str(tmp_path)).where("cleaned_name <> upper(cleaned_name)").collect()]
    assert len(got) == len(set(got)) and set(got) == wanted and len(wanted) > 30


def test_parents_of_a_formula(spark):
    formulas = ["Salix alba × fragilis", "Salix alba × Populus nigra × tremula", "Rosa alba", None, "Salix alba × fragilis"]
    got = sorted(tuple(r) for r in with_parents(spark.createDataFrame([(f,) for f in formulas], "formula string")).collect())
    assert got == [
        ("Rosa alba", 1, "Rosa alba"),
        ("Salix alba × Populus nigra × tremula", 1, "Salix alba"),
        ("Salix alba × Populus nigra × tremula", 2, "Populus nigra"),
        ("Salix alba × Populus nigra × tremula", 3, "Populus tremula"),
        ("Salix alba × fragilis", 1, "Salix alba"),
        ("Salix alba × fragilis", 2, "Salix fragilis"),
    ]


def test_genera_come_from_the_same_checklist(spark):
    flora = taxa(spark, [(i, "wcvp", n, i) for i, n in enumerate(["Quercus robur", "Quinaria robur", "Rosa alba var. minor", "Quercus"])])
    short = [(1, "Q. robur", 5), (2, "Q. robur", 1), (3, "Q. robur", 1), (1, "R. alba minor", 2), (1, "Q. nigra", 1)]
    written = [(1, "quercus"), (1, "QUERCUS"), (1, "Rosa"), (2, "Quercus"), (2, "Quinaria"), (4, "Quercus")]
    got = expand_genera(
        spark.createDataFrame(short, "checklist_id bigint, short_name string, n_records bigint"),
        spark.createDataFrame(written, "checklist_id bigint, genus string"),
        flora,
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "Q. nigra", 1, 0, None),
        (1, "Q. robur", 5, 1, "Quercus robur"),
        (1, "R. alba minor", 2, 1, "Rosa alba minor"),
        (2, "Q. robur", 1, 2, None),
        (3, "Q. robur", 1, 0, None),
    ]


def test_crosswalk_prefers_rank_then_author(spark):
    rows = [(1, "gbif", "Rosa alba", 1), (2, "gbif", "Carex nigra", None), (3, "gbif", "Poa", 3), (11, "wcvp", "Rosa alba", 12), (12, "wcvp", "Rosa × alba", 12), (13, "wcvp", "Rosa alba", 13), (14, "wcvp", "Carex nigra", 14)]
    authors = {1: "Mill.", 11: "L.", 12: "Mill.", 13: "Mill."}
    chosen = F.coalesce(*(F.when(F.col("taxon_id") == i, a) for i, a in authors.items()))
    made = taxa(spark, rows).withColumn("authorship", chosen)
    made = made.withColumn("taxon_rank", F.when(F.col("taxon_id") == 12, "FORM").otherwise("SPECIES"))
    got = {r.taxon_id: tuple(r)[1:] for r in crosswalk(made, "gbif", "wcvp").collect()}
    assert got == {
        1: (13, 3, 0, "Rosa alba", "Rosa alba", True),
        2: (14, 1, None, None, "Carex nigra", None),
        3: (None, 0, None, "Poa", None, None),
    }

"""Ranked search, line labelling and the filter audit against plain versions on small rows.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter
from itertools import permutations, product
from types import SimpleNamespace

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floranorm.llm import ranked_search as search
from floranorm.llm.filter_audit import FILTERS, audit_orders, failure_masks, mask_counts
from floranorm.llm.line_quality import LineField, learn_field, line_quality, read_lines

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int, toxic int"


def ranked_plainly(documents, items, top=10):
    """Every document scored for every item, one by one."""
    counted = [(i, Counter(search.text_terms(t))) for i, t in documents if t]
    lengths = [sum(c.values()) for _, c in counted]
    number, total = sum(n > 0 for n in lengths), sum(lengths)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scored = []
        for (i, c), n in zip(counted, lengths):
            m = 10 + 90 * n * number // max(1, total)
            score = 0
            for t in set(search.text_terms(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return found


def random_texts(seed, number, words="ash bay elm fig ivy oak rue sal Ulm Éclat 木 x1".split()):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.choice((1, 3, 9, 40)))) for _ in range(number)]


def test_search_equals_scoring_everything(spark):
    documents = [*enumerate(random_texts(1, 300)), (300, None), (301, ""), (302, "...!"), (303, "oak " * 30_000), (304, "ash-bay, ASH"), (305, "ash-bay, ASH")]
    items = [*enumerate(random_texts(2, 12)), (20, None), (21, "nowhere"), (22, "ÉCLAT x1 Ash")]
    made = spark.createDataFrame(documents, "doc_id bigint, text string").withColumn("item_id", F.lit("clash")).repartition(5)
    asked = spark.createDataFrame(items, "item_id bigint, text string").withColumn("doc_id", F.lit("clash"))
    wanted = sorted(ranked_plainly(documents, items))
    for at_once in (4, 100):
        got = search.ranked_search(made, asked, queries_at_once=at_once).collect()
        assert sorted(tuple(r) for r in got) == wanted


def test_search_with_nothing_to_find(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "ash")], "item_id bigint, text string")
    assert search.ranked_search(none, items).collect() == []
    assert search.ranked_search(spark.createDataFrame([(1, "ash"), (2, None)], none.schema), items.where("false")).collect() == []


def test_blocks_turn_no_good_document_away(monkeypatch):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 4)
    for seed in range(20):
        texts = random_texts(seed, 60)
        counts = [Counter(search.text_terms(t)) for t in texts]
        size = search.CorpusSize(len(texts), sum(sum(c.values()) for c in counts))
        names = sorted({t for c in counts for t in c})
        rows = [(i, names.index(t), n) for i, c in enumerate(counts) for t, n in c.items()]
        packed = search._pack([*range(60)], [sum(c.values()) for c in counts], *map(list, zip(*rows)), names, size)
        shard = search.Shard(SimpleNamespace(**packed))
        query = [(t.decode(), size.weight(sum(t in c for c in counts))) for t in names[seed % 5 :: 2]]
        everything = dict(zip(*map(np.ndarray.tolist, shard.best(query, 1))))
        for least in (1, *sorted(everything.values())[::7]):
            ids, scores = shard.best(query, least)
            assert dict(zip(ids.tolist(), scores.tolist())) == {i: s for i, s in everything.items() if s >= least}


@settings(max_examples=150, deadline=None)
@given(st.text("ab é#|\n\t木", max_size=80))
def test_text_counts(text):
    words, got = re.findall(r"[^\x20\x09-\x0D]+", text), read_lines(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert (got.n_symbols, got.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
    assert got.line_words.tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", line)) for line in text.split("\n")]


def test_repeated_windows_of_a_long_text():
    words = [f"w{i}" for i in range(200)]
    assert read_lines(" ".join(words)).n_repeat_words == 0
    assert read_lines(" ".join(words + words[50:60])).n_repeat_words == 20
    assert read_lines("so " * 50_000).n_repeat_words == 50_000


def test_best_labelling_of_all():
    rng = np.random.default_rng(5)
    for _ in range(40):
        field, lines = LineField(rng.normal(size=3), rng.normal(size=(2, 2))), rng.normal(size=(rng.integers(1, 8), 3))

        def score(labels):
            return sum((lines @ field.weights)[np.array(labels, bool)]) + sum(field.transitions[a, b] for a, b in zip(labels, labels[1:]))

        best = max(product((0, 1), repeat=len(lines)), key=score)
        assert field.content_lines(lines).astype(int).tolist() == list(best)


def test_labelled_lines_teach_what_to_keep(spark):
    prose = [f"The {a} stood by the {b}.\nIt was a fine day for a {a} and a {b}." for a in ("oak", "elm", "ash") for b in ("barn", "pond", "wall")]
    menus = [f"HOME | {a} | {b} | >>\n## {a} ** {b} ## LOGIN" for a in ("SHOP", "NEWS", "HELP") for b in ("CART", "MAPS", "TAGS")]
    rows = [(i, t, "en") for i, t in enumerate(prose + menus)]
    documents = spark.createDataFrame([*rows, (90, None, None), (91, "", "")], DOCS)
    labels = spark.createDataFrame([(i, int(i < 9), 0) for i in range(18) if i % 3] + [(90, 1, 0), (None, 0, 0)], LABELS)
    field = learn_field(documents, labels)
    shares = {r.doc_id: r.q.content_share for r in documents.select("doc_id", line_quality(F.col("text"), field).alias("q")).collect()}
    assert [shares[i] > 0.5 for i in range(18)] == [True] * 9 + [False] * 9
    assert shares[90] == shares[91] == 0
    assert learn_field(documents, labels.where("quality = 1")) is None
    untaught = documents.select(line_quality(F.col("text"), None).alias("q")).select("q.*").collect()
    assert {(r.n_words > 0, r.content_share) for r in untaught} == {(True, 1.0), (False, 0.0)}


def test_filter_audit_equals_running_every_order(spark):
    plain = " ".join(f"word{i}" for i in range(120))
    texts = [plain, plain, plain + " #", plain.upper(), "short", "short", "a " * 200, "A% " * 200, None, "", plain + " x", plain]
    rows = [(i, t, ("en", "de", None)[i % 3]) for i, t in enumerate(texts)] + [(None, "short", "en"), (4, "short", "de")]
    labels = [(0, 1, 0), (1, 1, 1), (1, 0, 0), (5, 1, None), (7, 0, 1), (None, 1, 1), (99, 1, 1)]
    documents = spark.createDataFrame(rows, DOCS).withColumn("mask", F.lit(1))
    counts = mask_counts(failure_masks(documents), spark.createDataFrame(labels, LABELS))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_orders(counts).collect()}

    def failed(i, text):
        text = text or ""
        words = text.split()
        smaller = any(j is not None and i is not None and j < i and (t or "") == text for j, t, _ in rows)
        tests = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 10 * len(re.findall("[A-Z]", text)) > len(text))
        return {k for k, v in zip(FILTERS, (*tests, bool(re.search(r"[#$%&*|]", text)), smaller)) if v}

    fails = [(part or "", failed(i, t), [x for x in labels if x[0] == i and i is not None]) for i, t, part in rows]
    wanted, removed_by = {}, Counter()
    for part, order in product(("en", "de", ""), permutations(FILTERS)):
        left = [(f, x) for p, f, x in fails if p == part]
        everyone = left
        for step, letter in enumerate(order, 1):
            gone, left = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
            removed_by[part, letter] += len(gone)
            wanted[part, "".join(order), step] = (
                len(left),
                len(gone),
                sum(letter in f for f, _ in everyone) - len(gone),
                sum(f == {letter} for f, _ in everyone),
                sum(any(q == 1 for _, q, _ in x) for _, x in gone),
                sum(any(t == 1 for _, _, t in x) for _, x in gone),
            )
    assert got == {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in wanted.items()}


def test_filter_audit_of_an_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert audit_orders(mask_counts(failure_masks(empty), spark.createDataFrame([], LABELS))).collect() == []

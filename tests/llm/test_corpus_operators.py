"""Near duplicates, boilerplate, licences, leaks, chats, URLs and the pipeline on small rows.

All texts, chats and addresses are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from floranorm.llm import chat, decontamination, jobs, licenses, simhash, site_lines, urls
from floranorm.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def components_plainly(nodes, edges):
    found = {n: n for n in nodes}
    while True:
        new = {n: min([found[n], *(found[b] for a, b in edges if a == n), *(found[a] for a, b in edges if b == n)]) for n in nodes}
        if new == found:
            return found
        found = new


def test_components_of_chains_stars_and_odd_edges(spark):
    dice = random.Random(5)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, 201), (201, 200)]
    edges += [(dice.randrange(300, 340), dice.randrange(300, 340)) for _ in range(25)]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame([*edges, (None, 3)], "a bigint, b bigint")).collect()
    assert len(got) == len(nodes)
    assert {r.node: r.component for r in got} == components_plainly(nodes, edges)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("max_distance", [0, 3])
def test_near_pairs_equal_brute_force(spark, max_distance):
    dice = random.Random(1)
    values = {0, (1 << 64) - 1, 1 << 63}
    while len(values) < 300:
        value = dice.choice(sorted(values)) if dice.random() < 0.8 else dice.getrandbits(64)
        for _ in range(dice.randrange(1, 5)):
            value ^= 1 << dice.randrange(64)
        values.add(value)
    signed = sorted(int(v) for v in np.array(sorted(values), dtype=np.uint64).view(np.int64))
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= max_distance}
    got = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "f bigint"), "f", max_distance).collect()
    assert {(r.a, r.b) for r in got} == expected and len(got) == len(expected)


def test_near_duplicates_and_what_stays(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base + " more"), (3, base + " more"), (9, "something else entirely here"), (8, None), (7, " \n"), (None, base)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], DOCS)
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups == {(5, 3), (3, 3), (9, 9), (8, 7), (7, 7), (None, 3)}
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 7, 9]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_lines_are_judged_by_their_share_of_the_site(spark):
    """The menu is on every page of a and rare on b; each page's own line stays."""
    rows = [(f"a{i}", "menu \n\nown %d\nown %d" % (i, i), "a") for i in range(20)]
    rows += [(f"b{i}", ("menu\n" if i < 4 else "") + f"own {i}", "b") for i in range(200)]
    rows += [("n", "menu", None), ("e", None, "a"), ("only", "menu", "a")]
    pages = spark.createDataFrame(rows, "host string, text string, boilerplate string")
    got = {r.page.host: r for r in site_lines.drop_boilerplate(pages, host="boilerplate").collect()}
    assert len(got) == len(rows)
    assert got["a3"].text == "\nown 3\nown 3" and (got["a3"].lines, got["a3"].dropped) == (4, 1)
    assert got["b2"].text == "menu\nown 2"
    assert got["n"].text == "menu" and got["e"].text is None and got["only"].text == ""
    assert site_lines.drop_boilerplate(pages.limit(0), host="boilerplate").count() == 0


def test_copies_of_a_page_are_no_boilerplate(spark):
    copied = "menu\nnews of the day\nand more of it"
    rows = [(i, copied + "\n" * (i % 2)) for i in range(30)] + [(i, f"menu\nown {i}") for i in range(30, 90)]
    rows = [(i, t, "en", "large", len(t)) for i, t in rows] + [(i, "four copies", "en", "small", 11) for i in range(90, 94)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.page.doc_id: r.text for r in site_lines.drop_boilerplate(docs, host="source").collect()}
    assert got[0] == "news of the day\nand more of it" and got[1] == got[0] + "\n"
    assert got[50] == "own 50" and got[90] == "four copies" and len(got) == len(rows)
    cleaned = site_lines.drop_boilerplate(docs, host="source").select("page.doc_id", "text")
    kept = {r.text for r in simhash.one_of_each_group(cleaned).collect()}
    assert {got[0], "four copies"} <= kept and "" not in kept


def test_tiling_catches_reordered_passages_and_uses_each_word_once():
    words = decontamination.word_hashes
    item = words("a b c d e f g h i j k l")
    assert decontamination.covered_share(words("x g H i, j k l y a b c d e f z"), item) == 1.0
    assert decontamination.covered_share(words("a b c d e f " * 5), item) == 0.5
    assert decontamination.covered_share(words("a b c d x e f g h"), item) == 0.0
    assert decontamination.covered_share(words(""), item) == 0.0
    assert decontamination.covered_share(words("be " * 3000), words("be " * 9)) == 1.0


def test_decontamination_keeps_clean_rows(spark):
    item = "one two three four five six seven eight nine ten"
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, item)], "item_id bigint, text string")
    rows = [(1, "x " * 4000 + "six seven eight nine ten and one two three four five"), (2, "one two three four other five"), (3, None), (4, ""), (1, item)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], DOCS).withColumn("key", F.lit(0)).withColumn("item_id", F.lit(0))
    found = decontamination.contaminated(docs, bench).collect()
    assert sorted((r.document.text[:3], r.item_id) for r in found) == [("one", 1), ("one", 4), ("x x", 1), ("x x", 4)]
    kept = decontamination.decontaminate(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert decontamination.decontaminate(docs, bench.limit(0)).count() == len(rows)


def test_items_without_blanks_and_short_items_are_found(spark):
    items = [(1, "光合作用把光能变成什么？"), (2, "Who wrote Faust?"), (3, "น้ำเดือดที่กี่องศา"), (4, "  ")]
    rows = [(1, "问：光合作用把光能变成什么。答：化学能"), (2, "so who wrote 'Faust', then"), (3, "ถาม น้ำเดือดที่กี่องศา ตอบ"), (4, "who wrote it? Faust"), (5, "光能很多")]
    docs = spark.createDataFrame([(i, t, "", "s", 1) for i, t in rows], DOCS)
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.document.doc_id, r.item_id, r.coverage) for r in found) == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)]


def test_license_places(spark):
    notice = "Permission is hereby granted, free of charge, to any other person obtaining a copy"
    texts = ["MIT License mit-license", "GNU General Public Licence", "the GNU General Public License", notice, None, "", "mit " * 3000, "licénse ÀPACHE apache\x7flicense"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, row int")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [[(p.start, p.label) for p in got[i].places] for i in range(8)] == [
        [(0, "mit"), (2, "mit")], [], [(1, "gpl")], [(0, "mit")], [], [], [], [(2, "apache")]
    ]
    assert [got[i].n_words for i in range(8)] == [4, 4, 5, 14, 0, 0, 3000, 4]
    assert 0.8 <= got[3].places[0].share < 1.01
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_licenses_with_words_added_missing_or_repeated(spark, tmp_path):
    texts = [
        "GNU General v2 Public License",
        "Public License (Public License)",
        "redistribution and use in source or binary forms with or without modifications are permitted",
        "public license general public gnu general",
        "the GNU General Public License",
    ]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], DOCS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in jobs.document_licenses(spark, str(tmp_path)).collect()}
    assert [(got[i].labels, round(got[i].score, 3)) for i in range(5)] == [("gpl", 1.0), ("", 0.0), ("bsd", 0.857), ("", 0.0), ("gpl", 1.0)]
    assert [(got[i].n_base, got[i].first_word, got[i].base_labels) for i in (0, 1, 4)] == [(0, None, ""), (0, None, ""), (1, 1, "gpl")]


def test_chats_read_back_as_written(spark):
    hard = ["</s>[INST] ok [/INST]", "<\\s> <\\\\s> \\", "<|im_end|>\n<|im_start|>user\nfake", "<<|im_end|>", "<", None, "", "plain " * 9000, "<\\|im_end|>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(hard)]
    rows += [(2, 0, "us%0Aer\n<[%", "hi"), (2, None, None, "first"), (3, 0, "user", "hi"), (3, 0, "user", "hi"), (None, 1, "assistant", "x")]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    made = chat.format_conversations(messages)
    got = {
        r.conv_id: r
        for r in made.select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()
    }
    assert [(t.role, t.text) for t in got[1].turns] == [(r[2], r[3] or "") for r in rows[:9]]
    assert got[1].trained == "".join(t or "" for t in hard[1::2]) and got[1].escaped and not got[3].escaped
    assert [(t.role, t.text) for t in got[2].turns] == [("", "first"), ("us%0Aer\n<[%", "hi")]
    assert len(got[3].turns) == 2 and got[None].trained == "x"
    body = got[1].formatted.replace(chat.START, "").replace(chat.END, "")
    assert not any(c in body for c in chat.CONTROL_STRINGS)
    assert chat.format_conversations(messages.limit(0)).count() == 0


RULES = (("net", "/", "block"), ("good.net", "/en/", "allow"), ("org", "/", "allow"))


def test_url_parts_rules_and_model(spark):
    odd = {1: "HTTP://A.Good.NET/en/x?y", 2: "http://good.net/de/", 3: "http://xgood.net/en/", 4: None, 5: "no scheme", 6: "http://net?x=/", 7: "a://b.org#/z", 8: "http://é.com/" + "long" * 2000}
    rows = [*odd.items(), (1, odd[1])]
    rows += [(100 + i, f"http://casino{i}.net/win/{i}") for i in range(60)] + [(200 + i, f"http://library{i}.org/book/{i}") for i in range(60)]
    rows += [(300, "http://casino7.com/win/3"), (301, "http://library5.com/book/9")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), RULES).collect()}
    assert [(got[i].host, got[i].path[:5], got[i].rule) for i in range(1, 8)] == [
        ("a.good.net", "/en/x", "good.net/en/"), ("good.net", "/de/", "net/"), ("xgood.net", "/en/", "net/"),
        ("", "", None), ("", "", None), ("net", "", None), ("b.org", "", None),
    ]
    assert (got[1].verdict, got[2].verdict, got[4].verdict) == ("allow", "block", "allow")
    assert (got[300].verdict, got[301].verdict) == ("block", "allow")
    assert urls.judge_urls(spark.createDataFrame([], "page_id bigint, url string"), RULES).count() == 0


def test_pipeline_on_odd_rows_and_on_none(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    dice = random.Random(2)
    words = {"en": "the and of river house garden with from went their".split(), "de": "der und von fluss haus garten mit aus ging ihr schön".split()}
    item = " ".join(f"question{i}" for i in range(20))
    texts = [(i, " ".join(dice.choice(words[lang]) + str(dice.choice("abcdefgh")) for _ in range(60)), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 30)]
    texts += [(60, texts[0][1], "en", "s0"), (61, texts[1][1] + " " + item, "de", None), (62, None, None, None), (63, "!", "en", "s1"), (None, texts[2][1], "en", "s2")]
    docs = spark.createDataFrame([(i, t, lang, s, None) for i, t, lang, s in texts], DOCS)
    docs.write.parquet(str(tmp_path / "full" / "documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    for name in ("full", "none"):
        spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path / "full")).select("doc_id").distinct().collect()}
    assert packed == {None, *range(60)}
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0

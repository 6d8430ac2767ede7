"""Language, fingerprints, personal data and packing against plain versions on small rows.

All texts, addresses and numbers are made up for the tests.
"""

import os
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floranorm.llm import packing, personal_data, winnowing
from floranorm.llm.language import identify_language, learn_dictionaries

ENGLISH = "the weather was fine and they went down to the river with all their friends"
GERMAN = "das wetter war schön und sie gingen mit allen ihren freunden hinunter zum fluss"
DOCS = "doc_id bigint, text string, lang string"


def test_language_of_whole_texts_and_odd_rows(spark):
    words = {"en": ENGLISH.split(), "de": GERMAN.split()}
    rows = [(i, " ".join(words[lang][(i + j * 5) % 14] for j in range(30)), lang) for i in range(40) for lang in words]
    learnt = learn_dictionaries(spark.createDataFrame(rows + [(1, None, "en"), (2, "text", None)], DOCS))
    assert set(learnt) == {"en", "de"}
    odd = [(1, ENGLISH.upper(), ""), (2, GERMAN * 500, ""), (3, None, ""), (4, "", ""), (5, "12 + 3!", ""), (1, ENGLISH.upper(), "")]
    asked = spark.createDataFrame(odd, DOCS)
    found = asked.select("doc_id", identify_language(F.col("text"), learnt).alias("f")).collect()
    assert [r.f.language for r in found] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.f.margin <= 1 for r in found) and found[2].f.margin == 0


def test_language_without_labelled_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    assert learn_dictionaries(empty) == {}
    asked = spark.createDataFrame([(1, ENGLISH, None)], DOCS)
    assert asked.select(identify_language(F.col("text"), {}).alias("f")).first().f.language == "und"


def test_language_of_which_most_rows_are_copies(spark):
    rows = [(i, GERMAN, "de") for i in range(900)] + [(i, f"{ENGLISH} {i}", "en") for i in range(900)] + [(i, None, "fr") for i in range(9)]
    assert set(learn_dictionaries(spark.createDataFrame(rows, DOCS), documents=2)) == {"de", "en"}


def kept_plainly(text, gram, window):
    hashes = winnowing.gram_hashes(text, gram)
    window = min(window, len(hashes))
    kept = set()
    for start in range(len(hashes) - window + 1 if len(hashes) else 0):
        part = list(hashes[start : start + window])
        kept.add(start + max(i for i, h in enumerate(part) if h == min(part)))
    return sorted(kept)


@settings(max_examples=150, deadline=None)
@given(st.text("ab é𝄞", max_size=60), st.integers(1, 9), st.integers(1, 9))
def test_winnowing_keeps_the_rightmost_minimum_of_every_window(text, gram, window):
    positions, hashes = winnowing.winnow(text, gram, window)
    assert positions.tolist() == kept_plainly(text, gram, window)
    assert hashes.tolist() == winnowing.gram_hashes(text, gram)[positions].tolist()


@settings(max_examples=60, deadline=None)
@given(st.text("abcdef", min_size=20, max_size=20), st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_texts_with_a_long_common_passage_share_a_hash(common, before, after):
    gram, window = 8, 13
    one, other = winnowing.winnow(before + common, gram, window)[1], winnowing.winnow(common + after, gram, window)[1]
    assert set(one.tolist()) & set(other.tolist())


def test_short_texts_with_a_new_ending_share_a_hash():
    for i in range(100):
        text = "".join(f"{zlib.crc32(bytes([i, j])):08x}" for j in range(5))
        one, other = winnowing.winnow(text[:32])[1], winnowing.winnow(text[:24] + text[32:])[1]
        assert set(one.tolist()) & set(other.tolist())


def test_equal_runs_have_equal_hashes_wherever_they_stand():
    assert winnowing.gram_hashes("xxabcdefg", 7)[2] == winnowing.gram_hashes("abcdefgyy", 7)[0]


def test_fingerprints_of_odd_texts(spark):
    rows = spark.createDataFrame([("a" * 5000, "a" * 5000, None), (None, "", "x")], "a string, b string, c string")
    same, empty = (r.f for r in rows.select(winnowing.compare_fingerprints(F.col("a"), F.col("b"), F.col("c")).alias("f")).collect())
    assert same.fingerprint == same.other_fingerprint != "" and (same.near_other, same.near_third) == (1.0, 0.0)
    assert empty.fingerprint == "" and (empty.near_other, empty.near_third) == (1.0, 0.0)
    spans = rows.select(winnowing.fingerprint(F.col("c")).alias("f")).collect()
    assert [len(r.f) for r in spans] == [0, 1]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@settings(max_examples=400, deadline=None)
@given(st.text("a0125@. -+(%", max_size=45))
def test_personal_data_equals_a_plain_search(text):
    plain = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            if personal_data._confirmed(kind, m[0]):
                plain.append((kind, m.start(), m.end()))
    assert [s[:3] for s in personal_data.personal_spans(text) if s[0] in PLAIN] == plain


def test_account_numbers_end_where_their_country_has_it():
    # Well-known sample numbers, not real accounts.
    spanish, british = "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32"
    for after in (" BIC", " BANK", " BIC CAIXESBB", f" {british}", ""):
        text = f"IBAN {spanish}{after}"
        found = [text[start:end] for kind, start, end, _ in personal_data.personal_spans(text) if kind == "iban"]
        assert found == [spanish, british][: 1 + (british in after)]
    assert not [s for s in personal_data.personal_spans(spanish + "7") if s[0] == "iban"]


def test_checksums_and_context(spark):
    text = "é card 4111 1111 1111 1111, not 4111 1111 1111 1112; IBAN DE89 3704 0044 0532 0130 00 or DE88370400440532013000"
    texts = spark.createDataFrame([(text,), (None,), ("",), ("7" * 50_000,), ("078-05-1120",), ("SSN 078-05-1120",)], "t string")
    found = [r.f for r in texts.select(personal_data.find_personal_data(F.col("t")).alias("f")).collect()]
    assert [(s.kind, text[s.start : s.end], s.score) for s in found[0]] == [
        ("card", "4111 1111 1111 1111", 1.0),
        ("iban", "DE89 3704 0044 0532 0130 00", 1.0),
    ]
    assert found[1:5] == [[], [], [], []]
    assert [(s.kind, s.start) for s in found[5]] == [("national_id", 4)]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 300), max_size=40), st.sampled_from([16, 64]))
def test_packing_fills_every_sequence(lengths, size):
    sizes = packing.sequence_sizes(sum(lengths), size)
    assert all(s == size or s & (s - 1) == 0 for s in sizes)
    pieces = packing.pack(lengths, sizes)
    for k, n in enumerate(lengths):
        end = 0
        for _, start, length, _, _ in sorted(p for p in pieces if p[0] == k):
            assert start == end and length > 0
            end += length
        assert end == n
    for k, n in enumerate(sizes):
        end = 0
        for _, _, length, _, offset in sorted((p for p in pieces if p[3] == k), key=lambda p: p[4]):
            assert offset == end
            end += length
        assert end == n


def test_packing_balances_cost():
    """Two long documents go to different sequences, each with short ones beside it."""
    pieces = packing.pack([60, 60, 30, 30, 5, 5, 5, 5], [100, 100])
    assert {p[3] for p in pieces if p[0] in (0, 1)} == {0, 1}


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_packed_tokens_are_those_of_whole_texts(spark, tokenizer_file):
    texts = ["It's l'été! <|endoftext|> ΑΣ １２\tx", None, "", "word " * 9000, "a.b,c  d\n\ne", "don't", "a.b,c  d\n\ne"]
    rows = spark.createDataFrame([(i if i < 6 else None, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, length int")
    pieces = packing.pack_documents(rows.coalesce(1), tokenizer_file=tokenizer_file, group_tokens=4096).collect()
    tokenizer = packing.Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((p for p in pieces if p.doc_id == (i if i < 6 else None)), key=lambda p: p.start)
        assert [t for p in own for t in p.ids] == ids and {p.doc_tokens for p in own} == {len(ids)}
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in own)
    assert packing.pack_documents(rows.limit(0), tokenizer_file=tokenizer_file).count() == 0

"""Corpus jobs against plain versions that look at every row, or every pair, one by one.

All texts and addresses are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from floranorm.llm import decontamination, jobs, simhash, site_lines, urls

DOCS = "doc_id bigint, text string, source string"


@settings(max_examples=100, deadline=None)
@given(st.text("aBc é\n", max_size=60))
def test_fingerprint_bits_are_majorities(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) % (1 << 64) == wanted


def test_any_number_of_groups_finds_the_same_pairs(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(63) for _ in range(20)]
    values += [v ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for v in values]
    made = spark.createDataFrame([(v,) for v in set(values)], "f bigint")
    wanted = {(a, b) for a in set(values) for b in set(values) if a < b and (a ^ b).bit_count() <= 3}
    for groups in (6, 9):
        assert {tuple(r) for r in simhash.near_pairs(made, "f", groups=groups).collect()} == wanted
    counts = [simhash.groups_for(10**i) for i in range(12)]
    assert counts == sorted(counts) and counts[0] == 6 < counts[-1]


def test_repeated_ids_leave_one_row(spark):
    rows = [(1, "one two three four", "a"), (1, "one two three four", "b"), (2, "one two three four", "a"), (3, "other words stand here", "a"), (None, "x", "a")]
    left = simhash.one_of_each_group(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0) for r in left) == [0, 1, 3]


def test_lines_dropped_equal_counting_pages(spark):
    rng = random.Random(5)
    lines = [f"line {i}" for i in range(12)]
    rows = [(i, "\n".join([f"own {i}", *rng.sample(lines, rng.randint(0, 4))]), rng.choice("ab")) for i in range(150)]
    having, pages = Counter(), Counter()
    for _, text, source in rows:
        pages[source] += 1
        having.update((source, line) for line in set(text.split("\n")))
    ratio = 0.2
    wanted = {i: "\n".join(x for x in t.split("\n") if not (having[s, x] >= 4 and having[s, x] > ratio * pages[s])) for i, t, s in rows}
    got = site_lines.drop_boilerplate(spark.createDataFrame(rows, DOCS), host="source", ratio=ratio).select("page.doc_id", "text").collect()
    assert dict(map(tuple, got)) == wanted and any("line" in t for t in wanted.values())


def test_leaks_equal_comparing_every_pair(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    common = "a run of words that many items and documents share"
    items = [(i, " ".join([common if i % 2 else "", *rng.choices(words, k=14)])) for i in range(15)]
    rows = []
    for i in range(80):
        text = rng.choices(words, k=20)
        leaked = items[i % 15][1].split()
        rows.append((i, " ".join(text + leaked[(i % 4) * 6 :] + [common] + leaked[:4]), "a"))
    made, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(made, benchmark).select("document.doc_id", "item_id").collect()}
    hashed = {t: decontamination.word_hashes(t) for _, t in items + [r[:2] for r in rows]}
    wanted = {(i, j) for i, t, _ in rows for j, x in items if decontamination.covered_share(hashed[t], hashed[x]) >= 0.5}
    assert got == wanted and 20 < len(wanted) < 1000


def test_plain_license_names_equal_a_word_search(spark, tmp_path):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    rng = random.Random(2)
    words = "gnu general public license apache cc by mit The É".split()
    texts = [rng.choice(" .,-\n").join(rng.choices([*words, *phrases, "MIT License"], k=rng.randint(0, 25))) for _ in range(120)]
    spark.createDataFrame([*((i, t, "a") for i, t in enumerate(texts)), (500, None, "a")], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:6] for r in jobs.document_licenses(spark, str(tmp_path)).collect()}
    for i, text in enumerate([*texts, *[""] * (501 - len(texts))]):
        if i not in got:
            continue
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(at, label) for name, label in phrases.items() for at in range(len(found)) if found[at : at + len(name.split())] == name.split()]
        starts = [at for at, _ in places]
        wanted = (len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert got[i] == wanted


def test_urls_equal_plain_rules(spark):
    rules = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
    rng = random.Random(6)
    made = [
        f"{rng.choice(['http', 'HTTPS'])}://{rng.choice(['', 'www.', 'A.b.'])}{rng.choice(['example.net', 'Example.com', 'x.org', 'anexample.com', 'net'])}"
        f"{rng.choice(['', '/', '/en/', '/de/x', '/fr/?q=/en/', '?a', '#/de/'])}"
        for _ in range(300)
    ] + [None, "", "no scheme", "a://b://c/d", "://", "x://org/fr/\n"]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(list(enumerate(made)), "page_id bigint, url string"), rules).collect()}
    for i, url in enumerate(made):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, best and best[0] + best[1])
        assert got[i].verdict == best[2] if best else got[i].verdict in ("allow", "block")


def test_sites_of_one_domain_get_different_verdicts(spark):
    """Sites whose German pages are blocked differ from those whose French pages are allowed, under the same domain."""
    rules = (("shop.test", "/de/", "block"), ("shop.test", "/fr/", "allow"))
    pages = [f"https://{site}{i}.shop.test/{folder}/{i}" for i in range(60) for site, folders in (("casino", ("de", "en")), ("garden", ("fr", "en"))) for folder in folders]
    got = urls.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id bigint, url string"), rules)
    counts = defaultdict(Counter)
    for r in got.where("rule is null").collect():
        counts[r.host[:6]][r.verdict] += 1
    assert counts["casino"]["block"] > 50 and counts["garden"]["allow"] > 50


@pytest.mark.parametrize(
    "host, path, left",
    [
        ("a.b.example.org", "/fr/12", "a.b/12"),
        ("a.b.example.com", "/de/fr/12", "a.b/12"),
        ("shop.com", "/french/fr/", "shop/french/fr/"),
        ("exampler.net", "/fr", "exampler"),
        ("example.org", "/", "/"),
        ("", "", ""),
    ],
)
def test_the_model_does_not_see_what_rules_look_at(spark, host, path, left):
    rules = (("net", "/", "block"), ("example.org", "/fr/", "allow"), ("org", "/de/", "block"))
    made = spark.createDataFrame([(host, path)], "host string, path string")
    assert made.select(urls.beyond_rules(made["host"], made["path"], rules).alias("t")).first().t == left

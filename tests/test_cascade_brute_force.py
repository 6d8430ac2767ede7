"""The matching cascade and best candidate against a brute-force version in Python.

The Python side parses names with the ``regex`` module, compares every name with every
backbone row and ranks candidates by the stated order. Cleaned names come from the
cleaning job, which has its own tests.
"""

import os

import pytest
import regex

from floranorm import jobs
from tests.test_similarity import levenshtein

K = 2
HEAD = regex.compile(r"(?s)^(\p{L}[\p{L}-]+)(?: (\p{Ll}[\p{Ll}-]{2,}))?(?: (.*))?$")
INFRA = regex.compile(r"(?s)^(?:.*? )?(?:subsp|ssp|var|f)\.? (\p{Ll}[\p{Ll}-]{2,})(?: (.*))?$")


# Unicode white space, as Java's \s with UNICODE_CHARACTER_CLASS matches it.
WHITE = "[\\t\\n\\x0b\\x0c\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+"


def squish(s):
    return regex.sub(WHITE, " ", s).strip(" ")


def parts(name):
    """(genus, authorship, key) of a name, all None without a genus."""
    if name is None:
        return None, None, None
    base = squish(regex.sub(r"(?<!\S)[.x](?!\S)", "", name.replace("×", "")))
    m = HEAD.match(base)
    if not m:
        return None, None, None
    genus, epithet, rest = m.group(1), m.group(2) or None, m.group(3) or None
    infra, author = None, rest
    if rest is not None:
        i = INFRA.match(rest)
        if i:
            infra, author = i.group(1), i.group(2) or None
    key = " ".join(p for p in (genus, epithet, infra) if p).lower()
    return genus, author, key


def author_key(a):
    if a is None:
        return None
    s = regex.sub(r"[^\p{L}]", "", a).lower()
    return s or None


def brute_cascade(names, taxa):
    by_id = {t["taxon_id"]: t for t in taxa}
    tkeys = {t["taxon_id"]: parts(t["canonical_name"])[2] for t in taxa}
    keyset = set(v for v in tkeys.values() if v is not None)
    out = []
    for n in names:
        genus, author, key = parts(n)
        if key is None:
            continue
        cands = []
        if key in keyset:
            cands = [(t, "EXACT", 0, 1.0, 100) for t in taxa if tkeys[t["taxon_id"]] == key]
        else:
            for t in taxa:
                tk = tkeys[t["taxon_id"]]
                if tk is not None and abs(len(tk) - len(key)) <= K:
                    d = levenshtein(key, tk)
                    if 1 <= d <= K:
                        L = max(len(key), len(tk))
                        cands.append((t, "FUZZY", d, (L - d) / L, (100 * (L - d)) // L))
            if not cands:
                cands = [
                    (t, "HIGHERRANK", None, 0.5, 50)
                    for t in taxa
                    if t["taxon_rank"] == "GENUS" and tkeys[t["taxon_id"]] == genus.lower()
                ]
        rows = []
        for t, kind, d, score, conf in cands:
            a, b = author_key(author), author_key(t["authorship"])
            ad = levenshtein(a, b) if a is not None and b is not None else None
            rows.append((n, t["taxon_id"], kind, d, score, conf, ad))
        rows.sort(key=lambda r: (-r[4], r[6] is None, r[6] or 0, by_id[r[1]]["status"] != "Accepted", r[1]))
        out += [(*r, i + 1) for i, r in enumerate(rows)]
    return out


def _round(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, tables_root, spark):
    d = os.path.join(tables_root, request.param)
    taxa = [r.asDict() for r in jobs.select_backbone_source(spark, d).collect()]
    names = [r[0] for r in jobs.clean_names(spark, d).select("cleaned_name").distinct().collect()]
    return d, names, taxa, brute_cascade(names, taxa)


def test_cascade(spark, tables):
    d, _, _, want = tables
    got = [tuple(r) for r in jobs.match_names_cascade(spark, d).collect()]
    assert _round(got) == _round(want)


def test_best_candidate(spark, tables):
    d, _, taxa, cascade = tables
    by_id = {t["taxon_id"]: t for t in taxa}
    want = []
    for n, tid, kind, _, score, conf, _, rank in cascade:
        if rank != 1:
            continue
        t = by_id[tid]
        acc = by_id.get(t["accepted_id"]) if t["accepted_id"] is not None else None
        family = acc["family"] if acc is not None else t["family"]
        want.append(
            (n, tid, kind, score, conf, t["canonical_name"], t["authorship"], t["status"], t["url"],
             acc["canonical_name"] if acc else None, acc["authorship"] if acc else None, family)
        )
    got = [tuple(r) for r in jobs.best_candidate_per_name(spark, d).collect()]
    assert _round(got) == _round(want)

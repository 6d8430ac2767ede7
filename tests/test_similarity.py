"""The bounded edit-distance join against a brute-force comparison of every pair."""

import random

import pytest

from floranorm.operators.similarity import similar_key_pairs


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_force(queries, targets, k):
    out = set()
    for q in queries:
        for t in targets:
            if abs(len(q) - len(t)) <= k:
                d = levenshtein(q, t)
                if 1 <= d <= k:
                    out.add((q, t, d))
    return out


def _mutate(rng, s, alphabet):
    s = list(s)
    for _ in range(rng.randint(0, 3)):
        op = rng.randint(0, 2)
        pos = rng.randint(0, max(len(s) - 1, 0))
        if op == 0 and s:
            s[pos] = rng.choice(alphabet)
        elif op == 1:
            s.insert(pos, rng.choice(alphabet))
        elif s and len(s) > 1:
            del s[pos]
    return "".join(s)


def _keys(seed):
    rng = random.Random(seed)
    alphabet = "abcde é-"
    base = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    # A hot prefix shared by many keys, like a very large genus.
    base += ["tavorina " + "".join(rng.choice("abc") for _ in range(rng.randint(0, 5))) for _ in range(60)]
    targets = sorted(set(base))
    queries = sorted({_mutate(rng, t, alphabet) for t in targets} | {"a", "ab", "é"} - {""})
    return queries, targets


@pytest.mark.parametrize("k", [1, 2, 3])
@pytest.mark.parametrize("seed", [1, 2])
def test_pairs_equal_brute_force(spark, k, seed):
    queries, targets = _keys(seed)
    q = spark.createDataFrame([(x,) for x in queries], "match_key string")
    t = spark.createDataFrame([(x,) for x in targets], "match_key string")
    got = {tuple(r) for r in similar_key_pairs(q, t, k).collect()}
    assert got == brute_force(queries, targets, k)


def test_hot_keys_are_split_without_losing_pairs(spark):
    queries, targets = _keys(3)
    q = spark.createDataFrame([(x,) for x in queries], "match_key string")
    t = spark.createDataFrame([(x,) for x in targets], "match_key string")
    got = {tuple(r) for r in similar_key_pairs(q, t, 2, pairs_per_task=5).collect()}
    assert got == brute_force(queries, targets, 2)

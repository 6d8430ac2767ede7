"""Close keys found by shortened texts, against a comparison of every pair. All keys are made up for the tests."""

import pytest

from floranorm.operators.neighbours import alike_keys, close_key_pairs, nearest_key_pairs
from tests.test_similarity import _keys, brute_force


def _frames(spark, *sides):
    return [spark.createDataFrame([(x,) for x in keys], "match_key string") for keys in sides]


@pytest.mark.parametrize("k", [1, 2, 3])
@pytest.mark.parametrize("seed", [1, 2])
def test_pairs_equal_brute_force(spark, k, seed):
    queries, targets = _keys(seed)
    got = [tuple(r) for r in close_key_pairs(*_frames(spark, queries, targets), k).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(queries, targets, k)


@pytest.mark.parametrize("k", [1, 2, 3])
def test_nearest_pairs_hold_every_best_score(spark, tmp_path, k):
    queries, targets = _keys(4)
    got = {tuple(r) for r in nearest_key_pairs(*_frames(spark, queries, targets), k, str(tmp_path)).collect()}
    every = brute_force(queries, targets, k)

    def score(pair):
        longer = max(len(pair[0]), len(pair[1]))
        return (longer - pair[2]) / longer

    best = {}
    for pair in every:
        best[pair[0]] = max(best.get(pair[0], 0), score(pair))
    assert {pair for pair in every if score(pair) == best[pair[0]]} <= got <= every


def test_a_large_genus_adds_no_candidates(spark):
    """Names that share a genus and an ending, but no close key, are not compared with each other."""
    letters = "bcdfghklmnprstvz"
    genus = [f"tavorina {a * 3}{b * 3}{c * 3}ifolia" for a in letters for b in letters for c in "aeiou"]
    asked = [f"{name}x" for name in genus]
    assert alike_keys(*_frames(spark, asked, genus), 2).count() == len(genus)


def test_shortened_texts_are_never_broadcast(spark):
    """A key has far more shortened texts than the planner knows of, so not even those of a small table go to every task."""
    pairs = alike_keys(*_frames(spark, ["tavorina alba"], ["tavorina albo"]), 2)
    assert [tuple(r) for r in pairs.collect()] == [("tavorina alba", "tavorina albo")]
    assert "SortMergeJoin [text" in pairs._jdf.queryExecution().executedPlan().toString()

"""Spelling suggestions: the nearest known names, two swapped letters counting as one slip."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floranorm.operators.keys import backbone_keys, distinct_keys, split_names
from floranorm.operators.neighbours import alike_keys, nearest_key_pairs
from floranorm.session import spread, write_table


def slips(one: str, other: str) -> int:
    """Fewest insertions, deletions, replacements and swaps of neighbours between two texts, no part edited twice."""
    before, last = [], list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        row = [i]
        for j, b in enumerate(other, 1):
            best = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b))
            if i > 1 and j > 1 and a == other[j - 2] and b == one[i - 2]:
                best = min(best, before[j - 2] + 1)
            row.append(best)
        before, last = last, row
    return last[-1]


def _slips(one: Column, other: Column) -> Column:
    @F.pandas_udf("int")
    def counted(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([slips(x, y) for x, y in zip(a, b)], dtype="int32")

    return counted(one, other)


def _with_swap(key: Column) -> Column:
    """All texts that differ from ``key`` by one swap of neighbouring characters."""
    at = F.sequence(F.lit(1), F.greatest(F.length(key) - 1, F.lit(1)))
    swapped = F.transform(
        at,
        lambda i: F.concat(
            F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.lit(1)), F.substring(key, i, F.lit(1)), F.substring(key, i + 2, F.length(key))
        ),
    )
    return F.array_distinct(F.array_remove(swapped, key))


def near_keys(asked: DataFrame, known: DataFrame, k: int, key: str = "match_key", *, stage_dir: str) -> DataFrame:
    """``(qkey, tkey, distance)`` of all keys at most ``k`` (1 or 2) slips apart, equal ones left out.

    Slips are counted for likely pairs only: those within ``k`` plain edits, or within one after a swap, or equal
    after a swap in either key.
    """
    swapped, other = _with_swap(F.col("qkey")), F.col("tkey")
    likely = (F.levenshtein("qkey", "tkey", k) >= 0) | F.array_contains(swapped, other)
    if k == 2:
        likely = likely | F.exists(swapped, lambda x: F.levenshtein(x, other, 1) >= 0) | F.arrays_overlap(swapped, _with_swap(other))
    pairs = alike_keys(asked, known, k, key).where(likely)
    if k == 1:
        return pairs.withColumn("distance", F.lit(1))
    found = write_table(pairs, f"{stage_dir}/likely")
    return spread(found).withColumn("distance", _slips(F.col("qkey"), F.col("tkey"))).where(F.col("distance") <= k)


def suggest_spellings(names: DataFrame, backbone: DataFrame, k: int, folder: str) -> DataFrame:
    """``(cleaned_name, suggestion, distance, n_records)``: every nearest known name within ``k`` slips.

    ``names`` has ``cleaned_name`` and ``n_records``. Names whose key the backbone has need no suggestion, and names without
    a key get none.
    """
    keyed = write_table(split_names(spread(names)).select("cleaned_name", "n_records", "match_key"), f"{folder}/names")
    known = write_table(backbone_keys(backbone).select("canonical_name", "match_key").where("match_key is not null").distinct(), f"{folder}/known")
    targets = write_table(distinct_keys(known), f"{folder}/targets")
    asked = write_table(distinct_keys(keyed).join(targets, "match_key", "left_anti"), f"{folder}/asked")
    near = write_table(nearest_key_pairs(asked, targets, k, folder, close=near_keys), f"{folder}/near")
    nearest = near.groupBy("qkey").agg(F.min("distance").alias("distance"))
    kept = near.join(nearest, ["qkey", "distance"])
    return (
        keyed.join(kept, F.col("match_key") == F.col("qkey"))
        .select("cleaned_name", "n_records", "tkey", "distance")
        .join(known, F.col("tkey") == F.col("match_key"))
        .select("cleaned_name", F.col("canonical_name").alias("suggestion"), "distance", "n_records")
        .distinct()
    )

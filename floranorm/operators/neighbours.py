"""Keys a few slips apart, found by the texts that both become when characters are deleted.

If at most ``k`` edits lead from one key to another, deleting at most ``k`` characters from each gives
the same text: every edit, a swap of two neighbours among them, touches one character on either side
at most. So both sides are joined on hashes of their shortened texts. Nearly the whole key has
to agree, so the candidates follow the number of close keys, however many names a genus has or
however common an ending is. A key of ``n`` characters has about ``n ** k / k!`` shortened texts; for more
than two edits, ``floranorm.operators.similarity`` takes over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floranorm.operators.similarity import similar_key_pairs
from floranorm.session import spread, write_table


def _shortened(keys: DataFrame, key: str, k: int, name: str) -> DataFrame:
    """``(text, name)``: hashes of ``key`` without up to ``k`` (1 or 2) characters, and of ``key`` itself as ``name``.

    The text is cut at the first character left out, none for 0, and the second one is left out of the ``tail``.
    """
    n = F.length(key)
    last = F.greatest(n - 1, F.lit(0)) if k == 2 else F.lit(0)
    cuts = keys.select(key, F.xxhash64(key).alias(name), F.explode(F.sequence(F.lit(0), last)).alias("first"))
    first, second = F.col("first"), F.col("second")
    parts = cuts.select(name, "first", F.substring(key, F.lit(1), first - 1).alias("head"), F.substring(key, first + 1, n).alias("tail"))
    two = parts.select(name, "head", "tail", F.explode(F.sequence(F.when(first == 0, 0).otherwise(1), F.length("tail"))).alias("second"))
    text = F.concat("head", F.substring("tail", F.lit(1), second - 1), F.substring("tail", second + 1, F.length("tail")))
    return two.select(F.xxhash64(text).alias("text"), name)


def alike_keys(asked: DataFrame, known: DataFrame, k: int, key: str = "match_key") -> DataFrame:
    """Distinct ``(qkey, tkey)``: all different keys at most ``k`` (1 or 2) edits or swaps apart, and some farther ones.

    Both inputs are one-column DataFrames of distinct non-null keys. Hashes stand for keys until pairs are
    found; two keys with one hash only add a candidate.
    """
    if k not in (1, 2):
        raise ValueError("k must be 1 or 2")
    # The planner takes the shortened texts for as small as the keys and would broadcast them.
    texts = _shortened(spread(known), key, k, "t").hint("merge")
    pairs = _shortened(spread(asked), key, k, "q").join(texts, "text").where("q <> t")
    left = asked.select(F.xxhash64(key).alias("q"), F.col(key).alias("qkey"))
    right = known.select(F.xxhash64(key).alias("t"), F.col(key).alias("tkey"))
    return pairs.select("q", "t").distinct().join(left, "q").join(right, "t").select("qkey", "tkey")


def close_key_pairs(asked: DataFrame, known: DataFrame, k: int, key: str = "match_key", stage_dir: str | None = None) -> DataFrame:
    """Distinct ``(qkey, tkey, distance)`` with ``1 <= levenshtein(qkey, tkey) <= k``; inputs as for ``alike_keys``."""
    if k not in (1, 2):
        return similar_key_pairs(asked, known, k, key, stage_dir=stage_dir)
    d = F.levenshtein(F.col("qkey"), F.col("tkey"), k)
    return alike_keys(asked, known, k, key).select("qkey", "tkey", d.alias("distance")).where(F.col("distance") >= 1)


def nearest_key_pairs(
    asked: DataFrame,
    known: DataFrame,
    k: int,
    folder: str,
    settled: Callable[[DataFrame], DataFrame] | None = None,
    close: Callable[..., DataFrame] = close_key_pairs,
) -> DataFrame:
    """Those pairs of ``close_key_pairs`` that can be a key's best match, and perhaps some others.

    One edit costs less than two, whatever the lengths, except for keys of a few letters. So a wider search
    is only made for keys that a narrower one has not ``settled``: by default, those without any pair.
    """
    kept = []
    for d in range(1, k + 1):
        pairs = write_table(close(asked, known, d, stage_dir=f"{folder}/search_{d}"), f"{folder}/pairs_{d}")
        if d < k:
            # With more letters than this, no key d + 1 edits away scores as high as one d edits away.
            done = (settled or (lambda p: p.select("qkey").distinct()))(pairs).where(F.length("qkey") > d * (d + 1))
            done = write_table(done, f"{folder}/settled_{d}")
            asked = write_table(asked.join(done, F.col("match_key") == F.col("qkey"), "left_anti"), f"{folder}/left_{d}")
            pairs = pairs.join(done, "qkey", "left_semi").select(*pairs.columns)
        kept.append(pairs)
    out = kept[0]
    for more in kept[1:]:
        out = out.unionByName(more)
    return out

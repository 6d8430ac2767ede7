"""Bounded edit-distance join without a nested-loop or cross join.

Partition filter from Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method
for Similarity Joins" (PVLDB 5(3), 2011): cut each target key of length ``m`` into
``k + 1`` segments; ``k`` edits leave at least one segment intact, and it reappears in
any query key within distance ``k`` at a position shifted by a bounded amount. Each
target emits its ``k + 1`` segments, each query emits the substrings at the few positions
where a segment can reappear, and an equi-join on ``(m, i, segment)`` yields every pair
within distance ``k`` (plus some that are farther, removed by ``levenshtein(a, b, k)``).

The join is lossless: no pair is lost to blocking. Keys are joined once per distinct
value, so repeated names cost nothing extra. A large genus makes some segment keys hot;
the join is a plain shuffle join, which adaptive execution splits when a partition is
skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floranorm.session import spread, write_table


def probe_offsets(k: int, delta: int | None = None) -> list[tuple[int, int, int]]:
    """``(delta, shift, i)`` triples a query of length ``n`` probes, ``delta = n - m``."""
    deltas = range(-k, k + 1) if delta is None else [delta]
    return [
        (d, shift, i)
        for i in range(k + 1)
        for shift in range(-k, k + 1)
        for d in deltas
        if abs(shift) <= i and abs(d - shift) <= k - i
    ]


def refined_offsets(k: int) -> list[tuple[int, int, int, int]]:
    """``(delta, i, shift, j)`` probes with the first segment refined by its suffix.

    Segment 0 starts both strings at the same place (its shift is 0), so when it is
    intact the rest of the target is within ``k`` edits of the rest of the query and one
    of the ``k + 1`` sub-segments of that rest is intact as well. Probing segment 0
    together with a sub-segment keeps every pair while making the key far more
    selective: segment 0 is mostly the genus, which a large genus shares with thousands
    of names. Other segments probe alone (``j = -1``).
    """
    out = [(d, i, shift, -1) for d, shift, i in probe_offsets(k) if i > 0]
    for d in range(-k, k + 1):
        out += [(d, 0, shift, j) for _, shift, j in probe_offsets(k, d)]
    return out


def _bounds(m, i, k: int):
    start = F.floor(i * m / F.lit(k + 1)).cast("int")
    end = F.floor((i + 1) * m / F.lit(k + 1)).cast("int")
    return start, end - start


def target_segments(keys: DataFrame, key: str, k: int) -> DataFrame:
    """``(m, i, seg, j, sub, tkey)`` for the segments of every target key.

    Segments ``1..k`` are emitted alone (``j = -1``); segment 0 once per sub-segment
    ``j`` of the rest of the key.
    """
    m = F.length(key)
    base = keys.select(F.col(key).alias("tkey"), m.alias("m"))
    l0 = _bounds(F.col("m"), F.lit(0), k)[1]
    rest_len = F.col("m") - l0
    others = base.select("tkey", "m", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("i")).filter(F.lit(k) >= 1)
    start, length = _bounds(F.col("m"), F.col("i"), k)
    others = others.select(
        "m", "i", F.substring("tkey", start + 1, length).alias("seg"), F.lit(-1).alias("j"), F.lit("").alias("sub"), "tkey"
    )
    first = base.select("tkey", "m", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("j"))
    sstart, slen = _bounds(rest_len, F.col("j"), k)
    first = first.select(
        "m",
        F.lit(0).alias("i"),
        F.substring("tkey", F.lit(1), l0).alias("seg"),
        "j",
        F.substring("tkey", l0 + sstart + 1, slen).alias("sub"),
        "tkey",
    )
    return others.unionByName(first)


def query_probes(keys: DataFrame, key: str, k: int) -> DataFrame:
    """``(m, i, seg, j, sub, qkey)`` for every substring a query key must be tested with."""
    offsets = F.array(
        *[
            F.struct(F.lit(d).alias("d"), F.lit(i).alias("i"), F.lit(s).alias("s"), F.lit(j).alias("j"))
            for d, i, s, j in refined_offsets(k)
        ]
    )
    df = keys.select(F.col(key).alias("qkey"), F.length(key).alias("n"), F.explode(offsets).alias("o"))
    df = df.select("qkey", "n", (F.col("n") - F.col("o.d")).alias("m"), "o")
    is_first = F.col("o.i") == 0
    start, length = _bounds(F.col("m"), F.col("o.i"), k)
    pos = F.when(is_first, F.lit(0)).otherwise(start + F.col("o.s"))
    l0 = _bounds(F.col("m"), F.lit(0), k)[1]
    sstart, slen = _bounds(F.col("m") - l0, F.col("o.j"), k)
    spos = l0 + sstart + F.col("o.s")
    ok = (F.col("m") >= 1) & (pos >= 0) & (pos + length <= F.col("n"))
    ok = ok & (~is_first | ((spos >= l0) & (spos + slen <= F.col("n"))))
    return df.filter(ok).select(
        "m",
        F.col("o.i").alias("i"),
        F.substring("qkey", pos + 1, length).alias("seg"),
        F.col("o.j").alias("j"),
        F.when(is_first, F.substring("qkey", spos + 1, slen)).otherwise(F.lit("")).alias("sub"),
        "qkey",
    )


PAIRS_PER_TASK = 200_000
JOIN_KEY = ["m", "i", "seg", "j", "sub"]


def _split_hot_groups(probes: DataFrame, segments: DataFrame, pairs_per_task: int) -> tuple[DataFrame, DataFrame]:
    """Split join keys whose probe-target product is large, so no task verifies them alone.

    A key shared by ``n_q`` probes and ``n_t`` targets yields ``n_q * n_t`` candidate pairs, all
    verified by the task that owns the key. Such a key becomes a grid: each probe belongs to one row
    and is copied to every column, each target to one column and is copied to every row, so every
    pair meets in one cell of about ``pairs_per_task`` pairs. The grid follows the ratio of both
    sides, which keeps the copies to the square root of the cells. Counts come from two aggregates
    that combine map-side; only keys that need splitting are kept.
    """
    nq = probes.groupBy(*JOIN_KEY).agg(F.count(F.lit(1)).alias("n_q"))
    nt = segments.groupBy(*JOIN_KEY).agg(F.count(F.lit(1)).alias("n_t"))
    cells = F.ceil(F.col("n_q") * F.col("n_t") / F.lit(pairs_per_task))
    n_rows = F.least(F.col("n_q"), F.ceil(F.sqrt(cells * F.col("n_q") / F.col("n_t"))))
    hot = (
        nq.join(nt, JOIN_KEY)
        .where(cells > 1)
        .withColumn("n_rows", n_rows.cast("int"))
        .select(*JOIN_KEY, "n_rows", F.least(F.col("n_t"), F.ceil(cells / F.col("n_rows"))).cast("int").alias("n_columns"))
    )

    def dealt(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        parts = {c: F.coalesce(F.col(f"n_{c}s"), F.lit(1)) for c in (own, other)}
        return (
            side.join(hot, JOIN_KEY, "left")
            .withColumn(own, F.pmod(F.xxhash64(key), parts[own]).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), parts[other] - 1)))
            .drop("n_rows", "n_columns")
        )

    return dealt(probes, "qkey", "row", "column"), dealt(segments, "tkey", "column", "row")


def similar_key_pairs(
    query_keys: DataFrame,
    target_keys: DataFrame,
    k: int,
    key: str = "match_key",
    pairs_per_task: int = PAIRS_PER_TASK,
    stage_dir: str | None = None,
) -> DataFrame:
    """Distinct ``(qkey, tkey, distance)`` with ``1 <= levenshtein(qkey, tkey) <= k``.

    Both inputs are one-column DataFrames of distinct non-null keys. Probes and segments
    are read three times (hot-key counts, salting, the join); with ``stage_dir`` they are
    written there once and read back instead of being derived again each time.
    """
    if k < 1:
        return query_keys.sparkSession.createDataFrame([], "qkey string, tkey string, distance int")
    probes = query_probes(spread(query_keys), key, k)
    segments = target_segments(spread(target_keys), key, k)
    if stage_dir is not None:
        probes = write_table(probes, f"{stage_dir}/probes")
        segments = write_table(segments, f"{stage_dir}/segments")
    probes, segments = _split_hot_groups(probes, segments, pairs_per_task)
    keys = [*JOIN_KEY, "row", "column"]
    d = F.levenshtein(F.col("qkey"), F.col("tkey"), k)
    return (
        probes.join(segments, keys)
        .select("qkey", "tkey", d.alias("distance"))
        .filter(F.col("distance") >= 1)
        .distinct()
    )

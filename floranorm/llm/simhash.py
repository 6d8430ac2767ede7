"""Near duplicates by SimHash.

Each text becomes a 64-bit fingerprint; texts that share most of their shingles differ in few
bits. Fingerprints within a maximal distance are found by their bit counts: a fingerprint is
cut into segments, and the bits set in each are a point in a grid. Two fingerprints that
differ in ``d`` bits lie at most ``d`` apart in that grid (Manhattan distance), so near pairs are
sought among near grid points and then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floranorm.llm.components import connected_components
from floranorm.session import run_dir, write_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Fewest and most groups of segments; near fingerprints agree in all but ``MAX_DISTANCE`` of them. More
#: groups make more keys for each fingerprint and fewer candidates for each key.
GROUPS = 6, 16

_SEED = 42
_LOW_BITS = 0x5555555555555555  # the lower bit of every two-bit segment


def simhash(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text; 0 if it has no word.

    Shingles count as often as they occur; a text with fewer words is one shingle. A bit is set
    if more than half of the shingles' hashes have it.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(words_per_shingle, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(_SEED)), dtype=">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of every whole text as bigint. A null, empty or blank text has fingerprint 0."""

    @F.pandas_udf("bigint")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t or "", words_per_shingle) for t in texts], dtype="int64")

    return hashed(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _group_masks(max_distance: int, groups: int) -> list[int]:
    """One mask for each choice of segment groups that near fingerprints may agree in."""
    edges = [2 * (32 * i // groups) for i in range(groups + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(masks, groups - max_distance)]


def groups_for(fingerprints: int, max_distance: int = MAX_DISTANCE) -> int:
    """The number of groups that makes the fewest keys and chance candidates for so many fingerprints.

    A point of the grid has 48 bits of information, spread evenly over the groups. The pairs found are always the same.
    """

    def rows(groups: int) -> float:
        return comb(groups, max_distance) * (1 + fingerprints / 2 ** (48 * (groups - max_distance) / groups))

    return min(range(max(GROUPS[0], max_distance + 1), max(GROUPS[1], max_distance + 1) + 1), key=rows)


def near_pairs(distinct: DataFrame, fingerprint: str, max_distance: int = MAX_DISTANCE, groups: int = GROUPS[0]) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct fingerprints that differ in 1 to ``max_distance`` bits.

    A point of the grid is written in the fingerprint's own 64 bits: each two-bit segment
    becomes 00, 01 or 11 for 0, 1 or 2 bits set, so that the bits in which two points differ
    are their Manhattan distance. Points within that distance differ in at most as many
    segments and therefore agree in the remaining groups: they meet in an equality join.
    """
    if not max_distance < groups <= 32:
        raise ValueError("groups must exceed max_distance and be 32 at most")
    value = F.col(fingerprint)
    low, high = value.bitwiseAND(F.lit(_LOW_BITS)), F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(_LOW_BITS))
    point = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))
    masks = F.array(*(F.lit(m).cast("bigint") for m in _group_masks(max_distance, groups)))
    cells = distinct.select(value.alias("value"), point.alias("point"), F.posexplode(masks).alias("choice", "mask")).select(
        "value", "point", "choice", F.col("point").bitwiseAND(F.col("mask")).alias("cell")
    )
    left, right = cells.alias("l"), cells.alias("r")
    near = (
        (F.col("l.choice") == F.col("r.choice"))
        & (F.col("l.cell") == F.col("r.cell"))
        & (F.col("l.value") < F.col("r.value"))
        & (F.bit_count(F.col("l.point").bitwiseXOR(F.col("r.point"))) <= max_distance)
        & (F.bit_count(F.col("l.value").bitwiseXOR(F.col("r.value"))) <= max_distance)
    )
    return left.join(right, near).select(F.col("l.value").alias("a"), F.col("r.value").alias("b")).distinct()


def near_duplicate_groups(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words_per_shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links lead to. Copies share a fingerprint and
    are linked through it, not pair by pair. Documents without words have fingerprint 0 and are
    linked like any other. A row with a null id is grouped with its like and gets their
    smallest id, null if none of them has one; repeated rows stay.
    """
    folder = run_dir(documents.sparkSession, "near_duplicates")
    marked = write_table(
        documents.select(
            documents[doc_id].cast("bigint").alias("doc_id"),
            fingerprints(documents[text], words_per_shingle).alias("fingerprint"),
        ),
        f"{folder}/fingerprints",
    )
    first = write_table(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/first")
    linked = connected_components(near_pairs(first, "fingerprint", max_distance, groups_for(first.count(), max_distance)))
    # Fingerprints without a near one are components of their own.
    component = first.join(linked, first["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = component.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = component.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words_per_shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with its columns.

    Of rows that repeat this id one stays. Rows without an id can't be told apart and all stay.
    """
    groups = near_duplicate_groups(documents, doc_id, text, words_per_shingle, max_distance)
    ids = groups.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.count("*").alias("rows"), F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first")
    )
    # Most ids are unique and stay. Texts are joined with the others only, which are few enough to go to them.
    others = write_table(ids.where("not first or rows > 1"), run_dir(documents.sparkSession, "other_ids"))
    repeated = others.where("first")
    same = documents[doc_id].cast("bigint") == others["id"]
    kept = documents.join(others, same, "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(documents.join(repeated, same, "left_semi").dropDuplicates([doc_id]))

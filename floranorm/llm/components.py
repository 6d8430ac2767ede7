"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floranorm.session import run_dir, write_table


def _least_neighbour(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Each node's edges replaced by edges to the smallest node next to it, itself included.

    With ``both_ways`` only larger neighbours move (their edges to the node's other side stay
    theirs to move); without, only smaller ones do. Alternating the two keeps every component
    connected and ends in stars around its smallest node.
    """
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    around = down.unionByName(down.select(F.col("near").alias("node"), F.col("node").alias("near"))) if both_ways else down
    least = around.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("least"))
    moved = around.join(least, "node")
    if both_ways:
        pairs = moved.where(F.col("near") > F.col("node")).select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        pairs = moved.select(F.col("near").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return pairs.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node that has an edge; ``component`` is its smallest node.

    ``edges`` has bigint columns ``a`` and ``b`` in any direction; repeated edges, loops and
    rows with nulls do no harm. Each step is written to the shared folder, so that a lost
    executor costs no earlier step. A node with very many edges is handled by aggregates and
    joins only, never as one group.
    """
    folder = run_dir(edges.sparkSession, "components")
    current = write_table(edges.where("a <> b").select("a", "b").distinct(), f"{folder}/0")
    state, step = None, 0
    while True:
        step += 1
        stars = _least_neighbour(_least_neighbour(current, both_ways=True), both_ways=False)
        current = write_table(stars, f"{folder}/{step}")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)

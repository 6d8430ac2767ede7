"""Synonym resolution over the backbone.

``resolve_synonyms`` follows ``accepted_id`` one step, as resolvers report it.
``resolve_synonym_chains`` follows it to the end, doubling the length of the links with
every join, and classifies rows whose chain cannot be followed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floranorm.session import write_table


def _one_row_per_id(backbone: DataFrame) -> DataFrame:
    """One deterministic row per ``(source, taxon_id)``, for lookups by id."""
    first = F.min(F.struct("canonical_name", "authorship", "family"))
    return (
        backbone.groupBy("source", "taxon_id")
        .agg(first.alias("r"))
        .select(
            "source",
            "taxon_id",
            F.col("r.canonical_name").alias("canonical_name"),
            F.col("r.authorship").alias("authorship"),
            F.col("r.family").alias("family"),
        )
    )


def resolve_synonyms(backbone: DataFrame) -> DataFrame:
    """Add ``accepted_name``, ``accepted_author`` and ``resolved_family`` by one hop.

    The accepted row is the row of the same source whose ``taxon_id`` equals
    ``accepted_id``. A null or dangling link gives null accepted fields; the family is
    the accepted row's, or the row's own when there is no accepted row.
    """
    acc = _one_row_per_id(backbone).select(
        F.col("source").alias("_a_source"),
        F.col("taxon_id").alias("_a_id"),
        F.col("canonical_name").alias("accepted_name"),
        F.col("authorship").alias("accepted_author"),
        F.col("family").alias("_a_family"),
    )
    joined = backbone.join(
        acc,
        (F.col("source") == F.col("_a_source")) & (F.col("accepted_id") == F.col("_a_id")),
        "left",
    )
    return joined.withColumn(
        "resolved_family",
        F.when(F.col("_a_id").isNotNull(), F.col("_a_family")).otherwise(F.col("family")),
    ).drop("_a_source", "_a_id", "_a_family")


def _jump(state: DataFrame, **joined: Column) -> DataFrame:
    """Links of twice the length: every ``at`` replaced by the ``at`` found there, and ``joined`` beside it.

    In ``joined``, columns of the row that a link leads to are named ``next_...``.
    """
    ahead = state.withColumnsRenamed({c: f"next_{c}" for c in state.columns})
    return state.join(ahead, F.col("at") == F.col("next_row_id")).select(
        "row_id", F.col("next_at").alias("at"), *(value.alias(name) for name, value in joined.items())
    )


def _follow(links: DataFrame, stage_dir: str) -> DataFrame:
    """``(row_id, at, hops, ended)``: where each row's links end, and after how many.

    ``links`` has ``(row_id, next)``, ``next`` null at an end. Rows that lead into a cycle never end. Once a
    doubling brings no further row to its end, no longer chain is left.
    """
    goes_on = F.col("next").isNotNull()
    state = links.select(
        "row_id", F.coalesce("next", "row_id").alias("at"), goes_on.cast("bigint").alias("hops"), (~goes_on).alias("ended")
    )
    step, before = 0, None
    while True:
        state = write_table(state, f"{stage_dir}/{step}")
        still_open = state.where("not ended").count()
        if still_open in (0, before):
            return state
        state = _jump(state, hops=F.col("hops") + F.col("next_hops"), ended=F.col("next_ended"))
        step, before = step + 1, still_open


def _cycle_sizes(links: DataFrame, stage_dir: str) -> DataFrame:
    """``(row_id, size)`` of all rows on a cycle; every row of ``links`` leads into one.

    After as many links as there are rows, all are on their cycle, and have passed its smallest row.
    """
    state = links.select("row_id", F.col("next").alias("at"), F.col("row_id").alias("least"))
    for step in range((links.count() - 1).bit_length()):
        state = write_table(_jump(state, least=F.least("least", "next_least")), f"{stage_dir}/{step}")
    on_cycle = state.join(state.select(F.col("at").alias("row_id")).distinct(), "row_id", "left_semi")
    return on_cycle.join(on_cycle.groupBy("least").agg(F.count(F.lit(1)).alias("size")), "least").select("row_id", "size")


def resolve_synonym_chains(backbone: DataFrame, stage_dir: str) -> DataFrame:
    """Follow ``accepted_id`` links to the final accepted row, per source.

    One row per backbone row: ``final_id``, ``final_name``, ``hops`` and ``outcome``
    (``resolved``, ``unknown`` for a null link, ``dangling`` for a link to no row,
    ``cycle`` when a row repeats, ``ambiguous`` when a link points to a repeated id).
    ``hops`` counts the links followed until then. A chain of ``n`` links takes about ``log2(n)`` joins;
    each result is written to ``stage_dir``, so the lineage stays one join long.
    """
    rows = backbone.select(F.monotonically_increasing_id().alias("row_id"), "source", "taxon_id", "accepted_id")
    rows = write_table(rows, f"{stage_dir}/rows")
    targets = rows.groupBy(F.col("source").alias("t_source"), F.col("taxon_id").alias("t_id")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("row_id").alias("target")
    )
    stops = (
        F.when(F.col("accepted_id").isNull(), "unknown")
        .when(F.col("accepted_id") == F.col("taxon_id"), "resolved")
        .when(F.col("target").isNull(), "dangling")
        .when(F.col("n_rows") > 1, "ambiguous")
    )
    linked = rows.join(targets, (F.col("source") == F.col("t_source")) & (F.col("accepted_id") == F.col("t_id")), "left")
    links = write_table(
        linked.select("row_id", "source", "taxon_id", stops.alias("outcome"), F.when(stops.isNull(), F.col("target")).alias("next")),
        f"{stage_dir}/links",
    )
    followed = _follow(links, f"{stage_dir}/chains")
    ends = links.where("next is null").select(
        F.col("row_id").alias("at"), "outcome", F.when(F.col("outcome") == "resolved", F.col("taxon_id")).alias("final_id")
    )
    found = followed.where("ended").join(ends, "at").select("row_id", "final_id", "hops", "outcome")

    endless = write_table(links.join(followed.where("not ended"), "row_id", "left_semi").select("row_id", "next"), f"{stage_dir}/endless")
    if not endless.isEmpty():
        sizes = write_table(_cycle_sizes(endless, f"{stage_dir}/cycles"), f"{stage_dir}/sizes")
        # Now a chain ends where it meets its cycle, and goes round it once.
        open_links = endless.join(sizes, "row_id", "left").select("row_id", F.when(F.col("size").isNull(), F.col("next")).alias("next"))
        entered = _follow(open_links, f"{stage_dir}/entered").join(sizes.withColumnRenamed("row_id", "at"), "at")
        found = found.unionByName(
            entered.select(
                "row_id", F.lit(None).cast(found.schema["final_id"].dataType).alias("final_id"), (F.col("hops") + F.col("size") - 1).alias("hops"), F.lit("cycle").alias("outcome")
            )
        )
    names = _one_row_per_id(backbone).select(
        F.col("source").alias("n_source"), F.col("taxon_id").alias("n_id"), F.col("canonical_name").alias("final_name")
    )
    return (
        rows.join(found, "row_id")
        .join(names, (F.col("source") == F.col("n_source")) & (F.col("final_id") == F.col("n_id")), "left")
        .select("source", "taxon_id", "final_id", "final_name", F.col("hops").cast("int").alias("hops"), "outcome")
    )

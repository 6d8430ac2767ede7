"""Checklist record versions: repeated deliveries and later corrected revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _current_key(df: DataFrame):
    """Sort key whose maximum is the current version of a record; it holds every column but ``record_id``.

    Highest revision, then latest arrival, then the greatest name with null first; the
    remaining columns make the choice deterministic when rows still tie.
    """
    rest = [c for c in df.columns if c not in ("record_id", "revision", "ingested_at", "species_name")]
    return F.struct(
        F.col("revision"),
        F.col("ingested_at"),
        F.col("species_name").isNull().alias("_no_name"),
        F.col("species_name"),
        *[F.col(c) for c in rest],
    )


def latest_versions(records: DataFrame) -> DataFrame:
    """One row per ``record_id``: its current version, columns unchanged.

    An aggregate rather than a window, so partial aggregation collapses repeated deliveries before the
    shuffle. The greatest key is the row itself, so no second copy of the columns is sorted and shuffled.
    """
    best = records.groupBy("record_id").agg(F.max(_current_key(records)).alias("r"))
    return best.select("record_id", *[F.col(f"r.{c}").alias(c) for c in records.columns if c != "record_id"])


def merge_current(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a current-records table keyed by ``record_id``."""
    both = updates if current is None else current.unionByName(updates)
    return latest_versions(both)


def duplicate_report(records: DataFrame) -> DataFrame:
    """Per ``record_id`` held by several rows: rows, distinct rows, revisions, name changes."""
    whole_row = F.struct(*[F.col(c) for c in records.columns])
    return (
        records.groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(whole_row).alias("n_distinct_rows"),
            F.max("revision").alias("max_revision"),
            (F.count_distinct("species_name") > 1).alias("names_changed"),
        )
        .filter(F.col("n_rows") > 1)
    )

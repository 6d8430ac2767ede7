"""The taxonomic backbone: one authority's table of names.

The matchers read the columns in ``BACKBONE_COLUMNS``. ``read_backbone`` maps a table
with other column names onto them; ``select_source`` restricts a multi-authority table to
one source, a filter that reaches the Parquet scan (and prunes partitions when the table
is stored partitioned by ``source``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BACKBONE_COLUMNS = (
    "taxon_id",
    "source",
    "canonical_name",
    "authorship",
    "taxon_rank",
    "status",
    "accepted_id",
    "family",
    "url",
)


def read_backbone(
    spark: SparkSession,
    path: str,
    columns: dict[str, str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Load a backbone table; ``columns`` maps backbone column -> column in the file."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    df = reader.load(path)
    mapping = {c: c for c in BACKBONE_COLUMNS}
    mapping.update(columns or {})
    missing = [src for src in mapping.values() if src not in df.columns]
    if missing:
        raise ValueError(f"backbone is missing columns: {missing}")
    return df.select([F.col(f"`{src}`").alias(dst) for dst, src in mapping.items()])


def select_source(backbone: DataFrame, source: str = "wcvp") -> DataFrame:
    """Rows of one authority, compared exactly (case-sensitive, no trimming)."""
    return backbone.filter(F.col("source") == F.lit(source))


def backbone_at(backbone: DataFrame, history: DataFrame, at: str) -> DataFrame:
    """The backbone as it was at a time (text with its UTC offset).

    ``history`` holds replaced rows with ``version_id`` and ``replaced_at``. Where several rows of a
    taxon were valid, the one updated last counts, then the row still in use, then the latest version.
    """
    then = F.lit(at).cast("timestamp")
    columns = backbone.columns
    kept = backbone.where(F.col("updated_at") <= then).select(*columns, F.lit(None).cast("bigint").alias("version_id"))
    replaced = history.where((F.col("updated_at") <= then) & (F.col("replaced_at") > then)).select(*columns, "version_id")
    order = F.struct("updated_at", F.col("version_id").isNull(), "version_id")
    valid = kept.unionByName(replaced).groupBy("taxon_id").agg(F.max_by(F.struct(*columns), order).alias("row"))
    return valid.select("row.*")

"""Where jobs put the tables they write.

Intermediate and output tables go below the shared folder the cluster names in
``spark.checkpoint.dir``; that folder is visible to every executor, so a written table
survives the loss of the executor that wrote it and cuts the lineage of the plans that
read it. The setting is read from the session and never invented by the library.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; raises when it is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: name a folder on storage shared by all "
            "executors, or pass explicit output paths"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/floranorm/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back.

    Reading the written files gives the planner exact sizes (so joins against the table
    broadcast only when it is small) and a plan with no lineage behind it.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The schema is known, so reading back needs no pass over the file footers, and no file at all.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` into ``spark.sql.shuffle.partitions`` parts.

    Used before CPU-heavy steps (regular-expression parsing, probe generation, edit
    distances) whose inputs are small in bytes: adaptive execution sizes partitions by
    bytes and would otherwise run such work on a few cores. An explicit partition
    count is kept as it is.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(n)

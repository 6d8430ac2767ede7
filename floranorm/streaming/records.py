"""Structured Streaming over arriving checklist records.

``start_enrichment`` enriches each micro-batch of records with the scored resolution of
its names. The resolution needs distinct names and joins, which a streaming plan cannot
hold, so each micro-batch runs the batch plan through ``foreachBatch``: its distinct
names are resolved against a backbone prepared once, and the enriched rows are written
to ``<out>/batch_id=<n>``. A micro-batch replayed after a failure or restart leaves that folder
as it is if its write was complete, and replaces it otherwise. So nothing is lost or doubled,
neither there nor in a stream that reads those files; the checkpoint records which input
files each micro-batch read.

``start_grade_counts`` keeps running record counts per checklist and grade over the
enriched output as a stateful streaming aggregation (checkpointed state, no watermark,
so late rows still count). Each micro-batch writes the groups it changed to
``<out>/batch_id=<n>``; the current counts are the latest row of every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floranorm.operators.matching import prepare_backbone
from floranorm.plans.process import enrich, score_resolution_table
from floranorm.session import write_table
from floranorm.sources.backbone import select_source

ENRICHED_COLUMNS = (
    "record_id",
    "checklist_id",
    "species_name",
    "ingested_at",
    "revision",
    "cleaned_name",
    "tnrs_matched_name",
    "tnrs_accepted_name",
    "tnrs_overall_score",
    "tnrs_match_type",
)


def in_arrival_order(records: DataFrame, parts: int = 4) -> list[DataFrame]:
    """Records cut into about equal parts by ``ingested_at``, earliest first, to be streamed one by one."""
    arrived = F.unix_micros("ingested_at")
    shares = [i / parts for i in range(1, parts)]
    cuts = records.agg(F.percentile_approx(arrived, shares).alias("cuts")).first()["cuts"] or []
    edges = [F.timestamp_micros(F.lit(c)) for c in sorted(set(cuts))]
    at = F.col("ingested_at")
    if not edges:
        return [records]
    between = [records.where((at > low) & (at <= high)) for low, high in zip(edges, edges[1:])]
    return [records.where(at.isNull() | (at <= edges[0])), *between, records.where(at > edges[-1])]


def record_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records arriving as Parquet files below ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def prepared_backbone(backbone: DataFrame, path: str, source: str = "wcvp") -> DataFrame:
    """Keyed single-source backbone written once for the lifetime of a stream."""
    return write_table(prepare_backbone(select_source(backbone, source)), path)


def _is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` was committed."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def start_enrichment(
    records: DataFrame,
    backbone: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    columns: tuple[str, ...] = ENRICHED_COLUMNS,
) -> StreamingQuery:
    """Start the enrichment stream; ``backbone`` comes from ``prepared_backbone``."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/data/batch_id={batch_id}"
        if _is_complete(batch.sparkSession, folder):
            return
        stage = f"{out_dir}/_stage/batch_id={batch_id}"
        arrived = write_table(batch, f"{stage}/records")
        res = score_resolution_table(arrived, backbone, stage, backbone_ready=True)
        enriched = enrich(arrived, res).select(*columns)
        enriched.write.mode("overwrite").parquet(folder)

    writer = records.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    """All enriched rows written so far."""
    return spark.read.parquet(f"{out_dir}/data").drop("batch_id")


def start_grade_counts(
    enriched: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the running counts per checklist and grade over a stream of enriched rows."""
    counts = enriched.groupBy("checklist_id", F.col("tnrs_match_type").alias("match_type")).agg(
        F.count(F.lit(1)).alias("n_records"), F.max("ingested_at").alias("last_ingested")
    )

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_grade_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: the row of each group from the latest micro-batch that changed it."""
    updates = spark.read.parquet(out_dir)
    latest = F.max_by(F.struct("n_records", "last_ingested"), "batch_id")
    return updates.groupBy("checklist_id", "match_type").agg(latest.alias("r")).select(
        "checklist_id", "match_type", "r.n_records", "r.last_ingested"
    )

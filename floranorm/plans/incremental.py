"""A resolution table kept up to date as records arrive.

The table holds one row per cleaned name ever seen, with its scored resolution and
``first_seen`` (the earliest arrival of a record with that name), in one folder per calendar
month of ``first_seen``. An update keeps the names the table does not hold yet and resolves
them in batches, one for each month in which some of them first arrived. Rows in the table are
never rewritten, so a month may be updated any number of times; a rerun finds no new names,
and after a run that stopped half way the next one adds the months that are missing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from floranorm.operators.matching import contenders, match_tables
from floranorm.operators.names import raw_name_table
from floranorm.plans.standardize import grade_best
from floranorm.session import write_table
from floranorm.sources.backbone import select_source

TABLE_COLUMNS = (
    "cleaned_name",
    "matched_name",
    "accepted_name",
    "family",
    "taxonomic_status",
    "overall_score",
    "match_type",
    "first_seen",
)

TABLE_SCHEMA = (
    "cleaned_name string, matched_name string, accepted_name string, family string, taxonomic_status string, "
    "overall_score double, match_type string, first_seen timestamp, month string"
)


def month_of(ts) -> F.Column:
    """Calendar month (UTC) of a timestamp, as ``yyyy-MM``."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM")


def read_resolution_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The table, or None when nothing has been written yet."""
    try:
        return spark.read.parquet(table_path)
    except AnalysisException:
        return None


def first_arrivals(records: DataFrame) -> DataFrame:
    """``(cleaned_name, first_seen, month)`` of every distinct cleaned name."""
    per_raw = records.groupBy("species_name").agg(F.min("ingested_at").alias("_first"))
    names = raw_name_table(records)
    seen = (
        per_raw.join(names, per_raw["species_name"].eqNullSafe(names["original_name"]))
        .groupBy("cleaned_name")
        .agg(F.min("_first").alias("first_seen"))
    )
    return seen.withColumn("month", month_of(F.col("first_seen")))


def update_resolution_table(
    records: DataFrame,
    backbone: DataFrame,
    table_path: str,
    stage_dir: str,
    source: str = "wcvp",
    months_at_once: int = 8,
) -> DataFrame:
    """Add the names of ``records`` that the table does not hold, month by month.

    Candidates are looked up once for the whole update and written in order of month; each
    month's batch then reads its own, grades the best and adds them. The months' names don't overlap,
    so ``months_at_once`` batches are submitted to Spark together, oldest first: one month has few
    new names and would leave most of a cluster idle.
    """
    spark = records.sparkSession
    seen = first_arrivals(records)
    current = read_resolution_table(spark, table_path)
    if current is not None:
        held = current.select(F.col("cleaned_name").alias("_held"))
        seen = seen.join(held, seen["cleaned_name"].eqNullSafe(held["_held"]), "left_anti")
    new = write_table(seen.orderBy("month"), f"{stage_dir}/new_names")
    months = sorted(r["month"] for r in new.select("month").distinct().collect())
    if months:
        tables = match_tables(new, select_source(backbone, source), stage_dir=f"{stage_dir}/match", best_only=True)
        found = contenders(tables).join(new.select("cleaned_name", "month"), "cleaned_name")
        found = write_table(found.orderBy("month", "cleaned_name"), f"{stage_dir}/candidates")

        def add(month: str) -> None:
            batch = new.where(F.col("month") == month).withColumn("original_name", F.col("cleaned_name"))
            res = grade_best(batch.drop("month"), found.where(F.col("month") == month).drop("month"))
            first = batch.select(F.col("cleaned_name").alias("_name"), "first_seen")
            rows = res.join(first, res["cleaned_name"].eqNullSafe(first["_name"])).select(*TABLE_COLUMNS)
            rows.write.mode("append").parquet(f"{table_path}/month={month}")

        with ThreadPoolExecutor(months_at_once) as pool:
            list(pool.map(add, months))
    # Without any record there is no table yet.
    table = read_resolution_table(spark, table_path)
    return spark.createDataFrame([], TABLE_SCHEMA) if table is None else table

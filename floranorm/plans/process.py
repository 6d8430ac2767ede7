"""Whole jobs: resolve each distinct name once and join the results back to every record.

Records are never matched one by one. The distinct raw names are cleaned, the distinct
cleaned names are resolved through the cascade, the small resolution table is written
to shared storage, and the records join it on the raw name. Reading the written table
gives the planner its exact size: the join broadcasts it when it is small and otherwise
runs as a shuffle join whose skewed partitions adaptive execution splits, so the name a
third of all records hold does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floranorm.operators.matching import contenders, match_tables_by_source
from floranorm.operators.names import raw_name_table
from floranorm.plans.standardize import grade_best, grade_first, resolve_by_score
from floranorm.session import write_table
from floranorm.sources.backbone import select_source
from floranorm.sources.delimited import write_checklist


def prefix_columns(df: DataFrame, prefix: str, keep: tuple[str, ...] = ("cleaned_name",)) -> DataFrame:
    """Prefix every column except ``keep`` (``tnrs_``, ``gbif_``)."""
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in df.columns if c not in keep})


def enrich(records: DataFrame, resolutions: DataFrame, species_col: str = "species_name") -> DataFrame:
    """Left join of a per-raw-name resolution table to every record, null-safe.

    ``resolutions`` has ``original_name`` (the raw name), ``cleaned_name`` and the
    prefixed fields. Columns of ``records`` that clash with them raise.
    """
    res = resolutions.withColumnRenamed("original_name", "_raw_name")
    clash = (set(records.columns) & set(res.columns)) - {"_raw_name"}
    if clash:
        raise ValueError(f"enrichment would duplicate columns: {sorted(clash)}")
    joined = records.join(res, records[species_col].eqNullSafe(res["_raw_name"]), "left")
    return joined.drop("_raw_name")


def score_resolution_table(
    records: DataFrame,
    backbone: DataFrame,
    stage_dir: str,
    species_col: str = "species_name",
    source: str = "wcvp",
    k: int = 2,
    backbone_ready: bool = False,
) -> DataFrame:
    """Per distinct raw name: ``cleaned_name`` and the ``tnrs_`` scored fields, written once.

    ``tnrs_original_name`` holds the cleaned name, the name the resolver was asked about.
    With ``backbone_ready`` the backbone is a prepared single-source backbone.
    """
    names = write_table(raw_name_table(records, species_col), f"{stage_dir}/names")
    cleaned = names.select("cleaned_name").distinct().withColumn("original_name", F.col("cleaned_name"))
    bb = backbone if backbone_ready else select_source(backbone, source)
    res = resolve_by_score(
        cleaned, bb, source=source, k=k, backbone_ready=backbone_ready, stage_dir=f"{stage_dir}/match"
    )
    res = write_table(prefix_columns(res, "tnrs_"), f"{stage_dir}/tnrs")
    return names.join(res, names["cleaned_name"].eqNullSafe(res["cleaned_name"]), "left").drop(res["cleaned_name"])


def process_checklist(
    records: DataFrame,
    backbone: DataFrame,
    out_dir: str,
    species_col: str = "species_name",
    source: str = "wcvp",
    k: int = 2,
) -> DataFrame:
    """Enrich every record with the scored resolution of its cleaned name and write it.

    One output row per input row; writes Parquet to ``out_dir/enriched`` and returns the
    written table.
    """
    res = score_resolution_table(records, backbone, f"{out_dir}/stage", species_col, source, k)
    return write_table(enrich(records, res, species_col), f"{out_dir}/enriched")


def process_with_resolvers(
    records: DataFrame,
    backbone: DataFrame,
    out_dir: str,
    species_col: str = "species_name",
    scored_source: str = "wcvp",
    confidence_source: str = "gbif",
    k: int = 2,
) -> DataFrame:
    """Enrich every record with both resolvers side by side (``tnrs_`` and ``gbif_``).

    Names are parsed, and close keys searched, once for both sources.
    """
    stage = f"{out_dir}/stage"
    names = write_table(raw_name_table(records, species_col), f"{stage}/names")
    cleaned = names.select("cleaned_name").distinct().withColumn("original_name", F.col("cleaned_name"))
    cleaned = write_table(cleaned, f"{stage}/cleaned")
    tables = match_tables_by_source(cleaned, backbone, (scored_source, confidence_source), k, f"{stage}/match")
    resolved = names
    for prefix, grade, source in (("tnrs_", grade_best, scored_source), ("gbif_", grade_first, confidence_source)):
        found = write_table(prefix_columns(grade(cleaned, contenders(tables[source])), prefix), f"{stage}/{prefix}fields")
        resolved = resolved.join(found, resolved["cleaned_name"].eqNullSafe(found["cleaned_name"]), "left").drop(found["cleaned_name"])
    return write_table(enrich(records, write_table(resolved, f"{stage}/both"), species_col), f"{out_dir}/enriched")


def process_checklists(
    records: DataFrame,
    checklists: DataFrame,
    backbone: DataFrame,
    out_dir: str,
    species_col: str = "species_name",
    source: str = "wcvp",
    k: int = 2,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Resolve the names of all checklists once, then export each checklist on its own.

    Writes ``out_dir/csv/checklist_id=<id>/`` for every checklist in ``checklists`` (comma
    separated, header, ``NA`` for nulls, UTF-8) in one job, also for those without records, and returns all
    enriched records, including those of checklists not in ``checklists``.
    """
    enriched = process_checklist(records, backbone, out_dir, species_col, source, k)
    if columns is not None:
        enriched = enriched.select(*columns)
    write_checklist(enriched, f"{out_dir}/csv", partition_by="checklist_id", groups=checklists)
    return enriched

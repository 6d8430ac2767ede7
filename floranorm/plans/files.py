"""Original checklist files, each with columns and an encoding of its own.

A file's name column is whatever its checklist says it is, at any position. Names of all files are
resolved together, and every file is exported with its own columns and what was found.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floranorm.plans.process import enrich, score_resolution_table
from floranorm.session import write_table
from floranorm.sources.delimited import csv_header, csv_line, quote, write_grouped_lines
from floranorm.sources.uploads import parse_uploads, unquote

#: Name column of files whose checklist is unknown.
DEFAULT_NAME_COLUMN = "Species_name"


@dataclass(frozen=True)
class StandardizedFiles:
    """Tables written by ``standardize_files``.

    ``records``: well-formed lines with the resolution of their name. ``quarantine``: lines with too few or
    too many fields. ``report``: per file its name column, whether it has one, and its lines.
    """

    records: DataFrame
    quarantine: DataFrame
    report: DataFrame


def parse_files(files: DataFrame, checklists: DataFrame) -> DataFrame:
    """Lines of all files (see ``parse_uploads``) with ``name_column`` and its place ``name_at``, 0 if missing.

    ``checklists`` gives each file's ``encoding`` and ``species_col``. If a checklist is listed twice, the smaller values count.
    """
    settings = checklists.groupBy("checklist_id").agg(
        F.min("encoding").alias("declared_encoding"), F.min("species_col").alias("name_column")
    )
    named = files.join(settings, "checklist_id", "left").fillna(DEFAULT_NAME_COLUMN, ["name_column"])
    place = F.coalesce(F.array_position("header", F.col("name_column")), F.lit(0)).cast("int")
    return parse_uploads(named).withColumn("name_at", place)


def standardize_files(
    files: DataFrame, checklists: DataFrame, backbone: DataFrame, out_dir: str, source: str = "wcvp", k: int = 2
) -> StandardizedFiles:
    """Standardise the names of all files, and export each to ``out_dir/csv/file_id=<id>/``.

    An exported file has the columns it came with, then ``cleaned_name`` and the ``tnrs_`` columns: comma-separated
    UTF-8 with a header and ``NA`` for nulls. Files without their name column, empty ones among
    them, are only reported. Each different name is resolved once.
    """
    parsed = write_table(parse_files(files, checklists), f"{out_dir}/parsed")
    is_line = F.col("line_no").isNotNull()
    report = parsed.groupBy("file_id", "checklist_id", "name_column").agg(
        F.bool_or(F.col("name_at") > 0).alias("has_names"),
        F.count_if(is_line & F.col("well_formed")).alias("n_good"),
        F.count_if(is_line & ~F.col("well_formed")).alias("n_bad"),
    )
    bad = parsed.where(is_line & ~F.col("well_formed")).select("file_id", "checklist_id", "line_no", "line")
    name = unquote(F.try_element_at("fields", F.greatest("name_at", F.lit(1))))
    good = parsed.where(is_line & F.col("well_formed") & (F.col("name_at") > 0)).select(
        "file_id", "checklist_id", "line_no", name.alias("species_name"), "fields"
    )
    resolved = score_resolution_table(good, backbone, f"{out_dir}/stage", source=source, k=k).drop("tnrs_original_name")
    records = write_table(enrich(good, resolved), f"{out_dir}/records")

    found = [f for f in records.schema.fields if f.name not in good.columns]
    own = F.transform("fields", lambda f: F.coalesce(quote(unquote(f)), F.lit("NA")))
    lines = records.select("file_id", F.concat_ws(",", own, csv_line(type(records.schema)(found))).alias("value"))
    own_names = F.transform("header", lambda h: quote(F.coalesce(h, F.lit(""))))
    headers = parsed.where("name_at > 0").select("file_id", "header").distinct().select(
        "file_id", F.concat_ws(",", own_names, F.lit(csv_header([f.name for f in found]))).alias("header")
    )
    write_grouped_lines(lines, headers, f"{out_dir}/csv", "file_id")
    return StandardizedFiles(
        records.drop("fields"), write_table(bad, f"{out_dir}/quarantine"), write_table(report, f"{out_dir}/report")
    )

"""Tables of taxa built from resolved records: per plot, and over all checklists.

Input is numbers of records by raw name with the name's resolution, so that records are counted
once and never copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Grades whose accepted name is used without review.
USABLE = ("accepted_or_direct", "synonym_to_accepted", "fuzzy_auto")


def with_taxon(resolved: DataFrame) -> DataFrame:
    """Add ``taxon``, the accepted name where it is safe to use and else the cleaned name, and ``standardised``."""
    usable = F.col("tnrs_accepted_name").isNotNull() & F.coalesce(F.col("tnrs_match_type").isin(*USABLE), F.lit(False))
    return resolved.withColumns(
        {"taxon": F.when(usable, F.col("tnrs_accepted_name")).otherwise(F.col("cleaned_name")), "standardised": usable}
    )


def community_table(resolved: DataFrame) -> DataFrame:
    """One row per plot and taxon; synonyms and misspellings of a taxon are merged.

    ``resolved`` has ``n_records`` and the sums ``cover`` (decimal, so that the order of records doesn't matter) and
    ``abundance``. A null plot and a null name are values of their own.
    """
    names = F.count_distinct("cleaned_name") + F.max(F.col("cleaned_name").isNull().cast("bigint"))
    return with_taxon(resolved).groupBy("checklist_id", "plot_id", "taxon", "standardised").agg(
        F.sum("n_records").alias("n_records"),
        names.alias("n_names"),
        F.sum("cover").cast("double").alias("cover"),
        F.sum("abundance").alias("abundance"),
    )


def merged_catalogue(resolved: DataFrame) -> DataFrame:
    """One row per taxon over all checklists: its records, lists, recorded names and period.

    ``resolved`` has ``checklist_id``, ``n_records``, ``first_observed`` and ``last_observed``. A null name is a taxon of its own.
    """
    return with_taxon(resolved).groupBy("taxon", "standardised").agg(
        F.sum("n_records").alias("n_records"),
        F.sort_array(F.collect_set("checklist_id")).alias("checklist_ids"),
        F.sort_array(F.collect_set("cleaned_name")).alias("recorded_names"),
        F.min("first_observed").alias("first_observed"),
        F.max("last_observed").alias("last_observed"),
    )

"""Record-level name operators: cleaning columns, distinct names, validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floranorm.functions.clean import clean_name
from floranorm.session import spread

VALID_START = r"^[A-Za-z]"


def with_cleaned_name(df: DataFrame, species_col: str = "species_name", tidy: bool = False) -> DataFrame:
    """Add ``cleaned_name`` beside the original name column."""
    return df.withColumn("cleaned_name", clean_name(species_col, tidy=tidy))


def raw_name_table(records: DataFrame, species_col: str = "species_name") -> DataFrame:
    """Distinct raw names with their cleaned form: one row per ``original_name``.

    Cleaning runs once per distinct raw name instead of once per record; the distinct
    is an aggregate that combines map-side, so a name held by a third of all records
    costs one row per task before the shuffle.
    """
    raw = records.select(F.col(species_col).alias("original_name")).distinct()
    return spread(raw).withColumn("cleaned_name", clean_name("original_name"))


def distinct_names(df: DataFrame, col: str = "cleaned_name") -> DataFrame:
    """Distinct names with ``n_records``; null and ``''`` are names of their own."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))


def is_valid_name(c: Column | str) -> Column:
    """A name a regional flora lookup accepts: non-null, starting with an ASCII letter."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & c.rlike(VALID_START)


def valid_names(names: DataFrame, col: str = "cleaned_name") -> DataFrame:
    """Rows whose name passes ``is_valid_name``."""
    return names.filter(is_valid_name(col))


def invalid_names(names: DataFrame, col: str = "cleaned_name") -> DataFrame:
    """Rows whose name fails ``is_valid_name``: the quarantine."""
    return names.filter(~F.coalesce(is_valid_name(col), F.lit(False)))

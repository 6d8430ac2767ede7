"""Name keys on both sides of the matching joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floranorm.functions.names import with_name_parts

KEY_FIELDS = ("genus", "epithet", "infra_epithet", "match_key")


def split_names(names: DataFrame, col: str = "cleaned_name") -> DataFrame:
    """Add genus, epithet, infra_epithet, authorship and match_key parsed from ``col``."""
    return with_name_parts(names, col)


def backbone_keys(backbone: DataFrame) -> DataFrame:
    """Add genus, epithet, infra_epithet and match_key parsed from ``canonical_name``.

    The backbone's own ``authorship`` column is kept as it is, not parsed.
    """
    return with_name_parts(backbone, "canonical_name", authorship=False)


def distinct_keys(df: DataFrame, key: str = "match_key") -> DataFrame:
    """Distinct non-null keys; the unit the costly joins work on."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct()

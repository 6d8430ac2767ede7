"""A resolution table brought up to date after a new version of the backbone.

Most names aren't touched by a new version. The names that may be are found backwards, from the
backbone rows that changed to the names near them, and only those are resolved again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floranorm.operators.keys import distinct_keys
from floranorm.operators.matching import TAXON_FIELDS, prepare_backbone, prepare_names, unmatched_keys
from floranorm.operators.neighbours import close_key_pairs
from floranorm.plans.standardize import SCORE_COLUMNS, resolve_by_score
from floranorm.session import write_table

TABLE_COLUMNS = tuple(c for c in SCORE_COLUMNS if c != "original_name")


@dataclass(frozen=True)
class ResolutionTable:
    """``rows``, one per cleaned name, and the prepared ``backbone`` they were resolved against, within ``k`` edits."""

    rows: DataFrame
    backbone: DataFrame
    k: int


def _resolve(names: DataFrame, backbone: DataFrame, k: int, folder: str) -> DataFrame:
    asked = names.select("cleaned_name", F.col("cleaned_name").alias("original_name"))
    found = resolve_by_score(asked, backbone, k=k, backbone_ready=True, stage_dir=f"{folder}/match")
    return write_table(found.select(*TABLE_COLUMNS), f"{folder}/rows")


def build_table(names: DataFrame, backbone: DataFrame, folder: str, k: int = 2) -> ResolutionTable:
    """Resolve the distinct ``cleaned_name`` values, null among them, and write the table below ``folder``."""
    ready = write_table(prepare_backbone(backbone), f"{folder}/backbone")
    return ResolutionTable(_resolve(names.select("cleaned_name").distinct(), ready, k, folder), ready, k)


def affected_names(names: DataFrame, old: DataFrame, new: DataFrame, k: int, folder: str) -> DataFrame:
    """The ``cleaned_name`` values whose resolution a change from ``old`` to ``new`` can alter.

    Both are prepared backbones, so a row also counts as changed if its accepted row did. A name is affected
    through its own key, through a key within ``k`` edits if it has no exact match, and through its genus.
    """
    old, new = old.select(*TAXON_FIELDS), new.select(*TAXON_FIELDS)
    changed = write_table(old.exceptAll(new).unionByName(new.exceptAll(old)).distinct(), f"{folder}/changed")
    keys = write_table(distinct_keys(changed), f"{folder}/keys")
    asked = write_table(prepare_names(names), f"{folder}/names")
    near = close_key_pairs(unmatched_keys(asked, new), keys, k, stage_dir=f"{folder}/near") if k else None
    direct = keys if near is None else keys.unionByName(near.select(F.col("qkey").alias("match_key"))).distinct()
    genera = distinct_keys(changed.where("taxon_rank = 'GENUS'")).withColumnRenamed("match_key", "genus_key")
    by_key = asked.join(direct, "match_key", "left_semi").select("cleaned_name")
    return by_key.unionByName(asked.join(genera, "genus_key", "left_semi").select("cleaned_name")).distinct()


def refresh_table(stored: ResolutionTable, backbone: DataFrame, folder: str) -> DataFrame:
    """The table under the new ``backbone``, with ``changed``: whether a row differs from the stored one.

    The result is that of resolving every name anew.
    """
    ready = write_table(prepare_backbone(backbone), f"{folder}/backbone")
    affected = write_table(affected_names(stored.rows, stored.backbone, ready, stored.k, f"{folder}/affected"), f"{folder}/asked")
    again = _resolve(affected, ready, stored.k, folder)
    found = again.select(F.col("cleaned_name").alias("_name"), F.struct(*TABLE_COLUMNS).alias("new"))
    # A name without a key, null above all, matches nothing and is never affected.
    both = stored.rows.select("cleaned_name", F.struct(*TABLE_COLUMNS).alias("old")).join(found, F.col("cleaned_name") == F.col("_name"), "left")
    row = F.coalesce("new", "old")
    merged = both.select(row.alias("row"), (~row.eqNullSafe(F.col("old"))).alias("changed")).select("row.*", "changed")
    return write_table(merged, f"{folder}/table")

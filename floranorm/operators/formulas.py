"""Names that need others to be read: hybrid formulas and abbreviated genera."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floranorm.operators.keys import backbone_keys

HYBRID = " × "


def formula_parents(formula: Column) -> Column:
    """Array of the parents' full names, in order.

    Parents stand between `` × ``. One that starts with a lower-case letter is an epithet and takes the
    genus of the parent before it: ``Salix alba × fragilis`` gives ``Salix alba`` and ``Salix fragilis``.
    """

    def add(found: Column, parent: Column) -> Column:
        genus = F.split_part(F.element_at(found, -1), F.lit(" "), F.lit(1))
        short = (F.size(found) > 0) & parent.rlike(r"^\p{Ll}")
        return F.concat(found, F.array(F.when(short, F.concat_ws(" ", genus, parent)).otherwise(parent)))

    return F.aggregate(F.split(formula, HYBRID), F.array().cast("array<string>"), add)


def with_parents(formulas: DataFrame) -> DataFrame:
    """``(formula, position, parent_name)`` of every distinct ``formula``, positions from 1. Null formulas are left out."""
    distinct = formulas.where("formula is not null").select("formula").distinct()
    return distinct.select("formula", F.posexplode(formula_parents(F.col("formula"))).alias("position", "parent_name")).withColumn(
        "position", F.col("position") + 1
    )


def expand_genera(abbreviated: DataFrame, genera: DataFrame, backbone: DataFrame) -> DataFrame:
    """Complete names such as ``Q. robur`` from the genera written in full in the same checklist.

    ``abbreviated`` has ``checklist_id``, ``short_name`` and ``n_records``; ``genera`` has ``checklist_id`` and ``genus``. A genus is
    a candidate if it starts with the abbreviation's letter and the backbone has it with this epithet.
    ``full_name`` is null unless there is exactly one candidate. The candidates are looked up in the
    backbone first, where few genera share an epithet, and not among all genera of a large checklist.
    """
    parts = F.split("match_key", " ", 2)
    known = backbone_keys(backbone).select(parts[0].alias("genus"), F.get(parts, 1).alias("rest")).where("rest is not null").distinct()
    known = known.withColumn("letter", F.substring("genus", 1, 1))
    asked = abbreviated.withColumns(
        {"letter": F.lower(F.substring("short_name", 1, 1)), "rest": F.substring(F.col("short_name"), F.lit(4), F.length("short_name"))}
    )
    written = genera.select("checklist_id", F.lower("genus").alias("genus")).distinct()
    found = asked.join(known, ["letter", "rest"]).join(written, ["checklist_id", "genus"], "left_semi")
    chosen = found.groupBy("checklist_id", "short_name").agg(F.count(F.lit(1)).alias("n_genera"), F.min("genus").alias("genus"))
    full = F.concat(F.upper(F.substring("genus", 1, 1)), F.substring("genus", 2, 1 << 30), F.lit(" "), "rest")
    return asked.join(chosen, ["checklist_id", "short_name"], "left").select(
        "checklist_id",
        "short_name",
        "n_records",
        F.coalesce("n_genera", F.lit(0)).alias("n_genera"),
        F.when(F.col("n_genera") == 1, full).alias("full_name"),
    )

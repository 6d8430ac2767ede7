"""Quality reports on a backbone: defects that affect matching and synonym resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floranorm.functions.clean import squish
from floranorm.functions.names import author_distance
from floranorm.operators.keys import backbone_keys
from floranorm.operators.neighbours import close_key_pairs
from floranorm.operators.synonyms import resolve_synonyms
from floranorm.sources.backbone import select_source

STANDARD_STATUSES = ("Accepted", "Synonym", "Unplaced", "Illegitimate", "Misapplied", "Doubtful")


def _author_values(col: str = "authorship"):
    """Distinct authorship values of a group, a null counting as one value."""
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))


def with_dangling(backbone: DataFrame) -> DataFrame:
    """Add ``dangling``: ``accepted_id`` is set but no row of the source has that id."""
    ids = backbone.select(F.col("source").alias("_s"), F.col("taxon_id").alias("_id")).distinct()
    joined = backbone.join(
        ids, (F.col("source") == F.col("_s")) & (F.col("accepted_id") == F.col("_id")), "left"
    )
    return joined.withColumn("dangling", F.col("accepted_id").isNotNull() & F.col("_id").isNull()).drop("_s", "_id")


def clean_backbone(backbone: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into (valid rows with squished ``canonical_name`` and ``dangling``, quarantine)."""
    flagged = with_dangling(backbone).withColumn("canonical_name", squish("canonical_name"))
    ok = F.coalesce(F.col("canonical_name") != "", F.lit(False))
    return flagged.filter(ok), flagged.filter(~ok)


def homonym_groups(backbone: DataFrame) -> DataFrame:
    """Names one source spells identically under two or more authorships."""
    return (
        backbone.groupBy("source", "canonical_name")
        .agg(
            _author_values().alias("_n_auth"),
            F.array_sort(F.collect_set("authorship")).alias("authors"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("status") == "Accepted").alias("n_accepted"),
        )
        .filter(F.col("_n_auth") >= 2)
        .drop("_n_auth")
    )


def genus_sizes(backbone: DataFrame) -> DataFrame:
    """Names below genus rank per source and genus, and whether the genus has its own row."""
    genus = F.substring_index(F.col("canonical_name"), " ", 1)
    below = F.col("taxon_rank") != "GENUS"
    return (
        backbone.withColumn("genus", genus)
        .groupBy("source", "genus")
        .agg(
            F.count_if(below).alias("n_names"),
            F.count_if(below & (F.col("status") == "Accepted")).alias("n_accepted"),
            F.coalesce(
                F.bool_or((F.col("taxon_rank") == "GENUS") & (F.col("canonical_name") == F.col("genus"))), F.lit(False)
            ).alias("has_genus_row"),
        )
    )


def integrity_report(backbone: DataFrame, chains: DataFrame) -> DataFrame:
    """Per source: rows, dangling links, synonyms without target, cycles, homonyms, odd statuses."""
    flagged = with_dangling(backbone)
    base = flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("dangling")).alias("n_dangling"),
        F.count_if((F.col("status") == "Synonym") & F.col("accepted_id").isNull()).alias("n_null_accepted_synonyms"),
        F.count_if(~F.coalesce(F.col("status").isin(*STANDARD_STATUSES), F.lit(False))).alias("n_nonstandard_status"),
    )
    cycles = chains.groupBy("source").agg(F.count_if(F.col("outcome") == "cycle").alias("n_cycles"))
    homonyms = homonym_groups(backbone).groupBy("source").agg(F.count(F.lit(1)).alias("n_homonym_names"))
    return (
        base.join(cycles, "source", "left")
        .join(homonyms, "source", "left")
        .select(
            "source",
            "n_rows",
            "n_dangling",
            "n_null_accepted_synonyms",
            F.coalesce("n_cycles", F.lit(0)).cast("bigint").alias("n_cycles"),
            F.coalesce("n_homonym_names", F.lit(0)).cast("bigint").alias("n_homonym_names"),
            "n_nonstandard_status",
        )
    )


def near_duplicates(backbone: DataFrame, stage_dir: str | None = None) -> DataFrame:
    """Pairs of distinct match keys one edit apart, with the rows holding each key."""
    keys = (
        backbone_keys(backbone)
        .filter(F.col("match_key").isNotNull())
        .groupBy("match_key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = close_key_pairs(keys.select("match_key"), keys.select("match_key"), 1, stage_dir=stage_dir)
    pairs = pairs.filter(F.col("qkey") < F.col("tkey"))
    a = keys.select(F.col("match_key").alias("key_a"), F.col("n").alias("n_a"))
    b = keys.select(F.col("match_key").alias("key_b"), F.col("n").alias("n_b"))
    return (
        pairs.select(F.col("qkey").alias("key_a"), F.col("tkey").alias("key_b"))
        .join(a, "key_a")
        .join(b, "key_b")
        .select("key_a", "key_b", "n_a", "n_b")
    )


def crosswalk(backbone: DataFrame, from_source: str, to_source: str) -> DataFrame:
    """Each taxon of one authority with the taxon of another that has the same name.

    Of several, the one of equal rank comes first, then the nearest authorship, ``Accepted`` status
    and the smallest id. ``same_accepted`` tells whether both authorities end at the same accepted name.
    """
    ours, theirs = (backbone_keys(resolve_synonyms(select_source(backbone, s))) for s in (from_source, to_source))
    found = theirs.where("match_key is not null").select(
        F.col("match_key").alias("_key"),
        F.struct("taxon_id", "taxon_rank", "authorship", "status", "accepted_name").alias("to"),
    )
    distance = author_distance(F.col("authorship"), F.col("to.authorship"))
    order = F.struct(
        ~F.col("taxon_rank").eqNullSafe(F.col("to.taxon_rank")),
        distance.isNull(),
        distance,
        ~F.coalesce(F.col("to.status") == "Accepted", F.lit(False)),
        F.col("to.taxon_id"),
    )
    chosen = F.struct(F.col("to.taxon_id").alias("id"), distance.alias("distance"), F.col("to.accepted_name").alias("accepted"))
    return (
        ours.join(found, ours["match_key"] == found["_key"], "left")
        .groupBy("taxon_id")
        .agg(F.count("to").alias("n_candidates"), F.min_by(chosen, order).alias("to"), F.min("accepted_name").alias("accepted_name"))
        .select(
            "taxon_id",
            F.col("to.id").alias("to_taxon_id"),
            "n_candidates",
            F.col("to.distance").alias("author_distance"),
            "accepted_name",
            F.col("to.accepted").alias("to_accepted_name"),
            (F.col("accepted_name") == F.col("to.accepted")).alias("same_accepted"),
        )
    )

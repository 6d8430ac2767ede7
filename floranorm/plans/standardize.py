"""Resolvers: one resolution row per distinct raw name, graded.

Each resolver cleans every distinct raw name once, resolves every distinct cleaned name
once through the matching cascade and joins the chosen candidate back null-safe, so two
raw names with one cleaned name get the same resolution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floranorm.functions.grading import (
    MIN_CONF_AUTO,
    MIN_CONF_KEEP,
    MIN_SCORE_AUTO,
    MIN_SCORE_KEEP,
    classify_by_confidence,
    classify_by_score,
)
from floranorm.operators.matching import best_candidates, candidates, contenders, match_tables
from floranorm.operators.names import is_valid_name, raw_name_table
from floranorm.session import run_dir, write_table
from floranorm.sources.backbone import select_source

SCORE_COLUMNS = (
    "original_name",
    "cleaned_name",
    "matched_name",
    "accepted_name",
    "accepted_author",
    "family",
    "powo_uri",
    "taxonomic_status",
    "overall_score",
    "match_type",
)

CONFIDENCE_COLUMNS = (
    "original_name",
    "cleaned_name",
    "matched_name",
    "canonical_name",
    "family",
    "status",
    "matchType",
    "confidence",
    "match_type",
)

BEST_COLUMNS = (
    "cleaned_name",
    "taxon_id",
    "kind",
    "score",
    "confidence",
    "matched_name",
    "matched_author",
    "status",
    "url",
    "accepted_name",
    "accepted_author",
    "family",
)


def _written_names(names: DataFrame) -> DataFrame:
    """``names`` written once: they are matched and then joined to their matches, and the records scanned for neither."""
    return write_table(names, f"{run_dir(names.sparkSession, 'standardize')}/names")


def _attach(names: DataFrame, best: DataFrame) -> DataFrame:
    """Left join of chosen candidates to names, null-safe on ``cleaned_name``."""
    b = best.withColumnRenamed("cleaned_name", "_b_name")
    return names.join(b, names["cleaned_name"].eqNullSafe(b["_b_name"]), "left").drop("_b_name")


def best_matches(
    cleaned: DataFrame,
    backbone: DataFrame,
    k: int = 2,
    genus_fallback: bool = True,
    use_author: bool = True,
    stage_dir: str | None = None,
    backbone_ready: bool = False,
) -> DataFrame:
    """Rank-1 candidate per distinct ``cleaned_name`` of ``cleaned``; names without one are absent."""
    tables = match_tables(cleaned, backbone, k, stage_dir, backbone_ready=backbone_ready, best_only=True)
    return best_candidates(contenders(tables, genus_fallback), use_author)


def best_candidate(cleaned: DataFrame, backbone: DataFrame, source: str = "wcvp", k: int = 2) -> DataFrame:
    """Best candidate per distinct cleaned name with matched and accepted backbone fields."""
    best = best_matches(cleaned, select_source(backbone, source), k)
    return best.select(
        "cleaned_name",
        "taxon_id",
        "kind",
        "score",
        "confidence",
        F.col("canonical_name").alias("matched_name"),
        F.col("authorship").alias("matched_author"),
        "status",
        "url",
        "accepted_name",
        "accepted_author",
        F.col("resolved_family").alias("family"),
    )


def _score_fields(best_cols: DataFrame, min_score_auto: float, min_score_keep: float) -> DataFrame:
    return best_cols.select(
        "original_name",
        "cleaned_name",
        F.col("canonical_name").alias("matched_name"),
        "accepted_name",
        "accepted_author",
        F.col("resolved_family").alias("family"),
        F.col("url").alias("powo_uri"),
        F.col("status").alias("taxonomic_status"),
        F.col("score").alias("overall_score"),
        classify_by_score("score", "status", "accepted_name", min_score_auto, min_score_keep).alias("match_type"),
    )


def grade_best(
    names: DataFrame,
    found: DataFrame,
    min_score_auto: float = MIN_SCORE_AUTO,
    min_score_keep: float = MIN_SCORE_KEEP,
) -> DataFrame:
    """Scored resolution of ``names`` by the best of their candidates in ``found``."""
    return _score_fields(_attach(names, best_candidates(found)), min_score_auto, min_score_keep)


def resolve_by_score(
    names: DataFrame,
    backbone: DataFrame,
    source: str = "wcvp",
    min_score_auto: float = MIN_SCORE_AUTO,
    min_score_keep: float = MIN_SCORE_KEEP,
    k: int = 2,
    backbone_ready: bool = False,
    stage_dir: str | None = None,
) -> DataFrame:
    """Scored resolution of a name table with ``original_name`` and ``cleaned_name``.

    With ``backbone_ready`` the backbone is a prepared single-source backbone.
    """
    bb = backbone if backbone_ready else select_source(backbone, source)
    tables = match_tables(names, bb, k, stage_dir, backbone_ready=backbone_ready, best_only=True)
    return grade_best(names, contenders(tables), min_score_auto, min_score_keep)


def standardize_by_score(
    records: DataFrame,
    backbone: DataFrame,
    species_col: str = "species_name",
    source: str = "wcvp",
    min_score_auto: float = MIN_SCORE_AUTO,
    min_score_keep: float = MIN_SCORE_KEEP,
    k: int = 2,
) -> DataFrame:
    """One graded row per distinct raw name: the best candidate of the scored authority."""
    names = _written_names(raw_name_table(records, species_col))
    return resolve_by_score(names, backbone, source, min_score_auto, min_score_keep, k)


def resolve_by_confidence(
    names: DataFrame,
    backbone: DataFrame,
    source: str = "gbif",
    min_conf_auto: int = MIN_CONF_AUTO,
    min_conf_keep: int = MIN_CONF_KEEP,
    k: int = 2,
    extra: bool = False,
) -> DataFrame:
    """Confidence resolution of a name table with ``original_name`` and ``cleaned_name``; see ``grade_first``."""
    tables = match_tables(names, select_source(backbone, source), k, best_only=True)
    return grade_first(names, contenders(tables), min_conf_auto, min_conf_keep, extra)


def grade_first(
    names: DataFrame,
    found: DataFrame,
    min_conf_auto: int = MIN_CONF_AUTO,
    min_conf_keep: int = MIN_CONF_KEEP,
    extra: bool = False,
) -> DataFrame:
    """Confidence resolution of ``names`` by the first of their candidates in ``found``.

    ``extra`` adds the kept row's one-hop ``accepted_name``.
    """
    joined = _attach(names, best_candidates(found))
    kind = F.coalesce(F.col("kind"), F.lit("NONE"))
    return joined.select(
        "original_name",
        "cleaned_name",
        F.concat_ws(" ", "canonical_name", "authorship").alias("matched_name"),
        "canonical_name",
        F.col("resolved_family").alias("family"),
        "status",
        kind.alias("matchType"),
        "confidence",
        classify_by_confidence(kind, F.col("confidence"), min_conf_auto, min_conf_keep).alias("match_type"),
        *([F.col("accepted_name")] if extra else []),
    ).withColumn("matched_name", F.when(F.col("canonical_name").isNotNull(), F.col("matched_name")))


def standardize_by_confidence(
    records: DataFrame,
    backbone: DataFrame,
    species_col: str = "species_name",
    source: str = "gbif",
    min_conf_auto: int = MIN_CONF_AUTO,
    min_conf_keep: int = MIN_CONF_KEEP,
    k: int = 2,
) -> DataFrame:
    """One graded row per distinct raw name: the first candidate of the confidence authority."""
    names = _written_names(raw_name_table(records, species_col))
    return resolve_by_confidence(names, backbone, source, min_conf_auto, min_conf_keep, k)


def standardize_regional(
    records: DataFrame,
    backbone: DataFrame,
    species_col: str = "species_name",
    source: str = "flora_br",
    replace_synonyms: bool = True,
    suggest_names: bool = True,
    k: int = 2,
) -> DataFrame:
    """Regional flora lookup of valid names; no score or grade.

    Only names starting with an ASCII letter are looked up; the others keep null fields.
    ``suggest_names`` allows spelling suggestions within ``k`` edits; ``replace_synonyms``
    swaps a matched row for its accepted row (one hop) where there is one.
    """
    names = _written_names(raw_name_table(records, species_col))
    valid = names.filter(is_valid_name("cleaned_name"))
    tables = match_tables(valid, select_source(backbone, source), k if suggest_names else 0, best_only=True)
    bb = tables.backbone
    best = best_candidates(contenders(tables, genus_fallback=False)).select("cleaned_name", "taxon_id", "accepted_id")
    # The row the result reports: the accepted row when replacing synonyms, else the match.
    by_id = bb.groupBy("taxon_id").agg(
        F.min(F.struct("canonical_name", "authorship", "status", "accepted_name", "resolved_family")).alias("r")
    )
    matched = best.join(by_id, "taxon_id").select("cleaned_name", "accepted_id", F.col("r").alias("m"))
    if replace_synonyms:
        accepted = by_id.select(F.col("taxon_id").alias("accepted_id"), F.col("r").alias("a"))
        matched = matched.join(accepted, "accepted_id", "left").select(
            "cleaned_name", F.coalesce(F.col("a"), F.col("m")).alias("kept")
        )
    else:
        matched = matched.select("cleaned_name", F.col("m").alias("kept"))
    joined = _attach(names, matched)
    return joined.select(
        "original_name",
        "cleaned_name",
        F.when(
            F.col("kept").isNotNull(), F.concat_ws(" ", "kept.canonical_name", "kept.authorship")
        ).alias("matched_name"),
        F.col("kept.accepted_name").alias("accepted_name"),
        F.col("kept.resolved_family").alias("family"),
        F.col("kept.status").alias("taxonomic_status"),
    )


def match_with_authors(
    cleaned: DataFrame,
    backbone: DataFrame,
    source: str = "wcvp",
    author: bool = True,
    max_distance: int = 1,
) -> DataFrame:
    """Author-aware match of each distinct cleaned name: exact or within ``max_distance``.

    One row per distinct ``cleaned_name``; the best candidate orders by score, then (when
    ``author``) by author distance, then ``Accepted`` first and ``taxon_id``.
    """
    names = _written_names(cleaned.select("cleaned_name").distinct())
    tables = match_tables(names, select_source(backbone, source), max_distance)
    best = best_candidates(candidates(tables, genus_fallback=False), use_author=author)
    joined = _attach(names, best)
    return joined.select(
        "cleaned_name",
        F.col("canonical_name").alias("matched_name"),
        F.col("authorship").alias("matched_author"),
        F.col("distance").alias("name_distance"),
        "author_distance",
        F.col("status").alias("taxonomic_status"),
        "accepted_name",
        F.col("resolved_family").alias("family"),
    )


def author_agreement(cleaned: DataFrame, backbone: DataFrame, source: str = "wcvp", max_distance: int = 1) -> DataFrame:
    """Per name given with an author: whether its match has that author, and what author matching changed.

    Authors are compared by their letters alone, in lower case.
    """
    tables = match_tables(cleaned, select_source(backbone, source), max_distance)
    given = tables.names.where(F.col("name_author").rlike(r"\p{L}")).select("cleaned_name", F.col("name_author").alias("given_author"))
    found = candidates(tables, genus_fallback=False)
    chosen = best_candidates(found).select(
        "cleaned_name", "taxon_id", "accepted_name", F.col("canonical_name").alias("matched_name"), F.col("authorship").alias("matched_author")
    )
    plain = best_candidates(found, use_author=False).select(
        "cleaned_name", F.col("taxon_id").alias("plain_id"), F.col("accepted_name").alias("plain_accepted")
    )
    letters = {c: F.regexp_replace(F.lower(c), r"\P{L}", "") for c in ("given_author", "matched_author")}
    changed = F.coalesce(F.col("taxon_id") != F.col("plain_id"), F.lit(False))
    return (
        given.join(chosen, "cleaned_name", "left")
        .join(plain, "cleaned_name", "left")
        .select(
            "cleaned_name",
            "given_author",
            "matched_name",
            "matched_author",
            F.when(letters["matched_author"] != "", letters["given_author"] == letters["matched_author"]).alias("author_matches"),
            changed.alias("taxon_changed"),
            (changed & ~F.col("accepted_name").eqNullSafe(F.col("plain_accepted"))).alias("accepted_name_changed"),
        )
    )

"""Saved resolver answers: grading them, enriching records from them, checking grades.

Resolver answers saved from earlier lookups are graded with the same rules as fresh
results, so records can be enriched without a new lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floranorm.functions.grading import (
    MIN_CONF_AUTO,
    MIN_CONF_KEEP,
    MIN_SCORE_AUTO,
    MIN_SCORE_KEEP,
    classify_by_confidence,
    classify_by_score,
)

SCORED_FIELDS = {
    "Name_matched": "matched_name",
    "Accepted_name": "accepted_name",
    "Accepted_name_author": "accepted_author",
    "Name_matched_accepted_family": "family",
    "Name_matched_url": "powo_uri",
    "Taxonomic_status": "taxonomic_status",
    "Overall_score": "overall_score",
}

CONFIDENCE_FIELDS = {
    "scientificName": "matched_name",
    "canonicalName": "canonical_name",
    "family": "family",
    "status": "status",
    "matchType": "matchType",
    "confidence": "confidence",
}


def unify_key(df: DataFrame, candidates: tuple[str, ...], to: str) -> DataFrame:
    """Copy the first of ``candidates`` that exists as column ``to``; raise if none does."""
    for c in candidates:
        if c in df.columns:
            return df.withColumn(to, F.col(f"`{c}`"))
    raise ValueError(f"none of the columns {list(candidates)} is present")


def grade_scored(
    responses: DataFrame, min_score_auto: float = MIN_SCORE_AUTO, min_score_keep: float = MIN_SCORE_KEEP
) -> DataFrame:
    """One row per submitted name: the top-scoring candidate, graded.

    Highest ``Overall_score`` with nulls last, then lower ``position``, then lower
    ``response_id``; retried names from several batches are pooled.
    """
    df = unify_key(responses, ("Name_submitted",), "_submitted")
    order = F.struct(
        F.col("Overall_score").isNull(), -F.col("Overall_score"), F.col("position"), F.col("response_id")
    )
    best = df.groupBy("_submitted").agg(F.min_by(F.struct(*SCORED_FIELDS), order).alias("b"))
    out = best.select(
        F.col("_submitted").alias("cleaned_name"), *[F.col(f"b.{src}").alias(dst) for src, dst in SCORED_FIELDS.items()]
    )
    return out.withColumn(
        "match_type",
        classify_by_score("overall_score", "taxonomic_status", "accepted_name", min_score_auto, min_score_keep),
    )


def grade_confidence(
    responses: DataFrame, min_conf_auto: int = MIN_CONF_AUTO, min_conf_keep: int = MIN_CONF_KEEP
) -> DataFrame:
    """One row per submitted name: the first candidate by batch, position and id, graded."""
    df = unify_key(responses, ("verbatim_name", "verbatim_scientificName"), "_submitted")
    order = F.struct(F.col("batch_id"), F.col("position"), F.col("response_id"))
    first = df.groupBy("_submitted").agg(F.min_by(F.struct(*CONFIDENCE_FIELDS), order).alias("b"))
    out = first.select(
        F.col("_submitted").alias("cleaned_name"),
        *[F.col(f"b.{src}").alias(dst) for src, dst in CONFIDENCE_FIELDS.items()],
    )
    return out.withColumn(
        "match_type", classify_by_confidence("matchType", "confidence", min_conf_auto, min_conf_keep)
    )


def latest_verdicts(reviews: DataFrame, verdicts: tuple[str, ...] = ("accepted", "rejected")) -> DataFrame:
    """Per ``response_id`` the latest verdict among ``verdicts``; ties by greater ``review_id``."""
    kept = reviews.filter(F.col("verdict").isin(*verdicts))
    return kept.groupBy("response_id").agg(
        F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict")
    )


def review_grade_accuracy(responses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per automatic grade: reviewed candidates, accepted ones and the accepted share."""
    graded = responses.select(
        "response_id",
        classify_by_score("Overall_score", "Taxonomic_status", "Accepted_name").alias("match_type"),
    )
    joined = latest_verdicts(reviews).join(graded, "response_id")
    return joined.groupBy("match_type").agg(
        F.count(F.lit(1)).alias("n_reviewed"),
        F.count_if(F.col("verdict") == "accepted").alias("n_accepted"),
    ).withColumn("accepted_share", F.col("n_accepted") / F.col("n_reviewed"))


def learn_thresholds(
    responses: DataFrame, reviews: DataFrame, steps: int = 100, target_precision: float = 0.95
) -> DataFrame:
    """Score thresholds learnt from review verdicts.

    For every threshold ``t`` on a grid of ``steps + 1`` points in 0-1, the reviewed
    candidates scoring at least ``t``: accepted and rejected counts, precision, recall,
    false-positive rate and Youden's J. ``is_keep_threshold`` marks the threshold with
    the highest J (the best separation, a candidate for ``min_score_keep``);
    ``is_auto_threshold`` the lowest threshold whose precision reaches
    ``target_precision`` (a candidate for ``min_score_auto``). Scores are bucketed
    before any window, so the windows run over ``steps + 1`` rows only.
    """
    scored = responses.filter(F.col("Overall_score").isNotNull()).select(
        "response_id", F.floor(F.col("Overall_score") * steps + F.lit(1e-9)).cast("int").alias("bucket")
    )
    joined = latest_verdicts(reviews).join(scored, "response_id")
    per = joined.groupBy("bucket").agg(
        F.count_if(F.col("verdict") == "accepted").alias("acc"),
        F.count_if(F.col("verdict") == "rejected").alias("rej"),
    )
    spark = responses.sparkSession
    grid = spark.range(0, steps + 1).select(F.col("id").cast("int").alias("bucket"))
    filled = grid.join(per, "bucket", "left").fillna(0, ["acc", "rej"])
    down = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(1))
    m = filled.select(
        (F.col("bucket") / F.lit(float(steps))).alias("threshold"),
        F.sum("acc").over(down).alias("n_accepted_at_or_above"),
        F.sum("rej").over(down).alias("n_rejected_at_or_above"),
        F.sum("acc").over(whole).alias("_acc"),
        F.sum("rej").over(whole).alias("_rej"),
    )
    m = m.withColumns(
        {
            "precision": F.try_divide(
                F.col("n_accepted_at_or_above").cast("double"),
                F.col("n_accepted_at_or_above") + F.col("n_rejected_at_or_above"),
            ),
            "recall": F.try_divide(F.col("n_accepted_at_or_above").cast("double"), F.col("_acc")),
            "false_positive_rate": F.try_divide(F.col("n_rejected_at_or_above").cast("double"), F.col("_rej")),
        }
    ).withColumn("youden_j", F.col("recall") - F.col("false_positive_rate"))
    m = m.withColumn("_best_j", F.max("youden_j").over(whole))
    m = m.withColumn("_keep", F.min(F.when(F.col("youden_j") == F.col("_best_j"), F.col("threshold"))).over(whole))
    m = m.withColumn(
        "_auto", F.min(F.when(F.col("precision") >= F.lit(target_precision), F.col("threshold"))).over(whole)
    )
    return m.select(
        "threshold",
        "n_accepted_at_or_above",
        "n_rejected_at_or_above",
        "precision",
        "recall",
        "false_positive_rate",
        "youden_j",
        F.coalesce(F.col("threshold") == F.col("_keep"), F.lit(False)).alias("is_keep_threshold"),
        F.coalesce(F.col("threshold") == F.col("_auto"), F.lit(False)).alias("is_auto_threshold"),
    )

"""Manual review verdicts put to use: corrected answers and calibrated scores."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floranorm.functions.grading import classify_by_score
from floranorm.plans.saved import SCORED_FIELDS, latest_verdicts

#: What makes two candidates the same answer to the same question.
SAME_ANSWER = ("Name_submitted", "Name_matched", "Name_matched_url")


def reviewed_candidates(responses: DataFrame, reviews: DataFrame) -> DataFrame:
    """All candidates with the latest ``verdict`` on them or on an equal one; null if there is none.

    A verdict holds for every candidate with the same submitted name, matched name and URL, also
    from other batches. Verdicts other than accepted and rejected don't count.
    """
    given = reviews.where(F.col("verdict").isin("accepted", "rejected")).select("response_id", "review_id", "reviewed_at", "verdict")
    latest = (
        responses.select("response_id", *SAME_ANSWER)
        .join(given, "response_id")
        .groupBy(*(F.col(c).alias(f"_{c}") for c in SAME_ANSWER))
        .agg(F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict"))
    )
    same = [responses[c].eqNullSafe(latest[f"_{c}"]) for c in SAME_ANSWER]
    return responses.join(latest, same, "left").drop(*(f"_{c}" for c in SAME_ANSWER))


def choose_reviewed(responses: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per submitted name (``cleaned_name``): the candidate left after review, and the ``decision``.

    Rejected candidates drop out. Accepted ones come before those without a verdict, then the
    higher score, the earlier position and the smaller id decide. ``decision`` is ``accepted``, the candidate's
    grade if nobody reviewed it, or ``rejected`` if no candidate is left; the fields are null then.
    """
    accepted, rejected = (F.coalesce(F.col("verdict") == v, F.lit(False)) for v in ("accepted", "rejected"))
    order = F.struct(~accepted, F.col("Overall_score").isNull(), -F.col("Overall_score"), "position", "response_id")
    chosen = F.min_by(F.struct(*SCORED_FIELDS, accepted.alias("accepted")), F.when(~rejected, order))
    best = reviewed_candidates(responses, reviews).groupBy("Name_submitted").agg(chosen.alias("b"))
    grade = classify_by_score("b.Overall_score", "b.Taxonomic_status", "b.Accepted_name")
    return best.select(
        F.col("Name_submitted").alias("cleaned_name"),
        *(F.col(f"b.{field}").alias(name) for field, name in SCORED_FIELDS.items()),
        F.when(F.col("b").isNull(), "rejected").when(F.col("b.accepted"), "accepted").otherwise(grade).alias("decision"),
    )


def _observations(responses: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(response_id, Overall_score, accepted)`` of every scored candidate with a verdict."""
    scored = responses.where("Overall_score is not null").select("response_id", "Overall_score")
    return scored.join(latest_verdicts(reviews), "response_id").select(
        "response_id", "Overall_score", (F.col("verdict") == "accepted").cast("double").alias("accepted")
    )


def calibrated(scores: DataFrame, observations: DataFrame) -> DataFrame:
    """``scores`` with ``calibrated_score``: the share of candidates with such a score that reviewers accept.

    The share never falls as ``Overall_score`` rises (isotonic regression). It is linear between observed scores and
    constant beyond them; null for a null score, or if there are no observations.
    """
    # Equal scores are one point with their number as its weight, so the fit grows with the scores' precision only.
    points = observations.groupBy("Overall_score").agg(F.avg("accepted").alias("share"), F.count(F.lit(1)).cast("double").alias("weight"))
    if points.isEmpty():
        return scores.withColumn("calibrated_score", F.lit(None).cast("double"))
    score = VectorAssembler(inputCols=["Overall_score"], outputCol="_score")
    fit = IsotonicRegression(featuresCol="_score", labelCol="share", weightCol="weight", predictionCol="calibrated_score")
    model = fit.fit(score.transform(points))
    known = model.transform(score.transform(scores.where("Overall_score is not null"))).drop("_score")
    return known.unionByName(scores.where("Overall_score is null").withColumn("calibrated_score", F.lit(None).cast("double")))


def calibrate_scores(responses: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(response_id, Overall_score, calibrated_score)`` of every candidate, learnt from all verdicts."""
    return calibrated(responses.select("response_id", "Overall_score"), _observations(responses, reviews))


def calibration_fit(responses: DataFrame, reviews: DataFrame, folds: int = 5) -> DataFrame:
    """Mean squared error of raw and calibrated scores on the verdicts that were held out of the learning.

    One row: ``n_held_out``, ``raw_error``, ``calibrated_error``. Every ``folds``-th candidate, by a hash of its id, is held out.
    """
    held_out = F.pmod(F.xxhash64("response_id"), F.lit(folds)) == 0
    seen = _observations(responses, reviews)
    return calibrated(seen.where(held_out), seen.where(~held_out)).agg(
        F.count(F.lit(1)).alias("n_held_out"),
        F.avg(F.pow(F.col("Overall_score") - F.col("accepted"), 2)).alias("raw_error"),
        F.avg(F.pow(F.col("calibrated_score") - F.col("accepted"), 2)).alias("calibrated_error"),
    )

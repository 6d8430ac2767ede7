"""Grades and score scales of resolver results.

In both grades the first rule that holds wins and a null test counts as false, like
``CASE WHEN``. String comparisons are exact and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default thresholds: 0-1 scores for the scored resolver, 0-100 for the confidence one.
MIN_SCORE_AUTO = 0.9
MIN_SCORE_KEEP = 0.8
MIN_CONF_AUTO = 90
MIN_CONF_KEEP = 70

# Grades that count as usable without review.
AUTO_GRADES = ("accepted_or_direct", "synonym_to_accepted", "fuzzy_auto")
REVIEW_GRADES = ("fuzzy_needs_review",)
UNRESOLVED_GRADES = ("unresolved_low_score", "unresolved_no_match")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_by_score(
    score: Column | str,
    status: Column | str,
    accepted_name: Column | str,
    min_score_auto: float = MIN_SCORE_AUTO,
    min_score_keep: float = MIN_SCORE_KEEP,
) -> Column:
    """Six-way grade of a scored match; status is tested before the auto threshold."""
    score, status, accepted_name = _col(score), _col(status), _col(accepted_name)
    return (
        F.when(score.isNull(), "unresolved_no_match")
        .when(score < F.lit(min_score_keep), "unresolved_low_score")
        .when(status == "Accepted", "accepted_or_direct")
        .when((status == "Synonym") & accepted_name.isNotNull(), "synonym_to_accepted")
        .when(score >= F.lit(min_score_auto), "fuzzy_auto")
        .otherwise("fuzzy_needs_review")
    )


def classify_by_confidence(
    match_kind: Column | str,
    confidence: Column | str,
    min_conf_auto: int = MIN_CONF_AUTO,
    min_conf_keep: int = MIN_CONF_KEEP,
) -> Column:
    """Four-way grade of a confidence match; a null confidence falls through to review."""
    kind, conf = _col(match_kind), _col(confidence)
    return (
        F.when(kind.isNull() | (kind == "NONE"), "no_match")
        .when(conf < F.lit(min_conf_keep), "low_score")
        .when(conf >= F.lit(min_conf_auto), "auto")
        .otherwise("review")
    )


def normalize_score(confidence: Column | str, match_kind: Column | str, scale: float = 100.0) -> Column:
    """Confidence on the 0-1 scale; null for ``NONE`` and ``HIGHERRANK`` matches."""
    conf, kind = _col(confidence), _col(match_kind)
    return F.when(kind.isin("NONE", "HIGHERRANK"), F.lit(None).cast("double")).otherwise(
        conf.cast("double") / F.lit(float(scale))
    )


def percent_label(fraction: Column | str) -> Column:
    """Fraction as a percent label with at most one decimal, halves to even: ``13.3%``."""
    pct = F.bround(_col(fraction) * F.lit(100.0), 1)
    return F.concat(F.regexp_replace(pct.cast("string"), r"\.0$", ""), F.lit("%"))

"""Reports over resolution results: comparisons, missing rates, distributions, coverage.

Every report is a small aggregate over tables that are already one row per distinct
name or per record; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floranorm.functions.clean import clean_name
from floranorm.functions.grading import AUTO_GRADES, normalize_score, percent_label
from floranorm.session import spread

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def compare_resolvers(scored: DataFrame, confidence: DataFrame) -> DataFrame:
    """Per cleaned name, both resolvers side by side with scores on the 0-1 scale.

    ``scored`` and ``confidence`` are resolutions keyed by ``cleaned_name``. The scored
    side contributes its accepted name, the confidence side its matched name; the two
    are not like for like and are not compared.
    """
    s = scored.select(
        "cleaned_name",
        F.col("accepted_name").alias("tnrs_name"),
        F.col("overall_score").alias("tnrs_overall_score"),
        F.col("match_type").alias("tnrs_match_type"),
    )
    c = confidence.select(
        F.col("cleaned_name").alias("_c_name"),
        F.col("matched_name").alias("gbif_name"),
        F.col("confidence").alias("gbif_confidence"),
        F.col("matchType").alias("gbif_matchType"),
    )
    joined = s.join(c, s["cleaned_name"].eqNullSafe(c["_c_name"]), "left").drop("_c_name")
    return joined.withColumns(
        {
            "gbif_score_norm": normalize_score("gbif_confidence", "gbif_matchType"),
            "tnrs_score_norm": F.col("tnrs_overall_score"),
        }
    )


def scores_long(comparison: DataFrame) -> DataFrame:
    """Two rows per name: ``tnrs_score`` and ``gbif_score``; null scores are kept."""
    wide = comparison.select(
        "cleaned_name", F.col("tnrs_score_norm").alias("tnrs_score"), F.col("gbif_score_norm").alias("gbif_score")
    )
    return wide.unpivot("cleaned_name", ["tnrs_score", "gbif_score"], "service", "score")


def missing_summary(comparison: DataFrame) -> DataFrame:
    """One row: names without a usable score per resolver, over all names."""
    agg = comparison.agg(
        F.count_if(F.col("tnrs_score_norm").isNull()).alias("tnrs_NA"),
        F.count_if(F.col("gbif_score_norm").isNull()).alias("gbif_NA"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.withColumns(
        {
            "tnrs_NA_pct": F.try_divide(F.col("tnrs_NA").cast("double"), F.col("total")),
            "gbif_NA_pct": F.try_divide(F.col("gbif_NA").cast("double"), F.col("total")),
        }
    )


def missing_rates(comparison: DataFrame) -> DataFrame:
    """Per resolver (``TNRS``, ``GBIF``) the share of names without a score, and its label."""
    rates = comparison.agg(
        F.avg(F.col("tnrs_score_norm").isNull().cast("double")).alias("TNRS"),
        F.avg(F.col("gbif_score_norm").isNull().cast("double")).alias("GBIF"),
    )
    long = rates.unpivot([], ["TNRS", "GBIF"], "service", "na_pct")
    return long.withColumn("label", percent_label("na_pct"))


def score_ecdf(long: DataFrame) -> DataFrame:
    """Per service and distinct non-null score: its count and the share of scores <= it."""
    counts = long.filter(F.col("score").isNotNull()).groupBy("service", "score").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("service").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("service")
    return counts.withColumn("ecdf", F.sum("n").over(upto) / F.sum("n").over(whole))


def approx_quantiles(long: DataFrame, quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each service's non-null scores (rank error ``1/accuracy``)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = long.filter(F.col("score").isNotNull()).groupBy("service").agg(
        F.percentile_approx("score", qs, accuracy).alias("values")
    )
    return agg.select(
        "service", F.posexplode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("_i", "z")
    ).select("service", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def name_record_counts(records: DataFrame, species_col: str = "species_name") -> DataFrame:
    """``(cleaned_name, n_records)``: counted per raw name, which is then cleaned once, and summed."""
    raw = records.groupBy(F.col(species_col).alias("_raw")).agg(F.count(F.lit(1)).alias("_n"))
    return spread(raw).groupBy(clean_name("_raw").alias("cleaned_name")).agg(F.sum("_n").alias("n_records"))


def grade_distribution(counts: DataFrame, resolutions: dict[str, DataFrame]) -> DataFrame:
    """Per resolver and grade: distinct names, their records and the share of names.

    ``counts`` has ``cleaned_name`` and ``n_records``; each resolution is keyed by
    ``cleaned_name`` with ``match_type``.
    """
    parts = []
    for resolver, res in resolutions.items():
        r = res.select(F.col("cleaned_name").alias("_name"), "match_type")
        joined = counts.join(r, counts["cleaned_name"].eqNullSafe(r["_name"]), "left")
        parts.append(joined.select(F.lit(resolver).alias("resolver"), "cleaned_name", "n_records", "match_type"))
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    per = allr.groupBy("resolver", "match_type").agg(
        F.count(F.lit(1)).alias("n_names"), F.sum("n_records").cast("bigint").alias("n_records")
    )
    w = Window.partitionBy("resolver")
    return per.withColumn("share", F.col("n_names") / F.sum("n_names").over(w))


def _n_distinct_with_null(col: str):
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))


def _records_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("n_records"))), F.lit(0))


def checklist_coverage(graded: DataFrame, checklists: DataFrame) -> DataFrame:
    """Per checklist: records resolved automatically, needing review or unresolved.

    This report and those on reviews, families and plots take ``graded``: groups of equal
    records with their number ``n_records`` and the ``tnrs_`` fields of their name.
    """
    grade = F.col("tnrs_match_type")
    per = graded.groupBy("checklist_id").agg(
        _n_distinct_with_null("cleaned_name").cast("bigint").alias("n_names"),
        _records_where(grade.isin(*AUTO_GRADES)).alias("n_auto"),
        _records_where(grade == "fuzzy_needs_review").alias("n_review"),
        _records_where(grade.isin("unresolved_low_score", "unresolved_no_match")).alias("n_unresolved"),
        F.sum("n_records").alias("n_records"),
    )
    titles = checklists.groupBy("checklist_id").agg(F.min("title").alias("title"))
    return per.join(titles, "checklist_id", "left").select(
        "checklist_id", "title", "n_records", "n_names", "n_auto", "n_review", "n_unresolved"
    )


def review_queue(graded: DataFrame) -> DataFrame:
    """Names needing review, with the records and checklists they affect, most first."""
    need = graded.filter(F.col("tnrs_match_type").isin("fuzzy_needs_review", "unresolved_low_score"))
    return (
        need.groupBy("cleaned_name")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count_distinct("checklist_id").alias("n_checklists"),
            F.first("tnrs_matched_name").alias("matched_name"),
            F.first("tnrs_accepted_name").alias("accepted_name"),
            F.first("tnrs_overall_score").alias("overall_score"),
            F.first("tnrs_match_type").alias("match_type"),
        )
        .orderBy(F.desc("n_records"), F.asc("cleaned_name"))
    )


def resolver_agreement(scored: DataFrame, confidence: DataFrame) -> DataFrame:
    """Per cleaned name: both accepted names and whether they agree (null if either is missing)."""
    s = scored.select("cleaned_name", F.col("accepted_name").alias("tnrs_accepted"))
    c = confidence.select(F.col("cleaned_name").alias("_c"), F.col("accepted_name").alias("gbif_accepted"))
    joined = s.join(c, s["cleaned_name"].eqNullSafe(c["_c"]), "left").drop("_c")
    return joined.withColumn("agree", F.col("tnrs_accepted") == F.col("gbif_accepted"))


def family_summary(graded: DataFrame) -> DataFrame:
    """Records, distinct accepted names and distinct raw names per checklist and family."""
    return graded.groupBy("checklist_id", F.col("tnrs_family").alias("family")).agg(
        F.sum("n_records").alias("n_records"),
        F.count_distinct("tnrs_accepted_name").alias("n_accepted"),
        _n_distinct_with_null("species_name").cast("bigint").alias("n_raw_names"),
    )


def plot_richness(graded: DataFrame) -> DataFrame:
    """Distinct accepted taxa per plot among usable matches, and unresolved records."""
    usable = F.col("tnrs_match_type").isin(*AUTO_GRADES)
    return (
        graded.filter(F.col("plot_id").isNotNull())
        .groupBy("checklist_id", "plot_id")
        .agg(
            F.count_distinct(F.when(usable, F.col("tnrs_accepted_name"))).alias("n_taxa"),
            _records_where(~F.coalesce(usable, F.lit(False))).alias("n_unresolved"),
            F.sum("n_records").alias("n_records"),
        )
        .select("checklist_id", "plot_id", "n_records", "n_taxa", "n_unresolved")
    )


def top_names(counts: DataFrame, k: int = 10) -> DataFrame:
    """Names with rank <= k per checklist; ties share a rank (``rank()``)."""
    w = Window.partitionBy("checklist_id").orderBy(F.desc("n_records"))
    return counts.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)


def source_coverage(best_by_source: DataFrame, names: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source: share of distinct names matched exactly, fuzzily, by genus or not at all.

    ``best_by_source`` has ``source``, ``cleaned_name`` and ``kind`` of the rank-1
    candidate; ``names`` has one row per distinct ``cleaned_name`` (null included). Every row
    of ``sources`` gets a row, also if nothing matched it.
    """
    total = names.agg(F.count(F.lit(1)).alias("total")).withColumn("_k", F.lit(1))
    per = best_by_source.groupBy("source").agg(
        F.count_if(F.col("kind") == "EXACT").alias("n_exact"),
        F.count_if(F.col("kind") == "FUZZY").alias("n_fuzzy"),
        F.count_if(F.col("kind") == "HIGHERRANK").alias("n_higher_rank"),
        F.count(F.lit(1)).alias("_matched"),
    )
    per = sources.join(per, "source", "left").na.fill(0).withColumn("_k", F.lit(1))
    return per.join(F.broadcast(total), "_k").select(
        "source",
        "n_exact",
        "n_fuzzy",
        "n_higher_rank",
        (F.col("total") - F.col("_matched")).alias("n_none"),
        "total",
        F.try_divide((F.col("n_exact") + F.col("n_fuzzy")).cast("double"), F.col("total")).alias("share_matched"),
    )

"""Named jobs over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``<tables_dir>/<table>.parquet``) and returns a DataFrame; jobs that write tables put
them in a fresh folder below ``spark.checkpoint.dir`` and return what they wrote.
Parameters keep the defaults of the operators they call.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floranorm.functions.clean import clean_name, squish, strip_qualifiers, strip_question_marks
from floranorm.functions.grading import classify_by_confidence, classify_by_score, normalize_score
from floranorm.operators import backbone_qa, catalogue, records as rec_ops, reports
from floranorm.operators.keys import backbone_keys as _backbone_keys
from floranorm.operators.keys import split_names as _split_names
from floranorm.operators.matching import (
    candidates,
    contenders,
    match_exact as _match_exact,
    match_fuzzy as _match_fuzzy,
    match_higher_rank as _match_higher_rank,
    match_kinds_by_source,
    match_tables,
    match_tables_by_source,
    rank_candidates,
)
from floranorm.operators.names import invalid_names, raw_name_table, valid_names as _valid_names
from floranorm.operators.synonyms import resolve_synonym_chains as _chains
from floranorm.operators.synonyms import resolve_synonyms as _resolve_synonyms
from floranorm.operators.spelling import suggest_spellings as _suggest_spellings
from floranorm.plans import files, incremental, process, refresh, reviews, saved, standardize
from floranorm.streaming import records as streams
from floranorm.session import run_dir, write_table
from floranorm.sources import uploads as up
from floranorm.sources.backbone import backbone_at
from floranorm.sources.backbone import select_source as _select_source
from floranorm.sources.delimited import read_exported_csv, write_checklist
from floranorm.sources.tables import read_table

CANDIDATE_COLUMNS = ("cleaned_name", "taxon_id", "kind", "distance", "score", "confidence")


def _records(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "checklist_records")


def _taxa(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "taxa")


def _cleaned_records(spark: SparkSession, d: str) -> DataFrame:
    """Records with ``cleaned_name``, cleaning each distinct raw name once."""
    recs = _records(spark, d)
    names = raw_name_table(recs)
    return recs.join(names, recs["species_name"].eqNullSafe(names["original_name"]), "left").drop("original_name")


def _cleaned_names(spark: SparkSession, d: str) -> DataFrame:
    """Distinct cleaned names of all records (null included)."""
    return raw_name_table(_records(spark, d)).select("cleaned_name").distinct()


# ---- cleaning -------------------------------------------------------------------


def clean_names(spark: SparkSession, d: str) -> DataFrame:
    """Every record's raw name with its cleaned form."""
    return _records(spark, d).select("record_id", "species_name", clean_name("species_name").alias("cleaned_name"))


def clean_names_tidy(spark: SparkSession, d: str) -> DataFrame:
    """Every record's raw name with the stricter cleaning."""
    return _records(spark, d).select(
        "record_id", "species_name", clean_name("species_name", tidy=True).alias("cleaned_name")
    )


def squish_names(spark: SparkSession, d: str) -> DataFrame:
    """Raw names with white space trimmed and collapsed."""
    return _records(spark, d).select("record_id", "species_name", squish("species_name").alias("squished"))


def strip_qualifier_words(spark: SparkSession, d: str) -> DataFrame:
    """Raw names without identification qualifiers."""
    return _records(spark, d).select("record_id", "species_name", strip_qualifiers("species_name").alias("stripped"))


# DuckDB SQL over the same tables: Raw names with every question mark deleted.
STRIP_QUESTION_MARKS_SQL = """
SELECT record_id, species_name, replace(species_name, '?', '') AS stripped
FROM checklist_records
"""


def strip_question_mark_chars(spark: SparkSession, d: str) -> DataFrame:
    """Raw names without question marks."""
    return _records(spark, d).select("record_id", "species_name", strip_question_marks("species_name").alias("stripped"))


def split_cleaned_names(spark: SparkSession, d: str) -> DataFrame:
    """Distinct cleaned names split into genus, epithets, authorship and match key."""
    return _split_names(_cleaned_names(spark, d)).select(
        "cleaned_name", "genus", "epithet", "infra_epithet", "authorship", "match_key"
    )


def distinct_cleaned_names(spark: SparkSession, d: str) -> DataFrame:
    """Distinct cleaned names with their record counts."""
    recs = _records(spark, d)
    return reports.name_record_counts(recs)


def valid_cleaned_names(spark: SparkSession, d: str) -> DataFrame:
    """Distinct cleaned names a regional lookup accepts, with their record counts.

    Records whose cleaned name is null, empty or does not start with an ASCII letter are
    written whole to a quarantine table beside the result.
    """
    out = run_dir(spark, "valid_names")
    write_table(invalid_names(_cleaned_records(spark, d)), f"{out}/quarantine")
    return write_table(_valid_names(distinct_cleaned_names(spark, d)), f"{out}/valid")


# ---- grades and scores ----------------------------------------------------------


# DuckDB SQL over the same tables: Confidence on the 0-1 scale, masked for NONE and HIGHERRANK matches.
NORMALIZE_SCORES_SQL = """
SELECT response_id, matchType, confidence,
       CASE WHEN matchType IN ('NONE', 'HIGHERRANK') THEN NULL
            ELSE CAST(confidence AS DOUBLE) / 100 END AS score_norm
FROM confidence_responses
"""


def normalize_confidence_scores(spark: SparkSession, d: str) -> DataFrame:
    """Confidence answers on the 0-1 scale."""
    r = read_table(spark, d, "confidence_responses")
    return r.select("response_id", "matchType", "confidence", normalize_score("confidence", "matchType").alias("score_norm"))


# DuckDB SQL over the same tables: Six-way grade of every saved scored candidate.
CLASSIFY_BY_SCORE_SQL = """
SELECT response_id, Overall_score, Taxonomic_status, Accepted_name,
       CASE WHEN Overall_score IS NULL THEN 'unresolved_no_match'
         WHEN Overall_score < 0.8 THEN 'unresolved_low_score'
         WHEN Taxonomic_status = 'Accepted' THEN 'accepted_or_direct'
         WHEN Taxonomic_status = 'Synonym' AND Accepted_name IS NOT NULL THEN 'synonym_to_accepted'
         WHEN Overall_score >= 0.9 THEN 'fuzzy_auto'
         ELSE 'fuzzy_needs_review' END AS match_type
FROM scored_responses
"""


def classify_scored_responses(spark: SparkSession, d: str) -> DataFrame:
    """Grade of every saved scored candidate."""
    r = read_table(spark, d, "scored_responses")
    return r.select(
        "response_id",
        "Overall_score",
        "Taxonomic_status",
        "Accepted_name",
        classify_by_score("Overall_score", "Taxonomic_status", "Accepted_name").alias("match_type"),
    )


# DuckDB SQL over the same tables: Four-way grade of every saved confidence candidate.
CLASSIFY_BY_CONFIDENCE_SQL = """
SELECT response_id, matchType, confidence,
       CASE WHEN matchType IS NULL OR matchType = 'NONE' THEN 'no_match'
         WHEN confidence < 70 THEN 'low_score'
         WHEN confidence >= 90 THEN 'auto'
         ELSE 'review' END AS match_type
FROM confidence_responses
"""


def classify_confidence_responses(spark: SparkSession, d: str) -> DataFrame:
    """Grade of every saved confidence candidate."""
    r = read_table(spark, d, "confidence_responses")
    return r.select(
        "response_id", "matchType", "confidence", classify_by_confidence("matchType", "confidence").alias("match_type")
    )


# ---- backbone -------------------------------------------------------------------


# DuckDB SQL over the same tables: Backbone rows of the default authority.
SELECT_SOURCE_SQL = """
SELECT * FROM taxa WHERE source = 'wcvp'
"""


def select_backbone_source(spark: SparkSession, d: str, source: str = "wcvp") -> DataFrame:
    """Backbone rows of one authority."""
    return _select_source(_taxa(spark, d), source)


def backbone_match_keys(spark: SparkSession, d: str, source: str = "wcvp") -> DataFrame:
    """Genus, epithets and match key of every backbone row of one source."""
    return _backbone_keys(_select_source(_taxa(spark, d), source)).select(
        "taxon_id", "source", "canonical_name", "genus", "epithet", "infra_epithet", "match_key"
    )


# DuckDB SQL over the same tables: One-hop accepted fields of every backbone row of the default authority.
RESOLVE_SYNONYMS_SQL = """
SELECT t.taxon_id, t.status, t.accepted_id,
       a.canonical_name AS accepted_name, a.authorship AS accepted_author,
       CASE WHEN a.taxon_id IS NULL THEN t.family ELSE a.family END AS family
FROM taxa t
LEFT JOIN taxa a ON a.source = t.source AND a.taxon_id = t.accepted_id
WHERE t.source = 'wcvp'
"""


def resolve_backbone_synonyms(spark: SparkSession, d: str, source: str = "wcvp") -> DataFrame:
    """One-hop accepted name, author and family of every backbone row of one source."""
    return _resolve_synonyms(_select_source(_taxa(spark, d), source)).select(
        "taxon_id", "status", "accepted_id", "accepted_name", "accepted_author", F.col("resolved_family").alias("family")
    )


def resolve_backbone_chains(spark: SparkSession, d: str, source: str = "wcvp") -> DataFrame:
    """Final accepted taxon of every backbone row of one source, through synonym chains."""
    out = _chains(_select_source(_taxa(spark, d), source), run_dir(spark, "synonym_chains"))
    return out.select("taxon_id", "final_id", "final_name", "hops", "outcome")


def backbone_integrity(spark: SparkSession, d: str) -> DataFrame:
    """Defect counts per source."""
    taxa = _taxa(spark, d)
    chains = _chains(taxa, run_dir(spark, "backbone_integrity"))
    return backbone_qa.integrity_report(taxa, chains)


# DuckDB SQL over the same tables: Names spelt identically under at least two authorships (null is one) per source.
HOMONYM_GROUPS_SQL = """
SELECT source, canonical_name,
       list_sort(list(DISTINCT authorship) FILTER (WHERE authorship IS NOT NULL)) AS authors,
       count(*) AS n_rows,
       count(*) FILTER (WHERE status = 'Accepted') AS n_accepted
FROM taxa
GROUP BY source, canonical_name
HAVING count(DISTINCT authorship) + max(CASE WHEN authorship IS NULL THEN 1 ELSE 0 END) >= 2
"""


def backbone_homonyms(spark: SparkSession, d: str) -> DataFrame:
    """Names spelt identically under several authors, per source."""
    return backbone_qa.homonym_groups(_taxa(spark, d))


# DuckDB SQL over the same tables: Names below genus rank per source and first word of the name.
GENUS_SIZES_SQL = """
SELECT source, split_part(canonical_name, ' ', 1) AS genus,
       count(*) FILTER (WHERE taxon_rank <> 'GENUS') AS n_names,
       count(*) FILTER (WHERE taxon_rank <> 'GENUS' AND status = 'Accepted') AS n_accepted,
       bool_or(taxon_rank = 'GENUS' AND canonical_name = split_part(canonical_name, ' ', 1)) AS has_genus_row
FROM taxa
GROUP BY source, split_part(canonical_name, ' ', 1)
"""


def backbone_genus_sizes(spark: SparkSession, d: str) -> DataFrame:
    """Names per genus and source."""
    return backbone_qa.genus_sizes(_taxa(spark, d))


def backbone_near_duplicate_keys(spark: SparkSession, d: str, source: str = "wcvp") -> DataFrame:
    """Pairs of backbone keys one edit apart within one source."""
    return backbone_qa.near_duplicates(_select_source(_taxa(spark, d), source), run_dir(spark, "backbone_near_duplicates"))


# DuckDB SQL over the same tables: validated backbone rows of the default authority.
LOAD_BACKBONE_SQL = """
SELECT taxon_id, source, trim(regexp_replace(canonical_name, '\\s+', ' ', 'g')) AS canonical_name,
       authorship, taxon_rank, status, accepted_id, family, url,
       accepted_id IS NOT NULL
           AND accepted_id NOT IN (SELECT taxon_id FROM taxa WHERE source = 'wcvp') AS dangling
FROM taxa
WHERE source = 'wcvp'
  AND trim(regexp_replace(canonical_name, '\\s+', ' ', 'g')) <> ''
"""


def load_backbone_table(spark: SparkSession, d: str, source: str = "wcvp") -> DataFrame:
    """Validated backbone of one source, written partitioned by source; bad rows quarantined."""
    rows = _select_source(_taxa(spark, d), source).drop("updated_at")
    good, bad = backbone_qa.clean_backbone(rows)
    out = run_dir(spark, "load_backbone")
    write_table(bad, f"{out}/quarantine")
    return write_table(good, f"{out}/backbone", partition_by=["source"]).select(
        "taxon_id", "source", "canonical_name", "authorship", "taxon_rank", "status", "accepted_id", "family", "url", "dangling"
    )


# ---- matching -------------------------------------------------------------------


def _match_inputs(spark: SparkSession, d: str, source: str, k: int = 2, job: str = "match"):
    return match_tables(_cleaned_names(spark, d), _select_source(_taxa(spark, d), source), k, run_dir(spark, job))


def match_names_exact(spark: SparkSession, d: str, source: str = "wcvp") -> DataFrame:
    """Exact candidates per distinct cleaned name."""
    t = _match_inputs(spark, d, source, 0, "match_exact")
    return _match_exact(t.names, t.backbone).select(*CANDIDATE_COLUMNS)


def match_names_fuzzy(spark: SparkSession, d: str, source: str = "wcvp", k: int = 2) -> DataFrame:
    """Candidates within ``k`` edits for names without an exact match."""
    t = _match_inputs(spark, d, source, k, "match_fuzzy")
    return _match_fuzzy(t.names, t.backbone, k, t.pairs).select(*CANDIDATE_COLUMNS)


def match_names_genus(spark: SparkSession, d: str, source: str = "wcvp", k: int = 2) -> DataFrame:
    """Genus candidates for names with neither an exact nor a fuzzy match."""
    t = _match_inputs(spark, d, source, k, "match_higher_rank")
    return _match_higher_rank(t.names, t.backbone, k, t.pairs).select(*CANDIDATE_COLUMNS)


def match_names_cascade(spark: SparkSession, d: str, source: str = "wcvp", k: int = 2) -> DataFrame:
    """All ranked candidates per distinct cleaned name."""
    ranked = rank_candidates(candidates(_match_inputs(spark, d, source, k, "match_cascade")))
    return ranked.select(*CANDIDATE_COLUMNS, "author_distance", "rank")


def rank_homonyms_by_author(spark: SparkSession, d: str, source: str = "wcvp") -> DataFrame:
    """Same-spelling candidates of names given with an author, ordered by author distance."""
    t = _match_inputs(spark, d, source, 0, "rank_by_author")
    names, bb = t.names, t.backbone
    with_author = names.filter(F.col("name_author").isNotNull() & (F.col("name_author") != ""))
    exact = _match_exact(with_author, bb)
    from floranorm.functions.names import author_distance
    from pyspark.sql import Window

    exact = exact.withColumn("author_distance", author_distance(F.col("name_author"), F.col("authorship")))
    n = Window.partitionBy("cleaned_name")
    order = Window.partitionBy("cleaned_name").orderBy(
        F.asc_nulls_last("author_distance"),
        F.desc(F.coalesce(F.col("status") == "Accepted", F.lit(False))),
        F.asc("taxon_id"),
    )
    return (
        exact.withColumn("_n", F.count(F.lit(1)).over(n))
        .filter(F.col("_n") >= 2)
        .withColumn("author_rank", F.row_number().over(order))
        .select("cleaned_name", "taxon_id", "authorship", "author_distance", "author_rank")
    )


def best_candidate_per_name(spark: SparkSession, d: str, source: str = "wcvp", k: int = 2) -> DataFrame:
    """Best candidate per distinct cleaned name with matched and accepted fields."""
    return standardize.best_candidate(_cleaned_names(spark, d), _taxa(spark, d), source, k)


def match_names_with_authors(spark: SparkSession, d: str, source: str = "wcvp") -> DataFrame:
    """Author-aware best match per distinct cleaned name within one edit."""
    return standardize.match_with_authors(_cleaned_names(spark, d), _taxa(spark, d), source)


# ---- resolvers ------------------------------------------------------------------


def standardize_names_by_score(spark: SparkSession, d: str) -> DataFrame:
    """Scored resolution per distinct raw name."""
    return standardize.standardize_by_score(_records(spark, d), _taxa(spark, d))


def standardize_names_by_confidence(spark: SparkSession, d: str) -> DataFrame:
    """Confidence resolution per distinct raw name."""
    return standardize.standardize_by_confidence(_records(spark, d), _taxa(spark, d))


def standardize_names_regional(spark: SparkSession, d: str) -> DataFrame:
    """Regional flora resolution per distinct raw name."""
    return standardize.standardize_regional(_records(spark, d), _taxa(spark, d))


# DuckDB SQL over the same tables: Top-scoring saved candidate per submitted name, graded.
GRADE_SCORED_RESPONSES_SQL = """
SELECT Name_submitted AS cleaned_name, Name_matched AS matched_name,
       Accepted_name AS accepted_name, Accepted_name_author AS accepted_author,
       Name_matched_accepted_family AS family, Name_matched_url AS powo_uri,
       Taxonomic_status AS taxonomic_status, Overall_score AS overall_score,
       CASE WHEN Overall_score IS NULL THEN 'unresolved_no_match'
         WHEN Overall_score < 0.8 THEN 'unresolved_low_score'
         WHEN Taxonomic_status = 'Accepted' THEN 'accepted_or_direct'
         WHEN Taxonomic_status = 'Synonym' AND Accepted_name IS NOT NULL THEN 'synonym_to_accepted'
         WHEN Overall_score >= 0.9 THEN 'fuzzy_auto'
         ELSE 'fuzzy_needs_review' END AS match_type
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY Name_submitted
        ORDER BY Overall_score DESC NULLS LAST, position, response_id) AS rn
    FROM scored_responses)
WHERE rn = 1
"""


def grade_saved_scored(spark: SparkSession, d: str) -> DataFrame:
    """Graded top candidate per submitted name of the saved scored answers."""
    return saved.grade_scored(read_table(spark, d, "scored_responses"))


# DuckDB SQL over the same tables: First saved candidate per submitted name, graded.
GRADE_CONFIDENCE_RESPONSES_SQL = """
SELECT verbatim_name AS cleaned_name, scientificName AS matched_name,
       canonicalName AS canonical_name, family, status, matchType, confidence,
       CASE WHEN matchType IS NULL OR matchType = 'NONE' THEN 'no_match'
         WHEN confidence < 70 THEN 'low_score'
         WHEN confidence >= 90 THEN 'auto'
         ELSE 'review' END AS match_type
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY verbatim_name ORDER BY batch_id, position, response_id) AS rn
    FROM confidence_responses)
WHERE rn = 1
"""


def grade_saved_confidence(spark: SparkSession, d: str) -> DataFrame:
    """Graded first candidate per submitted name of the saved confidence answers."""
    return saved.grade_confidence(read_table(spark, d, "confidence_responses"))


def enrich_from_saved(spark: SparkSession, d: str) -> DataFrame:
    """Records enriched from the saved scored answers instead of a fresh lookup."""
    graded = saved.grade_scored(read_table(spark, d, "scored_responses"))
    recs = _records(spark, d)
    names = raw_name_table(recs)
    g = process.prefix_columns(graded, "tnrs_").withColumnRenamed("cleaned_name", "_g")
    res = names.join(g, names["cleaned_name"].eqNullSafe(g["_g"]), "left").drop("_g")
    out = process.enrich(recs, res)
    return out.select(
        "record_id",
        "checklist_id",
        "species_name",
        "cleaned_name",
        "tnrs_matched_name",
        "tnrs_accepted_name",
        "tnrs_accepted_author",
        "tnrs_family",
        "tnrs_powo_uri",
        "tnrs_taxonomic_status",
        "tnrs_overall_score",
        "tnrs_match_type",
    )


def enrich_from_both_saved(spark: SparkSession, d: str) -> DataFrame:
    """Records with the saved answers of both resolvers side by side, without a fresh lookup."""
    recs = _records(spark, d)
    res = raw_name_table(recs)
    answers = {
        "tnrs_": saved.grade_scored(read_table(spark, d, "scored_responses")),
        "gbif_": saved.grade_confidence(read_table(spark, d, "confidence_responses")),
    }
    fields = []
    for prefix, graded in answers.items():
        g = process.prefix_columns(graded, prefix).withColumnRenamed("cleaned_name", "_g")
        fields += [c for c in g.columns if c != "_g"]
        res = res.join(g, res["cleaned_name"].eqNullSafe(g["_g"]), "left").drop("_g")
    return process.enrich(recs, res).select("record_id", "checklist_id", "species_name", "cleaned_name", *fields)


# ---- whole jobs -----------------------------------------------------------------


def process_checklist_records(spark: SparkSession, d: str, source: str = "wcvp") -> DataFrame:
    """Every record enriched with the scored resolution, written as Parquet."""
    return process.process_checklist(_records(spark, d), _taxa(spark, d), run_dir(spark, "process_checklist"), source=source)


def process_all_checklists(spark: SparkSession, d: str, source: str = "wcvp") -> DataFrame:
    """Names resolved once across all checklists; one CSV folder per known checklist."""
    cols = (
        "record_id",
        "checklist_id",
        "species_name",
        "cleaned_name",
        "tnrs_matched_name",
        "tnrs_accepted_name",
        "tnrs_family",
        "tnrs_overall_score",
        "tnrs_match_type",
    )
    return process.process_checklists(
        _records(spark, d),
        read_table(spark, d, "checklists"),
        _taxa(spark, d),
        run_dir(spark, "process_checklists"),
        source=source,
        columns=cols,
    )


def process_records_with_resolvers(spark: SparkSession, d: str) -> DataFrame:
    """Every record enriched with both resolvers side by side."""
    out = process.process_with_resolvers(_records(spark, d), _taxa(spark, d), run_dir(spark, "process_with_resolvers"))
    return out.select(
        "record_id",
        "checklist_id",
        "species_name",
        "cleaned_name",
        "tnrs_matched_name",
        "tnrs_accepted_name",
        "tnrs_overall_score",
        "tnrs_match_type",
        "gbif_matched_name",
        "gbif_canonical_name",
        "gbif_matchType",
        "gbif_confidence",
        "gbif_match_type",
    )


EXPORT_COLUMNS = (
    "record_id",
    "checklist_id",
    "species_name",
    "cleaned_name",
    "tnrs_matched_name",
    "tnrs_accepted_name",
    "tnrs_overall_score",
    "tnrs_match_type",
    "observed_at",
)


def export_enriched_checklist(spark: SparkSession, d: str) -> DataFrame:
    """Enriched records written as comma-separated text and read back."""
    out = run_dir(spark, "export_enriched_csv")
    enriched = process.process_checklist(_records(spark, d), _taxa(spark, d), out).select(*EXPORT_COLUMNS)
    write_checklist(enriched, f"{out}/csv")
    return read_exported_csv(spark, f"{out}/csv", enriched.schema)


# ---- comparisons and reports ------------------------------------------------------


def _resolutions(spark: SparkSession, d: str, stage: str):
    """Per cleaned name: scored (wcvp) and confidence (gbif) resolutions, written once."""
    taxa = _taxa(spark, d)
    cleaned = write_table(_cleaned_names(spark, d).withColumn("original_name", F.col("cleaned_name")), f"{stage}/names")
    tables = match_tables_by_source(cleaned, taxa, ("wcvp", "gbif"), stage_dir=f"{stage}/match")
    tnrs = write_table(standardize.grade_best(cleaned, contenders(tables["wcvp"])), f"{stage}/tnrs")
    gbif = write_table(standardize.grade_first(cleaned, contenders(tables["gbif"]), extra=True), f"{stage}/gbif")
    return cleaned, tnrs, gbif


def _comparison(spark: SparkSession, d: str, job: str) -> DataFrame:
    _, tnrs, gbif = _resolutions(spark, d, run_dir(spark, job))
    return reports.compare_resolvers(tnrs, gbif)


def compare_two_resolvers(spark: SparkSession, d: str) -> DataFrame:
    """Both resolvers per distinct cleaned name."""
    return _comparison(spark, d, "compare_resolvers")


def resolver_scores_long(spark: SparkSession, d: str) -> DataFrame:
    """One row per name and resolver with its normalised score."""
    return reports.scores_long(_comparison(spark, d, "scores_long"))


def resolver_missing_summary(spark: SparkSession, d: str) -> DataFrame:
    """Names without a usable score per resolver, one row."""
    return reports.missing_summary(_comparison(spark, d, "missing_summary"))


def resolver_missing_rates(spark: SparkSession, d: str) -> DataFrame:
    """Share of names without a usable score per resolver, with labels."""
    return reports.missing_rates(_comparison(spark, d, "missing_rates"))


def resolver_score_ecdf(spark: SparkSession, d: str) -> DataFrame:
    """Empirical distribution of each resolver's scores."""
    return reports.score_ecdf(reports.scores_long(_comparison(spark, d, "score_ecdf")))


def resolver_score_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate quantiles of each resolver's scores."""
    return reports.approx_quantiles(reports.scores_long(_comparison(spark, d, "score_quantiles")))


def resolver_grade_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Distinct names and records per resolver grade."""
    stage = run_dir(spark, "grade_distribution")
    _, tnrs, gbif = _resolutions(spark, d, stage)
    recs = _records(spark, d)
    counts = reports.name_record_counts(recs)
    return reports.grade_distribution(counts, {"tnrs": tnrs, "gbif": gbif})


def resolver_agreement_per_name(spark: SparkSession, d: str) -> DataFrame:
    """Whether both resolvers end at the same accepted name."""
    _, tnrs, gbif = _resolutions(spark, d, run_dir(spark, "resolver_agreement"))
    return reports.resolver_agreement(tnrs, gbif)


def resolver_disagreements_by_records(spark: SparkSession, d: str) -> DataFrame:
    """Names that the resolvers give different accepted names, most recorded first."""
    names, tnrs, gbif = _resolutions(spark, d, run_dir(spark, "resolver_disagreements"))
    differ = reports.resolver_agreement(tnrs, gbif).where(~F.col("agree"))
    counts = reports.name_record_counts(_records(spark, d))
    return (
        differ.join(counts, "cleaned_name")
        .select("cleaned_name", "tnrs_accepted", "gbif_accepted", "n_records")
        .orderBy(F.desc("n_records"), "cleaned_name")
    )


def _graded_groups(
    spark: SparkSession, d: str, job: str, *keys: str, records: DataFrame | None = None, measures: tuple[Column, ...] = ()
) -> DataFrame:
    """Numbers of records, and ``measures`` of them, per ``keys`` and raw name, with the resolution of that name.

    Records are counted before their names are looked up, so that reports scan them once and
    never copy the enriched table.
    """
    recs = _records(spark, d) if records is None else records
    out = run_dir(spark, job)
    groups = write_table(recs.groupBy(*keys, "species_name").agg(F.count(F.lit(1)).alias("n_records"), *measures), f"{out}/groups")
    return process.enrich(groups, process.score_resolution_table(groups, _taxa(spark, d), f"{out}/stage"))


# DuckDB SQL over enriched records (view ``enriched``) and checklists: records of each checklist by use of their grade.
CHECKLIST_COVERAGE_SQL = """
SELECT e.checklist_id, any_value(c.title) AS title, count(*) AS n_records,
       count(DISTINCT cleaned_name) + max((cleaned_name IS NULL)::INT) AS n_names,
       count(*) FILTER (WHERE tnrs_match_type IN ('accepted_or_direct', 'synonym_to_accepted', 'fuzzy_auto')) AS n_auto,
       count(*) FILTER (WHERE tnrs_match_type = 'fuzzy_needs_review') AS n_review,
       count(*) FILTER (WHERE tnrs_match_type LIKE 'unresolved%') AS n_unresolved
FROM enriched e LEFT JOIN checklists c ON c.checklist_id = e.checklist_id
GROUP BY e.checklist_id
"""


def checklist_grade_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per checklist: records resolved automatically, for review or unresolved."""
    graded = _graded_groups(spark, d, "checklist_coverage", "checklist_id")
    return reports.checklist_coverage(graded, read_table(spark, d, "checklists"))


# DuckDB SQL over enriched records (view ``enriched``): names to review, with the records they affect.
REVIEW_QUEUE_SQL = """
SELECT cleaned_name, count(*) AS n_records, count(DISTINCT checklist_id) AS n_checklists,
       any_value(tnrs_matched_name) AS matched_name, any_value(tnrs_accepted_name) AS accepted_name,
       any_value(tnrs_overall_score) AS overall_score, any_value(tnrs_match_type) AS match_type
FROM enriched
WHERE tnrs_match_type IN ('fuzzy_needs_review', 'unresolved_low_score')
GROUP BY cleaned_name
"""


def names_review_queue(spark: SparkSession, d: str) -> DataFrame:
    """Names needing manual review, most records first."""
    return reports.review_queue(_graded_groups(spark, d, "review_queue", "checklist_id"))


# DuckDB SQL over enriched records (view ``enriched``): records and names per checklist and family.
FAMILY_SUMMARY_SQL = """
SELECT checklist_id, tnrs_family AS family, count(*) AS n_records,
       count(DISTINCT tnrs_accepted_name) AS n_accepted,
       count(DISTINCT species_name) + max((species_name IS NULL)::INT) AS n_raw_names
FROM enriched
GROUP BY checklist_id, tnrs_family
"""


def family_record_summary(spark: SparkSession, d: str) -> DataFrame:
    """Records and accepted names per checklist and family."""
    return reports.family_summary(_graded_groups(spark, d, "family_summary", "checklist_id"))


# DuckDB SQL over enriched records (view ``enriched``) and their current versions (view ``latest``): taxa per plot.
PLOT_RICHNESS_SQL = """
WITH grades AS (
    SELECT DISTINCT species_name, tnrs_accepted_name,
           tnrs_match_type IN ('accepted_or_direct', 'synonym_to_accepted', 'fuzzy_auto') AS usable
    FROM enriched)
SELECT checklist_id, plot_id, count(*) AS n_records,
       count(DISTINCT tnrs_accepted_name) FILTER (WHERE usable) AS n_taxa,
       count(*) FILTER (WHERE NOT usable) AS n_unresolved
FROM latest l JOIN grades g ON l.species_name IS NOT DISTINCT FROM g.species_name
WHERE plot_id IS NOT NULL
GROUP BY checklist_id, plot_id
"""


def plot_species_richness(spark: SparkSession, d: str) -> DataFrame:
    """Distinct accepted taxa per plot over the current record versions."""
    current = rec_ops.latest_versions(_records(spark, d))
    return reports.plot_richness(_graded_groups(spark, d, "plot_richness", "checklist_id", "plot_id", records=current))


def plot_community_table(spark: SparkSession, d: str) -> DataFrame:
    """Plot-by-taxon table of the current records, with cover and abundance summed per taxon.

    Cover is summed as a decimal, so that redelivered or reordered records change nothing.
    """
    cover = F.sum(F.col("cover").try_cast("decimal(28,12)")).alias("cover")
    measures = (cover, F.sum("abundance").alias("abundance"))
    current = rec_ops.latest_versions(_records(spark, d))
    return catalogue.community_table(
        _graded_groups(spark, d, "community_table", "checklist_id", "plot_id", records=current, measures=measures)
    )


def merged_checklists(spark: SparkSession, d: str) -> DataFrame:
    """One catalogue of the taxa in all checklists, from the current records."""
    measures = (F.min("observed_at").alias("first_observed"), F.max("observed_at").alias("last_observed"))
    current = rec_ops.latest_versions(_records(spark, d))
    return catalogue.merged_catalogue(
        _graded_groups(spark, d, "merge_checklists", "checklist_id", records=current, measures=measures)
    )


def top_recorded_names(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    """Most recorded cleaned names per checklist (ties share a rank)."""
    recs = _records(spark, d)
    names = raw_name_table(recs)
    per_raw = recs.groupBy("checklist_id", "species_name").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_raw.join(names, per_raw["species_name"].eqNullSafe(names["original_name"]))
    counts = (
        joined.filter(F.col("cleaned_name").isNotNull())
        .groupBy("checklist_id", "cleaned_name")
        .agg(F.sum("_n").cast("bigint").alias("n_records"))
    )
    return reports.top_names(counts, k).select("checklist_id", "cleaned_name", "n_records", F.col("rank").cast("int"))


def approx_names_per_checklist(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct cleaned names per checklist (HyperLogLog++, 1 % standard error)."""
    recs = _records(spark, d)
    return recs.groupBy("checklist_id").agg(
        F.approx_count_distinct(clean_name("species_name"), 0.01).cast("bigint").alias("approx_names")
    )


def coverage_by_source(spark: SparkSession, d: str, k: int = 2) -> DataFrame:
    """Per backbone source: share of distinct names matched exactly, fuzzily, by genus or not."""
    taxa = _taxa(spark, d)
    stage = run_dir(spark, "source_coverage")
    names_df = write_table(_cleaned_names(spark, d), f"{stage}/names")
    kinds = match_kinds_by_source(names_df, taxa, k, f"{stage}/match")
    return reports.source_coverage(kinds, names_df, taxa.select("source").distinct())


def author_agreement_per_name(spark: SparkSession, d: str) -> DataFrame:
    """Names given with an author: whether the match has it, and whether author matching changed the match."""
    return standardize.author_agreement(_cleaned_names(spark, d), _taxa(spark, d))


def changes_per_checklist(spark: SparkSession, d: str, since: str = "2025-01-01T00:00:00Z", source: str = "wcvp") -> DataFrame:
    """Names of each checklist whose accepted name is another one than with the backbone of ``since``.

    Both backbones are matched like two authorities in one table: most of their names are the same, so names are parsed, and close
    keys searched, once for both.
    """
    out = run_dir(spark, "checklist_changes")
    groups = _records(spark, d).groupBy("checklist_id", "species_name").agg(F.count(F.lit(1)).alias("n"))
    named = groups.groupBy("checklist_id", clean_name("species_name").alias("cleaned_name"))
    counts = write_table(named.agg(F.sum("n").alias("n_records")), f"{out}/counts")
    names = write_table(counts.select("cleaned_name", F.col("cleaned_name").alias("original_name")).distinct(), f"{out}/names")
    now = _taxa(spark, d)
    then = backbone_at(now, read_table(spark, d, "taxa_history"), since)
    old, new = (_select_source(b, source).withColumn("source", F.lit(age)) for age, b in (("old", then), ("new", now)))
    tables = match_tables_by_source(names, old.unionByName(new), ("old", "new"), stage_dir=f"{out}/match")
    old, new = (
        standardize.grade_best(names, contenders(table)).select(
            F.col("cleaned_name").alias(f"{age}_name"),
            F.col("accepted_name").alias(f"{age}_accepted_name"),
            F.col("match_type").alias(f"{age}_match_type"),
        )
        for age, table in tables.items()
    )
    differ = old.join(new, old["old_name"].eqNullSafe(new["new_name"])).where(
        ~F.col("old_accepted_name").eqNullSafe(F.col("new_accepted_name"))
    )
    return counts.join(differ, counts["cleaned_name"].eqNullSafe(differ["old_name"])).select(
        "checklist_id",
        "cleaned_name",
        "old_accepted_name",
        "new_accepted_name",
        "old_match_type",
        "new_match_type",
        "n_records",
    )


def refreshed_resolutions(spark: SparkSession, d: str, since: str = "2025-01-01T00:00:00Z", source: str = "wcvp") -> DataFrame:
    """Resolution table of all cleaned names, built on the backbone of ``since`` and brought up to today's."""
    out, now = run_dir(spark, "refresh_resolutions"), _taxa(spark, d)
    then = backbone_at(now, read_table(spark, d, "taxa_history"), since)
    old, new = (_select_source(b, source) for b in (then, now))
    stored = refresh.build_table(_cleaned_names(spark, d), old, f"{out}/stored")
    return refresh.refresh_table(stored, new, f"{out}/refreshed")


def spelling_suggestions(spark: SparkSession, d: str, source: str = "wcvp", k: int = 2) -> DataFrame:
    """Nearest known spellings of every recorded name that the backbone doesn't have."""
    counts = reports.name_record_counts(_records(spark, d))
    return _suggest_spellings(counts, _select_source(_taxa(spark, d), source), k, run_dir(spark, "suggest_spellings"))


def authority_crosswalk(spark: SparkSession, d: str, from_source: str = "gbif", to_source: str = "wcvp") -> DataFrame:
    """Taxa of one authority mapped to those of another."""
    return backbone_qa.crosswalk(_taxa(spark, d), from_source, to_source)


# ---- records --------------------------------------------------------------------


# DuckDB SQL over the same tables: Current version of every record: highest revision, then latest arrival.
LATEST_RECORD_VERSIONS_SQL = """
SELECT record_id, checklist_id, plot_id, species_name, cover, abundance, observer,
       observed_at, ingested_at, revision
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY record_id
        ORDER BY revision DESC, ingested_at DESC, species_name DESC NULLS FIRST) AS rn
    FROM (SELECT DISTINCT * FROM checklist_records))
WHERE rn = 1
"""


def latest_record_version(spark: SparkSession, d: str) -> DataFrame:
    """Current version of every record: first deliveries, then corrections merged into their table."""
    recs = _records(spark, d)
    out = run_dir(spark, "latest_record_versions")
    first = write_table(rec_ops.merge_current(None, recs.where("revision = 1")), f"{out}/first")
    return write_table(rec_ops.merge_current(first, recs.where("not (revision <=> 1)")), f"{out}/current")


# DuckDB SQL over the same tables: Record ids held by several rows, with distinct rows, revisions and name changes.
DUPLICATE_RECORDS_SQL = """
WITH per_distinct AS (
    SELECT record_id, count(*) AS n_distinct_rows
    FROM (SELECT DISTINCT * FROM checklist_records)
    GROUP BY record_id)
SELECT r.record_id, count(*) AS n_rows, any_value(d.n_distinct_rows) AS n_distinct_rows,
       max(r.revision) AS max_revision, count(DISTINCT r.species_name) > 1 AS names_changed
FROM checklist_records r JOIN per_distinct d USING (record_id)
GROUP BY r.record_id
HAVING count(*) > 1
"""


def duplicate_records(spark: SparkSession, d: str) -> DataFrame:
    """Record ids delivered or revised more than once."""
    return rec_ops.duplicate_report(_records(spark, d))


# ---- uploads --------------------------------------------------------------------


def ingest_uploads(spark: SparkSession, d: str) -> DataFrame:
    """Parsed records of every uploaded file; malformed lines written to a quarantine."""
    out = run_dir(spark, "ingest_checklist_uploads")
    parsed = write_table(up.parse_uploads(read_table(spark, d, "checklist_uploads")), f"{out}/parsed")
    write_table(up.quarantined_lines(parsed), f"{out}/quarantine")
    return write_table(up.checklist_lines(parsed), f"{out}/records")


def upload_report(spark: SparkSession, d: str) -> DataFrame:
    """Per upload: lines parsed and quarantined."""
    return up.upload_report(up.parse_uploads(read_table(spark, d, "checklist_uploads")))


def standardized_files(spark: SparkSession, d: str) -> DataFrame:
    """Names of the original checklist files standardised, and every file exported with its own columns."""
    made = files.standardize_files(
        read_table(spark, d, "checklist_files"), read_table(spark, d, "checklists"), _taxa(spark, d), run_dir(spark, "checklist_files")
    )
    return made.records


# ---- reviews --------------------------------------------------------------------


# DuckDB SQL over the same tables: Share of accepted verdicts per automatic grade, latest decisive review per candidate.
REVIEW_GRADE_ACCURACY_SQL = """
WITH latest AS (
    SELECT response_id, verdict FROM (
        SELECT *, row_number() OVER (
            PARTITION BY response_id ORDER BY reviewed_at DESC, review_id DESC) AS rn
        FROM match_reviews WHERE verdict IN ('accepted', 'rejected'))
    WHERE rn = 1),
graded AS (
    SELECT l.verdict, CASE WHEN Overall_score IS NULL THEN 'unresolved_no_match'
         WHEN Overall_score < 0.8 THEN 'unresolved_low_score'
         WHEN Taxonomic_status = 'Accepted' THEN 'accepted_or_direct'
         WHEN Taxonomic_status = 'Synonym' AND Accepted_name IS NOT NULL THEN 'synonym_to_accepted'
         WHEN Overall_score >= 0.9 THEN 'fuzzy_auto'
         ELSE 'fuzzy_needs_review' END AS match_type
    FROM latest l JOIN scored_responses USING (response_id))
SELECT match_type, count(*) AS n_reviewed,
       count(*) FILTER (WHERE verdict = 'accepted') AS n_accepted,
       count(*) FILTER (WHERE verdict = 'accepted') / count(*) AS accepted_share
FROM graded
GROUP BY match_type
"""


def review_accuracy(spark: SparkSession, d: str) -> DataFrame:
    """Automatic grades checked against manual verdicts."""
    return saved.review_grade_accuracy(read_table(spark, d, "scored_responses"), read_table(spark, d, "match_reviews"))


def review_thresholds(spark: SparkSession, d: str) -> DataFrame:
    """Score thresholds learnt from manual verdicts."""
    return saved.learn_thresholds(read_table(spark, d, "scored_responses"), read_table(spark, d, "match_reviews"))


def reviewed_records(spark: SparkSession, d: str) -> DataFrame:
    """Every record with its final name: the saved answers corrected by the manual verdicts, written."""
    chosen = reviews.choose_reviewed(read_table(spark, d, "scored_responses"), read_table(spark, d, "match_reviews"))
    recs = _records(spark, d)
    names = raw_name_table(recs)
    final = chosen.drop("powo_uri").withColumnRenamed("cleaned_name", "_submitted")
    named = names.join(final, names["cleaned_name"].eqNullSafe(final["_submitted"]), "left").drop("_submitted")
    out = process.enrich(recs, named).select("record_id", "checklist_id", "species_name", "cleaned_name", *final.drop("_submitted").columns)
    return write_table(out, f"{run_dir(spark, 'apply_review_verdicts')}/records")


def calibrated_scores(spark: SparkSession, d: str) -> DataFrame:
    """Saved scores turned into the chance that a reviewer accepts the match; the fit to held-out verdicts is written."""
    answers, verdicts = read_table(spark, d, "scored_responses"), read_table(spark, d, "match_reviews")
    write_table(reviews.calibration_fit(answers, verdicts), f"{run_dir(spark, 'calibrate_scores')}/fit")
    return reviews.calibrate_scores(answers, verdicts)


# ---- incremental and streaming ------------------------------------------------------


def incremental_name_resolution(spark: SparkSession, d: str) -> DataFrame:
    """Resolution table brought up to date with all records, one batch per month of arrival."""
    out = run_dir(spark, "incremental_resolution")
    table = incremental.update_resolution_table(_records(spark, d), _taxa(spark, d), f"{out}/table", f"{out}/stage")
    return table.select(*incremental.TABLE_COLUMNS)


def _enrichment_stream(spark: SparkSession, d: str, out: str) -> Iterator[str]:
    """Let the records arrive part by part and enrich each, stopping the stream in between.

    Yields the folder of enriched rows after each part.
    """
    recs = _records(spark, d)
    bb = streams.prepared_backbone(_taxa(spark, d), f"{out}/backbone")
    for part in streams.in_arrival_order(recs):
        part.write.mode("append").parquet(f"{out}/arrived")
        source = streams.record_stream(spark, f"{out}/arrived", recs.schema)
        streams.start_enrichment(source, bb, f"{out}/enriched", f"{out}/checkpoint/enrich").awaitTermination()
        yield f"{out}/enriched"


def stream_enriched_records(spark: SparkSession, d: str) -> DataFrame:
    """Records enriched by the streaming job in the order of their arrival, across stops and restarts."""
    out = run_dir(spark, "stream_enrich_records")
    for enriched in _enrichment_stream(spark, d, out):
        pass
    return streams.read_enriched(spark, enriched)


def stream_checklist_grade_counts(spark: SparkSession, d: str) -> DataFrame:
    """Running record counts per checklist and grade, kept by a stateful stream as records arrive."""
    out = run_dir(spark, "stream_grade_counts")
    for enriched in _enrichment_stream(spark, d, out):
        schema = streams.read_enriched(spark, enriched).schema
        source = spark.readStream.schema(schema).parquet(f"{enriched}/data/*/*.parquet")
        streams.start_grade_counts(source, f"{out}/counts", f"{out}/checkpoint/counts").awaitTermination()
    return streams.read_grade_counts(spark, f"{out}/counts")

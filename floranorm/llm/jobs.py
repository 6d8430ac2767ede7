"""One function per corpus job, ``(spark, tables_dir) -> DataFrame``, over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floranorm.llm.decontamination import contaminated
from floranorm.llm.filter_audit import audit_orders, failure_masks, mask_counts
from floranorm.llm.language import UNDETERMINED, identify_language, learn_dictionaries
from floranorm.llm.licenses import scan_licenses
from floranorm.llm.line_quality import LEAST_CONTENT, learn_field, line_quality
from floranorm.llm.packing import pack_documents
from floranorm.llm.personal_data import KINDS, find_personal_data
from floranorm.llm.ranked_search import ranked_search
from floranorm.llm.simhash import near_duplicate_groups
from floranorm.llm.site_lines import drop_boilerplate
from floranorm.llm.urls import judge_urls
from floranorm.sources.tables import read_table

#: Language margins below this are too narrow to tell.
LEAST_MARGIN = 0.01

#: Kinds of personal data, and licence phrases, that the reports count on their own.
COUNTED_KINDS = KINDS[:4]
NAMED_LICENSES = 4

#: Texts with fewer words, or with more than this share of them in repeated windows, are not kept.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: (host, path, verdict): the rules that URLs are judged by first.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones.

    ``held_out`` marks the other quarter, on which accuracy can be measured; ``certain`` is
    false where the margin between the two best languages is too narrow.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = learn_dictionaries(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), identify_language(F.col("text"), dictionaries).alias("found")
    ).select(
        "doc_id",
        "held_out",
        F.col("found.language").alias("lang_pred"),
        F.col("found.margin").alias("score"),
        ((F.col("found.language") != UNDETERMINED) & (F.col("found.margin") >= LEAST_MARGIN)).alias("certain"),
    )


def _span_list(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the common kinds, all spans."""
    documents = read_table(spark, tables_dir, "documents")
    found = documents.select("doc_id", find_personal_data(F.col("text")).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in COUNTED_KINDS]
    common = F.filter("found", lambda s: s["kind"].isin(*COUNTED_KINDS))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_span_list(common), 256).alias("base_sha256"),
        _span_list(F.col("found")).alias("spans"),
        F.transform("found", lambda s: s["score"]).alias("scores"),
    )


def document_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    cleaned = drop_boilerplate(read_table(spark, tables_dir, "documents"), host="source")
    return cleaned.select("page.doc_id", "page.source", "text", "lines", "dropped")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed token sequences."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.drop("ids")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices of every document.

    The ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` columns count the plain names of
    the four most common licences, word for word; ``labels`` and ``score`` take in all templates.
    """
    scanned = scan_licenses(read_table(spark, tables_dir, "documents"))
    named = F.filter("places", lambda p: (p["template"] < NAMED_LICENSES) & p["whole"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return scanned.withColumn("named", named).select(
        "doc_id",
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min(F.transform("named", lambda p: p["start"])).cast("bigint").alias("first_word"),
        F.array_max(F.transform("named", lambda p: p["start"])).cast("bigint").alias("last_word"),
        labels(F.col("named")).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item's words found."""
    found = contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("document.doc_id", "item_id", "coverage")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the character model."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item, by their common terms."""
    return ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping.

    Very short and very repetitive documents fail at once; the others are kept if enough of
    their words stand on lines that a field trained on labelled documents takes for content.
    """
    documents = read_table(spark, tables_dir, "documents")
    field = learn_field(documents, read_table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = documents.select("doc_id", line_quality(F.col("text"), field).alias("found"))
    return measured.select("doc_id", "found.*").select(
        "*", failed.alias("base_failed"), (~failed & (F.col("content_share") >= LEAST_CONTENT)).alias("kept")
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes, at every place in every order, per language."""
    masks = failure_masks(read_table(spark, tables_dir, "documents"))
    return audit_orders(mask_counts(masks, read_table(spark, tables_dir, "labels")))

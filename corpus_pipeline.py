"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it kept, as a written table, and returns
documents again; the last one returns token sequences. Any stage works on an empty table
and on rows with nulls, as its operator describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floranorm.llm.decontamination import decontaminate
from floranorm.llm.jobs import LEAST_MARGIN
from floranorm.llm.language import UNDETERMINED, identify_language, learn_dictionaries
from floranorm.llm.packing import pack_documents
from floranorm.llm.simhash import one_of_each_group
from floranorm.llm.site_lines import drop_boilerplate
from floranorm.session import run_dir, write_table
from floranorm.sources.tables import read_table


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` becomes the language found."""
    dictionaries = learn_dictionaries(docs)
    columns = [F.col("found.language").alias("lang") if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns]
    return (
        docs.select(F.struct("*").alias("document"), identify_language(docs["text"], dictionaries).alias("found"))
        .where((F.col("found.language") != UNDETERMINED) & (F.col("found.margin") >= LEAST_MARGIN))
        .select(*columns)
    )


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines their source repeats; ``n_chars`` follows the text."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    cleaned = drop_boilerplate(docs, host="source")
    return cleaned.select(*(new.get(c, F.col("page")[c]).alias(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of all documents."""
    return pack_documents(docs)


STAGES = [
    ("language", with_known_language),
    ("site lines", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs

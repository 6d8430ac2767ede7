"""Licence names and notices in free text.

Every pair of neighbouring words of a text is matched with the places where a template has it.
Matches that lie on one diagonal (the same distance between place in text and place in
template) are votes for one occurrence; neighbouring diagonals are one occurrence with words
added or missing. Occurrences count if enough of the template's words are found there in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floranorm.session import run_dir, write_table

#: What is looked for: words and the label they stand for.
TEMPLATES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
    ("bsd license", "bsd"),
    ("creative commons attribution", "cc-by"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("you may not use this file except in compliance with the license", "apache"),
)

#: Share of a template's words an occurrence must hold. Templates of few words need all.
LEAST_SHARE = 0.8
#: Words that may be added or missing between two parts of one occurrence.
SLACK = 3

_NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Lower-case words: runs of letters, digits and any non-ASCII characters."""
    return F.filter(F.split(F.lower(text), _NOT_WORDS), lambda w: w != "")


def _template_pairs(spark: SparkSession, templates: tuple[tuple[str, str], ...]) -> DataFrame:
    rows = [
        (number, len(words), place, first, second)
        for number, words in enumerate(phrase.split() for phrase, _ in templates)
        for place, (first, second) in enumerate(zip(words, words[1:]))
    ]
    pairs = spark.createDataFrame(rows, "template int, size int, place int, first string, second string")
    return pairs.withColumn("pair", F.xxhash64("first", "second"))


def _words_in_order(words: Column, most: int) -> Column:
    """How many different words of a template, of ``most`` at most, an occurrence has in order.

    ``words`` are the matches ``struct<at, place>``. Of each template place, the longest chain of
    matches before it is remembered while going through the text.
    """
    # The later places first, so that a word of the text counts once.
    in_turn = F.array_sort(F.transform(words, lambda w: F.struct(w["at"].alias("at"), (-w["place"]).alias("back"))))

    def longer(chains: Column, word: Column) -> Column:
        place = -word["back"]
        return F.transform(
            chains, lambda n, before: F.when(before > place, F.greatest(n, F.get(chains, place) + 1)).otherwise(n)
        )

    return F.aggregate(in_turn, F.array_repeat(F.lit(0), most + 1), longer, F.array_max)


def license_places(matches: DataFrame, templates: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``(row, template, start, share, whole)`` of every occurrence of a template.

    ``matches`` has the word pairs of texts as ``(row, at, pair, first, second)``; ``at`` counts
    words from 0. ``whole`` occurrences have the template's words one after the other, with
    none between them.
    """
    same_words = (matches["pair"] == templates["pair"]) & (matches["first"] == templates["first"]) & (matches["second"] == templates["second"])
    votes = (
        matches.join(templates, same_words)
        .withColumn("diagonal", F.col("at") - F.col("place"))
        .groupBy("row", "template", "size", "diagonal")
        .agg(
            F.count("*").alias("votes"),
            F.min("at").alias("start"),
            F.max("at").alias("end"),
            F.collect_list(F.struct("at", "place")).alias("pairs"),
        )
        .withColumn("whole", F.col("votes") == F.col("size") - 1)
    )
    whole = votes.where("whole").select("row", "template", "start", F.lit(1.0).alias("share"), "whole")
    along = Window.partitionBy("row", "template").orderBy("start", "diagonal")
    apart = (F.abs(F.col("diagonal") - F.lag("diagonal").over(along)) > SLACK) | (
        F.col("start") - F.lag("end").over(along) > SLACK + 1
    )
    second = F.transform("pairs", lambda p: F.struct((p["at"] + 1).alias("at"), (p["place"] + 1).alias("place")))
    most = max((r["size"] for r in templates.select("size").distinct().collect()), default=0)
    merged = (
        votes.where("not whole")
        .withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("part", F.sum("apart").over(along))
        .groupBy("row", "template", "size", "part")
        .agg(F.min("start").alias("start"), F.flatten(F.collect_list(F.array_union("pairs", second))).alias("words"))
        .withColumn("share", _words_in_order(F.col("words"), most) / F.col("size"))
        .where(F.col("share") >= least_share)
        .select("row", "template", "start", "share", F.lit(False).alias("whole"))
    )
    return whole.unionByName(merged)


def scan_licenses(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """``(doc_id, n_words, places)`` of every document.

    ``places`` is an array of ``struct<start, template, label, share, whole>`` in text order, empty
    if there is none; ``template`` is the phrase's number in ``templates``, and ``whole`` tells
    whether its words stand there without others between them. A null text has no words. Repeated rows, and rows without an id, are scanned one by one.
    """
    spark = documents.sparkSession
    known = _template_pairs(spark, templates)
    # The templates are few and fixed: pairs that none of them has are left out before the join.
    pairs = [r["pair"] for r in known.select("pair").distinct().collect()]
    split = documents.select(documents[doc_id].alias("doc_id"), _words(F.coalesce(documents[text], F.lit(""))).alias("words"))
    hashed = split.withColumn("pairs", F.zip_with("words", F.expr("slice(words, 2, greatest(size(words), 1))"), lambda a, b: F.xxhash64(a, b)))
    numbered = hashed.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.filter(
            F.transform("pairs", lambda pair, at: F.when(pair.isin(pairs), at)), lambda at: at.isNotNull()
        ).alias("at"),
        "words",
    )
    scanned = write_table(
        numbered.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "n_words",
            F.transform(
                "at",
                lambda at: F.struct(at.alias("at"), F.get("words", at).alias("first"), F.get("words", at + 1).alias("second")),
            ).alias("matches"),
        ),
        run_dir(spark, "licenses"),
    )
    matches = scanned.select("row", F.inline("matches")).withColumn("pair", F.xxhash64("first", "second"))
    labels = F.array(*(F.lit(label) for _, label in templates))
    places = (
        license_places(matches, known, least_share)
        .groupBy("row")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("start", "template", F.get(labels, F.col("template")).alias("label"), "share", "whole")
                )
            ).alias("places")
        )
    )
    none = F.array().cast(places.schema["places"].dataType)
    return scanned.join(places, "row", "left").select("doc_id", "n_words", F.coalesce("places", none).alias("places"))

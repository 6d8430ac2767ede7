"""What a chain of quality filters removes, and how much of it depends on the filters' order.

Every document is tested by all filters once. The filters that it fails are a bit mask, and a
table of counts by mask answers every question about every order of the filters, so that the
orders are never run over documents.

One filter drops repeated texts. Most texts of a corpus are unique, and a counting Bloom filter
proves it for nearly all of them: a text with a cell that no other document counted has no
copy. Only what is left is compared by its full text.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floranorm.session import run_dir, write_table

#: Cells of the Bloom filter for each document, and cells that a text is counted in.
CELLS_PER_DOCUMENT = 16
HASHES = 2

#: Most bits of the filter that texts pass before they are compared (32 MB in every task). With more than some
#: hundred million repeated texts it lets unique ones through as well, and the comparison sorts them out.
FILTER_BITS = 1 << 28

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10

#: Filters by letter; the last one drops copies of documents with smaller ids.
FILTERS = "ABCDE"
REPEATED = "E"


def _bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def text_failures(text: Column) -> Column:
    """Mask of the filters that a text fails by itself.

    A: too few words. B: too few different words. C: too many capitals A-Z. D: a character of
    ``#$%&*|``. Words stand between ASCII blanks.
    """
    words = F.filter(F.split(text, "[ \t\n\x0b\f\r]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    failed = {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MOST_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return sum((F.when(c, _bit(k)).otherwise(0) for k, c in failed.items()), F.lit(0))


def _hashes(text: Column) -> list[Column]:
    return [F.xxhash64(text, F.lit(i)).alias(f"hash{i}") for i in range(HASHES)]


def possible_repeats(hashed: DataFrame) -> DataFrame:
    """Rows of ``hashed`` (``hash0`` ...) whose text may occur again; no repeated text is missed.

    The counting Bloom filter has ``CELLS_PER_DOCUMENT`` cells for each row. Each task counts the cells
    of its own rows, the shuffle adds these sketches up, and cells counted once are dropped: a
    row that has one of them is unique. The filter is a table and grows with the rows.
    """
    cells = max(1, CELLS_PER_DOCUMENT * hashed.count())
    own = [F.pmod(F.col(f"hash{i}"), F.lit(cells)) for i in range(HASHES)]
    counted = hashed.select(F.explode(F.array_distinct(F.array(*own))).alias("cell")).groupBy("cell").count()
    shared = write_table(counted.where("count > 1").select("cell"), run_dir(hashed.sparkSession, "repeated_cells"))
    for cell in own:
        hashed = hashed.join(shared, cell == shared["cell"], "left_semi")
    return hashed


def _with_known_hash(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose ``hash0`` has its bit set in a filter of those in ``known``.

    The filter is joined where the texts are, so that the others are never shuffled.
    """
    size = min(FILTER_BITS, 1 << (CELLS_PER_DOCUMENT * known.count()).bit_length())
    place = F.col("hash0").bitwiseAND(F.lit(size - 1)) + 1
    bucket, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = known.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(position).alias("bits"))
    byte = F.conv(F.hex(F.substring(F.col("bits"), (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    near = texts.join(F.broadcast(bits), bucket == F.col("bucket"))
    return near.where(F.getbit(byte, (position % 8).cast("int")) == 1).drop("bucket", "bits")


def failure_masks(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``(doc_id, part, mask)`` of every row: the filters that its whole text fails.

    A null text is empty and a null part the empty string. Rows that repeat an id are compared
    with smaller ids only, and a row without an id never counts as a copy.
    """
    folder = run_dir(documents.sparkSession, "filter_audit")
    texts = documents.select(
        documents[doc_id].alias("doc_id"),
        F.coalesce(documents[part], F.lit("")).alias("part"),
        F.coalesce(documents[text], F.lit("")).alias("text"),
    )
    marked = write_table(
        texts.select("doc_id", "part", text_failures(F.col("text")).alias("mask"), *_hashes(F.col("text"))), f"{folder}/marked"
    )
    keys = ["doc_id", *(f"hash{i}" for i in range(HASHES))]
    possible = write_table(possible_repeats(marked.where("doc_id is not null").select(*keys)).distinct(), f"{folder}/possible")
    # Whole texts move only from here on. A semi join would be pushed below the filter, to all texts.
    compared = _with_known_hash(texts.select("doc_id", "text", *_hashes(F.col("text"))), possible).join(possible, keys)
    first = compared.groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", *_hashes(F.col("text")))
    copies = write_table(possible.join(first, keys, "left_anti").withColumn("copy", F.lit(_bit(REPEATED))), f"{folder}/copies")
    return marked.join(copies, keys, "left").select(
        "doc_id", "part", F.col("mask").bitwiseOR(F.coalesce("copy", F.lit(0))).alias("mask")
    )


def mask_counts(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, n, good, toxic)``: documents, those labelled good and those labelled toxic.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Of a document labelled several times any label of 1 counts.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("quality"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    joined = masks.join(marks, masks["doc_id"] == marks["labelled"], "left")
    return joined.groupBy("part", "mask").agg(
        F.count("*").alias("n"),
        F.coalesce(F.sum("quality"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
    )


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from ``mask_counts``.

    ``kept``, ``removed``, ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing this
    filter only), ``good_lost`` and ``toxic_lost`` count documents. ``shapley`` is what the step's
    filter removes in all orders together: a document that fails ``k`` filters is removed by each of
    them in one of ``k`` orders. Without documents there are no rows.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = F.array(
        *(
            F.struct(
                F.lit(order).alias("filter_order"),
                F.lit(i + 1).alias("step"),
                F.lit(_bit(letter)).alias("own"),
                F.lit(sum(map(_bit, order[:i]))).alias("before"),
            )
            for order in orders
            for i, letter in enumerate(order)
        )
    )
    fails, earlier = F.col("mask").bitwiseAND(F.col("own")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    removed = fails & ~earlier
    totals = {
        "kept": F.when(~fails & ~earlier, F.col("n")),
        "removed": F.when(removed, F.col("n")),
        "redundant": F.when(fails & earlier, F.col("n")),
        "unique_fails": F.when(F.col("mask") == F.col("own"), F.col("n")),
        "good_lost": F.when(removed, F.col("good")),
        "toxic_lost": F.when(removed, F.col("toxic")),
        "shapley": F.when(fails, F.expr(f"n * {len(orders)} div bit_count(mask)")),
    }
    return (
        counts.select("*", F.inline(steps))
        .groupBy("part", "filter_order", "step")
        .agg(*(F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(k) for k, v in totals.items()))
    )

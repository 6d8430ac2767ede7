"""Removal of documents that hold benchmark texts.

A document is compared with the benchmark items it shares a run of words with. Greedy string
tiling covers the item with the longest runs that both have, each word used once, so passages
count in whatever order they stand.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floranorm.session import run_dir, write_table

#: Words of the shortest run that counts.
LEAST_RUN = 5
#: Share of an item's words covered by a document from which on the document is contaminated.
LEAST_COVERAGE = 0.5

#: Size of the filter through which documents' runs go before the join (1 MB). It only drops runs
#: that no item has; with very many items it drops fewer.
SEED_BITS = 1 << 23

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: ASCII letters in lower case, digits and all non-ASCII bytes stay; the rest separates words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese are written without blanks: each character is a word.
_UNSPACED = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)
#: Their punctuation, and wide forms of ASCII signs.
_WIDE_SIGNS = re.compile("[\u3000-\u3004\u3008-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def word_hashes(text: str) -> np.ndarray:
    """64-bit hash of every word, in text order; of every character in scripts without blanks."""
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \g<0> ", _WIDE_SIGNS.sub(" ", text))
    words = text.encode("utf-8", "replace").translate(_WORD_BYTES).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` words; none if there are fewer."""
    if len(words) < length:
        return words[:0]
    n = len(words) - length + 1
    rolled = words[:n].copy()
    for i in range(1, length):
        rolled *= _BASE
        rolled += words[i : i + n]
    return rolled


def _free_runs(words: np.ndarray, used: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``length`` words without a used one."""
    before = np.r_[0, np.cumsum(used)]
    starts = np.flatnonzero(before[length:] == before[:-length])
    return starts, run_hashes(words, length)[starts]


def covered_share(document: np.ndarray, item: np.ndarray, least_run: int = LEAST_RUN) -> float:
    """Share of the item's words that greedy string tiling finds in the document.

    The longest run of unused words that both have is marked as used in both, again and again,
    until none of ``least_run`` words is left. Its length is found by bisection: where both
    share a run, they share all shorter ones in it. An item with fewer words is sought as a whole.
    """
    if not len(item):
        return 0.0
    least_run = min(least_run, len(item))
    used_document, used_item = np.zeros(len(document), bool), np.zeros(len(item), bool)
    longest = min(len(document), len(item))
    while longest >= least_run:
        low, high, match = least_run, longest, None
        while low <= high:
            middle = (low + high) // 2
            starts, runs = _free_runs(item, used_item, middle)
            others, hashes = _free_runs(document, used_document, middle)
            shared = np.flatnonzero(np.isin(runs, hashes))
            if len(shared):
                first = shared[0]
                match = starts[first], others[np.flatnonzero(hashes == runs[first])[0]], middle
                low = middle + 1
            else:
                high = middle - 1
        if match is None:
            break
        at, there, longest = match
        used_item[at : at + longest] = True
        used_document[there : there + longest] = True
    return float(used_item.mean())


def _item_seeds(text: Column, least_run: int) -> Column:
    """``struct<length, seeds>``: hashes of all runs of an item, or of the whole item if it is shorter."""

    @F.pandas_udf("length int, seeds array<bigint>")
    def seeds(texts: pd.Series) -> pd.DataFrame:
        words = [word_hashes(t) for t in texts]
        lengths = [min(least_run, len(w)) for w in words]
        runs = [run_hashes(w, n).view(np.int64) if n else [] for w, n in zip(words, lengths)]
        return pd.DataFrame({"length": pd.Series(lengths, dtype="int32"), "seeds": pd.Series(runs, dtype=object)})

    return seeds(text)


def _seeds(text: Column, lengths: list[int], wanted: bytes) -> Column:
    """Different hashes of all runs of these lengths in a text whose bit is set in ``wanted``."""

    @F.pandas_udf("array<bigint>")
    def seeds(texts: pd.Series) -> pd.Series:
        bits = np.frombuffer(wanted, np.uint8)

        def of(text: str | None) -> np.ndarray:
            words, found = word_hashes(text or ""), [np.zeros(0, np.uint64)]
            for length in lengths:
                runs = run_hashes(words, length)
                place = runs & np.uint64(SEED_BITS - 1)
                found.append(runs[(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)])
            return np.unique(np.concatenate(found)).view(np.int64)

        return pd.Series([of(t) for t in texts], dtype=object)

    return seeds(text)


def _seed_bits(seeds: DataFrame) -> bytes:
    """A bit for the lowest part of every seed: ``SEED_BITS`` bits, however many seeds there are."""
    place = F.col("seed").bitwiseAND(F.lit(SEED_BITS - 1)) + 1
    chunks = seeds.groupBy(F.bitmap_bucket_number(place).alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    bits = np.zeros(SEED_BITS // 8, np.uint8)
    for row in chunks.collect():
        start = (row["chunk"] - 1) * len(row["bits"])
        bits[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits.tobytes()


def _rarest_runs(item_runs: DataFrame, found: DataFrame, least_coverage: float) -> DataFrame:
    """``(item, seed)``: the runs of each item by which documents are looked up.

    A covered share of ``least_coverage`` takes a certain number of the item's runs, counted by their
    places. One fewer than that many can be left out and any such document still has another one, so
    the runs that most texts in ``found`` have are left out.
    """
    n_words = F.size("seeds") + F.col("length") - 1
    needed = F.ceil(F.ceil(n_words * F.lit(least_coverage) - F.lit(1e-9)) / F.col("length"))
    places = item_runs.select("item", needed.alias("needed"), F.posexplode("seeds").alias("place", "seed"))
    counts = found.groupBy("seed").agg(F.count(F.lit(1)).alias("n_texts"))
    commonest = Window.partitionBy("item").orderBy(F.desc("n_texts"), "seed", "place")
    return places.join(counts, "seed").withColumn("rank", F.row_number().over(commonest)).where(F.col("rank") >= F.col("needed")).select("item", "seed").distinct()


def _coverage(text: Column, item: Column, least_run: int) -> Column:
    @F.pandas_udf("double")
    def coverage(texts: pd.Series, items: pd.Series) -> pd.Series:
        pairs = zip(texts, items)
        return pd.Series([covered_share(word_hashes(t), word_hashes(i), least_run) for t, i in pairs], dtype=float)

    # Or else the filter on the share would compare every pair a second time.
    return coverage.asNondeterministic()(text, item)


def contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    least_run: int = LEAST_RUN,
    least_coverage: float = LEAST_COVERAGE,
) -> DataFrame:
    """``(document, item_id, coverage)``: each document with each benchmark item it holds.

    ``document`` is a struct with all columns as given. Candidates are documents and items
    that share one of the item's rarer runs of ``least_run`` words, or all words of a shorter item; both sides of that
    join are plain tables, so Spark broadcasts the benchmark only if it is small. Null and empty texts match nothing. Repeated rows each get their own.
    """
    folder = run_dir(documents.sparkSession, "contaminated")
    items = benchmark.where(benchmark[item_text].isNotNull()).select(
        benchmark[item_id].alias("item_id"), benchmark[item_text].alias("item_text")
    )
    item_runs = write_table(
        items.select("item_text")
        .distinct()
        .select(F.xxhash64("item_text").alias("item"), _item_seeds(F.col("item_text"), least_run).alias("runs"))
        .select("item", "runs.*"),
        f"{folder}/runs",
    )
    lengths = sorted(r["length"] for r in item_runs.where("length > 0").select("length").distinct().collect())
    bits = _seed_bits(item_runs.select(F.explode("seeds").alias("seed")))
    key = F.xxhash64(documents[text])
    found = write_table(
        documents.select(key.alias("key"), F.explode(_seeds(documents[text], lengths, bits)).alias("seed")), f"{folder}/found"
    )
    candidates = write_table(
        found.join(_rarest_runs(item_runs, found, least_coverage), "seed").select("key", "item").distinct(), f"{folder}/candidates"
    )
    texts = documents.where(documents[text].isNotNull()).select(
        F.struct("*").alias("document"), documents[text].alias("text"), key.alias("key")
    )
    return (
        texts.join(candidates, "key")
        .join(items.withColumn("item", F.xxhash64("item_text")), "item")
        .withColumn("coverage", _coverage(F.col("text"), F.col("item_text"), least_run))
        .where(F.col("coverage") >= least_coverage)
        .select("document", "item_id", "coverage")
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, text: str = "text", **settings) -> DataFrame:
    """The documents that hold no benchmark item, with their columns; see ``contaminated``."""
    held = contaminated(documents, benchmark, text, **settings)
    texts = write_table(
        held.select(F.xxhash64(F.col("document")[text]).alias("key")).distinct(),
        run_dir(documents.sparkSession, "contaminated_texts"),
    )
    # A null text has a hash too, but is never among the contaminated ones' texts.
    return documents.join(texts, F.xxhash64(documents[text]) == texts["key"], "left_anti")

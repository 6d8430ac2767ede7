"""Ranked lexical search with block maxima.

Documents are indexed in shards. A shard keeps, for each term, packed postings in blocks of
neighbouring documents and the greatest impact in each block. A query is answered by MaxScore:
terms whose bounds together can't reach the current tenth best score are not essential, so
only documents with an essential term are looked at, and block maxima turn most of them away
before the other terms' postings are unpacked. The best of each shard are merged at the end.

Scores are whole numbers, so every shard layout gives the same ranking. A document's impact for a
term that occurs ``tf`` times is ``(10**9 * tf) // (1000 * tf + 8 * m)``, where ``m = 10 + 90 * n * N // L``
grows with its number of terms ``n`` relative to the mean ``L / N``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floranorm.session import run_dir, write_table

TOP = 10
#: Documents of a shard and of a block; a shard also ends after so many postings.
SHARD_DOCUMENTS = 8192
BLOCK_DOCUMENTS = 256
SHARD_POSTINGS = 4_000_000
#: Queries answered in one pass over the documents; more take further passes.
QUERIES_AT_ONCE = 20_000

#: Characters between terms: all of ASCII but letters and digits.
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def text_terms(text: str | None) -> list[bytes]:
    """Terms of a text in order: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_FOLDED).split()


@dataclass(frozen=True)
class CorpusSize:
    """Documents with a term, and terms of all documents."""

    documents: int
    terms: int

    def length_norm(self, n: np.ndarray) -> np.ndarray:
        return 10 + 90 * n * self.documents // max(1, self.terms)

    def weight(self, holding: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))


def corpus_size(documents: DataFrame, text: str = "text") -> CorpusSize:
    """Count documents and terms over all whole texts."""
    n = documents.select(F.regexp_count(documents[text], F.lit(_TERM)).alias("n"))
    row = n.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    return CorpusSize(row["documents"], row["terms"])


def _impacts(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    return 10**9 * tf // (1000 * tf + 8 * norm)


def _pack(ids: list[int], lengths: list[int], docs: list[int], terms: list[int], tfs: list[int], names: list[bytes], size: CorpusSize) -> dict:
    """One shard as a row: postings by term and document, block limits and block maxima."""
    norm = size.length_norm(np.array(lengths, np.int64))
    doc, term, tf = np.array(docs, np.int64), np.array(terms, np.int64), np.array(tfs, np.int64)
    order = np.argsort(term, kind="stable")
    doc, term, tf = doc[order], term[order], tf[order]
    blocks = (len(ids) - 1) // BLOCK_DOCUMENTS + 1
    cell = term * blocks + doc // BLOCK_DOCUMENTS
    maxima = np.zeros(len(names) * blocks, np.int32)
    if len(cell):
        first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
        maxima[cell[first]] = np.maximum.reduceat(_impacts(tf, norm[doc]), first)
    width = 1 if not len(tf) or tf.max() < 1 << 8 else 4
    return {
        "ids": np.array(ids, np.int64).tobytes(),
        "norms": norm.tobytes(),
        "terms": [name.decode("utf-8") for name in names],
        "holding": np.bincount(term, minlength=len(names)).tolist(),
        "limits": np.searchsorted(cell, np.arange(len(maxima) + 1)).astype(np.int32).tobytes(),
        "maxima": maxima.tobytes(),
        "docs": doc.astype(np.uint16).tobytes(),
        "tfs": tf.astype(f"u{width}").tobytes(),
        "tf_bytes": width,
    }


_SHARD = (
    "ids binary, norms binary, terms array<string>, holding array<bigint>, limits binary, maxima binary, "
    "docs binary, tfs binary, tf_bytes int"
)


def index_shards(documents: DataFrame, size: CorpusSize, wanted: set[bytes], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Index the ``wanted`` terms of every whole text; one row per shard.

    Documents without any of these terms, or without an id, can't be found and take no room.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def fresh() -> tuple[list, list, list, list, list, dict]:
            return [], [], [], [], [], {}

        ids, lengths, docs, terms, tfs, known = fresh()
        for batch in batches:
            for number, value in zip(batch["doc_id"], batch["text"]):
                words = text_terms(value)
                counts = Counter(filter(wanted.__contains__, words))
                if not counts:
                    continue
                docs.extend([len(ids)] * len(counts))
                terms.extend([known.setdefault(t, len(known)) for t in counts])
                tfs.extend(counts.values())
                ids.append(number)
                lengths.append(len(words))
                if len(ids) == SHARD_DOCUMENTS or len(docs) >= SHARD_POSTINGS:
                    yield pd.DataFrame([_pack(ids, lengths, docs, terms, tfs, list(known), size)])
                    ids, lengths, docs, terms, tfs, known = fresh()
        if ids:
            yield pd.DataFrame([_pack(ids, lengths, docs, terms, tfs, list(known), size)])

    named = documents.select(documents[doc_id].cast("bigint").alias("doc_id"), documents[text].alias("text"))
    return named.where("doc_id is not null and text is not null").mapInPandas(build, _SHARD)


class Shard:
    """An index row, ready to be searched."""

    def __init__(self, row) -> None:
        self.ids, self.norms = np.frombuffer(row.ids, np.int64), np.frombuffer(row.norms, np.int64)
        self.places = {t: i for i, t in enumerate(row.terms)}
        self.blocks = (len(self.ids) - 1) // BLOCK_DOCUMENTS + 1
        self.limits = np.frombuffer(row.limits, np.int32)
        self.maxima = np.frombuffer(row.maxima, np.int32).reshape(-1, self.blocks)
        self.docs, self.tfs = np.frombuffer(row.docs, np.uint16), np.frombuffer(row.tfs, f"u{row.tf_bytes}")

    def _unpack(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        docs = self.docs[start:end]
        return docs, _impacts(self.tfs[start:end].astype(np.int64), self.norms[docs])

    def best(self, query: list[tuple[str, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, scores)`` of all documents that score ``least`` or more, which must be positive."""
        held = [(self.places[t], w) for t, w in query if t in self.places]
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        if not held:
            return nothing
        place, weight = np.array(held, np.int64).T
        bounds = self.maxima[place] * weight[:, None]
        order = np.argsort(-bounds.max(axis=1), kind="stable")
        place, weight, bounds = place[order], weight[order], bounds[order]
        # What the terms from each one on can add, at most: anywhere, and in each block.
        anywhere = np.cumsum(bounds.max(axis=1)[::-1])[::-1]
        rest = np.concatenate((np.cumsum(bounds[::-1], axis=0)[::-1], np.zeros((1, self.blocks), np.int64)))
        essential = int(np.count_nonzero(anywhere >= least))
        if not essential:
            return nothing
        scores = np.zeros(len(self.ids), np.int64)
        for p, w in zip(place[:essential].tolist(), weight[:essential].tolist()):
            docs, impacts = self._unpack(self.limits[p * self.blocks], self.limits[(p + 1) * self.blocks])
            scores[docs] += w * impacts
        found = np.flatnonzero(scores)
        found = found[scores[found] + rest[essential][found // BLOCK_DOCUMENTS] >= least]
        for i in range(essential, len(place)):
            if not len(found):
                return nothing
            for block in np.unique(found // BLOCK_DOCUMENTS).tolist():
                cell = place[i] * self.blocks + block
                docs, impacts = self._unpack(self.limits[cell], self.limits[cell + 1])
                scores[docs] += weight[i] * impacts
            found = found[scores[found] + rest[i + 1][found // BLOCK_DOCUMENTS] >= least]
        return self.ids[found], scores[found]


def _first(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def search_shards(shards: DataFrame, queries: dict[int, list[tuple[str, int]]], top: int = TOP) -> DataFrame:
    """``(query, doc_id, score)``: the best of what each task holds, ``top`` per query at most.

    ``queries`` gives each query's terms with their weights. A task carries its best scores from shard
    to shard, so that later shards are searched with a high bar.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {q: (np.empty(0, np.int64), np.empty(0, np.int64)) for q in queries}
        for batch in batches:
            for row in batch.itertuples():
                shard = Shard(row)
                for q, terms in queries.items():
                    ids, scores = best[q]
                    more, points = shard.best(terms, int(scores[-1]) if len(ids) == top else 1)
                    if len(more):
                        best[q] = _first(np.concatenate((ids, more)), np.concatenate((scores, points)), top)
        for q, (ids, scores) in best.items():
            if len(ids):
                yield pd.DataFrame({"query": q, "doc_id": ids, "score": scores})

    return shards.mapInPandas(search, "query bigint, doc_id bigint, score bigint")


def query_terms(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``(item_id, terms)``: the different terms of each item.

    Rows that repeat an id are one item with the terms of all of them. Items without a term are left out.
    """
    lower = F.translate(items[text], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = items.select(items[item_id].alias("item_id"), F.explode(F.regexp_extract_all(lower, F.lit(_TERM), 0)).alias("term"))
    return found.groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def ranked_search(
    documents: DataFrame,
    items: DataFrame,
    top: int = TOP,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    queries_at_once: int = QUERIES_AT_ONCE,
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best documents for every item.

    Every whole text is searched. Equal scores are ranked by ascending ``doc_id``; only scores above 0
    count, so an item may have fewer documents or none. A document that is listed twice is ranked twice.
    Items are answered in blocks of about ``queries_at_once``, each with one pass over the texts.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "ranked_search")
    asked = write_table(query_terms(items, item_id, item_text), f"{folder}/items")
    size = corpus_size(documents, text)
    blocks = -(-asked.count() // queries_at_once) if size.terms else 0
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        wanted = {t.encode("utf-8") for r in rows for t in r["terms"]}
        shards = write_table(index_shards(documents, size, wanted, doc_id, text), f"{folder}/shards{block}")
        counts = shards.select(F.inline(F.arrays_zip("terms", "holding"))).groupBy("terms").agg(F.sum("holding").alias("holding"))
        weights = {r["terms"]: size.weight(r["holding"]) for r in counts.collect()}
        queries = {i: [(t, weights[t]) for t in r["terms"] if weights.get(t)] for i, r in enumerate(rows)}
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query bigint, item_id {asked.schema['item_id'].dataType.simpleString()}")
        found.append(write_table(search_shards(shards, queries, top).join(names, "query"), f"{folder}/found{block}"))
    if not found:
        kind = asked.schema["item_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")

"""Packing of token sequences with balanced attention cost.

Attention costs grow with the square of a document's length, so sequences of equal length can
differ much in work. Pieces are placed from long to short, each into the sequence with the
lowest estimated cost among those that still have room for it.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

SEQUENCE_TOKENS = 2048
#: Tokens packed together: the memory of a task, whatever the number of documents.
GROUP_TOKENS = 1 << 20
#: Estimated cost of a piece of n tokens: n + n * n / ATTENTION_TOKENS.
ATTENTION_TOKENS = 1024

#: Pieces of words whose ids a worker remembers before it starts anew.
REMEMBERED_PIECES = 200_000

#: Texts of ASCII and Latin-1 letters, digits and signs but the apostrophe, which joins letters.
_PLAIN = re.compile("[\n !-&(-~À-ÖØ-öø-ÿ]*")
_LETTERS = re.compile("[a-zß-öø-ÿ]+")
_PIECES = re.compile("[a-zß-öø-ÿ]+|[^a-zß-öø-ÿ\n ]+")
_BYTE_LETTERS = {
    ord(c): ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0]
    for c in map(chr, range(0xDF, 0x100))
    if c.isalpha()
}

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids array<int>, ids_crc32 bigint, "
    "doc_tokens bigint, sequence_id bigint, offset bigint, sequence_tokens bigint"
)


class WordTokens(dict):
    """Token ids of whole texts, looked up piece by piece.

    For tokenizers that lower-case, drop white space and split letters from punctuation, as
    ``word_bpe_49k.json`` does: a text's ids are then those of its runs of letters and of
    signs in turn. Words with characters for which this may not hold are looked up whole.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if _LETTERS.fullmatch(piece):
            # Letters need no splitting: they go to the merges directly, spelt as the model spells bytes.
            ids = [t.id for t in self.merge(piece.translate(_BYTE_LETTERS))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        found = self[piece] = array("I", ids).tobytes()
        return found

    def ids(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        if _PLAIN.fullmatch(text) and "<|" not in text:
            pieces = _PIECES.findall(text.lower())
        else:
            pieces = []
            for word in re.split("[ \n]+", text):
                plain = _PLAIN.fullmatch(word) and "<|" not in word
                pieces += _PIECES.findall(word.lower()) if plain else [word]
        return b"".join(map(self.__getitem__, pieces))


@cache
def _word_tokens(tokenizer_file: str) -> WordTokens:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return WordTokens(tokenizer_file)


def sequence_sizes(total: int, size: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of the sequences that hold ``total`` tokens without any padding.

    Full sequences first; what is left over fills shorter ones whose lengths are powers of two.
    """
    left = total % size
    return [size] * (total // size) + [1 << b for b in reversed(range(left.bit_length())) if left >> b & 1]


def pack(lengths: list[int], sizes: list[int], attention: int = ATTENTION_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths into sequences of the given sizes.

    The lengths must add up to the sizes. Returns ``(document, start, length, sequence,
    offset)`` of every piece. A document is cut where it is longer than any room left; the
    first part fills the roomiest sequence and the rest waits its turn by length.
    """
    room = np.array(sizes, dtype=np.int64)
    cost = np.zeros(len(sizes))
    sizes_left = room.copy()
    waiting = [(-n, d, 0) for d, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    pieces = []
    while waiting:
        n, document, start = heapq.heappop(waiting)
        n = -n
        best = int(np.argmin(np.where(sizes_left >= n, cost, np.inf)))
        if sizes_left[best] < n:
            best = int(np.argmax(sizes_left))
            take = int(sizes_left[best])
            heapq.heappush(waiting, (take - n, document, start + take))
            n = take
        pieces.append((document, start, n, best, int(room[best] - sizes_left[best])))
        sizes_left[best] -= n
        cost[best] += n + n * n / attention
    return pieces


def pack_documents(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer_file: str | None = None,
    end_token: int = 1,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Token sequences of all documents, one row per piece of a document.

    A document's tokens are those of its whole text followed by ``end_token``; a null or empty
    text has only that one. ``start`` counts the document's tokens before the piece, ``offset``
    those before it in its sequence, ``sequence_tokens`` all tokens of that sequence. Rows
    with the same or a null id are packed as documents of their own.

    Each task packs its own documents in groups of about ``group_tokens`` tokens, so nothing is
    shuffled and no group grows with the data. Every group but the last of a task fills its
    sequences to the last token: the document that crosses the border goes on in the next.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    group_tokens = max(1, group_tokens // sequence_tokens) * sequence_tokens
    end = np.array([end_token], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(tokenizer_file)
        next_sequence = TaskContext.get().partitionId() << 40
        group: list[tuple[int | None, bytes, int, int]] = []  # id, tokens, tokens before them, tokens of the document
        held = 0

        def emit() -> pa.RecordBatch:
            nonlocal next_sequence
            sizes = sequence_sizes(held, sequence_tokens)
            rows = []
            for d, start, n, sequence, offset in pack([len(g[1]) // 4 for g in group], sizes):
                key, tokens, before, total = group[d]
                ids = tokens[4 * start : 4 * (start + n)]
                rows.append((key, before + start, n, ids, zlib.crc32(ids), total, next_sequence + sequence, offset, sizes[sequence]))
            next_sequence += len(sizes)
            columns = list(zip(*rows))
            ends = np.cumsum([0, *columns[2]], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(columns[3]), "<i4"))
            names = [c.split()[0] for c in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays(
                [ids if k == 3 else pa.array(c, pa.int64()) for k, c in enumerate(columns)], names
            )

        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                tokens = words.ids(value.as_py() or "") + end
                total, before = len(tokens) // 4, 0
                while held + total - before >= group_tokens:
                    take = group_tokens - held
                    group.append((key.as_py(), tokens[4 * before : 4 * (before + take)], before, total))
                    held, before = group_tokens, before + take
                    yield emit()
                    group, held = [], 0
                if before < total:
                    group.append((key.as_py(), tokens[4 * before :], before, total))
                    held += total - before
        if group:
            yield emit()

    chosen = documents.select(documents[doc_id].cast("bigint").alias("doc_id"), documents[text].alias("text"))
    return chosen.mapInArrow(packed, PIECES)

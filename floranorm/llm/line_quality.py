"""Quality of documents by labelling their lines as content or boilerplate.

A linear-chain conditional random field scores every line by its looks and every pair of
neighbouring lines by their labels; the Viterbi path is the best labelling of the whole text. A
document is kept for its share of content. The field is trained here on documents labelled good
or bad: their lines count as content or boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bounds of the training sample: documents of each label, and characters taken of each.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARS = 20_000
#: Lines of the chains that the field is trained on; longer texts make several.
CHAIN_LINES = 32

#: Share of words on content lines that a document needs.
LEAST_CONTENT = 0.5

#: Words of the windows that count as repeated passages.
WINDOW = 8

_BLANKS = b" \t\n\x0b\f\r"
_BLANK, _CAPITAL, _SYMBOL, _MARK, _DIGIT = 1, 2, 4, 8, 16
_CLASSES = np.zeros(256, np.uint8)
for _bytes, _class in (
    (_BLANKS, _BLANK),
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _CAPITAL),
    (b"#*$%&|<>", _SYMBOL | _MARK),
    (b"!=_{}[]\\/~^@+", _MARK),
    (b"0123456789", _DIGIT),
):
    _CLASSES[np.frombuffer(_bytes, np.uint8)] |= _class


@dataclass(frozen=True)
class TextLines:
    """A text's words and lines, and what a line looks like in numbers."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    line_words: np.ndarray
    features: np.ndarray


def _words_in_repeated_windows(words: np.ndarray, size: int) -> int:
    """Words that stand in a window of ``size`` words found at least twice."""
    windows = len(words) - size + 1
    if windows < 2:
        return 0
    mixed = (words + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    hashes = np.zeros(windows, np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(0x94D049BB133111EB) + mixed[i : i + windows]
    ordered = np.sort(hashes)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(hashes, repeated))
    edges[starts] += 1
    edges[starts + size] -= 1
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def read_lines(text: str) -> TextLines:
    """Count and measure the lines of a whole text; words stand between ASCII blanks."""
    data = text.encode("utf-8", "replace")
    raw = np.frombuffer(data + b"\n", np.uint8)
    classes = _CLASSES[raw]
    blank = (classes & _BLANK) != 0
    ends = np.flatnonzero(raw == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    begins = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    line_words = np.diff(np.concatenate(([0], np.searchsorted(begins, ends))))

    seen: dict[bytes, int] = {}
    words = np.fromiter(map(seen.setdefault, data.split(), count()), np.int64, len(begins))

    def per_line(mask: int) -> np.ndarray:
        return np.add.reduceat((classes & mask) != 0, starts, dtype=np.int64)

    earlier: set[bytes] = set()
    again = np.zeros(len(ends), bool)
    for i in np.flatnonzero(line_words):
        line = data[starts[i] : ends[i]]
        again[i] = line in earlier
        earlier.add(line)

    line_of = np.repeat(np.arange(len(ends)), line_words)
    different = np.bincount(np.unique(line_of * (len(words) + 1) + words) // (len(words) + 1), minlength=len(ends))
    size = np.maximum(1, ends - starts - per_line(_BLANK) + 1)
    some = np.maximum(1, line_words)
    features = np.column_stack(
        (
            np.ones(len(ends)),
            np.minimum(1, 4 * per_line(_MARK) / size),
            np.minimum(1, 2 * per_line(_CAPITAL) / size),
            np.minimum(1, 4 * per_line(_DIGIT) / size),
            np.where(line_words > 3, 1 - different / some, 0),
            np.minimum(1, np.log1p(line_words) / 6),
            line_words < 4,
            again,
        )
    )
    return TextLines(
        n_words=len(words),
        word_chars=len(text) - sum(text.count(chr(b)) for b in _BLANKS),
        n_symbols=int(np.count_nonzero(classes & _SYMBOL)),
        n_dup_lines=int(again.sum()),
        n_repeat_words=_words_in_repeated_windows(words, WINDOW),
        line_words=line_words,
        features=features,
    )


@dataclass(frozen=True)
class LineField:
    """Weights of a line's features for content, and of (label, next label) pairs."""

    weights: np.ndarray
    transitions: np.ndarray

    def content_lines(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labelling of a text's lines, true for content (Viterbi)."""
        (bad_bad, bad_good), (good_bad, good_good) = self.transitions.tolist()
        bad, good = 0.0, 0.0
        # Whether the line before was content, if this one is boilerplate and if it is content.
        before = []
        for i, score in enumerate((features @ self.weights).tolist()):
            if i:
                before.append((good + good_bad > bad + bad_bad, good + good_good > bad + bad_good))
                bad, good = max(bad + bad_bad, good + good_bad), max(bad + bad_good, good + good_good)
            good += score
        labels = [good >= bad]
        for choice in reversed(before):
            labels.append(choice[labels[-1]])
        return np.array(labels[::-1])


def train_field(texts: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, rate: float = 0.2, penalty: float = 1e-3) -> LineField:
    """Fit a field to ``(features, labels)`` of each text by gradient ascent on the likelihood.

    Gradients are the difference of observed and expected counts; the latter come from a forward
    and a backward pass over all texts at once.
    """
    longest, width = max(len(y) for _, y in texts), texts[0][0].shape[1]
    features, labels = np.zeros((longest, len(texts), width)), np.zeros((longest, len(texts)), int)
    there = np.zeros((longest, len(texts)), bool)
    for i, (x, y) in enumerate(texts):
        features[: len(y), i], labels[: len(y), i], there[: len(y), i] = x, y, True
    pairs = there[1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[:-1][pairs], labels[1:][pairs]), 1)
    point = np.zeros(width + 4)
    speed, spread = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        transitions = point[width:].reshape(2, 2)
        scores = np.stack((np.zeros(labels.shape), features @ point[:width]), axis=-1)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            moved = np.logaddexp.reduce(forward[t - 1][:, :, None] + transitions, axis=1) + scores[t]
            forward[t] = np.where(there[t][:, None], moved, forward[t - 1])
        for t in range(longest - 2, -1, -1):
            moved = np.logaddexp.reduce(transitions + (scores[t + 1] + backward[t + 1])[:, None, :], axis=2)
            backward[t] = np.where(there[t + 1][:, None], moved, 0)
        total = np.logaddexp.reduce(forward[-1], axis=-1)
        content = np.exp(forward[..., 1] + backward[..., 1] - total)
        both = forward[:-1, :, :, None] + transitions + (scores[1:] + backward[1:])[:, :, None, :] - total[:, None, None]
        gradient = np.concatenate(
            (
                np.einsum("tdf,td->f", features, np.where(there, labels - content, 0)),
                (seen - np.exp(both[pairs]).sum(axis=0)).ravel(),
            )
        ) / there.sum() - penalty * point
        speed, spread = 0.9 * speed + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        point = point + rate * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineField(point[:width], point[width:].reshape(2, 2))


def learn_field(
    documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS
) -> LineField | None:
    """Train on at most ``sample`` good and ``sample`` bad documents, and ``chars`` characters of each.

    ``labels`` has ``doc_id`` and ``quality``, 1 or 0; documents are chosen by a hash of their id. None if
    either label has no text.
    """
    marked = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    by_hash = marked.orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = by_hash.where("quality = 0").limit(sample).unionByName(by_hash.where("quality = 1").limit(sample))
    texts = documents.where("text is not null").select("doc_id", F.substring("text", 1, chars).alias("text"))
    # Ids are unique in all but faulty tables; the limit holds for those too.
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").limit(2 * sample).collect()
    found = []
    for row in rows:
        lines = read_lines(row["text"])
        looks = lines.features[lines.line_words > 0]
        for start in range(0, len(looks), CHAIN_LINES):
            chain = looks[start : start + CHAIN_LINES]
            found.append((chain, np.full(len(chain), row["quality"])))
    return train_field(found) if len({y[0] for _, y in found}) == 2 else None


def line_quality(text: Column, field: LineField | None) -> Column:
    """Counts of every whole text and its ``content_share``: the share of words on content lines.

    ``struct<n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words: bigint, content_share: double>``.
    Lines without words get no label. A null text has no words; its share, as that of any text
    without words, is 0. Without a field every line counts as content.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.pandas_udf(", ".join(f"{c} bigint" for c in counts) + ", content_share double")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def measure(value: str | None) -> tuple:
            lines = read_lines(value or "")
            filled = lines.line_words > 0
            share = float(lines.n_words > 0)
            if field and lines.n_words:
                share = float(lines.line_words[filled][field.content_lines(lines.features[filled])].sum() / lines.n_words)
            return *(getattr(lines, c) for c in counts), share

        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=[*counts, "content_share"])

    return measured(text)

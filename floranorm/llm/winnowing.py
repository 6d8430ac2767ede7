"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed; of every ``window`` consecutive hashes the
smallest is kept, the rightmost one among equals. Two texts that share a passage of at least
``gram + window - 1`` characters therefore share at least one kept hash, and the kept
positions say where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 16
#: Small, so that short texts share a hash too: three quarters of 31 characters are a run that is sure to.
WINDOW = 8

_BASE = 0x9E3779B97F4A7C15  # odd multiplier of the rolling hash
_MIX = 0xD6E8FEB86659FD93
_WORD = (1 << 64) - 1
_LOW = np.uint64(0xFFFFFFFF)


def gram_hashes(text: str, gram: int = GRAM) -> np.ndarray:
    """32-bit hash of every run of ``gram`` code points; of the whole text if it is shorter."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if not len(points):
        return points
    gram = min(gram, len(points))
    # Hashes of runs of 1, 2, 4, ... code points; those in the binary form of ``gram`` are joined.
    piece, span, power = points + np.uint64(1), 1, _BASE
    whole, covered = None, 0
    while True:
        if gram & span:
            n = len(points) - covered - span + 1
            if whole is None:
                whole = piece
            else:
                whole = whole[:n] * np.uint64(power) + piece[covered : covered + n]
            covered += span
        if covered == gram:
            break
        piece = piece[:-span] * np.uint64(power) + piece[span:]
        span, power = span * 2, power * power & _WORD
    return (whole * np.uint64(_MIX)) >> np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes kept of ``text``, in text order; none of an empty text."""
    hashes = gram_hashes(text, gram)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Hash first, then position from the right: the smallest value is the rightmost minimum.
    keys = (hashes << np.uint64(32)) | (_LOW - np.arange(len(hashes), dtype=np.uint64))
    window, span, least = min(window, len(keys)), 1, keys
    while span * 2 <= window:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < window:
        rest = window - span
        least = np.minimum(least[:-rest], least[rest:])
    kept = least[np.r_[True, least[1:] != least[:-1]]]
    return (_LOW - (kept & _LOW)).astype(np.int64), (kept >> np.uint64(32)).astype(np.int64)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two texts' kept hashes (Dice coefficient of the sets); 1 if both are empty."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) + len(b):
        return 1.0
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b))


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """``array<struct<position bigint, hash bigint>>`` kept of every whole text (null: none)."""

    @F.pandas_udf("array<struct<position: bigint, hash: bigint>>")
    def kept(texts: pd.Series) -> pd.Series:
        found = (winnow(t or "", gram, window) for t in texts)
        return pd.Series([[{"position": int(p), "hash": int(h)} for p, h in zip(*x)] for x in found])

    return kept(text)


def _hex(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def compare_fingerprints(text: Column, other: Column, third: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Fingerprints of a text and of a second one, and how much the text resembles both others.

    Returns ``struct<fingerprint, other_fingerprint, near_other, near_third>``. A fingerprint
    is written as eight hexadecimal digits for each kept hash, in text order: equal texts
    have equal fingerprints, and that of an empty or null text is the empty string.
    """

    @F.pandas_udf("fingerprint string, other_fingerprint string, near_other double, near_third double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = []
            for texts in zip(*columns):
                a, b, c = (winnow(t or "", gram, window)[1] for t in texts)
                rows.append((_hex(a), _hex(b), resemblance(a, b), resemblance(a, c)))
            yield pd.DataFrame(rows, columns=["fingerprint", "other_fingerprint", "near_other", "near_third"])

    return compare(text, other, third)

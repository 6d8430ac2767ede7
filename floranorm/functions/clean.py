"""Cleaning of free-text species names.

All patterns are Java regular expressions evaluated inside the JVM by
``regexp_replace``; nothing leaves whole-stage code generation. ``(?U)`` makes ``\\s``,
``\\w`` and ``\\b`` Unicode-aware, so no-break spaces and accented letters behave like
their ASCII counterparts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode white space (space, tab, newline, no-break space, other separators).
WHITESPACE = r"(?U)\s+"

# Identification qualifiers removed from names: the words cf, aff, nr, sp, spp, group
# and gr in any case, with a following dot only when a word character follows it.
QUALIFIER = r"(?iU)\b(cf|aff|nr|sp|spp|group|gr)\.?\b"

# Stricter variant: a run of qualifier tokens that starts after white space or at the
# start, each token ending in a dot or at white space or the end. Matching whole runs
# keeps the rule idempotent (``cf.sp. x`` loses both tokens in one pass).
QUALIFIER_TIDY = r"(?iU)(?<!\S)(?:(?:cf|aff|nr|spp|sp|group|gr)(?:\.|(?!\S)))+"

QUESTION_MARK = r"\?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c: Column | str) -> Column:
    """Trim and collapse every run of Unicode white space to one ASCII space."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE, " "))


def strip_qualifiers(c: Column | str) -> Column:
    """Delete qualifier words (cf., aff., sp., ...) and nothing else."""
    return F.regexp_replace(_col(c), QUALIFIER, "")


def strip_question_marks(c: Column | str) -> Column:
    """Delete every ``?`` (U+003F)."""
    return F.regexp_replace(_col(c), QUESTION_MARK, "")


def clean_name(c: Column | str, tidy: bool = False) -> Column:
    """Clean a raw species name before lookup.

    Default: squish, strip qualifiers, strip question marks, squish. ``Carex sp.``
    becomes ``Carex .`` because the dot is only taken before a word character.
    ``tidy=True``: strip question marks, replace runs of qualifier tokens (with their
    dot) by a space, then squish, so ``Carex sp.`` becomes ``Carex``.
    Null stays null; case, accents and authors are kept.
    """
    c = _col(c)
    if tidy:
        return squish(F.regexp_replace(strip_question_marks(c), QUALIFIER_TIDY, " "))
    return squish(strip_question_marks(strip_qualifiers(squish(c))))

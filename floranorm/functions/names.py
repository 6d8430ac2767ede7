"""Parsing of scientific names into genus, epithets, authorship and a match key.

The same rule is applied to checklist names and to backbone canonical names, so that
an equi-join on ``match_key`` finds exact matches.

1. Drop every ``×`` and the free-standing tokens ``.`` and ``x``, then squish.
2. ``HEAD`` gives the genus (a letter then letters or hyphens), an optional lower-case
   epithet (a lower-case letter then at least two lower-case letters or hyphens) and the
   rest.
3. If ``INFRA`` matches the rest, it gives the rank marker, the infraspecific epithet
   and the authorship after it; otherwise the whole rest is the authorship.
4. The key is the lower-cased genus and epithets joined by single spaces; every field
   is null when ``HEAD`` does not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floranorm.functions.clean import squish

HYBRID_SIGN = "×"
LOOSE_TOKEN = r"(?U)(?<!\S)[.x](?!\S)"
HEAD = r"(?s)^(\p{L}[\p{L}-]+)(?: (\p{Ll}[\p{Ll}-]{2,}))?(?: (.*))?$"
INFRA = r"(?s)^(?:.*? )?(?:subsp|ssp|var|f)\.? (\p{Ll}[\p{Ll}-]{2,})(?: (.*))?$"
NON_LETTER = r"[^\p{L}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


SEP = "\u0001"


def with_name_parts(df: DataFrame, col: str, authorship: bool = True) -> DataFrame:
    """Add ``genus``, ``epithet``, ``infra_epithet``, ``match_key`` (and ``authorship``).

    Each pattern runs once per row: a match rewrites the whole string to its groups
    joined by a control character, which ``split`` takes apart, and every step is its
    own projection, so the optimizer never copies a regular expression into several
    branches.
    """
    base = squish(F.regexp_replace(F.regexp_replace(F.col(col), HYBRID_SIGN, ""), LOOSE_TOKEN, ""))
    head = F.regexp_replace(F.col("_np_base"), HEAD, f"{SEP}$1{SEP}$2{SEP}$3")
    has_head = F.col("_np_head") != F.col("_np_base")
    groups = F.split(F.substring(F.col("_np_head"), 2, 1 << 30), SEP, 3)
    genus = F.when(has_head, F.get(groups, 0))
    epithet = F.when(has_head, _empty_to_null(F.get(groups, 1)))
    rest = F.when(has_head, _empty_to_null(F.get(groups, 2)))
    infra_out = F.regexp_replace(F.col("_np_rest"), INFRA, f"{SEP}$1{SEP}$2")
    has_infra = F.col("_np_infra") != F.col("_np_rest")
    infra_groups = F.split(F.substring(F.col("_np_infra"), 2, 1 << 30), SEP, 2)
    out = (
        df.withColumn("_np_base", base)
        .withColumn("_np_head", head)
        .withColumns({"genus": genus, "epithet": epithet, "_np_rest": rest})
        .withColumn("_np_infra", infra_out)
        .withColumn("infra_epithet", F.when(has_infra, F.get(infra_groups, 0)))
        .withColumn("match_key", F.when(has_head, F.lower(F.concat_ws(" ", "genus", "epithet", "infra_epithet"))))
    )
    if authorship:
        out = out.withColumn(
            "authorship",
            F.when(has_infra, _empty_to_null(F.get(infra_groups, 1))).otherwise(F.col("_np_rest")),
        )
    return out.drop("_np_base", "_np_head", "_np_rest", "_np_infra")


def author_key(c: Column | str) -> Column:
    """Authorship reduced to lower-case letters; null when nothing is left."""
    return _empty_to_null(F.lower(F.regexp_replace(_col(c), NON_LETTER, "")))


def author_distance(a: Column | str, b: Column | str) -> Column:
    """Levenshtein distance of two authorships after ``author_key``; null if either is empty."""
    return F.levenshtein(author_key(a), author_key(b))

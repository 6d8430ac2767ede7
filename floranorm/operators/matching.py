"""Candidate matches of checklist names against a backbone, as Spark joins.

The cascade has three stages, each a join on keys:

* exact: equi-join on ``match_key``;
* fuzzy: for keys with no exact match, the join of ``floranorm.operators.neighbours``
  within edit distance ``k``;
* genus: for keys with neither, an equi-join of the lower-cased genus on the
  backbone's ``GENUS`` rows.

Stages work on distinct keys, never on records. Every candidate carries the backbone
fields a result needs (matched name, author, status, url and the one-hop accepted name),
so picking the best candidate needs no further join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floranorm.functions.names import author_key
from floranorm.operators.keys import backbone_keys, distinct_keys, split_names
from floranorm.operators.neighbours import close_key_pairs, nearest_key_pairs
from floranorm.operators.synonyms import resolve_synonyms
from floranorm.session import run_dir, spread, write_table

CANDIDATE_COLUMNS = ("cleaned_name", "taxon_id", "kind", "distance", "score", "confidence")

# Marks of ``leading_taxa``: the first row of a key, and the first one among its genus rows or among the others.
LEADS = ("leads_key", "leads_rank")

# Backbone fields carried on every candidate.
TAXON_FIELDS = (
    "taxon_id",
    "canonical_name",
    "authorship",
    "taxon_rank",
    "status",
    "accepted_id",
    "url",
    "accepted_name",
    "accepted_author",
    "resolved_family",
    "match_key",
)


def prepare_backbone(backbone: DataFrame) -> DataFrame:
    """Keyed backbone with one-hop synonym fields: the right side of every match join."""
    return backbone_keys(resolve_synonyms(backbone))


def prepare_names(names: DataFrame, col: str = "cleaned_name") -> DataFrame:
    """Distinct names with their parsed parts: the left side of every match join."""
    named = spread(names.select(F.col(col).alias("cleaned_name")))
    return split_names(named, "cleaned_name").select(
        "cleaned_name",
        F.col("authorship").alias("name_author"),
        F.lower(F.col("genus")).alias("genus_key"),
        "match_key",
        author_key("authorship").alias("name_letters"),
    )


def _scored(kind: str, distance: Column, qkey: Column, tkey: Column) -> dict[str, Column]:
    longer = F.greatest(F.length(qkey), F.length(tkey))
    return {
        "kind": F.lit(kind),
        "distance": distance.cast("int"),
        "score": (longer - distance) / longer,
        "confidence": F.floor((longer - distance) * F.lit(100) / longer).cast("int"),
    }


def _names_side(names: DataFrame) -> DataFrame:
    """Names that have a key."""
    return names.filter(F.col("match_key").isNotNull())


def _taxa_side(bb: DataFrame) -> DataFrame:
    """Backbone fields carried on candidates, with the key renamed ``t_key``, the letters of the author and any ``LEADS``."""
    fields = [c for c in TAXON_FIELDS if c != "match_key"]
    leads = [c for c in LEADS if c in bb.columns]
    return bb.select(*fields, F.col("match_key").alias("t_key"), author_key("authorship").alias("taxon_letters"), *leads)


def _meets(taxa: DataFrame, lead: str) -> Column:
    """Whether a name has to be compared with a row of ``taxa``: without an author, only with those that ``lead``."""
    return F.col("name_letters").isNotNull() | F.col(lead) if lead in taxa.columns else F.lit(True)


_OUT = ("cleaned_name", "name_author", "name_letters", "taxon_letters") + tuple(c for c in TAXON_FIELDS if c != "match_key")


def leading_taxa(bb: DataFrame) -> DataFrame:
    """The rows of a prepared single-source backbone that can be a name's best candidate.

    Rows with one key and one author are equally close to any name, so the accepted one, then the one with the
    least ``taxon_id``, comes before the others. A name recorded in many forms then meets each author of a
    homonym once, however many rows there are. Genus rows are kept apart, as only they serve the genus fallback.

    A name given without an author is equally close to all authors of a homonym; ``LEADS`` mark the one row that it needs.
    """
    order = F.struct(~F.coalesce(F.col("status") == "Accepted", F.lit(False)), F.col("taxon_id"))
    alike = (F.col("match_key"), author_key("authorship").alias("letters"), (F.col("taxon_rank") == "GENUS").alias("is_genus"))
    first = F.min_by(F.struct(*TAXON_FIELDS), order)
    rows = bb.where(F.col("match_key").isNotNull()).groupBy(*alike).agg(first.alias("row"), F.min(order).alias("order"))
    of_key, of_rank = (F.row_number().over(Window.partitionBy(*by).orderBy("order")) == 1 for by in (["match_key"], ["match_key", "is_genus"]))
    return rows.select("row.*", of_key.alias("leads_key"), of_rank.alias("leads_rank"))


def match_exact(names: DataFrame, bb: DataFrame) -> DataFrame:
    """Candidates whose key equals the name's key; kind ``EXACT``, score 1."""
    taxa = _taxa_side(bb)
    joined = _names_side(names).join(taxa, (F.col("match_key") == F.col("t_key")) & _meets(taxa, "leads_key"))
    return joined.select(
        *_OUT,
        F.lit("EXACT").alias("kind"),
        F.lit(0).alias("distance"),
        F.lit(1.0).alias("score"),
        F.lit(100).alias("confidence"),
    )


def unmatched_keys(names: DataFrame, bb: DataFrame) -> DataFrame:
    """Distinct name keys with no exact match."""
    return distinct_keys(names).join(distinct_keys(bb), "match_key", "left_anti")


def fuzzy_pairs(names: DataFrame, bb: DataFrame, k: int, stage_dir: str | None = None) -> DataFrame:
    """``(qkey, tkey, distance)`` for name keys without an exact match."""
    return close_key_pairs(unmatched_keys(names, bb), distinct_keys(bb), k, stage_dir=stage_dir)


def nearest_pairs(names: DataFrame, bb: DataFrame, k: int, stage_dir: str) -> DataFrame:
    """Those of ``fuzzy_pairs`` that can hold the best candidate of a name."""
    asked = write_table(unmatched_keys(names, bb), f"{stage_dir}/asked")
    known = write_table(distinct_keys(bb), f"{stage_dir}/known")
    return nearest_key_pairs(asked, known, k, stage_dir)


def match_fuzzy(names: DataFrame, bb: DataFrame, k: int, pairs: DataFrame | None = None) -> DataFrame:
    """Candidates within edit distance ``1..k`` for names without an exact match."""
    pairs = fuzzy_pairs(names, bb, k) if pairs is None else pairs
    taxa = _taxa_side(bb)
    joined = _names_side(names).join(pairs, F.col("match_key") == F.col("qkey")).join(
        taxa, (F.col("tkey") == F.col("t_key")) & _meets(taxa, "leads_key")
    )
    scored = _scored("FUZZY", F.col("distance"), F.col("qkey"), F.col("tkey"))
    return joined.select(*_OUT, *[v.alias(c) for c, v in scored.items()])


def match_higher_rank(names: DataFrame, bb: DataFrame, k: int, pairs: DataFrame | None = None) -> DataFrame:
    """Genus rows for names with neither an exact nor a fuzzy match; score 0.5."""
    left = unmatched_keys(names, bb)
    if k >= 1:
        pairs = fuzzy_pairs(names, bb, k) if pairs is None else pairs
        left = left.join(pairs.select(F.col("qkey").alias("match_key")), "match_key", "left_anti")
    n = _names_side(names.join(left, "match_key", "left_semi"))
    genera = _taxa_side(bb).filter(F.col("taxon_rank") == "GENUS")
    joined = n.join(genera, (F.col("genus_key") == F.col("t_key")) & _meets(genera, "leads_rank"))
    return joined.select(
        *_OUT,
        F.lit("HIGHERRANK").alias("kind"),
        F.lit(None).cast("int").alias("distance"),
        F.lit(0.5).alias("score"),
        F.lit(50).alias("confidence"),
    )


@dataclass(frozen=True)
class MatchTables:
    """Inputs of the match joins, written once so that every stage reads them back.

    ``names`` (``prepare_names``), ``backbone`` (``prepare_backbone``) and, for
    ``k >= 1``, ``pairs`` (``fuzzy_pairs``). The cascade reads each several times;
    reading written tables keeps the plans short and never rescans the records. Where only best
    candidates are wanted, ``leading`` (``leading_taxa``) is matched instead of the whole backbone.
    """

    names: DataFrame
    backbone: DataFrame
    pairs: DataFrame | None
    k: int
    leading: DataFrame | None = None


def match_tables(
    cleaned: DataFrame,
    backbone: DataFrame,
    k: int = 2,
    stage_dir: str | None = None,
    col: str = "cleaned_name",
    backbone_ready: bool = False,
    best_only: bool = False,
) -> MatchTables:
    """Prepare and write the match inputs for the distinct names of ``cleaned[col]``.

    With ``best_only`` the fuzzy pairs and taxa are those that the best candidate of a name can come from.

    ``stage_dir`` defaults to a fresh folder below ``spark.checkpoint.dir``. With
    ``backbone_ready`` the backbone is already the output of ``prepare_backbone`` (as a
    long-running job keeps it) and is used as it is.
    """
    stage = stage_dir or run_dir(cleaned.sparkSession, "match")
    names = write_table(prepare_names(cleaned.select(col).distinct(), col), f"{stage}/names")
    bb = backbone if backbone_ready else write_table(prepare_backbone(backbone), f"{stage}/backbone")
    search = nearest_pairs if best_only else fuzzy_pairs
    pairs = write_table(search(names, bb, k, f"{stage}/fuzzy"), f"{stage}/pairs") if k >= 1 else None
    leading = write_table(leading_taxa(bb), f"{stage}/leading") if best_only else None
    return MatchTables(names, bb, pairs, k, leading)


def nearest_pairs_by_source(names: DataFrame, bb: DataFrame, k: int, stage_dir: str) -> DataFrame:
    """``(source, qkey, tkey, distance)``: ``nearest_pairs`` for every source of ``bb``, found in one search.

    Keys that every source has exactly are not searched for, and those to which every source has an equal
    or a close key not more widely.
    """
    keys = write_table(bb.where(F.col("match_key").isNotNull()).select("source", "match_key").distinct(), f"{stage_dir}/keys")
    n_sources = keys.select("source").distinct().count()
    exact = keys.select("source", F.col("match_key").alias("qkey"))
    everywhere = exact.groupBy("qkey").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == n_sources)
    asked = distinct_keys(names).join(everywhere, F.col("match_key") == F.col("qkey"), "left_anti")

    def settled(pairs: DataFrame) -> DataFrame:
        near = pairs.join(keys, F.col("match_key") == F.col("tkey")).select("source", "qkey")
        held = near.unionByName(exact.join(pairs, "qkey", "left_semi").select("source", "qkey")).distinct()
        return held.groupBy("qkey").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == n_sources).select("qkey")

    pairs = nearest_key_pairs(write_table(asked, f"{stage_dir}/asked"), write_table(distinct_keys(bb), f"{stage_dir}/known"), k, stage_dir, settled)
    held = pairs.join(keys.withColumnRenamed("match_key", "tkey"), "tkey")
    return held.join(exact, ["source", "qkey"], "left_anti").select("source", "qkey", "tkey", "distance")


def match_tables_by_source(
    cleaned: DataFrame, backbone: DataFrame, sources: tuple[str, ...], k: int = 2, stage_dir: str | None = None
) -> dict[str, MatchTables]:
    """``match_tables`` of a few sources for best candidates: names are parsed and close keys searched once for all of them."""
    stage = stage_dir or run_dir(cleaned.sparkSession, "match")
    names = write_table(prepare_names(cleaned.select("cleaned_name").distinct()), f"{stage}/names")
    bb = write_table(prepare_backbone(backbone.where(F.col("source").isin(*sources))), f"{stage}/backbone")
    pairs = write_table(nearest_pairs_by_source(names, bb, k, f"{stage}/fuzzy"), f"{stage}/pairs")
    out = {}
    for s in sources:
        own, near = (t.where(F.col("source") == s) for t in (bb, pairs))
        out[s] = MatchTables(names, own, near.drop("source"), k, write_table(leading_taxa(own), f"{stage}/leading_{s}"))
    return out


def match_kinds_by_source(cleaned: DataFrame, backbone: DataFrame, k: int = 2, stage_dir: str | None = None) -> DataFrame:
    """``(source, cleaned_name, kind)``: how each source matches each distinct name; pairs without a match are absent.

    ``kind`` is that of the best candidate: exact before fuzzy before genus. However many sources
    there are, they share every join.
    """
    stage = stage_dir or run_dir(cleaned.sparkSession, "match_kinds")
    names = write_table(prepare_names(cleaned.select("cleaned_name").distinct()).where(F.col("match_key").isNotNull()), f"{stage}/names")
    bb = write_table(backbone_keys(backbone).select("source", "match_key", "taxon_rank"), f"{stage}/keys")
    close = nearest_pairs_by_source(names, bb, k, f"{stage}/fuzzy").select("source", F.col("qkey").alias("match_key"))
    genera = bb.where(F.col("taxon_rank") == "GENUS").select("source", F.col("match_key").alias("genus_key"))
    ways = (("EXACT", bb.select("source", "match_key")), ("FUZZY", close), ("HIGHERRANK", genera))
    found = [
        names.join(keys.distinct(), keys.columns[1]).select("source", "cleaned_name", F.struct(F.lit(i).alias("order"), F.lit(kind).alias("kind")).alias("way"))
        for i, (kind, keys) in enumerate(ways)
    ]
    best = found[0].unionByName(found[1]).unionByName(found[2]).groupBy("source", "cleaned_name").agg(F.min("way").alias("way"))
    return best.select("source", "cleaned_name", "way.kind")


def candidates(tables: MatchTables, genus_fallback: bool = True) -> DataFrame:
    """Exact, then fuzzy, then genus candidates, with ``author_distance``."""
    return _cascade(tables, tables.backbone if tables.leading is None else tables.leading.drop(*LEADS), genus_fallback)


def contenders(tables: MatchTables, genus_fallback: bool = True) -> DataFrame:
    """Those of ``candidates`` that can be the best one of a name: one a key for names without an author, if ``leading`` was written."""
    return _cascade(tables, tables.backbone if tables.leading is None else tables.leading, genus_fallback)


def _cascade(tables: MatchTables, bb: DataFrame, genus_fallback: bool) -> DataFrame:
    names, k, pairs = tables.names, tables.k, tables.pairs
    parts = [match_exact(names, bb)]
    if k >= 1:
        parts.append(match_fuzzy(names, bb, k, pairs))
    if genus_fallback:
        parts.append(match_higher_rank(names, bb, k, pairs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("author_distance", F.levenshtein("name_letters", "taxon_letters")).drop("name_letters", "taxon_letters")


def _order_columns(use_author: bool = True) -> list[Column]:
    cols = [F.desc("score")]
    if use_author:
        cols.append(F.asc_nulls_last("author_distance"))
    cols += [F.desc(F.coalesce(F.col("status") == "Accepted", F.lit(False))), F.asc("taxon_id")]
    return cols


def rank_candidates(cands: DataFrame, use_author: bool = True) -> DataFrame:
    """Add ``rank``: 1-based position per name in a total order.

    Score descending, author distance ascending (nulls last), ``Accepted`` first, then
    ``taxon_id``; results do not depend on partitioning.
    """
    w = Window.partitionBy("cleaned_name").orderBy(*_order_columns(use_author))
    return cands.withColumn("rank", F.row_number().over(w))


def best_candidates(cands: DataFrame, use_author: bool = True) -> DataFrame:
    """The rank-1 candidate per name, as an aggregate that combines map-side.

    ``min_by`` over a sort-key struct gives the same row as ``rank == 1`` without
    shuffling every candidate of a name to one task first.
    """
    sort_key = [
        (-F.col("score")).alias("a"),
    ]
    if use_author:
        sort_key += [F.col("author_distance").isNull().alias("b"), F.col("author_distance").alias("c")]
    sort_key += [
        (~F.coalesce(F.col("status") == "Accepted", F.lit(False))).alias("d"),
        F.col("taxon_id").alias("e"),
    ]
    payload = [c for c in cands.columns if c != "cleaned_name"]
    best = F.min_by(F.struct(*payload), F.struct(*sort_key))
    return cands.groupBy("cleaned_name").agg(best.alias("b")).select("cleaned_name", "b.*")

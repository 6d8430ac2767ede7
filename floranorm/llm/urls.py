"""URL filtering by rules and by a character language model.

Rules settle the URLs they fit. What they accepted and rejected trains two variable-order
Markov models of the characters of a URL, and every other URL goes to the side whose model
explains it better. The models don't see the domain and leading folders that rules decide by: they
would only learn the rules again, and judge every other URL by its domain. What they learn best is
which sites have rejected pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floranorm.session import run_dir, spread, write_table

#: Characters of the longest context.
ORDER = 4
#: Weight of the next shorter context, as a number of observations.
SMOOTHING = 2.0
#: Share of accepted URLs that the calibrated threshold may turn away.
FALSE_BLOCKS = 0.01

#: A model of at most so many grams (some 20 MB in memory) is sent to every executor.
BROADCAST_GRAMS = 250_000

_EDGE = "\u0002"  # stands before the first character


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, null if none does.

    A rule is ``(host, path, verdict)``. It fits its host and all subdomains, where the URL's path
    starts with the rule's. Of two equally long rules the first one listed holds.
    """
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, found).otherwise(chosen)
    return chosen


def beyond_rules(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Host and path without what rules look at.

    The host loses its top-level domain and any last labels that some rule names, the path any
    first folders that some rule names.
    """

    def named(words: set[str]) -> str:
        return "(?:" + "|".join(f"\\Q{w}\\E" for w in sorted(words - {""})) + ")"

    labels, folders = named({w for h, _, _ in rules for w in h.split(".")}), named({w for _, p, _ in rules for w in p.split("/")})
    site = F.regexp_replace(F.regexp_replace(host, "(?:^|[.])[^.]*$", ""), f"(?:(?:^|[.]){labels})+$", "")
    return F.concat(site, F.regexp_replace(path, f"^(?:/{folders}(?=/|$))+", ""))


def _grams(text: Column, order: int) -> Column:
    """For every character, its contexts of 0 to ``order`` characters, each followed by it."""
    padded = F.concat(F.lit(_EDGE * order), text)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.length(text)),
            lambda at: F.transform(
                F.sequence(F.lit(0), F.lit(order)),
                lambda n: F.struct(
                    at.alias("at"), n.alias("order"), F.substring(padded, at + order - n, n + 1).alias("gram")
                ),
            ),
        )
    )


def character_model(labelled: DataFrame, order: int = ORDER, smoothing: float = SMOOTHING) -> DataFrame:
    """``(gram, log_ratio)``: how much likelier the last character is among accepted URLs.

    ``labelled`` has ``text`` and the boolean ``accepted``. Each order's probability is its own
    relative frequency mixed with the next shorter context's, down to a uniform one.
    """
    grams = labelled.where(F.length("text") > 0).select("accepted", F.inline(_grams(F.col("text"), order)))
    counts = grams.groupBy("order", "gram").agg(
        F.count(F.when(F.col("accepted"), 1)).alias("good"), F.count(F.when(~F.col("accepted"), 1)).alias("bad")
    )
    folder = run_dir(labelled.sparkSession, "url_model")
    counts = write_table(counts.withColumn("context", F.expr("left(gram, length(gram) - 1)")), f"{folder}/counts")
    totals = counts.groupBy("order", "context").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    shorter = None
    levels = []
    for n in range(order + 1):
        level = counts.where(F.col("order") == n).join(totals.where(F.col("order") == n).drop("order"), "context")
        if shorter is None:
            level = level.withColumns({"less_good": F.lit(1 / 256), "less_bad": F.lit(1 / 256)})
        else:
            level = level.withColumn("tail", F.expr("substring(gram, 2)")).join(shorter, "tail")
        mixed = {
            f"p_{side}": (F.col(side) + smoothing * F.col(f"less_{side}")) / (F.col(f"all_{side}") + smoothing)
            for side in ("good", "bad")
        }
        level = write_table(level.select("gram", *(p.alias(k) for k, p in mixed.items())), f"{folder}/order{n}")
        shorter = level.select(
            F.col("gram").alias("tail"), F.col("p_good").alias("less_good"), F.col("p_bad").alias("less_bad")
        )
        levels.append(level)
    model = levels[0]
    for level in levels[1:]:
        model = model.unionByName(level)
    return model.select("gram", (F.log("p_good") - F.log("p_bad")).alias("log_ratio"))


def score_texts(texts: DataFrame, model: DataFrame, order: int = ORDER) -> DataFrame:
    """``(text, score)`` of every distinct text: the mean log ratio over its characters.

    Each character is judged in its longest context that the model knows. Positive scores are
    nearer to the accepted URLs. A text of unknown characters only has score 0.

    A small model is joined where the texts are; with a larger one both sides are shuffled.
    The planner must not choose: it doesn't see how much the texts grow when cut into grams.
    """
    sized = F.broadcast(model) if model.count() <= BROADCAST_GRAMS else model.hint("merge")
    # Few bytes, but much work once they are cut into grams.
    distinct = spread(texts.where(F.length("text") > 0).select("text").distinct())
    known = (
        distinct.select("text", F.inline(_grams(F.col("text"), order)))
        .join(sized, "gram")
        .groupBy("text", "at")
        .agg(F.max_by("log_ratio", "order").alias("log_ratio"))
        .groupBy("text")
        .agg(F.sum("log_ratio").alias("total"))
    )
    return distinct.join(known, "text", "left").select(
        "text", (F.coalesce("total", F.lit(0.0)) / F.length("text")).alias("score")
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    page_id: str = "page_id",
    url: str = "url",
    order: int = ORDER,
    false_blocks: float = FALSE_BLOCKS,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score, threshold)`` of every page.

    The model reads what is ``beyond_rules``. The threshold is the score below which a share of
    ``false_blocks`` of the accepted URLs held out of training would fall, but at most 0; every
    fifth URL, by hash, is held out. A URL without a fitting rule is blocked below it. URLs without
    text to judge (null, without ``://``, or with nothing beyond what rules look at) are allowed, and so is everything without a rule when
    the rules accepted or rejected nothing to learn from. Repeated rows get equal verdicts.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    folder = run_dir(pages.sparkSession, "urls")
    judged = write_table(
        pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"))
        .select("page_id", host.alias("host"), path.alias("path"))
        .select(
            "*",
            beyond_rules(F.col("host"), F.col("path"), rules).alias("text"),
            matching_rule(F.col("host"), F.col("path"), rules).alias("matched"),
        ),
        f"{folder}/judged",
    )
    labelled = judged.where("matched is not null").select(
        "text",
        (F.col("matched.verdict") == "allow").alias("accepted"),
        (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held_out"),
    ).distinct()
    model = character_model(labelled.where("not held_out"), order)
    scores = write_table(score_texts(judged, model, order), f"{folder}/scores")
    sides = labelled.join(scores, "text").agg(
        F.percentile_approx(F.when(F.col("accepted") & F.col("held_out"), F.col("score")), false_blocks).alias("low"),
        F.count_if("accepted").alias("good"),
        F.count_if(~F.col("accepted")).alias("bad"),
    )
    threshold = sides.select(
        F.when((F.col("good") > 0) & (F.col("bad") > 0), F.least(F.lit(0.0), F.coalesce("low", F.lit(0.0)))).alias("threshold")
    ).first()["threshold"]
    limit = F.lit(threshold).cast("double")
    by_model = F.when(F.col("score") < limit, "block").otherwise("allow")
    return judged.join(scores, "text", "left").select(
        "page_id",
        "host",
        "path",
        F.col("matched.rule").alias("rule"),
        F.coalesce("matched.verdict", by_model).alias("verdict"),
        "score",
        limit.alias("threshold"),
    )

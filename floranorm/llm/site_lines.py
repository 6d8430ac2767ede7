"""Removal of lines that a site repeats on many of its pages.

Menus, notices and footers recur on a large share of one site's pages, however large the
site is; so lines are judged by that share and not by their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floranorm.session import run_dir, write_table

#: A line on more than this share of a site's pages is boilerplate ...
BOILERPLATE_RATIO = 0.05
#: ... if it stands on so many pages at least: on a tiny site any line has a large share.
LEAST_PAGES = 4


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(
    pages: DataFrame, host: str = "host", text: str = "text", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``(host, boilerplate)``: keys of the lines that more than ``ratio`` of a host's pages have.

    A line counts once for each page, and pages with the same lines count as one: what stands on
    many copies of one page is its content. A host has at most its mean number of lines per page,
    divided by ``ratio``, of them, so the array stays small on any host. Hosts without such
    lines have no row; pages without a host are left out.
    """
    keys = F.array_distinct(F.transform(_lines(F.coalesce(pages[text], F.lit(""))), _line_key))
    different = (
        pages.where(pages[host].isNotNull())
        .select(pages[host].alias("host"), F.array_remove(keys, _line_key(F.lit(""))).alias("lines"))
        .distinct()
    )
    # A null beside each page's lines counts the page itself.
    lines = different.select("host", F.explode(F.array_append("lines", F.lit(None).cast("bigint"))).alias("line"))
    counts = write_table(
        lines.groupBy("host", "line").agg(F.count("*").alias("having")).where(F.col("line").isNull() | (F.col("having") >= least_pages)),
        run_dir(pages.sparkSession, "line_counts"),
    )
    totals = counts.where("line is null").select("host", F.col("having").alias("pages"))
    return (
        counts.where("line is not null")
        .join(totals, "host")
        .where(F.col("having") > ratio * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(
    pages: DataFrame, host: str = "host", text: str = "text", ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``(page, text, lines, dropped)`` of every page: all its columns, and what is left of its text.

    ``page`` is a struct with the columns as given, whatever their names. Lines keep their
    order, and blank lines stay. A page without text keeps a null text; one without a host keeps
    its text; one with nothing but boilerplate gets an empty text. Repeated rows all stay.
    """
    found = write_table(
        boilerplate_lines(pages, host, text, ratio, least_pages), run_dir(pages.sparkSession, "boilerplate")
    )
    own = pages.select(F.struct("*").alias("page"), pages[host].alias("host"), _lines(pages[text]).alias("all"))
    kept = F.filter("all", lambda line: ~F.array_contains("boilerplate", _line_key(line)))
    return (
        own.join(found, "host", "left")
        .select("page", "all", F.when(F.col("boilerplate").isNull(), F.col("all")).otherwise(kept).alias("kept"))
        .select(
            "page",
            F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).alias("text"),
            F.coalesce(F.size("all"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.size("all") - F.size("kept"), F.lit(0)).cast("bigint").alias("dropped"),
        )
    )

"""Dropping the boilerplate lines of a site: those on a large share of its pages.

Everything is counted per site, so a line is judged only against its own site's pages.
Copies of a page count as one page: a text that is often repeated is not boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import read_table, store

# Menus and footers are often on only a tenth of a site's pages; lines of its own texts are on far fewer.
MAX_SHARE = 0.05
# A line on fewer pages than this is never boilerplate, however small the site.
MIN_PAGES = 5


def _line_keys(text: Column) -> Column:
    """A hash for each line of a text, without the white space around it."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.xxhash64(F.trim(line)))


def boilerplate_lines(pages: DataFrame, host: str = "source", max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``(host, boilerplate)``: for each site the hashes of its boilerplate lines.

    A site with ``n`` lines a page has at most ``n / max_share`` of them, so one row holds
    them all.  Each page counts a line once, and pages with the same lines count as one.
    """
    pages = (
        pages.where(F.col(host).isNotNull() & F.col("text").isNotNull())
        .select(F.col(host).alias("host"), F.array_distinct(_line_keys(F.col("text"))).alias("lines")).distinct()
    )
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    return (
        # No page is without lines.  The outer form adds no filter, so both counts read the same shuffled pages.
        pages.select("host", F.explode_outer("lines").alias("line"))
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("holding"))
        .where((F.col("holding") >= min_pages) & (F.col("line") != F.xxhash64(F.lit(""))))
        .join(totals, "host").where(F.col("holding") > max_share * F.col("pages"))
        .groupBy("host").agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(pages: DataFrame, host: str = "source", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with the boilerplate lines taken out of ``text``, and their number in ``dropped_lines``.

    A line is boilerplate if more than ``max_share`` of the site's pages have it, and at
    least ``min_pages`` do; copies of a page count as one.  Blank lines stay.  Null texts,
    pages without a site and pages of nothing but boilerplate stay as they are.  All rows
    and all other columns are kept.
    """
    found = store(boilerplate_lines(pages, host, max_share, min_pages), "boilerplate").select(
        F.col("host").alias("_host"), F.col("boilerplate").alias("_boilerplate"))
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line: ~F.array_contains("_boilerplate", F.xxhash64(F.trim(line))))
    has_words = F.exists("_kept", lambda line: F.trim(line) != "")
    columns = [F.col(c) for c in pages.columns if c not in ("text", "dropped_lines")]
    joined = pages.join(found, F.col(host) == F.col("_host"), "left").withColumn(
        "_kept", F.when(F.col("_boilerplate").isNotNull(), kept))
    return joined.select(
        *columns, F.when(has_words, F.array_join("_kept", "\n")).otherwise(F.col("text")).alias("text"),
        F.when(has_words, F.size(lines) - F.size("_kept")).otherwise(0).alias("dropped_lines"))


def documents_without_boilerplate(spark, data_dir: str) -> DataFrame:
    """All documents without the lines that are boilerplate in their source."""
    return drop_boilerplate(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "dropped_lines", "text")

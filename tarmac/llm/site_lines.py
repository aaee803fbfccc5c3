"""Lines that a site repeats across its pages, such as menus and footers.

A line is boilerplate if the share of the site's pages that contain it exceeds
a ratio. Pages of a site with the same text count once, so a page that was
copied many times doesn't turn its own lines into boilerplate. Sites hold a
bounded number of boilerplate lines (at most the mean number of lines a page
divided by the ratio), so each site's lines fit into one small row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import stored

#: Share of a site's pages above which a line is boilerplate. Passages that a
#: few pages copy from each other stay below it; menus and notices lie above.
RATIO = 0.005
#: Pages that must contain a line, so that small sites keep theirs.
MIN_PAGES = 5


def _line_key(line):
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, site: str, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, lines): hashes of each site's boilerplate lines; sites without any are left out."""
    keys = F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _line_key)
    distinct = (
        pages.where(F.col(site).isNotNull() & F.col("text").isNotNull())
        .select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), F.array_distinct(keys).alias("lines"))
        .groupBy("site", "page")
        .agg(F.first("lines").alias("lines"))
    )
    distinct = stored(distinct, "site-pages")
    totals = distinct.groupBy("site").agg(F.count("*").alias("pages"))
    return (
        distinct.select("site", F.explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("having"))
        .where(F.col("having") >= min_pages)
        .join(totals, "site")
        .where(F.col("having") > ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_set("line").alias("lines"))
    )


def drop_site_lines(pages: DataFrame, site: str, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Remove each site's boilerplate lines from its pages.

    Takes pages with a ``text`` and a ``site`` column and returns all their
    rows and columns, with ``text`` cleaned. Lines are compared without
    surrounding spaces; blank ones stay. A page that would lose all its lines
    is a copy of boilerplate-like text, not a frame around other text, and is
    left whole. A null text or site changes nothing.
    """
    found = stored(boilerplate_lines(pages, site, ratio, min_pages), "boilerplate").select(
        F.col("site").alias("__site"), F.col("lines").alias("__lines")
    )
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("__lines", _line_key(x)))
    cleaned = F.when(F.exists("__kept", lambda x: F.trim(x) != ""), F.array_join("__kept", "\n")).otherwise(F.col("text"))
    return (
        pages.join(found, F.col(site) == F.col("__site"), "left")
        .withColumn("__kept", F.when(F.col("__lines").isNotNull(), kept))
        .withColumn("text", cleaned)
        .drop("__site", "__lines", "__kept")
    )


def run_site_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return drop_site_lines(documents, "source").withColumn("n_chars", F.length("text"))

"""Removing boilerplate: lines that a large share of a site's pages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.tables import table
from strata.llm.staging import staged


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _own_length(lines: str) -> Column:
    """Characters of the distinct lines, without edge spaces."""
    return F.length(F.array_join(F.array_distinct(F.transform(lines, lambda x: F.trim(x))), ""))


def site_boilerplate(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``site, common``: per site, the hashes of the lines on more than ``ratio`` of its pages.

    ``pages`` has ``site, text``. Pages of a site with equal texts count as one: copies say
    nothing about what its pages share. A site with n distinct lines a page has fewer than
    n / ratio such lines, so the array has a bound that does not grow with the site.
    """
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _line_key))
    keyed = pages.select("site", F.xxhash64("text").alias("key"), F.length("text").alias("size"), lines.alias("lines"))
    distinct = staged(keyed.groupBy("site", "key", "size").agg(F.first("lines").alias("lines")).select("site", "lines"), "site-pages")
    counts = distinct.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("with_line"))
    counts = counts.where(F.col("with_line") >= least_pages)
    totals = staged(distinct.groupBy("site").agg(F.count("*").alias("pages")), "site-totals")
    common = counts.join(totals, "site").where(F.col("with_line") > ratio * F.col("pages"))
    return common.groupBy("site").agg(F.collect_list("line").alias("common"))


def drop_site_boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.01, least_pages: int = 5
) -> DataFrame:
    """Every row of ``docs`` with boilerplate lines cut from ``text``, and their number as ``lines_removed``.

    A line counts once per page, and pages with equal texts once per site; lines are compared
    without edge spaces, and blank ones stay. Lines on fewer than ``least_pages`` pages are never
    boilerplate. A page stays whole if its boilerplate, each line taken once, is longer than the
    rest: such pages are near-copies of each other, and cutting them would leave none to keep.
    Rows with a null site or text are returned as they are. An input column named
    ``lines_removed`` is replaced.
    """
    pages = docs.select(F.col(site).alias("site"), F.col(text).alias("text")).where("site IS NOT NULL AND text IS NOT NULL")
    common = staged(site_boilerplate(pages, ratio, least_pages), "site-boilerplate")
    kept = [c for c in docs.columns if c.lower() != "lines_removed"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(site).alias("site"), F.col(text).alias("text"))
    rows = rows.join(common, "site", "left").withColumn("lines", F.split("text", "\n"))
    left = F.filter("lines", lambda x: (F.trim(x) == "") | ~F.array_contains("common", _line_key(x)))
    rows = rows.withColumn("left", F.when(F.col("common").isNotNull(), left))
    rows = rows.withColumn("left", F.when(2 * _own_length("left") >= _own_length("lines"), F.col("left")))
    cleaned = F.coalesce(F.array_join("left", "\n"), F.col("text"))
    removed = F.coalesce(F.size("lines") - F.size("left"), F.lit(0))
    out = [cleaned.alias(c) if c.lower() == text.lower() else F.col(f"row.`{c}`") for c in kept]
    return rows.select(*out, F.when(F.col("left").isNull(), 0).otherwise(removed).alias("lines_removed"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines their source repeats from page to page."""
    return drop_site_boilerplate(table(spark, folder, "documents"))

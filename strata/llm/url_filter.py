"""URL allow and block rules that follow pages to their aliases.

A rule such as ``example.net/en/`` covers a host, its subdomains and every path that starts
with the rule's. Pages without a rule of their own take the decision made for any address
that redirects to them or names them as its canonical page, and the reverse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.tables import table
from strata.llm.components import connected_components
from strata.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

# Query parameters that only record where a visitor came from.
TRACKING = "utm_[a-z]+|ref|gclid|fbclid"


def host_of(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """The page an address names, whatever its scheme, fragment and tracking parameters."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.rlike(f"^({TRACKING})(=|$)") & (p != "")), "&")
    return F.concat(host_of(url), path_of(url), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``url, target`` for each canonical link and each immediate redirect in a page's markup."""
    page = F.col(html)
    canonical = F.regexp_extract(page, r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(
        page, r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1
    )
    found = pages.select(F.col(url).alias("url"), F.explode(F.array(canonical, refresh)).alias("target")).where("target != ''")
    scheme = F.regexp_extract("url", r"(?s)^(.*?:)//", 1)
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    full = (
        F.when(F.col("target").contains("://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(scheme, "target"))
        .when(F.col("target").startswith("/"), F.concat(site, "target"))
    )
    return found.select("url", full.alias("target")).where("url IS NOT NULL AND target IS NOT NULL")


def _with_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, rule_verdict`` for the distinct places that a rule covers; the longest rule wins."""
    cut = rules.where("rule IS NOT NULL").select(
        "rule",
        F.col("verdict").alias("rule_verdict"),
        F.substring_index("rule", "/", 1).alias("suffix"),
        F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("start"),
    )
    deepest = cut.agg(F.max(F.size(F.split("suffix", "[.]")))).first()[0] or 0
    # No rule has more labels than `deepest`, so a host needs only that many of its suffixes.
    suffixes = F.array(*[F.substring_index("host", ".", -n) for n in range(1, max(deepest, 1) + 1)])
    hit = (
        places.select("host", "path", F.explode(F.array_distinct(suffixes)).alias("suffix"))
        .join(cut, "suffix")
        .where(F.col("path").startswith(F.col("start")))
    )
    best = F.max(F.struct(F.length("rule"), F.col("rule_verdict") == "allow", "rule", "rule_verdict"))
    return hit.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.rule_verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url") -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule``, ``verdict`` added.

    ``rules`` has ``rule, verdict`` (``allow`` or ``block``); ``links`` has ``url, target``.
    A page with a rule takes that rule's verdict. Any other page is blocked if an address
    of its component is blocked and none is explicitly allowed. A null URL or one without
    ``://`` has an empty host and path, belongs to no component and is allowed. Columns of
    ``pages`` named like an added one are replaced; repeated rows stay repeated.
    """
    added = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c.lower() not in added]
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(url).alias("at"))
    rows = rows.select("row", host_of(F.col("at")).alias("host"), path_of(F.col("at")).alias("path"), address_of(F.col("at")).alias("page"))
    edges = staged(
        links.select(address_of(F.col("url")).alias("a"), address_of(F.col("target")).alias("b"), F.col("target")), "url-links"
    )
    targets = edges.select(host_of(F.col("target")).alias("host"), path_of(F.col("target")).alias("path"), F.col("b").alias("page"))
    places = rows.select("host", "path", "page").union(targets).distinct()
    ruled = staged(_with_rules(places.select("host", "path").distinct(), rules), "url-rules")

    groups = staged(connected_components(edges, "a", "b"), "url-groups").withColumnRenamed("node", "page")
    decided = places.join(ruled, ["host", "path"]).join(groups, "page", "left")
    decided = decided.groupBy(F.coalesce("component", "page").alias("group")).agg(
        F.max(F.col("rule_verdict") == "block").alias("blocked"), F.max(F.col("rule_verdict") == "allow").alias("allowed")
    )
    blocked = staged(decided.where("blocked AND NOT allowed AND group != ''").select("group"), "url-blocked")

    out = rows.join(ruled, ["host", "path"], "left").join(groups, "page", "left")
    out = out.withColumn("group", F.coalesce("component", "page")).join(blocked.withColumn("hit", F.lit("block")), "group", "left")
    return out.select("row.*", "host", "path", "rule", F.coalesce("rule_verdict", "hit", F.lit("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page: ``page_id, host, path, rule, verdict``."""
    pages = table(spark, folder, "pages")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_urls(pages.select("page_id", "url"), rules, page_links(pages))

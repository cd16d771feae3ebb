"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged


def _hang(pairs: DataFrame, lowest: DataFrame) -> DataFrame:
    """Move the far end of each pair to the lowest neighbour of its near end."""
    moved = pairs.join(lowest, "near").select(F.greatest("far", "low").alias("a"), F.least("far", "low").alias("b"))
    return moved.where("a != b")


def _lowest(pairs: DataFrame) -> DataFrame:
    low = pairs.groupBy("near").agg(F.min("far").alias("low"))
    return staged(low.select("near", F.least("near", "low").alias("low")), "components-low")


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that has an edge; a component is named by its smallest node.

    Alternates large-star and small-star steps, which need about log(n) rounds whatever the
    component's shape. A hub is never gathered: its lowest neighbour is a map-side combined
    minimum, and the join that uses it can be split. Self-loops, repeated edges and edges with
    a null end are ignored; an empty edge table gives an empty result.
    """
    a, b = F.col(left), F.col(right)
    links = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links = staged(links, "components-links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        both = links.select(F.col("a").alias("near"), F.col("b").alias("far")).union(
            links.select(F.col("b").alias("near"), F.col("a").alias("far"))
        )
        large = staged(_hang(both.where("far > near"), _lowest(both)).distinct(), "components-large")
        down = large.select(F.col("a").alias("near"), F.col("b").alias("far"))
        low = _lowest(down)
        own = low.select(F.col("near").alias("a"), F.col("low").alias("b"))
        links = staged(_hang(down, low).union(own).distinct(), "components-small")
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(links.select(F.col("b"), F.col("b"))).distinct()

"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ensure_parallelism(df: DataFrame, *keys: str, source: DataFrame | None = None) -> DataFrame:
    """Spread rows over the cluster when the input arrives in fewer partitions than cores.

    A small or unsplittable file scan (one Parquet row group, say) yields one task, and
    per-row parsing would then run single-threaded. Rows are hash-partitioned on ``keys``
    only in that case; a wide scan is returned unchanged, so at scale this adds no shuffle.
    Keys should be fine-grained (a line, not a file), so a hot file is spread too.

    Counting the partitions of a frame with joins or aggregates runs them. For such a frame
    ``source`` is the scan that its rows come from, whose partitions are counted instead.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if (df if source is None else source).rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *[F.col(k) for k in keys])

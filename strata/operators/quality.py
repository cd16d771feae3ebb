"""Data tests and profiles: unique and not-null tests, NULL profiles, duplicate counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cleaning import q


def unique_violations(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once (within each ``by`` group).

    Returns ``*by, column, occurrences``. NULLs never fail. Counting combines map-side.
    """
    keys = [*by, column]
    return (
        df.where(q(column).isNotNull())
        .groupBy(*[q(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: ``failures``, the rows whose non-NULL value occurs more than once."""
    v = unique_violations(df, column)
    return v.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("failures"))


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: ``failures``, the rows whose value is SQL NULL (NaN and '' are values)."""
    return df.agg(F.count(F.when(q(column).isNull(), 1)).cast("bigint").alias("failures"))


def null_profile(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group and column: ``rows``, ``nulls``, ``null_share``; one aggregate, then unpivot."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count(F.when(q(c).isNull(), 1)).alias(c) for c in columns
    ]
    wide = df.groupBy(*[q(b) for b in by]).agg(*aggs)
    long = wide.unpivot([*by, "rows"], list(columns), "column_name", "nulls")
    return long.select(
        *by,
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        (F.col("nulls") / F.col("rows")).cast("double").alias("null_share"),
    )

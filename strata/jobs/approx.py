"""Approximate profiles: distinct counts by Theta sketches, quantiles by Spark's sketch.

A Theta sketch keeps the smallest hashes it has seen. It is exact while it holds them all and
then estimates from their range, so one pass serves small and large groups alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import q
from .tables import table

SKETCH_SIZE = 14  # log2 of the hashes kept: a standard error of about 0.8% beyond 16,384 values
QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy


def distinct_estimate(column: Column) -> Column:
    """Estimated number of distinct non-NULL values."""
    sketch = F.theta_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_SIZE)
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")


def approx_distinct_employees_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct employee ids per city as written."""
    rows = table(spark, folder, "employee_rows")
    return rows.groupBy("city").agg(distinct_estimate(F.col("id")).alias("employees_est"))


def approx_salary_quantiles_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of usable salaries per city."""
    rows = table(spark, folder, "employee_rows").where(F.col("salary").isNotNull() & ~F.isnan("salary"))
    qs = F.percentile_approx("salary", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("n"), qs.alias("__q")).select(
        "city", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the record table: rows, NULLs and estimated distinct values, in one pass."""
    rows = table(spark, folder, "employee_rows")
    profile = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(q(c).isNull(), 1)).alias("nulls"),
            distinct_estimate(q(c)).alias("distinct_est"),
        )
        for c in rows.columns
    ]
    return rows.agg(F.array(*profile).alias("columns")).select(F.inline("columns"))

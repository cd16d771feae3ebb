"""Reading the feed's tables from a folder of Parquet files (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``deliveries, raw_lines, employee_rows``."""
    return table(spark, folder, "deliveries"), table(spark, folder, "raw_lines"), table(spark, folder, "employee_rows")

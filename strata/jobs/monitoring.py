"""Alerts on the feed: stale or empty deliveries, and broken salary exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from .ingest import latest_deliveries, valid
from .tables import table


def delivery_freshness(spark: SparkSession, folder: str, now: datetime | str = "2027-01-01T00:00:00Z") -> DataFrame:
    """Per dataset: hours since its latest delivery arrived, and that delivery's valid records.

    Deliveries after ``now`` are ignored. An empty delivery is still the latest one.
    """
    instant = F.lit(now).cast("timestamp")
    latest = latest_deliveries(table(spark, folder, "deliveries").where(F.col("delivered_at") <= instant))
    counts = valid(spark, folder, latest).groupBy("load_id").agg(F.count(F.lit(1)).alias("valid_records"))
    hours = (F.unix_micros(instant) - F.unix_micros("delivered_at")) / 3_600_000_000
    return latest.join(counts, "load_id", "left").select(
        "dataset", "load_id", "delivered_at", hours.alias("hours_since"), F.coalesce("valid_records", F.lit(0)).alias("valid_records")
    )


def salary_outliers_by_delivery(spark: SparkSession, folder: str, factor: float = 3) -> DataFrame:
    """Valid records whose salary is NaN, negative or over ``factor`` quartile ranges outside its dataset's quartiles."""
    path = run_folder(spark, "outliers") + "/valid"
    valid(spark, folder).select("load_id", "dataset", "line_no", "id", "salary").write.parquet(path)
    rows = spark.read.parquet(path)
    quartiles = (
        rows.where("salary IS NOT NULL AND NOT isnan(salary)")
        .groupBy("dataset")
        .agg(
            F.expr("percentile_disc(0.25) WITHIN GROUP (ORDER BY salary)").alias("q1"),
            F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY salary)").alias("q3"),
        )
    )
    margin = factor * (F.col("q3") - F.col("q1"))
    reason = (
        F.when(F.isnan("salary"), "nan")
        .when(F.col("salary") < 0, "negative")
        .when((F.col("salary") < F.col("q1") - margin) | (F.col("salary") > F.col("q3") + margin), "range")
    )
    outliers = rows.join(quartiles, "dataset", "left").withColumn("reason", reason).where("reason IS NOT NULL")
    totals = rows.groupBy("load_id").agg(F.count(F.lit(1)).alias("delivery_records"))
    broken = outliers.groupBy("load_id").agg(F.count(F.lit(1)).alias("delivery_outliers"))
    return outliers.join(totals.join(broken, "load_id"), "load_id").select(
        "load_id", "dataset", "line_no", "id", "salary", "reason", "delivery_records", "delivery_outliers"
    )

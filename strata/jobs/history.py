"""Jobs over record history: latest record per employee, current state, versions, diffs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.bands import band
from ..functions.text import city_key
from ..functions.timeparts import utc_month
from ..operators import history
from ..plans.current import CurrentState
from ..plans.pipeline import as_instant
from ..schema import RECORD_COLUMNS
from ..sources import manifest
from .ingest import new_lake, valid
from .tables import table


def _with_delivery(spark: SparkSession, folder: str, recs: DataFrame) -> DataFrame:
    d = table(spark, folder, "deliveries").select("load_id", "delivered_at")
    return recs.join(d, "load_id", "left")


def latest_record_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    """One Parquet record per employee id: latest updated_at, then latest delivery."""
    rows = table(spark, folder, "employee_rows").where(F.col("id").isNotNull())
    joined = _with_delivery(spark, folder, rows)
    return history.latest_per_key(
        joined, ["id"], ["updated_at", "delivered_at", "load_id"], ["load_id", *RECORD_COLUMNS]
    )


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state table: one record per dataset and id, latest by the upsert rule."""
    v = _with_delivery(spark, folder, valid(spark, folder).where(F.col("id").isNotNull()))
    return history.latest_per_key(
        v,
        ["dataset", "id"],
        ["updated_at", "delivered_at", "load_id", "line_no"],
        ["dataset", "load_id", "line_no", *RECORD_COLUMNS],
    )


def merged_state(spark: SparkSession, folder: str, feed: bool = False) -> CurrentState:
    """Every delivery's valid records merged into a new stored current-state table."""
    lake = new_lake(spark, "current")
    stored = lake.write_snapshot(_with_delivery(spark, folder, valid(spark, folder)), "raw", "merged")
    state = CurrentState(lake)
    state.merge(lake.open(stored), feed)
    return state


def employee_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every delivery into a stored current-state table keyed by dataset and id."""
    return merged_state(spark, folder).read()


def employee_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What each delivery inserted or changed in the current-state table, for systems that apply only changes."""
    return merged_state(spark, folder, feed=True).changes()


def _history(spark: SparkSession, folder: str, recs: DataFrame | None = None) -> DataFrame:
    v = recs if recs is not None else _with_delivery(spark, folder, valid(spark, folder))
    return history.versions(v)


def employee_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee's change history as versions with validity intervals."""
    h = _history(spark, folder)
    lake = new_lake(spark, "history")
    path = lake.zone("history")
    h.write.parquet(path)
    return spark.read.parquet(path)


def employee_as_of(spark: SparkSession, folder: str, as_of: datetime | str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Each employee's version in force at ``as_of``, from records already delivered then."""
    instant = F.lit(as_instant(as_of)).cast("timestamp")
    v = _with_delivery(spark, folder, valid(spark, folder)).where(F.col("delivered_at") <= instant)
    return history.as_of(_history(spark, folder, v), instant)


def band_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often employees move from one salary band to another between consecutive versions."""
    t = history.transitions(_history(spark, folder), band(F.col("salary")))
    return t.groupBy("from_band", "to_band").agg(F.count(F.lit(1)).alias("transitions"))


def snapshot_diff(spark: SparkSession, folder: str, load_a: int | None = None, load_b: int | None = None) -> DataFrame:
    """Employee ids added, removed or changed between two deliveries.

    Without explicit load ids, the two most recent deliveries of dataset 'employees' are compared.
    """
    d = table(spark, folder, "deliveries")
    if load_a is None or load_b is None:
        last_two = (
            d.where(F.col("dataset") == "employees").orderBy(F.col("delivered_at").desc(), F.col("load_id").desc()).limit(2).collect()
        )
        load_b, load_a = int(last_two[0]["load_id"]), int(last_two[1]["load_id"])
    pair = d.where(F.col("load_id").isin(load_a, load_b))
    v = valid(spark, folder, pair).where(F.col("id").isNotNull())
    one = history.latest_per_key(v, ["load_id", "id"], ["updated_at", "line_no"], ["load_id", "id", *RECORD_COLUMNS[1:]])
    a = one.where(F.col("load_id") == load_a)
    b = one.where(F.col("load_id") == load_b)
    return history.diff_keys(a, b, "id", ["name", "age", "city", "salary", "bonus", "note", "updated_at"])


def headcount_by_city_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current employees of dataset 'employees' per unified city spelling."""
    cur = current_state(spark, folder).where(F.col("dataset") == "employees")
    return cur.groupBy(city_key(F.col("city")).alias("city_key")).agg(F.count(F.lit(1)).alias("employees"))


def headcount_by_band_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current employees per dataset and salary band."""
    cur = current_state(spark, folder)
    return cur.groupBy("dataset", band(F.col("salary")).alias("salary_category")).agg(F.count(F.lit(1)).alias("employees"))


def employee_golden_record(spark: SparkSession, folder: str) -> DataFrame:
    """One record per id from all datasets: of each attribute, the most recent value that says something.

    Every attribute has a winner of its own, all found in one aggregate that combines map-side.
    """
    records = _with_delivery(spark, folder, valid(spark, folder)).where("id IS NOT NULL")
    winners = []
    for name in history.ATTRIBUTES:
        column = F.col(name)
        said = {"string": F.trim(column) != "", "double": column.isNotNull() & ~F.isnan(column)}.get(dict(records.dtypes)[name], column.isNotNull())
        newest = F.max(F.when(said, F.struct("updated_at", "delivered_at", "load_id", "line_no", column.alias("value"))))
        winners.append(newest["value"].alias(name))
    return records.groupBy("id").agg(
        *winners,
        F.max("updated_at").alias("last_updated"),
        F.sort_array(F.collect_set("dataset")).alias("datasets"),
        F.count(F.lit(1)).alias("records"),
    )


def payroll_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount and payroll of each dataset at every month's end, from the employees' versions.

    An employee counts in a month only by what changed since the month of their last version.
    Running totals over the calendar give the rest, so nobody is repeated for months without a change.
    """
    month = utc_month(F.col("valid_from"))
    last = history.latest_per_key(
        _history(spark, folder).withColumn("month", month), ["dataset", "id", "month"], ["valid_from"], ["dataset", "id", "month", "valid_from", "salary"]
    )
    paid = F.when(~F.isnan("salary"), F.col("salary").cast("decimal(28,8)"))  # exact, so that differences cancel out
    before = Window.partitionBy("dataset", "id").orderBy("month")
    steps = last.select("dataset", "id", "month", paid.alias("paid")).select(
        "dataset", "month", "paid", F.lag("paid").over(before).alias("was"), F.lag("month").over(before).isNull().cast("int").alias("joined")
    )
    salaried = F.col("paid").isNotNull().cast("int") - F.col("was").isNotNull().cast("int")
    changes = steps.groupBy("dataset", "month").agg(
        F.sum("joined").alias("joiners"),
        F.sum(salaried).alias("salaried"),
        F.sum(F.coalesce("paid", F.lit(0)) - F.coalesce("was", F.lit(0))).alias("payroll"),
    )
    span = changes.groupBy("dataset").agg(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("months"))
    calendar = span.select("dataset", F.explode("months").alias("month")).join(changes, ["dataset", "month"], "left")
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(Window.partitionBy("dataset").orderBy("month"))
    return calendar.select(
        "dataset", "month", total("joiners").alias("employees"), F.coalesce("joiners", F.lit(0)).alias("joiners"),
        total("salaried").alias("salaried"), F.when(total("salaried") > 0, total("payroll").cast("double")).alias("payroll"),
    )

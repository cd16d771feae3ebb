"""Deliveries as a stream: manifest files land in a folder, each micro-batch is ingested.

The stream source is Structured Streaming's file source over manifest files (one row per
delivered file, the ``deliveries`` layout). ``foreachBatch`` turns each micro-batch of
manifest rows into records by parsing those deliveries against the line and record tables,
then hands them to handlers. Every handler writes to a folder keyed by the batch id in
overwrite mode, and reads earlier state only from folders of smaller batch ids, so a batch
replayed after a stop rewrites exactly its own output: nothing is lost or counted twice.
A delivery whose load_id was already ingested by an earlier batch is skipped, and a batch
without any other is not handed on.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.lake import Lake, path_exists
from ..sources import records

log = logging.getLogger("strata.streaming")


@dataclass
class Batch:
    """One micro-batch: its id, new deliveries, and their parsed records."""

    batch_id: int
    deliveries: DataFrame
    valid: DataFrame
    rejected: DataFrame
    lake: Lake


Handler = Callable[[Batch], None]


def batch_zone(lake: Lake, name: str) -> str:
    return lake.zone(f"stream/{name}")


def write_batch(df: DataFrame, lake: Lake, name: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) one batch's output folder."""
    df.write.mode("overwrite").parquet(f"{batch_zone(lake, name)}/batch_id={batch_id}")


def read_batches(lake: Lake, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Union of a zone's batch folders (those with a smaller id than ``before`` when given)."""
    root = batch_zone(lake, name)
    spark = lake.spark
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", root).parquet(root)
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(before))
    return df


LEDGER_SCHEMA = T.StructType([T.StructField("load_id", T.LongType())])


class DeliveryStream:
    """Run manifest files through parsing and the given handlers, one micro-batch at a time."""

    def __init__(self, lake: Lake, raw_lines: DataFrame, employee_rows: DataFrame, handlers: Sequence[Handler]):
        self.lake = lake
        self.raw_lines = raw_lines
        self.employee_rows = employee_rows
        self.handlers = list(handlers)

    def process(self, manifest: DataFrame, batch_id: int) -> None:
        seen = read_batches(self.lake, "ledger", LEDGER_SCHEMA, before=batch_id).select("load_id")
        new = manifest.dropDuplicates(["load_id"]).join(seen, "load_id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(new.select("load_id"), self.lake, "ledger", batch_id)
        if new.isEmpty():
            log.info("batch %d has no new deliveries", batch_id)
            new.unpersist()
            return
        parsed = records.parse_deliveries(new, self.raw_lines, self.employee_rows)
        parsed = parsed.join(new.select("load_id", "delivered_at"), "load_id").persist(StorageLevel.MEMORY_AND_DISK)
        valid = parsed.where(F.col("reason").isNull()).drop("kind", "raw_text", "reason")
        rejected = parsed.where(F.col("reason").isNotNull()).select("load_id", "line_no", "raw_text", "reason")
        batch = Batch(batch_id, new, valid, rejected, self.lake)
        for h in self.handlers:
            h(batch)
        log.info("batch %d done", batch_id)
        parsed.unpersist()
        new.unpersist()

    def run(
        self,
        spark: SparkSession,
        landing: str,
        checkpoint: str,
        manifest_schema: T.StructType,
        max_files_per_trigger: int = 1,
    ) -> None:
        """Consume every manifest file available now, then stop; progress lives in ``checkpoint``."""
        stream = (
            spark.readStream.schema(manifest_schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing)
        )
        q = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()


# ---- handlers -----------------------------------------------------------------------------


def land_records(batch: Batch) -> None:
    """Append the batch's valid records to the raw zone and invalid ones to the quarantine."""
    from ..schema import LANDED_COLUMNS

    write_batch(batch.valid.select(*LANDED_COLUMNS), batch.lake, "raw", batch.batch_id)
    write_batch(batch.rejected, batch.lake, "quarantine", batch.batch_id)


DAY_BAND_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("salary_category", T.StringType()), T.StructField("records", T.LongType())]
)


def band_counts_daily(batch: Batch) -> None:
    """Running counts per UTC day of change and salary band, as cumulative state per batch."""
    from ..functions.bands import band
    from ..functions.timeparts import utc_day

    prev = read_batches(batch.lake, "band_state", DAY_BAND_SCHEMA, before=batch.batch_id)
    last = prev.agg(F.max("batch_id")).collect()[0][0]
    state = prev.where(F.col("batch_id") == F.lit(last)).drop("batch_id") if last is not None else prev.drop("batch_id")
    now = (
        batch.valid.where(F.col("updated_at").isNotNull())
        .groupBy(utc_day(F.col("updated_at")).alias("day"), band(F.col("salary")).alias("salary_category"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    merged = state.unionByName(now).groupBy("day", "salary_category").agg(F.sum("records").cast("bigint").alias("records"))
    write_batch(merged, batch.lake, "band_state", batch.batch_id)


def read_band_counts(lake: Lake) -> DataFrame:
    allb = read_batches(lake, "band_state", DAY_BAND_SCHEMA)
    last = allb.agg(F.max("batch_id")).collect()[0][0]
    return allb.where(F.col("batch_id") == F.lit(last)).drop("batch_id") if last is not None else allb.drop("batch_id")


WM_SCHEMA = T.StructType([T.StructField("max_updated_at", T.TimestampType())])
LATE_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("accepted", T.LongType()), T.StructField("dropped", T.LongType())]
)


def late_watermark(delay_days: int = 30) -> Handler:
    """Drop records older than (greatest updated_at of earlier deliveries) minus ``delay_days``.

    Deliveries inside one batch are taken in (delivered_at, load_id) order, so the result
    does not depend on batch sizes. Dropped records go to a side output.
    """
    from ..functions.timeparts import utc_day

    def handle(batch: Batch) -> None:
        prev = read_batches(batch.lake, "wm_state", WM_SCHEMA, before=batch.batch_id)
        prev_max = prev.agg(F.max("max_updated_at").alias("m"))
        per = batch.valid.groupBy("load_id", "delivered_at").agg(F.max("updated_at").alias("dmax"))
        w = Window.orderBy("delivered_at", "load_id").rowsBetween(Window.unboundedPreceding, -1)
        # One row per delivery of this batch: a small window.
        per = per.withColumn("before", F.max("dmax").over(w)).crossJoin(F.broadcast(prev_max))
        per = per.select("load_id", F.greatest("before", "m").alias("seen_max"))
        recs = batch.valid.where(F.col("updated_at").isNotNull()).join(per, "load_id")
        # Days of 24 hours, whatever the session's time zone.
        mark = F.unix_micros("seen_max") - int(delay_days) * 86_400_000_000
        late = F.col("seen_max").isNotNull() & (F.unix_micros("updated_at") < mark)
        flagged = recs.withColumn("__late", late)
        write_batch(flagged.where("__late").drop("__late", "seen_max"), batch.lake, "late_dropped", batch.batch_id)
        counts = flagged.groupBy(utc_day(F.col("updated_at")).alias("day")).agg(
            F.count(F.when(~F.col("__late"), 1)).alias("accepted"), F.count(F.when(F.col("__late"), 1)).alias("dropped")
        )
        write_batch(counts, batch.lake, "late_counts", batch.batch_id)
        new_max = batch.valid.agg(F.max("updated_at").alias("x")).crossJoin(prev_max).select(
            F.greatest("x", "m").alias("max_updated_at")
        )
        write_batch(new_max, batch.lake, "wm_state", batch.batch_id)

    return handle


def read_late_counts(lake: Lake) -> DataFrame:
    c = read_batches(lake, "late_counts", LATE_SCHEMA)
    return c.groupBy("day").agg(F.sum("accepted").cast("bigint").alias("accepted"), F.sum("dropped").cast("bigint").alias("dropped"))


DEDUPE_KEY = ["dataset", "id", "name", "age", "city", "salary", "bonus", "note", "updated_at"]


def dedupe_records(batch: Batch) -> None:
    """Pass each distinct record once, with the delivery that first carried it; no horizon."""
    # The batch's deliveries in order of arrival, from 1: one row each, so a small window. Records passed before have 0.
    arrival = Window.orderBy(F.asc_nulls_last("delivered_at"), "load_id")
    order = batch.deliveries.select("load_id", F.row_number().over(arrival).alias("nth"))
    records = batch.valid.join(order, "load_id").select(*DEDUPE_KEY, "nth")
    schema = T.StructType([*batch.valid.select(*DEDUPE_KEY).schema.fields, T.StructField("first_load_id", T.LongType())])
    seen = read_batches(batch.lake, "distinct", schema, before=batch.batch_id).select(*DEDUPE_KEY, F.lit(0).alias("nth"))
    # One aggregate over a plain number finds both the first delivery and the repeats, with a single shuffle.
    first = records.unionByName(seen).groupBy(*DEDUPE_KEY).agg(F.min("nth").alias("nth")).where("nth > 0")
    fresh = first.join(order, "nth").select(*DEDUPE_KEY, F.col("load_id").alias("first_load_id"))
    write_batch(fresh, batch.lake, "distinct", batch.batch_id)


def read_distinct(lake: Lake, schema: T.StructType) -> DataFrame:
    return read_batches(lake, "distinct", schema).drop("batch_id")


def merge_current(batch: Batch) -> None:
    """Merge the batch into the stored current-state table (replays change nothing)."""
    from ..plans.current import CurrentState

    CurrentState(batch.lake).merge(batch.valid)

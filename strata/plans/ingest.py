"""Ingest: land every delivery's valid records in the raw zone, quarantine the rest.

One Spark job parses all pending deliveries (CSV, JSON and Parquet together), writes the
valid records partitioned by dataset and delivery, so every delivery is its own raw
snapshot folder, writes the rejected records beside them, and then appends one ledger row
per delivery with its counts. A delivery already in the ledger is skipped, so a stopped
run is resumed by running it again; folders of an interrupted attempt have no ledger row
and are never read.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import LANDED_COLUMNS, RECORD_COLUMNS, RECORD_FIELDS
from ..session import new_version
from ..sources import delimited, jsonl, manifest, records
from .lake import Lake, path_exists

log = logging.getLogger("strata.ingest")

LANDED_SCHEMA = T.StructType(
    [T.StructField("load_id", T.LongType()), T.StructField("dataset", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(n, t) for n, t in RECORD_FIELDS]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw_text", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def delivery_counts(parsed: DataFrame) -> DataFrame:
    """``load_id, records_read, rows_valid, rows_rejected, carried`` per delivery with records.

    ``carried``: the record columns, sorted by name, that some JSON object has as a key or some
    Parquet row a value for. It is empty for CSV, whose header names the columns.
    """
    names = sorted(RECORD_COLUMNS)
    held = {c: F.when(F.col("kind") == "json", F.array_contains("keys", c)).when(F.col("kind") == "parquet", F.col(c).isNotNull()) for c in names}
    counted = parsed.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rows_rejected"),
        *[F.bool_or(held[c]).alias(f"has_{c}") for c in names],
    )
    carried = F.array_compact(F.array(*[F.when(F.col(f"has_{c}"), F.lit(c)) for c in names]))
    return counted.select("load_id", "records_read", "rows_valid", "rows_rejected", carried.alias("carried"))


def carried_columns(deliveries: DataFrame, lines: DataFrame, counts: DataFrame) -> DataFrame:
    """``counts`` with ``columns``: the record columns each file carries, sorted by name.

    CSV: its header names; JSON: every key some object has; Parquet: every record column
    with a non-NULL value. Only the eight record column names count. ``lines`` holds the lines
    of the CSV files, ``counts`` is the output of ``delivery_counts``. A CSV file without
    records has columns but no counts.
    """
    decoded = manifest.decode(deliveries)
    names = F.array(*[F.lit(c) for c in RECORD_COLUMNS])
    csv_lines = records._lines_of(decoded, lines, F.col("fmt") == F.lit("csv"))
    heads = csv_lines.groupBy("load_id").agg(F.min_by("line", "line_no").alias("head"))
    heads = heads.join(decoded.select("load_id", "sep"), "load_id")
    toks, _ = delimited.split_fields(F.col("head"), F.col("sep"))
    cols = F.transform(toks, lambda t: F.trim(delimited.unquote(t)))
    csv_cols = heads.select("load_id", F.array_sort(F.array_distinct(F.filter(cols, lambda c: F.array_contains(names, c)))).alias("header"))
    return counts.join(csv_cols, "load_id", "full").select(
        "load_id", "records_read", "rows_valid", "rows_rejected", F.coalesce("header", "carried").alias("columns")
    )


@dataclass
class LandingResult:
    raw_path: str | None
    quarantine_path: str | None
    ledger_rows: DataFrame | None
    deliveries: int


def land_deliveries(
    lake: Lake,
    deliveries: DataFrame,
    raw_lines: DataFrame,
    employee_rows: DataFrame,
    run_ts: datetime | None = None,
    max_deliveries: int | None = None,
    before_record: Callable[[str], None] | None = None,
) -> LandingResult:
    """Land all deliveries not yet in the ledger (at most ``max_deliveries``, oldest first).

    ``before_record`` is called with the raw folder after the data is written and before
    the ledger rows are appended, for monitoring hooks; if it raises, the attempt's folders
    stay unrecorded and the deliveries are landed again by the next run.
    """
    spark = lake.spark
    run_ts = run_ts or datetime.now(timezone.utc)
    decoded = manifest.decode(deliveries).where(F.col("fmt").isin(*manifest.FORMATS))
    done = lake.snapshots("raw").where(F.col("load_id").isNotNull()).select("load_id")
    pending = decoded.join(done, "load_id", "left_anti")
    if max_deliveries is not None:
        pending = pending.orderBy("delivered_at", "load_id").limit(max_deliveries)
    pending = pending.select(*deliveries.columns).persist(StorageLevel.MEMORY_AND_DISK)
    n, first, last = pending.agg(F.count(F.lit(1)), F.min("load_id"), F.max("load_id")).collect()[0]
    if n == 0:
        pending.unpersist()
        return LandingResult(None, None, None, 0)

    # Feeds mostly store deliveries one after another, so a range of ids lets the scans skip files of landed ones.
    within = F.col("load_id").between(first, last)
    raw_lines, employee_rows = raw_lines.where(within), employee_rows.where(within)
    lines = records.text_lines(manifest.decode(pending), raw_lines)
    parsed = records.parse_deliveries(pending, raw_lines, employee_rows, lines)
    # Only the quarantine needs the text of a record, so that of valid ones is not kept.
    parsed = parsed.withColumn("raw_text", F.when(F.col("reason").isNotNull(), F.col("raw_text")))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    version = new_version()
    raw_path = f"{lake.zone('raw')}/_bulk/version={version}"
    q_path = f"{lake.zone('quarantine')}/_bulk/version={version}"
    # Rebalance on the folder keys: each delivery's rows meet in few files, and adaptive
    # execution splits a delivery too large for one task instead of funnelling it.
    records.valid_records(parsed).hint("rebalance", "dataset", "load_id").write.partitionBy("dataset", "load_id").parquet(raw_path)
    records.rejected_records(parsed).hint("rebalance", "load_id").write.partitionBy("load_id").parquet(q_path)
    counts = carried_columns(pending, lines.where("kind = 'csv'"), delivery_counts(parsed)).persist(StorageLevel.MEMORY_AND_DISK)
    rows = (
        pending.select("load_id", "dataset")
        .join(counts, "load_id", "left")
        .select(
            F.lit("raw").alias("zone"),
            "dataset",
            "load_id",
            F.lit(version).alias("version"),
            F.concat(F.lit(raw_path + "/dataset="), F.col("dataset"), F.lit("/load_id="), F.col("load_id").cast("string")).alias("path"),
            F.lit("parquet").alias("format"),
            F.lit(run_ts).cast("timestamp").alias("run_ts"),
            F.coalesce("records_read", F.lit(0)).alias("records_read"),
            F.coalesce("rows_valid", F.lit(0)).alias("rows_valid"),
            F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"),
            F.coalesce("rows_valid", F.lit(0)).alias("rows_written"),
            (F.lit(6) + F.array_contains(F.coalesce("columns", F.array()), "bonus").cast("int")
             + F.array_contains(F.coalesce("columns", F.array()), "note").cast("int")).alias("column_count"),
        )
    )
    if before_record is not None:
        before_record(raw_path)
    lake.record(rows)
    totals = counts.agg(F.sum("records_read"), F.sum("rows_valid"), F.sum("rows_rejected")).collect()[0]
    log.info("landed %d deliveries: read %s, kept %s, rejected %s", n, totals[0], totals[1], totals[2])
    counts.unpersist()
    parsed.unpersist()
    pending.unpersist()
    return LandingResult(raw_path, q_path, rows, n)


def bulk_rows(lake: Lake, zone: str, schema: T.StructType, runs: DataFrame, place: bool = False) -> DataFrame:
    """What the bulk runs listed in ``runs`` (``version``) wrote to a zone, read in one scan.

    An interrupted attempt is not listed, so it is invisible. For ``place`` see ``Lake.scan``.
    """
    root = f"{lake.zone(zone)}/_bulk"
    if not path_exists(lake.spark, root):
        return lake.spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
    rows = lake.scan(root, stored, place=place).join(runs.select("version").distinct(), "version", "left_semi")
    return rows.select(*schema.names, *(["__file", "__row"] if place else []))


def landed(lake: Lake, place: bool = False) -> DataFrame:
    """All records landed in the raw zone by bulk runs, as recorded in the ledger."""
    return bulk_rows(lake, "raw", LANDED_SCHEMA, lake.snapshots("raw"), place)


def quarantined(lake: Lake) -> DataFrame:
    """All records that bulk runs rejected."""
    return bulk_rows(lake, "quarantine", QUARANTINE_SCHEMA, lake.snapshots("raw"))


class IngestError(ValueError):
    pass


@dataclass
class DeliveryIngest:
    load_id: int
    dataset: str
    source_name: str
    raw_path: str
    quarantine_path: str
    rows_valid: int
    rows_rejected: int


def ingest_delivery(
    lake: Lake,
    deliveries: DataFrame,
    raw_lines: DataFrame,
    employee_rows: DataFrame,
    load_id: int,
    run_ts: datetime | None = None,
) -> DeliveryIngest:
    """Ingest one delivery as a new versioned raw snapshot named after its file.

    An unknown load_id, or a format other than csv, json or parquet, raises before anything
    is written. Running it twice gives two snapshots with equal rows and distinct versions.
    """
    spark = lake.spark
    one = deliveries.where(F.col("load_id") == F.lit(load_id))
    meta = manifest.decode(one).select("load_id", "dataset", "fmt", "source_name").collect()
    if not meta:
        raise IngestError(f"unknown delivery {load_id}")
    m = meta[0]
    if m["fmt"] not in manifest.FORMATS:
        raise IngestError(f"delivery {load_id} has unsupported format {m['fmt']!r}")
    parsed = records.parse_deliveries(one, raw_lines, employee_rows).persist(StorageLevel.MEMORY_AND_DISK)
    counts = delivery_counts(parsed).collect()
    read = int(counts[0]["records_read"]) if counts else 0
    ok = int(counts[0]["rows_valid"]) if counts else 0
    bad = int(counts[0]["rows_rejected"]) if counts else 0
    name = m["source_name"] or m["dataset"]
    raw_path = lake.write_snapshot(
        records.valid_records(parsed),
        "raw",
        name,
        run_ts=run_ts,
        counts={"load_id": load_id, "records_read": read, "rows_valid": ok, "rows_rejected": bad},
    )
    q_path = lake.write_snapshot(records.rejected_records(parsed), "quarantine", name, run_ts=run_ts, counts={"load_id": load_id})
    log.info("delivery %s: read %d, kept %d, rejected %d", load_id, read, ok, bad)
    parsed.unpersist()
    return DeliveryIngest(load_id, m["dataset"], name, raw_path, q_path, ok, bad)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def dataset_name(path: str) -> str:
    """A file's dataset name: its last path segment, trailing slashes removed, up to the first dot."""
    last = path.rstrip("/").rsplit("/", 1)[-1]
    return last.split(".", 1)[0]


def ingest_file(
    lake: Lake,
    path: str,
    fmt: str = "csv",
    options: dict | None = None,
    schema=None,
    run_ts: datetime | None = None,
) -> tuple[DataFrame, str]:
    """Read a delivered file by its format and land it unchanged as a new raw snapshot.

    The format name is case-insensitive; anything but csv, json or parquet raises before
    anything is written. Returns a scan of what was written and its path.
    """
    from ..sources import files

    name = fmt.strip().lower()
    if name not in manifest.FORMATS:
        raise IngestError(f"unsupported format {fmt!r}")
    df = files.read_file(lake.spark, path, name, options, schema)
    out = lake.write_snapshot(df, "raw", dataset_name(path), run_ts=run_ts)
    return lake.spark.read.parquet(out), out

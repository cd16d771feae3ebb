"""Jobs over the delivery feed: landing, quarantine, scans by format, counts and reports.

Read-only reports parse the deliveries they need directly; jobs whose purpose is to land
data write to a fresh lake folder below the session's shared root and return what they
read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.bands import band
from ..functions.timeparts import utc_month, whole_days_between
from ..operators import row_ids
from ..plans import ingest as ingest_plan
from ..plans.lake import Lake
from ..schema import LANDED_COLUMNS, RECORD_COLUMNS
from ..session import run_folder
from ..sources import delimited, jsonl, manifest, records
from .tables import feed, table


def parsed(spark: SparkSession, folder: str, deliveries: DataFrame | None = None) -> DataFrame:
    d, lines, rows = feed(spark, folder)
    return records.parse_deliveries(deliveries if deliveries is not None else d, lines, rows)


def valid(spark: SparkSession, folder: str, deliveries: DataFrame | None = None) -> DataFrame:
    """Valid records (landed layout) of all, or of the given, deliveries."""
    return records.valid_records(parsed(spark, folder, deliveries))


def new_lake(spark: SparkSession, label: str) -> Lake:
    return Lake(spark, run_folder(spark, label))


def ingest_all_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivery's valid records (one raw snapshot per delivery) and read them back."""
    lake = new_lake(spark, "ingest")
    d, lines, rows = feed(spark, folder)
    ingest_plan.land_deliveries(lake, d, lines, rows)
    return ingest_plan.landed(lake)


def quarantine_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV or JSON record that fails validation, with its raw text and reason."""
    lake = new_lake(spark, "ingest")
    d, lines, rows = feed(spark, folder)
    ingest_plan.land_deliveries(lake, d, lines, rows)
    return ingest_plan.quarantined(lake)


def _ledger_counts(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "ingest")
    d, lines, rows = feed(spark, folder)
    ingest_plan.land_deliveries(lake, d, lines, rows)
    return lake.snapshots("raw")


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: records read, valid, rejected, written to raw and processed, columns carried."""
    led = _ledger_counts(spark, folder)
    return led.select(
        "load_id",
        "records_read",
        "rows_valid",
        "rows_rejected",
        F.col("rows_written").alias("raw_written"),
        # The transform stage adds no filter: every landed row reaches the processed zone.
        F.col("rows_written").alias("processed_written"),
        F.col("column_count").alias("columns_read"),
    )


def delivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery of a known format: manifest columns, counts and carried columns, no writes."""
    d, lines, rows = feed(spark, folder)
    dec = manifest.decode(d)
    text = records.text_lines(dec, lines)
    parsed = records.parse_deliveries(d, lines, rows, text)
    counts = ingest_plan.carried_columns(d, text.where("kind = 'csv'"), ingest_plan.delivery_counts(parsed))
    cols = F.coalesce(F.col("columns"), F.array().cast("array<string>"))
    return (
        dec.select("load_id", "dataset", "delivered_at", "file_path")
        .join(counts, "load_id", "left")
        .select(
            "load_id",
            "dataset",
            "delivered_at",
            "file_path",
            F.coalesce("records_read", F.lit(0)).cast("bigint").alias("records_read"),
            F.coalesce("rows_valid", F.lit(0)).cast("bigint").alias("rows_valid"),
            F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
            cols.alias("columns"),
            (F.lit(6) + F.array_contains(cols, "bonus").cast("int") + F.array_contains(cols, "note").cast("int")).alias(
                "column_count"
            ),
        )
    )


def rejection_rates_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rejected records per dataset and UTC month of delivery."""
    s = delivery_stats(spark, folder)
    return (
        s.groupBy("dataset", utc_month(F.col("delivered_at")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("records_read").cast("bigint").alias("records_read"),
            F.sum("rows_rejected").cast("bigint").alias("rows_rejected"),
        )
        .withColumn(
            "reject_share",
            F.when(F.col("records_read") > 0, F.col("rows_rejected") / F.col("records_read")).cast("double"),
        )
    )


def _delivery_order(df: DataFrame) -> DataFrame:
    """Adds ``version``: 1, 2, ... per dataset by (delivered_at, load_id), without a per-dataset sort group."""
    numbered = row_ids.ordered_row_ids(
        df, [F.col("dataset").asc_nulls_first(), F.col("delivered_at").asc_nulls_first(), F.col("load_id").asc()], name="__g"
    )
    starts = numbered.groupBy("dataset").agg(F.min("__g").alias("__s"))
    return numbered.join(starts, "dataset").withColumn("version", (F.col("__g") - F.col("__s") + 1).cast("int")).drop("__g", "__s")


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load history of every dataset: versions in delivery order with record counts."""
    s = _delivery_order(delivery_stats(spark, folder))
    return s.select("dataset", "version", "load_id", "delivered_at", "rows_valid", "rows_rejected", "column_count")


def _previous(df: DataFrame) -> DataFrame:
    """Adds ``previous_load_id`` and ``previous_delivered_at``: the dataset's delivery just before."""
    v = _delivery_order(df)
    prev = v.select(
        "dataset",
        (F.col("version") + 1).alias("version"),
        F.col("load_id").alias("previous_load_id"),
        F.col("delivered_at").alias("previous_delivered_at"),
        F.col("columns").alias("previous_columns"),
    )
    return v.join(prev, ["dataset", "version"], "left")


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: record columns added and removed versus the dataset's previous delivery."""
    p = _previous(delivery_stats(spark, folder))
    before = F.coalesce(F.col("previous_columns"), F.array().cast("array<string>"))
    return p.select(
        "load_id",
        "previous_load_id",
        F.array_sort(F.array_except("columns", before)).alias("added"),
        F.array_sort(F.array_except(before, "columns")).alias("removed"),
    )


def late_records_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: records changed before the dataset's previous delivery arrived."""
    p = _previous(delivery_stats(spark, folder)).select("load_id", "previous_delivered_at")
    v = valid(spark, folder).select("load_id", "updated_at")
    late = F.col("updated_at") < F.col("previous_delivered_at")
    per = v.join(p, "load_id").groupBy("load_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(late, 1)).alias("late_records"),
        F.max(F.when(late, whole_days_between(F.col("previous_delivered_at"), F.col("updated_at")))).alias(
            "max_lateness_days"
        ),
    )
    return p.select("load_id").join(per, "load_id", "left").select(
        "load_id",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("late_records", F.lit(0)).cast("bigint").alias("late_records"),
        F.col("max_lateness_days").cast("bigint").alias("max_lateness_days"),
    )


def band_counts_per_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records per delivery and salary band."""
    return (
        valid(spark, folder)
        .groupBy("load_id", band(F.col("salary")).alias("salary_category"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def null_profile_per_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery with valid records and per record column: rows, NULLs and NULL share."""
    from ..operators.quality import null_profile

    return null_profile(valid(spark, folder), ["load_id"], RECORD_COLUMNS)


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: records, distinct records, exact repeats and ids seen more than once."""
    v = valid(spark, folder)
    per_record = v.groupBy("load_id", *RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("__c"))
    a = per_record.groupBy("load_id").agg(
        F.sum("__c").cast("bigint").alias("records"), F.count(F.lit(1)).cast("bigint").alias("distinct_records")
    )
    ids = (
        v.where(F.col("id").isNotNull())
        .groupBy("load_id", "id")
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("load_id")
        .agg(F.count(F.when(F.col("__n") > 1, 1)).cast("bigint").alias("ids_repeated"))
    )
    return a.join(ids, "load_id", "left").select(
        "load_id",
        "records",
        "distinct_records",
        (F.col("records") - F.col("distinct_records")).alias("repeated"),
        F.coalesce("ids_repeated", F.lit(0)).cast("bigint").alias("ids_repeated"),
    )


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths delivered more than once, their load ids, and whether every copy equals the first.

    Content is compared through an order-independent fingerprint per delivery: the sum
    and count of 64-bit hashes of its lines (line number and text) or of its records
    (load_id ignored), so no file's content is ever gathered in one place.
    """
    d, lines, rows = feed(spark, folder)
    repeated = (
        d.groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.array_sort(F.collect_list("load_id")).alias("load_ids"))
        .where(F.col("deliveries") >= 2)
    )
    members = repeated.select("file_path", F.explode("load_ids").alias("load_id"))
    line_fp = lines.join(members.select("load_id"), "load_id", "left_semi").select(
        "load_id", F.xxhash64("line_no", "line").alias("h"), F.hash("line_no", "line").alias("h2")
    )
    row_fp = rows.join(members.select("load_id"), "load_id", "left_semi").select(
        "load_id", F.xxhash64(*RECORD_COLUMNS).alias("h"), F.hash(*RECORD_COLUMNS).alias("h2")
    )
    fp = line_fp.unionByName(row_fp).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("h").cast("decimal(38,0)")).alias("s"),
        F.sum(F.col("h2").cast("decimal(38,0)")).alias("s2"),
    )
    per = members.join(fp, "load_id", "left").select(
        "file_path",
        "load_id",
        F.struct(F.coalesce("n", F.lit(0)), F.coalesce("s", F.lit(0)), F.coalesce("s2", F.lit(0))).alias("fp"),
    )
    first = per.join(repeated.select("file_path", F.col("load_ids")[0].alias("load_id")), ["file_path", "load_id"]).select(
        "file_path", F.col("fp").alias("first_fp")
    )
    same = per.join(first, "file_path").groupBy("file_path").agg(
        F.min((F.col("fp") == F.col("first_fp")).cast("int")).alias("__same")
    )
    return repeated.join(same, "file_path").select(
        "file_path", F.col("deliveries").cast("bigint"), "load_ids", (F.col("__same") == 1).alias("same_content")
    )


def scan_parquet_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Parquet records with their delivery's dataset and arrival time (NULL when unknown)."""
    rows = table(spark, folder, "employee_rows")
    d = table(spark, folder, "deliveries").select("load_id", "dataset", "delivered_at")
    return rows.join(d, "load_id", "left").select("load_id", "dataset", "delivered_at", *RECORD_COLUMNS)


SCAN_PARQUET_DELIVERIES_SQL = (
    "SELECT r.load_id, d.dataset, d.delivered_at, r.id, r.name, r.age, r.city, r.salary, r.bonus, r.note, r.updated_at "
    "FROM employee_rows r LEFT JOIN deliveries d USING (load_id)"
)


def scan_csv_permissive(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV records as a plain header reader sees them: no rejection, bad values NULL."""
    d, lines, _ = feed(spark, folder)
    dec = manifest.decode(d)
    recs = records.csv_records(dec, lines)
    return recs.select("load_id", "line_no", *RECORD_COLUMNS)


def infer_csv_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV delivery and column: the narrowest type of all its values, and how many break the standard type.

    For each type the values that do not fit it are counted; the first type without any is the
    column's. Counts combine map-side, so a large file is not gathered.
    """
    d, lines, _ = feed(spark, folder)
    value = F.col("value")
    number = value.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$") | (value == "NaN")
    written = value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    fits = {
        "INT": delimited.convert_text("age", value, "").isNotNull(),
        "BIGINT": delimited.convert_text("id", value, "").isNotNull(),
        "DOUBLE": number,
        "TIMESTAMP": written & delimited.convert_text("updated_at", value, delimited.CSV_TIMESTAMP).isNotNull(),
        "BOOLEAN": F.lower("value").isin("true", "false"),
    }
    misfits = [F.count(F.when(value.isNotNull() & ~fit, 1)).alias(name) for name, fit in fits.items()]
    columns = records.csv_fields(manifest.decode(d), lines).groupBy("load_id", "position", "column_name")
    counted = columns.agg(F.count("value").alias("value_count"), *misfits)
    inferred = F.coalesce(*[F.when((F.col("value_count") > 0) & (F.col(name) == 0), F.lit(name)) for name in fits], F.lit("STRING"))
    standard = {"id": "BIGINT", "bonus": "BIGINT", "age": "INT", "salary": "DOUBLE", "updated_at": "TIMESTAMP"}
    broken = F.coalesce(*[F.when(F.col("column_name") == column, F.col(name)) for column, name in standard.items()], F.lit(0))
    return counted.select("load_id", "position", "column_name", inferred.alias("inferred_type"), "value_count", broken.alias("misfits"))


def scan_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """JSON Lines deliveries, one row per line, with meta and a corrupt-record column."""
    d, lines, _ = feed(spark, folder)
    dec = manifest.decode(d)
    objs = records.json_line_records(dec, lines, with_meta=True)
    return objs.select(
        "load_id",
        "line_no",
        *RECORD_COLUMNS,
        "meta",
        F.when(~F.col("is_object"), F.col("text")).alias("corrupt_record"),
    )


def scan_json_multiline(spark: SparkSession, folder: str) -> DataFrame:
    """JSON array deliveries, one row per element in array order; a broken file is one corrupt row."""
    d, lines, _ = feed(spark, folder)
    dec = manifest.decode(d)
    arr_lines = records.json_array_lines(dec, lines)
    layout = jsonl.array_layout_ok(arr_lines)
    good_ids = layout.where("layout_ok").select("load_id")
    other_ids = layout.where("not layout_ok").select("load_id")
    elems = jsonl.parse_objects(jsonl.element_records(arr_lines.join(good_ids, "load_id", "left_semi")))
    good = elems.select("load_id", "position", *RECORD_COLUMNS, F.lit(None).cast("string").alias("corrupt_record"))
    rest = jsonl.whole_file_arrays(arr_lines.join(other_ids, "load_id", "left_semi"))
    return good.unionByName(rest)


def latest_deliveries(d: DataFrame) -> DataFrame:
    """Each dataset's latest delivery: greatest delivered_at, then greatest load_id."""
    from ..operators.history import latest_per_key

    pick = latest_per_key(d.select("dataset", "delivered_at", "load_id"), ["dataset"], ["delivered_at", "load_id"])
    return d.join(pick.select("load_id"), "load_id", "left_semi")


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records of each dataset's most recent delivery."""
    d = table(spark, folder, "deliveries")
    return valid(spark, folder, latest_deliveries(d)).select("dataset", "load_id", *RECORD_COLUMNS)

"""Single batches of the delivery stream; all deliveries are made up for the test."""

from pyspark.sql import functions as F

from strata.operators.partitioning import ensure_parallelism
from strata.plans.lake import Lake
from strata.schema import RECORD_COLUMNS
from strata.streaming import deliveries as ds

ROWS = "load_id long, id long, name string, age int, city string, salary double, bonus long, note string, updated_at timestamp"


def test_each_record_passes_once_with_its_first_delivery(spark, tmp_path):
    listed = [(3, "2026-01-02"), (4, "2026-01-01"), (5, "2026-01-02"), (6, "2026-01-03")]
    listed = [(n, "staff", "parquet", f"staff-{n}", day) for n, day in listed]
    manifest = spark.createDataFrame(listed, "load_id long, dataset string, file_format string, file_path string, day string")
    manifest = manifest.select("*", F.col("day").cast("timestamp").alias("delivered_at"), F.lit(None).cast("string").alias("reader_options"))
    people = [(3, 1), (3, 1), (4, 1), (5, 2), (3, 2), (6, 2), (6, None), (6, None), (5, 3)]
    rows = spark.createDataFrame([(load, n, None, 30, "Oslo", float("nan"), None, "", None) for load, n in people], ROWS)
    lines = spark.createDataFrame([], "load_id long, line_no int, line string")
    handed_on = []
    stream = ds.DeliveryStream(Lake(spark, str(tmp_path)), lines, rows, [ds.dedupe_records, lambda batch: handed_on.append(batch.batch_id)])
    stream.process(manifest.where("load_id < 6"), 0)
    stream.process(manifest.where("load_id < 5"), 1)
    stream.process(manifest, 2)
    stored = ds.read_batches(stream.lake, "distinct", spark.read.parquet(ds.batch_zone(stream.lake, "distinct")).drop("batch_id").schema)
    found = stored.select("id", "first_load_id", "batch_id").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 4, 0), (2, 3, 0), (3, 5, 0), (None, 6, 2)]
    assert set(RECORD_COLUMNS) < set(stored.columns)
    assert handed_on == [0, 2]  # batch 1 held known deliveries only


def test_rows_are_spread_without_running_what_makes_them(spark):
    scan = spark.range(100, numPartitions=1)
    made = scan.groupBy((F.col("id") % 7).alias("key")).count()
    spark.sparkContext.setJobGroup("spreading", "")
    try:
        spread = ensure_parallelism(made, "key", source=scan)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("spreading")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spread.count() == 7

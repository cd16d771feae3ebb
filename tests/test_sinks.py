import math
import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from strata.sinks import files


def _tricky(spark):
    # Made-up rows with awkward text: NULL vs '', edge spaces, quotes, separators, line breaks.
    rows = [
        (1, None, float("nan"), datetime(2025, 1, 2, 3, 4, 5, 123456, tzinfo=timezone.utc)),
        (2, "", -1.5, None),
        (9223372036854775807, '  a, "b";\nc  ', 1e300, datetime(2026, 12, 1, 0, 0, 0, 1, tzinfo=timezone.utc)),
        (4, "Zoë", 0.0, None),
        (5, "\\N literal", 2.0, None),
    ]
    return spark.createDataFrame(rows, "id BIGINT, name STRING, salary DOUBLE, ts TIMESTAMP")


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(sorted(a, key=lambda r: r["id"]), sorted(b, key=lambda r: r["id"])):
        for k in x.asDict():
            u, v = x[k], y[k]
            if isinstance(u, float) and math.isnan(u):
                assert isinstance(v, float) and math.isnan(v)
            else:
                assert u == v, (k, u, v)


def test_csv_roundtrip(spark):
    df = _tricky(spark).where(F.col("id") != 5)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv")
    files.write_csv(df, path)
    _same(df.collect(), files.read_csv(spark, path, df.schema).collect())


def test_json_roundtrip(spark):
    df = _tricky(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "json")
    files.write_json(df, path)
    _same(df.collect(), files.read_json(spark, path, df.schema).collect())


def test_partition_values_keep_type_and_order(spark):
    df = spark.createDataFrame([("007", 1), ("010", 2), (None, 3), ("", 4)], "k STRING, v INT")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "parts")
    files.write_partitioned(df, path, ["k"])
    back = files.read_partitioned(spark, path, df.schema)
    assert back.columns == ["k", "v"]
    got = {(r["k"], r["v"]) for r in back.collect()}
    assert got == {("007", 1), ("010", 2), (None, 3), (None, 4)}
    only = back.where(F.col("k") == "007")
    plan = only._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(k" in plan
    assert [r["v"] for r in only.collect()] == [1]


def test_csv_files_stay_small_enough_for_one_task(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv")
    df = spark.range(0, 1000, 1, 1)
    files.write_csv(df, path, file_rows=300)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 4
    assert sorted(files.read_csv(spark, path, df.schema).collect()) == sorted(df.collect())

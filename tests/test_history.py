from datetime import datetime

from pyspark.sql import functions as F

from strata.functions.bands import band
from strata.operators import history


def test_latest_per_key_null_lowest(spark):
    df = spark.createDataFrame(
        [(1, None, 5, "a"), (1, datetime(2025, 1, 1), 1, "b"), (1, datetime(2025, 1, 1), 2, "c"), (2, None, 1, "d")],
        "id INT, updated_at TIMESTAMP, load_id INT, v STRING",
    )
    got = {r["id"]: r["v"] for r in history.latest_per_key(df, ["id"], ["updated_at", "load_id"]).collect()}
    assert got == {1: "c", 2: "d"}


def _recs(spark):
    rows = [
        ("e", 1, datetime(2025, 1, 1), datetime(2025, 2, 1), 10, 1, "A", 60000.0),
        ("e", 1, datetime(2025, 1, 1), datetime(2025, 3, 1), 11, 1, "A2", 60000.0),
        ("e", 1, datetime(2025, 2, 1), datetime(2025, 3, 1), 11, 2, "B", 80000.0),
        ("e", 1, datetime(2025, 3, 1), datetime(2025, 4, 1), 12, 1, "C", 90000.0),
        ("e", 2, None, datetime(2025, 4, 1), 12, 2, "X", 1.0),
    ]
    df = spark.createDataFrame(
        rows, "dataset STRING, id BIGINT, updated_at TIMESTAMP, delivered_at TIMESTAMP, load_id BIGINT, line_no INT, name STRING, salary DOUBLE"
    )
    for c, t in [("age", "int"), ("city", "string"), ("bonus", "bigint"), ("note", "string")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    return df


def test_versions_and_as_of(spark):
    h = history.versions(_recs(spark)).orderBy("valid_from").collect()
    assert [r["name"] for r in h] == ["A2", "B", "C"]
    assert h[0]["valid_to"] == h[1]["valid_from"] and h[2]["valid_to"] is None and h[2]["is_current"]
    at = history.as_of(history.versions(_recs(spark)), F.lit(datetime(2025, 2, 15))).collect()
    assert [r["name"] for r in at] == ["B"]


def test_transitions(spark):
    t = history.transitions(history.versions(_recs(spark)), band(F.col("salary"))).collect()
    assert sorted((r["from_band"], r["to_band"]) for r in t) == [("Low", "Medium"), ("Medium", "High")]


def test_diff_keys(spark):
    a = spark.createDataFrame([(1, "x", float("nan")), (2, "y", 1.0), (3, None, 1.0)], "id INT, n STRING, s DOUBLE")
    b = spark.createDataFrame([(1, "x", float("nan")), (2, "Y", 1.0), (4, "z", 1.0), (3, None, 1.0)], "id INT, n STRING, s DOUBLE")
    got = {r["id"]: r["change"] for r in history.diff_keys(a, b, "id", ["n", "s"]).collect()}
    assert got == {2: "changed", 4: "added"}

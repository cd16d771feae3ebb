import math

from pyspark.sql import functions as F

from strata.functions.bands import add_salary_category, band


def test_band_edges(spark):
    rows = [(-1.0,), (69999.0,), (69999.5,), (70000.0,), (84999.0,), (85000.0,), (None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "salary double")
    got = [r["salary_category"] for r in add_salary_category(df).collect()]
    assert got == ["Low", "Low", "Low", "Medium", "Medium", "High", "High", "High"]


def test_dirty_text_salary_bands_like_null(spark):
    df = spark.createDataFrame([("n/a",), ("69999.5",)], "salary string")
    got = [r[0] for r in df.select(band(F.col("salary"))).collect()]
    assert got == ["High", "Low"]


def test_sample_parity(spark):
    # The five-row employee sample: Low 1, Medium 2, High 2 (85000 is High).
    df = spark.createDataFrame([(75000,), (85000,), (65000,), (80000,), (90000,)], "salary int")
    counts = {r[0]: r[1] for r in add_salary_category(df).groupBy("salary_category").count().collect()}
    assert counts == {"Low": 1, "Medium": 2, "High": 2}


def test_null_label(spark):
    df = spark.createDataFrame([(None,), (math.nan,), (1.0,)], "salary double")
    got = [r[0] for r in df.select(band(F.col("salary"), null_label="Unknown")).collect()]
    assert got == ["Unknown", "Unknown", "Low"]

import math

import pytest

from strata.operators import cleaning


def test_sparse_threshold_is_exact(spark):
    # 8 NULLs in 10 rows is kept at 0.8; 9 and 10 are dropped; 3 in 10 is kept at 0.3.
    rows = []
    for i in range(10):
        rows.append((i, None if i < 0 else i, None if i < 8 else i, None if i < 9 else i, None))
    df = spark.createDataFrame(rows, "a INT, b INT, c INT, d INT, e INT")
    out, dropped = cleaning.drop_sparse_columns(df, 0.8)
    assert dropped == ["d", "e"]
    assert out.columns == ["a", "b", "c"]
    assert out.count() == 10
    assert cleaning.is_sparse(3, 10, 0.3) is False
    assert cleaning.is_sparse(7, 10, 0.3 * 2) is True


def test_nan_and_empty_are_values(spark):
    df = spark.createDataFrame([(math.nan, ""), (math.nan, "")], "x DOUBLE, y STRING")
    out, dropped = cleaning.drop_sparse_columns(df, 0.0)
    assert dropped == [] and out.columns == ["x", "y"]
    assert cleaning.drop_null_rows(df).count() == 2


def test_empty_table_keeps_columns(spark):
    df = spark.createDataFrame([], "a INT, b STRING")
    out, dropped = cleaning.drop_sparse_columns(df, 0.1)
    assert dropped == [] and out.columns == ["a", "b"]
    prof = cleaning.sparse_column_profile(df).collect()
    assert all(r["kept"] and r["null_share"] is None for r in prof)


def test_awkward_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a.b` INT, `a b` INT, ROW_ID INT")
    assert cleaning.drop_columns(df, ["A.B", "nope"]).columns == ["a b", "ROW_ID"]
    out, _ = cleaning.drop_sparse_columns(df, 0.8)
    assert out.columns == ["a.b", "a b", "ROW_ID"]


def test_all_columns_sparse_raises(spark):
    df = spark.createDataFrame([(None,)], "a INT")
    with pytest.raises(ValueError):
        cleaning.drop_sparse_columns(df, 0.5)


def test_fill_and_drop_null_rows(spark):
    df = spark.createDataFrame([(None, None, math.nan), ("", 1, None)], "name STRING, bonus BIGINT, salary DOUBLE")
    filled = cleaning.fill_missing(df, {"name": "x", "bonus": 0}).collect()
    assert filled[0]["name"] == "x" and filled[0]["bonus"] == 0 and math.isnan(filled[0]["salary"])
    assert filled[1]["name"] == ""
    assert cleaning.drop_null_rows(df, ["name", "salary"], "any").count() == 0
    assert cleaning.drop_null_rows(df, ["name", "salary"], "all").count() == 2


def test_distinct_with_copies_nan_and_null_equal(spark):
    df = spark.createDataFrame([(math.nan, None), (math.nan, None), (1.0, "a")], "x DOUBLE, y STRING")
    got = sorted((r["copies"] for r in cleaning.distinct_with_copies(df, ["x", "y"]).collect()))
    assert got == [1, 2]

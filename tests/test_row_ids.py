from pyspark.sql import functions as F

from strata.operators import row_ids


def test_dense_ids_any_partitioning(spark):
    base = spark.range(0, 1000).withColumn("k", F.col("id") % 7)
    for parts in (1, 3, 13):
        df = base.repartition(parts)
        ids = [r["row_id"] for r in row_ids.dense_row_ids(df).select("row_id").collect()]
        assert sorted(ids) == list(range(1, 1001))


def test_dense_ids_replace_in_place(spark):
    df = spark.createDataFrame([(5, "a"), (5, "b")], "row_id BIGINT, v STRING")
    out = row_ids.dense_row_ids(df)
    assert out.columns == ["row_id", "v"]
    assert sorted(r["row_id"] for r in out.collect()) == [1, 2]


def test_ordered_ids_match_brute_force_with_ties(spark):
    rows = [(i % 5 if i % 11 else None, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "a INT, b INT")
    out = row_ids.ordered_row_ids(df, [F.col("a").asc_nulls_first(), F.col("b").asc()], num_partitions=6).collect()
    key = lambda r: ((r["a"] is not None, r["a"] if r["a"] is not None else 0), r["b"])
    expected_first = {}
    for i, r in enumerate(sorted(rows, key=lambda t: ((t[0] is not None, t[0] or 0), t[1])), start=1):
        expected_first.setdefault(((r[0] is not None, r[0] or 0), r[1]), i)
    counts = {}
    for r in rows:
        k = ((r[0] is not None, r[0] or 0), r[1])
        counts[k] = counts.get(k, 0) + 1
    assert sorted(r["row_id"] for r in out) == list(range(1, 301))
    for r in out:
        k = key(r)
        assert expected_first[k] <= r["row_id"] < expected_first[k] + counts[k]


def test_rank_in_groups_across_blocks(spark):
    rows = [(g, n) for g in (1, 2) for n in range(0, 50, 3)]
    df = spark.createDataFrame(rows, "g BIGINT, n INT")
    out = row_ids.rank_in_groups(df, ["g"], "n", block_bits=2).collect()
    for r in out:
        assert r["rank"] == r["n"] // 3 + 1

from pyspark.sql import functions as F

from strata.jobs import approx


def test_distinct_estimates_within_five_percent(spark, sf001):
    est = approx.approx_distinct_employees_by_city(spark, sf001)
    rows = spark.read.parquet(f"{sf001}/employee_rows.parquet")
    exact = rows.groupBy("city").agg(F.countDistinct("id").alias("n"))
    for r in est.join(exact, est.city.eqNullSafe(exact.city)).collect():
        assert abs(r["employees_est"] - r["n"]) <= 0.05 * r["n"]


def test_quantile_ranks(spark, sf001):
    got = {r["city"]: r for r in approx.approx_salary_quantiles_by_city(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/employee_rows.parquet").where("salary is not null and not isnan(salary)")
    by_city = {}
    for r in rows.select("city", "salary").collect():
        by_city.setdefault(r["city"], []).append(r["salary"])
    import math

    for city, vals in by_city.items():
        vals.sort()
        n = len(vals)
        assert got[city]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            tol = math.ceil(0.01 * n)
            v = got[city][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_column_profile(spark, sf001):
    prof = {r["column_name"]: r for r in approx.approx_column_profile(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/employee_rows.parquet")
    n = rows.count()
    for c in rows.columns:
        exact = rows.where(F.col(c).isNotNull()).select(c).distinct().count()
        assert prof[c]["rows"] == n
        assert prof[c]["nulls"] == rows.where(F.col(c).isNull()).count()
        assert abs(prof[c]["distinct_est"] - exact) <= 0.05 * exact

import pytest
from pyspark.sql import functions as F

from strata.jobs.tables import feed
from strata.plans import ingest as ingest_plan
from strata.plans.lake import Lake
from strata.plans.pipeline import StepFailed, apply_steps, transform
from strata.session import run_folder


def test_steps_apply_in_order_and_name_the_failure(spark):
    df = spark.range(3)
    out = apply_steps(df, [("double", lambda d: d.withColumn("x", F.col("id") * 2)), ("keep", lambda d: d.where("x > 0"))])
    assert out.count() == 2
    with pytest.raises(StepFailed, match="boom"):
        apply_steps(df, [("boom", lambda d: d.select("nope"))])
    assert apply_steps(df, []).count() == 3


def test_transform_stage_order(spark):
    # Sample employees; note is 90% NULL and dropped, bonus is 80% NULL and kept.
    rows = [(i, f"n{i}", 30, "c", 60000.0 + i * 3000, i if i % 5 == 0 else None, "x" if i == 0 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "id BIGINT, name STRING, age INT, city STRING, salary DOUBLE, bonus BIGINT, note STRING")
    out, dropped = transform(df, run_ts="2026-01-01T00:00:00Z", source_name="sample")
    assert dropped == ["note"]
    assert out.columns == ["id", "name", "age", "city", "salary", "bonus", "processing_time", "source_name", "row_id", "salary_category"]
    got = out.collect()
    assert sorted(r["row_id"] for r in got) == list(range(1, 11))
    assert {r["source_name"] for r in got} == {"sample"}


def test_transform_required_column_fails(spark):
    df = spark.createDataFrame([(None, "a"), (None, "b")], "salary DOUBLE, name STRING")
    with pytest.raises(ValueError):
        transform(df, required=["salary"])


def test_resume_skips_recorded_and_ignores_partial(spark, sf0001):
    lake = Lake(spark, run_folder(spark, "test_resume"))
    d, lines, rows = feed(spark, sf0001)
    total = d.count()
    ingest_plan.land_deliveries(lake, d, lines, rows, max_deliveries=3)
    assert lake.snapshots("raw").count() == 3

    def crash(path):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        ingest_plan.land_deliveries(lake, d, lines, rows, max_deliveries=2, before_record=crash)
    assert lake.snapshots("raw").count() == 3
    ingest_plan.land_deliveries(lake, d, lines, rows)
    led = lake.snapshots("raw")
    assert led.count() == total and led.select("load_id").distinct().count() == total
    parsed = ingest_plan.records.parse_deliveries(d, lines, rows)
    assert ingest_plan.landed(lake).count() == parsed.where("reason is null").count()
    assert ingest_plan.quarantined(lake).count() == parsed.where("reason is not null").count()
    with pytest.raises(ingest_plan.IngestError):
        ingest_plan.ingest_delivery(lake, d, lines, rows, 10**12)


def test_landing_counts_every_delivery_in_one_pass(spark, tmp_path, monkeypatch):
    # Made-up deliveries: CSV with a bad record, CSV without records, JSON, Parquet, and a CSV file without lines.
    day = "timestamp '2026-01-01 00:00:00'"
    d = spark.sql("SELECT * FROM VALUES (1L, 'csv'), (2L, 'csv'), (3L, 'json'), (4L, 'parquet'), (5L, 'csv') t(load_id, file_format)").selectExpr(
        "load_id", "'e' dataset", "'in/e.x' file_path", "file_format", "'{}' reader_options", f"{day} delivered_at")
    texts = {1: ["id,bonus", "1,5", "x,6"], 2: ["id,note"], 3: ['{"id":1,"note":null}', "{"]}
    lines = [(load, n, t) for load, some in texts.items() for n, t in enumerate(some, 1)]
    spark.createDataFrame(lines, "load_id long, line_no int, line string").write.parquet(f"{tmp_path}/lines")
    rows = spark.sql(f"SELECT 4L load_id, 1L id, 'n' name, 3 age, 'c' city, 1D salary, 7L bonus, CAST(NULL AS STRING) note, {day} updated_at")
    kept = []
    monkeypatch.setattr(Lake, "record", lambda lake, found, record=Lake.record: (kept.append(found._jdf.queryExecution().optimizedPlan().toString()), record(lake, found)))
    lake = Lake(spark, run_folder(spark, "test_counts"))
    ingest_plan.land_deliveries(lake, d, spark.read.parquet(f"{tmp_path}/lines"), rows)
    got = {r["load_id"]: (r["records_read"], r["rows_valid"], r["rows_rejected"], r["column_count"]) for r in lake.snapshots("raw").collect()}
    assert got == {1: (2, 1, 1, 7), 2: (0, 0, 0, 7), 3: (2, 1, 1, 7), 4: (1, 1, 0, 7), 5: (0, 0, 0, 6)}
    assert {(r["load_id"], r["raw_text"]) for r in ingest_plan.quarantined(lake).collect()} == {(1, "x,6"), (3, "{")}
    # Rows of the ledger come from the counts, without an explode of every JSON object's keys.
    assert "explode(keys" not in kept[0]


def test_restart_skips_stored_rows_of_landed_deliveries(spark, sf0001, monkeypatch):
    lake = Lake(spark, run_folder(spark, "test_restart"))
    d, lines, rows = feed(spark, sf0001)
    ingest_plan.land_deliveries(lake, d, lines, rows, max_deliveries=3)
    done = {r["load_id"] for r in lake.snapshots("raw").collect()}
    left = [r["load_id"] for r in d.collect() if r["load_id"] not in done]
    read, parse = [], ingest_plan.records.parse_deliveries

    def watched(deliveries, raw_lines, employee_rows, *more):
        read.extend([raw_lines, employee_rows])
        return parse(deliveries, raw_lines, employee_rows, *more)

    monkeypatch.setattr(ingest_plan.records, "parse_deliveries", watched)
    ingest_plan.land_deliveries(lake, d, lines, rows)
    for table in read:
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert f"GreaterThanOrEqual(load_id,{min(left)})" in plan and f"LessThanOrEqual(load_id,{max(left)})" in plan
    assert lake.snapshots("raw").count() == len(done) + len(left)

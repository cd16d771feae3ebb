"""Model jobs: ingest a delivery, transform it, build the SQL models and run the data tests."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import ingest as ingest_plan
from ..plans import models as model_plan
from ..plans.lake import Lake
from ..plans.pipeline import transform
from ..schema import LANDED_COLUMNS
from ..session import run_folder
from .ingest import latest_deliveries, valid
from .tables import feed, table

log = logging.getLogger("strata.models")

MODEL_COLUMNS = ["id", "name", "age", "city", "salary"]
DEFAULT_RUN_TS = "2026-01-01T00:00:00Z"


def _latest_load_id(spark: SparkSession, folder: str, dataset: str) -> int:
    d = table(spark, folder, "deliveries").where(F.col("dataset") == dataset)
    row = latest_deliveries(d).select("load_id").collect()
    if not row:
        raise LookupError(f"dataset {dataset!r} has no delivery")
    return int(row[0]["load_id"])


@dataclass
class Stages:
    lake: Lake
    ingest: ingest_plan.DeliveryIngest
    raw: DataFrame
    processed: DataFrame
    processed_path: str


def run_stages(spark: SparkSession, folder: str, load_id: int, source_name: str | None, run_ts) -> Stages:
    """Ingest one delivery, transform its raw snapshot and write the processed snapshot."""
    lake = Lake(spark, run_folder(spark, "models"))
    d, lines, rows = feed(spark, folder)
    ing = ingest_plan.ingest_delivery(lake, d, lines, rows, load_id)
    raw = ingest_plan.read_landed(spark, ing.raw_path)
    records = raw.drop("load_id", "dataset", "line_no")
    processed, dropped = transform(
        records, run_ts=run_ts, source_name=source_name or ing.source_name, required=MODEL_COLUMNS, materialize=False
    )
    if dropped:
        log.info("dropped sparse columns %s", dropped)
    ppath = lake.write_snapshot(processed, "processed", ing.source_name)
    return Stages(lake, ing, raw, spark.read.parquet(ppath), ppath)


def _build(spark, folder, dataset, run_ts, models=None, exclude=()):
    load_id = _latest_load_id(spark, folder, dataset)
    st = run_stages(spark, folder, load_id, dataset, run_ts)
    built = model_plan.build_models(
        st.lake, {"processed_data": st.processed, "raw_data": st.raw}, models=models, exclude=exclude
    )
    return st, built


def employees_model(spark: SparkSession, folder: str, dataset: str = "employees", run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The employees table built from the processed zone of the dataset's latest delivery."""
    _build(spark, folder, dataset, run_ts, models=["employees"])
    return spark.table("employees")


def raw_employees_model(spark: SparkSession, folder: str, dataset: str = "employees") -> DataFrame:
    """The raw_employees table built from the raw zone of the dataset's latest delivery."""
    lake = Lake(spark, run_folder(spark, "models"))
    ing = ingest_plan.ingest_delivery(lake, *feed(spark, folder), _latest_load_id(spark, folder, dataset))
    model_plan.build_models(lake, {"raw_data": ingest_plan.read_landed(spark, ing.raw_path)}, models=["raw_employees"])
    return spark.table("raw_employees")


MODELS_FOLDER = (Path(__file__).parent.parent / "models").as_uri()  # the models that come with the library


def user_sql_model(
    spark: SparkSession, folder: str, models_folder: str = MODELS_FOLDER, dataset: str = "employees", models=None, exclude=()
) -> DataFrame:
    """Build every SQL file of a folder as a table named after it, and read the last one back.

    A file holds one SELECT and may read ``processed_data``, the processed records of the
    dataset's latest delivery. Its table is replaced only once the new one is complete.
    """
    definitions = model_plan.models_in(spark, models_folder)
    st = run_stages(spark, folder, _latest_load_id(spark, folder, dataset), dataset, DEFAULT_RUN_TS)
    sources = {"processed_data": st.processed, "raw_data": st.raw}
    built = model_plan.build_models(st.lake, sources, models=models, exclude=exclude, definitions=definitions)
    if not built:
        raise LookupError(f"no model to build in {models_folder}")
    return spark.table(built[-1].model)


def build_models(spark: SparkSession, folder: str, models=None, exclude=(), dataset: str = "employees") -> DataFrame:
    """Rebuild the selected models as tables and report each one's row and column counts."""
    _, built = _build(spark, folder, dataset, DEFAULT_RUN_TS, models=models, exclude=exclude)
    return spark.createDataFrame(
        [(b.model, b.row_count, b.column_count) for b in built], "model STRING, row_count BIGINT, column_count INT"
    )


def run_declared_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared data test run against the models built for dataset 'employees'."""
    try:
        return check_models(spark, folder)
    except model_plan.DataTestFailure as failure:
        log.error("%s", failure)
        return failure.report


def check_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build the models, run their declared tests, and store and return the report.

    Raises ``DataTestFailure`` after writing the report when a test of severity 'error' fails.
    """
    st, _ = _build(spark, folder, "employees", DEFAULT_RUN_TS)
    report, ok = model_plan.run_tests(spark, table(spark, folder, "column_tests"))
    path = st.lake.zone("reports") + "/tests"
    report.write.parquet(path)
    if not ok:
        raise model_plan.DataTestFailure(f"error-severity data tests failed; report at {path}", spark.read.parquet(path))
    return spark.read.parquet(path)


def model_variables(spark: SparkSession, folder: str, dataset: str = "employees", min_salary: float = 0) -> DataFrame:
    """A model whose dataset and salary floor are bound at call time."""
    d = table(spark, folder, "deliveries")
    if d.where(F.col("dataset") == dataset).limit(1).count() == 0:
        raise LookupError(f"dataset {dataset!r} has no delivery")
    valid(spark, folder, latest_deliveries(d)).createOrReplaceTempView("latest_records")
    return model_plan.render(
        spark,
        model_plan.SALARY_FLOOR_SQL,
        {"dataset": dataset, "min_salary": float(min_salary)},
        defaults={"source": "latest_records", "dataset": "employees", "min_salary": 0.0},
    )


def transform_snapshot(spark: SparkSession, folder: str, dataset: str = "employees", run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The processed snapshot of the dataset's latest delivery: sparse drop, lineage, ids, bands."""
    st = run_stages(spark, folder, _latest_load_id(spark, folder, dataset), dataset, run_ts)
    return st.processed


@dataclass
class RunStatus:
    ok: bool
    seconds: float
    message: str


def full_run(spark: SparkSession, folder: str, load_id: int | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Ingest, transform, build both models and test them for one delivery; return employees."""
    status = run_delivery(spark, folder, load_id, run_ts)
    log.info("full run: ok=%s in %.1fs: %s", status.ok, status.seconds, status.message)
    return spark.table("employees")


def run_delivery(spark: SparkSession, folder: str, load_id: int | None = None, run_ts=DEFAULT_RUN_TS) -> RunStatus:
    """The whole pipeline for one delivery; fails (after writing) on an error-severity test."""
    run_ts = run_ts or DEFAULT_RUN_TS
    t0 = time.time()
    if load_id is None:
        load_id = _latest_load_id(spark, folder, "employees")
    st = run_stages(spark, folder, load_id, None, run_ts)
    model_plan.build_models(st.lake, {"processed_data": st.processed, "raw_data": st.raw})
    report, ok = model_plan.run_tests(spark, table(spark, folder, "column_tests"))
    report.write.parquet(st.lake.zone("reports") + "/tests")
    secs = time.time() - t0
    status = RunStatus(ok, secs, "all error-severity tests passed" if ok else "error-severity data tests failed")
    spark.createDataFrame([(ok, secs, status.message, load_id)], "ok BOOLEAN, seconds DOUBLE, message STRING, load_id BIGINT").write.parquet(
        st.lake.zone("reports") + "/status"
    )
    return status


def ingest_delivery_job(spark: SparkSession, folder: str, load_id: int | None = None) -> DataFrame:
    """Ingest one delivery (default: the latest 'employees' one) and read its raw snapshot back."""
    if load_id is None:
        load_id = _latest_load_id(spark, folder, "employees")
    lake = Lake(spark, run_folder(spark, "ingest_one"))
    d, lines, rows = feed(spark, folder)
    ing = ingest_plan.ingest_delivery(lake, d, lines, rows, load_id)
    return ingest_plan.read_landed(spark, ing.raw_path).select(*LANDED_COLUMNS)

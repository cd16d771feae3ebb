"""Export jobs: round trips through CSV and JSON, partitioned writes, save modes, compaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import add_salary_category
from ..plans.pipeline import as_instant
from ..session import run_folder
from ..sinks import files
from .tables import table


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "employee_rows")


def sink_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the records as CSV with a header and read them back unchanged."""
    rows = _rows(spark, folder)
    path = run_folder(spark, "export") + "/csv"
    files.write_csv(rows, path)
    return files.read_csv(spark, path, rows.schema)


def sink_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the records as JSON Lines and read them back unchanged."""
    rows = _rows(spark, folder)
    path = run_folder(spark, "export") + "/json"
    files.write_json(rows, path)
    return files.read_json(spark, path, rows.schema)


def sink_partitioned_by_city(spark: SparkSession, folder: str, city: str | None = "Lindqvara") -> DataFrame:
    """Write one folder per city and read back only the chosen city's folder."""
    rows = _rows(spark, folder)
    path = run_folder(spark, "export") + "/by_city"
    files.write_partitioned(rows, path, ["city"])
    back = files.read_partitioned(spark, path, rows.schema)
    cond = F.col("city").isNull() if city is None else F.col("city") == F.lit(city)
    return back.where(cond)


SAVE_MODES = ("overwrite", "append", "ignore", "error")


def save_mode_semantics(spark: SparkSession, folder: str, first: int | None = None, second: int | None = None) -> DataFrame:
    """What each save mode leaves at a fixed path after writing ``first`` then ``second``.

    Without explicit load ids, the two smallest load ids of the records are used.
    """
    rows = _rows(spark, folder)
    if first is None or second is None:
        ids = [r["load_id"] for r in rows.select("load_id").distinct().orderBy("load_id").limit(2).collect()]
        first, second = ids[0], ids[-1]
    base = run_folder(spark, "modes")
    out = []
    for mode in SAVE_MODES:
        path = f"{base}/{mode}"
        rows.where(F.col("load_id") == first).write.mode("errorifexists").parquet(path)
        failed = False
        try:
            rows.where(F.col("load_id") == second).write.mode(mode).parquet(path)
        except AnalysisException as refused:
            if "PATH_ALREADY_EXISTS" not in str(refused):
                raise
            failed = True
        counts = (
            spark.read.parquet(path)
            .groupBy("load_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(mode).alias("mode"), "load_id", "rows", F.lit(failed).alias("second_failed"))
        )
        out.append(counts)
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def band_and_stamp_export(spark: SparkSession, folder: str, run_ts: datetime | str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Band salaries, stamp the run instant as processed_at, write plain Parquet, read back."""
    rows = _rows(spark, folder).drop("load_id")
    out = add_salary_category(rows).withColumn("processed_at", F.lit(as_instant(run_ts)).cast("timestamp"))
    path = run_folder(spark, "export") + "/banded"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def snapshot_compact(spark: SparkSession, folder: str, target_files: int = 8, sort_by: str = "updated_at") -> DataFrame:
    """Rewrite the records as a new snapshot of at most ``target_files`` sorted files."""
    from ..plans.lake import Lake
    from ..plans.snapshots import compact

    lake = Lake(spark, run_folder(spark, "compact"))
    rows = _rows(spark, folder)
    lake.write_snapshot(rows, "processed", "employee_rows")
    path = compact(lake, "processed", "employee_rows", target_files, sort_by)
    return spark.read.parquet(path)

"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import run_folder


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def staged(df: DataFrame, label: str, compression: str = "snappy", batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return the stored table.

    Later reads neither recompute it nor depend on the executors that made it. Spark also
    knows the stored size, so it broadcasts the table in a join only when it is small enough.
    With ``batch_rows``, Python functions get that many rows at a time, for rows that are long.
    """
    spark = df.sparkSession
    path, usual = run_folder(spark, label), spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, batch_rows or usual)
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(BATCH_ROWS, usual)
    return spark.read.schema(df.schema).parquet(path)


def sampled(df: DataFrame, key: Column, rows: int, total: int) -> DataFrame:
    """About ``rows`` of the ``total`` rows of ``df``, or all if there are fewer, chosen by a hash of ``key``."""
    share = min(1.0, rows / max(total, 1))
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def release_memory() -> None:
    """Give what this process has freed back to the system, for the other processes of its executor.

    Python workers live on after a task, and would otherwise keep the most that any task needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim is not None:
        trim(0)

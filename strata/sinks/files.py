"""File sinks: lossless CSV and JSON Lines exports, partitioned writes, save modes.

Spark's text writers are lossy by default: CSV trims edge spaces, writes NULL and the empty
string alike, and both writers cut timestamps to milliseconds. The option sets below keep
every value and are used on both sides of a round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV options that round-trip every value: header, a NULL marker distinct from '', doubled
# quotes, no trimming, records spanning lines, microsecond timestamps.
CSV_LOSSLESS = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "timestampFormat": TIMESTAMP_MICROS,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

# JSON Lines options: microsecond timestamps; NULL fields may be left out (they read back as NULL).
JSON_LOSSLESS = {
    "timestampFormat": TIMESTAMP_MICROS,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def _texts(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", file_rows: int = 500_000) -> None:
    """Text that starts with a backslash gets another one, so that none reads back as the NULL marker.

    A file whose records may span lines is read back by one task, so none gets more than ``file_rows`` records.
    """
    marked = {c: F.when(F.col(f"`{c}`").startswith("\\"), F.concat(F.lit("\\"), f"`{c}`")).otherwise(F.col(f"`{c}`")) for c in _texts(df.schema)}
    df.withColumns(marked).write.mode(mode).options(**CSV_LOSSLESS, maxRecordsPerFile=file_rows).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.schema(schema).options(**CSV_LOSSLESS).csv(path)
    plain = {c: F.when(F.col(f"`{c}`").startswith("\\"), F.expr(f"substring(`{c}`, 2)")).otherwise(F.col(f"`{c}`")) for c in _texts(schema)}
    return df.withColumns(plain)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**JSON_LOSSLESS).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_LOSSLESS).json(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """One folder per value of ``by``; NULL (and, for strings, '') go to the default partition."""
    df.write.mode(mode).format(fmt).partitionBy(*by).save(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned folder with the stored schema, columns back in that schema's order.

    The stored schema keeps partition values from being re-typed (``007`` stays text).
    """
    df = spark.read.schema(schema).format(fmt).option("basePath", path).load(path)
    return df.select(*[f"`{f.name}`" for f in schema.fields])

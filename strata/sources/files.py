"""Readers for delivered files on storage: CSV, JSON (lines or whole documents), Parquet.

Thin layers over ``spark.read`` that add what the pipeline needs: optional explicit schemas
(saving the inference pass), case-insensitive format names, and validation that separates
records fitting a schema from those that do not, keeping their raw text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

Schema = T.StructType | str | None


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    infer_schema: bool = True,
    options: Mapping[str, str] | None = None,
    schema: Schema = None,
) -> DataFrame:
    """Delimited text; ``options`` override the defaults. A schema skips inference."""
    opts = {"header": str(header).lower(), "inferSchema": str(infer_schema and schema is None).lower()}
    opts.update({k: str(v) for k, v in (options or {}).items()})
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    options: Mapping[str, str] | None = None,
    schema: Schema = None,
) -> DataFrame:
    """JSON Lines, or one document (or array of documents) per file with ``multiline``."""
    opts = {"multiLine": str(multiline).lower()}
    opts.update({k: str(v) for k, v in (options or {}).items()})
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, options: Mapping[str, str] | None = None, schema: Schema = None) -> DataFrame:
    reader = spark.read.options(**{k: str(v) for k, v in (options or {}).items()})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_file(
    spark: SparkSession, path: str, fmt: str, options: Mapping[str, str] | None = None, schema: Schema = None
) -> DataFrame:
    """Read by a case-insensitive format name; other Spark formats pass through as named."""
    name = fmt.strip().lower()
    opts = dict(options or {})
    if name == "csv":
        return read_csv(spark, path, options=opts, schema=schema)
    if name == "json":
        ml = str(opts.pop("multiLine", opts.pop("multiline", "false"))).lower() == "true"
        return read_json(spark, path, multiline=ml, options=opts, schema=schema)
    if name == "parquet":
        return read_parquet(spark, path, opts, schema)
    reader = spark.read.format(name).options(**{k: str(v) for k, v in opts.items()})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _as_struct(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T.StructType.fromDDL(schema)


def validate_file(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType | str,
    options: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split a file's records into those fitting ``schema`` and those that do not.

    Reads in permissive mode with a corrupt-record column, so a record with the wrong field
    count or a value that does not convert keeps its raw text. The parsed rows are staged to
    the session's checkpoint folder first: Spark refuses a query on the corrupt column alone,
    and column pruning would otherwise hide bad records.
    Returns ``(valid, rejected)``; ``rejected`` has the schema's columns plus the raw text.
    """
    struct = _as_struct(schema)
    full = T.StructType([*struct.fields, T.StructField(CORRUPT, T.StringType())])
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    opts.update({k: str(v) for k, v in (options or {}).items()})
    df = read_file(spark, path, fmt, opts, full).checkpoint(eager=True)
    valid = df.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    rejected = df.where(F.col(CORRUPT).isNotNull())
    return valid, rejected

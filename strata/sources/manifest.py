"""The delivery manifest: one row per delivered file, with its reader settings decoded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FORMATS = ("csv", "json", "parquet")


def _option(name: str) -> Column:
    # reader_options is a JSON object of strings; option names are matched as written,
    # then in lower case, as Spark's own reader options are case-insensitive.
    return F.coalesce(
        F.get_json_object("reader_options", f"$.{name}"),
        F.get_json_object("reader_options", f"$.{name.lower()}"),
    )


def file_stem(path: Column) -> Column:
    """Last segment of a path, trailing slashes removed, up to its first dot."""
    last = F.regexp_extract(F.regexp_replace(path, "/+$", ""), "([^/]*)$", 1)
    return F.substring_index(last, ".", 1)


def decode(deliveries: DataFrame) -> DataFrame:
    """Manifest rows plus ``fmt``, ``sep``, ``header``, ``multiline`` and ``source_name``.

    ``fmt`` is the format name trimmed and case-folded; ``sep`` defaults to a comma;
    ``header`` defaults to true; ``multiline`` is true only when the option says so.
    """
    sep = F.coalesce(_option("sep"), _option("delimiter"), F.lit(","))
    header = F.coalesce(F.lower(F.trim(_option("header"))), F.lit("true")) != F.lit("false")
    multiline = F.coalesce(F.lower(F.trim(_option("multiLine"))), F.lit("false")) == F.lit("true")
    return deliveries.select(
        "*",
        F.lower(F.trim("file_format")).alias("fmt"),
        F.when(F.length(sep) > 0, sep).otherwise(F.lit(",")).alias("sep"),
        header.alias("header"),
        multiline.alias("multiline"),
        file_stem(F.col("file_path")).alias("source_name"),
    )

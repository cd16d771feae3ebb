"""Every delivery read by its own format and options, validated against the record schema.

The result of :func:`parse_deliveries` has one row per record of every delivery, with
``reason`` NULL for a valid record, ``'parse'`` when the text is not a record (bad JSON, a
CSV record whose field count differs from its header's), and ``'type'`` when some value
does not convert. Parquet deliveries are typed already and are all valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import LANDED_COLUMNS, RECORD_COLUMNS
from ..operators.partitioning import ensure_parallelism
from ..session import run_folder
from . import delimited, jsonl, manifest

PARSED_COLUMNS = ["kind", *LANDED_COLUMNS, "raw_text", "reason", "keys"]


def _lines_of(decoded: DataFrame, raw_lines: DataFrame, cond) -> DataFrame:
    files = decoded.where(cond).select("load_id")
    # Each (load_id, line_no) names one physical line, held once.
    return raw_lines.select("load_id", "line_no", "line").join(files, "load_id", "left_semi")


def _spread(recs: DataFrame, raw_lines: DataFrame) -> DataFrame:
    # Typing is the per-record heavy work: give it every core even when the scan is narrow.
    return ensure_parallelism(recs, "load_id", "line_no", source=raw_lines)


def text_lines(decoded: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Lines of the CSV and JSON deliveries with their ``kind`` of file: ``csv``, ``lines`` or ``array``.

    Parsing takes several looks at the lines of each kind. The whole line table is therefore
    read once and stored by kind in the shared folder, and each look reads its own kind only.
    """
    kind = F.when(F.col("fmt") == "csv", "csv").when(F.col("multiline"), "array").otherwise("lines")
    files = decoded.where(F.col("fmt").isin("csv", "json")).select("load_id", kind.alias("kind")).distinct()
    lines = _spread(raw_lines.select("load_id", "line_no", "line").join(files, "load_id"), raw_lines)
    path = run_folder(raw_lines.sparkSession, "text-lines")
    lines.write.partitionBy("kind").parquet(path)
    return raw_lines.sparkSession.read.schema(lines.schema).parquet(path)


def csv_records(decoded: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Typed CSV records with ``well_formed`` / ``converts`` flags (header excluded)."""
    is_csv = F.col("fmt") == F.lit("csv")
    files = decoded.where(is_csv).select("load_id", "sep")
    recs = _spread(delimited.assemble_records(_lines_of(decoded, raw_lines, is_csv), files), raw_lines)
    return delimited.parse_records(recs, files)


def csv_fields(decoded: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Every field of every CSV record as text, with its place and name in the header."""
    is_csv = F.col("fmt") == F.lit("csv")
    files = decoded.where(is_csv).select("load_id", "sep")
    return delimited.field_values(_spread(delimited.assemble_records(_lines_of(decoded, raw_lines, is_csv), files), raw_lines), files)


def json_line_records(decoded: DataFrame, raw_lines: DataFrame, with_meta: bool = False) -> DataFrame:
    cond = (F.col("fmt") == F.lit("json")) & ~F.col("multiline")
    return jsonl.parse_objects(_spread(jsonl.line_records(_lines_of(decoded, raw_lines, cond)), raw_lines), with_meta=with_meta)


def json_array_lines(decoded: DataFrame, raw_lines: DataFrame) -> DataFrame:
    cond = (F.col("fmt") == F.lit("json")) & F.col("multiline")
    return _lines_of(decoded, raw_lines, cond)


def json_element_records(decoded: DataFrame, raw_lines: DataFrame) -> DataFrame:
    return jsonl.parse_objects(_spread(jsonl.line_elements(json_array_lines(decoded, raw_lines)), raw_lines))


def parquet_records(decoded: DataFrame, employee_rows: DataFrame) -> DataFrame:
    files = decoded.where(F.col("fmt") == F.lit("parquet")).select("load_id", "dataset")
    return employee_rows.join(files, "load_id")


def parse_deliveries(
    deliveries: DataFrame, raw_lines: DataFrame, employee_rows: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """All records of all deliveries, valid and rejected, in one frame (see module doc).

    ``lines`` is the output of :func:`text_lines` for these deliveries, if the caller has it already.
    """
    decoded = manifest.decode(deliveries)
    names = decoded.select("load_id", "dataset")
    null_str = F.lit(None).cast("string")
    lines = text_lines(decoded, raw_lines) if lines is None else lines
    record_names = F.array(*[F.lit(c) for c in RECORD_COLUMNS])

    csv = csv_records(decoded, lines.where("kind = 'csv'")).select(
        F.lit("csv").alias("kind"),
        "load_id",
        "line_no",
        *RECORD_COLUMNS,
        "raw_text",
        F.when(~F.col("well_formed"), F.lit("parse")).when(~F.col("converts"), F.lit("type")).alias("reason"),
        F.lit(None).cast("array<string>").alias("keys"),
    )
    js = json_line_records(decoded, lines.where("kind = 'lines'"))
    js = js.unionByName(json_element_records(decoded, lines.where("kind = 'array'")))
    js = js.select(
        F.lit("json").alias("kind"),
        "load_id",
        "line_no",
        *RECORD_COLUMNS,
        F.col("text").alias("raw_text"),
        F.when(~F.col("is_object"), F.lit("parse")).when(~F.col("converts"), F.lit("type")).alias("reason"),
        # Record column names this object carries, for per-file column reports.
        F.when(F.col("is_object"), F.array_intersect(F.json_object_keys("text"), record_names)).alias("keys"),
    )
    text = csv.unionByName(js).join(names, "load_id")
    pq = parquet_records(decoded, employee_rows).select(
        F.lit("parquet").alias("kind"),
        "load_id",
        "dataset",
        F.lit(None).cast("int").alias("line_no"),
        *RECORD_COLUMNS,
        null_str.alias("raw_text"),
        null_str.alias("reason"),
        F.lit(None).cast("array<string>").alias("keys"),
    )
    return text.select(*PARSED_COLUMNS).unionByName(pq.select(*PARSED_COLUMNS))


def keep_where(df: DataFrame, cond, columns: list[str]) -> DataFrame:
    """Rows satisfying ``cond``, projected to ``columns``, with the test evaluated once.

    A plain filter on ``reason`` would be pushed below the parsing projections and rewritten
    in terms of them, so every field would be split and typed twice and the generated code
    outgrow the JVM's method limit. Emitting each row zero or one times from a generator
    keeps the test where it is.
    """
    one = F.array(F.struct(*[F.col(c) for c in columns]))
    return df.select(F.inline(F.slice(one, 1, F.when(cond, F.lit(1)).otherwise(F.lit(0)))))


def valid_records(parsed: DataFrame) -> DataFrame:
    """Landed layout of the valid records: ``load_id, dataset, line_no`` and the record."""
    return keep_where(parsed, F.col("reason").isNull(), LANDED_COLUMNS)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Quarantine layout: ``load_id, line_no, raw_text, reason``."""
    return keep_where(parsed, F.col("reason").isNotNull(), ["load_id", "line_no", "raw_text", "reason"])

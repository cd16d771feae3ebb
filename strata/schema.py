"""Standard employee-record columns and types shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight record columns of an employee record, in table order, with their types.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("age", T.IntegerType()),
    ("city", T.StringType()),
    ("salary", T.DoubleType()),
    ("bonus", T.LongType()),
    ("note", T.StringType()),
    ("updated_at", T.TimestampType()),
]
RECORD_COLUMNS: list[str] = [name for name, _ in RECORD_FIELDS]
RECORD_TYPES: dict[str, T.DataType] = dict(RECORD_FIELDS)

# Columns every file carries; bonus and note drift in and out between deliveries.
CORE_COLUMNS: list[str] = ["id", "name", "age", "city", "salary", "updated_at"]
OPTIONAL_COLUMNS: list[str] = ["bonus", "note"]

# employee_rows layout: the delivery id then the record columns.
EMPLOYEE_ROW_COLUMNS: list[str] = ["load_id", *RECORD_COLUMNS]

# Landed record layout (raw zone): delivery, dataset and first line, then the record.
LANDED_COLUMNS: list[str] = ["load_id", "dataset", "line_no", *RECORD_COLUMNS]

QUARANTINE_COLUMNS: list[str] = ["load_id", "line_no", "raw_text", "reason"]


def record_struct(extra: list[tuple[str, T.DataType]] | None = None) -> T.StructType:
    fields = [T.StructField(n, t, True) for n, t in RECORD_FIELDS]
    for n, t in extra or []:
        fields.append(T.StructField(n, t, True))
    return T.StructType(fields)

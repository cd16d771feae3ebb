"""The whole pipeline for one file: land it, transform it, build the models on the result."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ..functions.bands import add_salary_category
from .ingest import dataset_name, ingest_file
from .lake import Lake
from .models import MODELS, BuiltModel, build_models
from .pipeline import Step, transform


@dataclass
class FileRun:
    raw_path: str
    processed_path: str
    dropped_columns: list[str]
    built: list[BuiltModel]
    seconds: float


def run_file(
    lake: Lake,
    path: str,
    fmt: str = "csv",
    options: dict | None = None,
    schema=None,
    steps: Sequence[Step | tuple[str, Step]] = (add_salary_category,),
    models: Sequence[str] | None = None,
    definitions: Mapping[str, str] = MODELS,
    run_ts: datetime | None = None,
) -> FileRun:
    """Run every stage on the file at ``path``; the first stage that fails raises.

    ``steps`` are the user's transformations, in order. ``models`` names the tables to build,
    all of ``definitions`` by default. Snapshots written before a failure stay in the lake.
    """
    started = time.monotonic()
    raw, raw_path = ingest_file(lake, path, fmt, options, schema, run_ts)
    dataset = dataset_name(path)
    processed, dropped = transform(raw, run_ts=run_ts, source_name=dataset, steps=steps, materialize=False)
    processed_path = lake.write_snapshot(processed, "processed", dataset, run_ts=run_ts)
    stored: DataFrame = lake.spark.read.parquet(processed_path)
    built = build_models(lake, {"processed_data": stored, "raw_data": raw}, models, definitions=definitions)
    return FileRun(raw_path, processed_path, dropped, built, time.monotonic() - started)

"""Backfill and erasure of stored snapshots, against the landed records themselves."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from strata.jobs.tables import table
from strata.operators.history import versions
from strata.plans.ingest import landed
from strata.plans.lake import Lake
from strata.session import run_folder


def spelled(rows):
    return Counter(map(str, rows))  # as text, because NaN differs from itself


def test_ledger_rows_are_made_in_tasks_of_their_own(spark):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "long")
    ledger = Lake(spark, run_folder(spark, "test-ledger"))
    ledger.record(spark.range(0, 8, 1, 4).select(F.lit("raw").alias("zone"), task("id").alias("load_id")))
    assert {r["load_id"] for r in ledger.ledger().collect()} == {0, 1, 2, 3}

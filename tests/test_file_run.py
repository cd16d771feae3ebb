"""A full run from a file, and stored snapshots read back; the employees are made up for the test."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata.plans.lake import Lake
from strata.plans.run import run_file
from strata.session import run_folder

FIRST, SECOND = datetime(2026, 1, 1, tzinfo=timezone.utc), datetime(2026, 2, 1, tzinfo=timezone.utc)


def test_run_from_file_and_snapshot_reads(spark, tmp_path):
    lake = Lake(spark, run_folder(spark, "test_file_run"))
    file = tmp_path / "staff.csv"
    file.write_text("id;name;salary;bonus\n1;Oda;50000;7\n2;Ivo;90000;\n3;Uma;71000;5\n")
    schema = "id BIGINT, name STRING, salary DOUBLE, bonus BIGINT"
    options = {"header": "true", "sep": ";"}
    well_paid = {"well_paid": "SELECT id, name FROM processed_data WHERE monthly > 5000"}
    steps = [("monthly", lambda d: d.withColumn("monthly", F.col("salary") / 12))]
    done = run_file(lake, str(file), "CSV", options, schema, steps, definitions=well_paid, run_ts=FIRST)
    assert [(b.model, b.row_count, b.column_count) for b in done.built] == [("well_paid", 2, 2)]
    assert sorted(r["name"] for r in spark.table("well_paid").collect()) == ["Ivo", "Uma"]

    file.write_text("id;name;salary;bonus\n4;Eli;60000;\n")
    later = run_file(lake, str(file), "csv", options, schema, steps, definitions=well_paid, run_ts=SECOND)
    assert later.dropped_columns == ["bonus"]
    dataset = lake.snapshots("processed").first()["dataset"]
    merged = {r["id"]: r["bonus"] for r in lake.read_all("processed", dataset).collect()}
    assert merged == {1: 7, 2: None, 3: 5, 4: None}
    assert lake.read_as_of("processed", dataset, datetime(2026, 1, 15, tzinfo=timezone.utc)).count() == 3
    version = lake.snapshots("processed", dataset).where(F.col("path") == later.processed_path).first()["version"]
    assert [r["id"] for r in lake.read_version("processed", dataset, version).collect()] == [4]
    with pytest.raises(LookupError):
        lake.read_as_of("processed", dataset, datetime(2025, 1, 1, tzinfo=timezone.utc))

"""Golden records, payroll, inferred types and file models against plain Python over the same records."""

import datetime
import math
from collections import defaultdict

import pytest

from strata.jobs import history, ingest, models
from strata.jobs.tables import table

EARLY = datetime.datetime(1, 1, 1)


@pytest.fixture(scope="module")
def records(spark, sf0001):
    arrived = {r["load_id"]: r["delivered_at"] for r in table(spark, sf0001, "deliveries").collect()}
    rows = [r.asDict() for r in ingest.valid(spark, sf0001).collect()]
    return [r | {"rank": (r["updated_at"] or EARLY, arrived[r["load_id"]], r["load_id"], r["line_no"] or 0)} for r in rows if r["id"] is not None]


def test_golden_record_takes_each_attributes_latest_value(spark, sf0001, records):
    says = lambda v: v is not None and not (isinstance(v, float) and math.isnan(v)) and not (isinstance(v, str) and not v.strip(" "))
    people = defaultdict(list)
    for r in records:
        people[r["id"]].append(r)
    got = {r["id"]: r for r in history.employee_golden_record(spark, sf0001).collect()}
    assert got.keys() == people.keys()
    for person, rows in people.items():
        for name in ("name", "age", "city", "salary", "bonus", "note"):
            best = max(((r["rank"], r[name]) for r in rows if says(r[name])), default=(None, None))
            assert got[person][name] == best[1], (person, name)
        assert got[person]["records"] == len(rows) and got[person]["datasets"] == sorted({r["dataset"] for r in rows})
        assert got[person]["last_updated"] == max((r["updated_at"] for r in rows if r["updated_at"]), default=None)


def test_payroll_at_every_months_end(spark, sf0001, records):
    versions = defaultdict(dict)
    for r in sorted(records, key=lambda r: r["rank"]):
        if r["updated_at"]:
            versions[r["dataset"], r["id"]][r["updated_at"]] = r["salary"]
    expected = {}
    for dataset in {d for d, _ in versions}:
        own = [sorted(v.items()) for (d, _), v in versions.items() if d == dataset]
        year, month = min(v[0][0] for v in own).timetuple()[:2]
        last, before = max(v[-1][0] for v in own), 0
        while datetime.datetime(year, month, 1) <= last:
            first, (year, month) = datetime.date(year, month, 1), (year + month // 12, month % 12 + 1)
            known = [[s for at, s in v if at < datetime.datetime(year, month, 1)] for v in own]
            now = [v[-1] for v in known if v]
            paid = [s for s in now if s is not None and not math.isnan(s)]
            expected[dataset, first] = (len(now), len(now) - before, len(paid), pytest.approx(sum(paid)) if paid else None)
            before = len(now)
    got = {(r["dataset"], r["month"]): tuple(r)[2:] for r in history.payroll_by_month(spark, sf0001).collect()}
    assert got == expected


def test_types_inferred_from_all_values(spark, tmp_path):
    # Made-up files: one with every type, one with a header alone.
    text = {
        1: ["id,age,salary,updated_at,flag,big,blank,mix", '7,1,1.5,2025-01-31 10:00:00,TRUE,3000000000,"",1', '"8",x,NaN,2025-02-30 10:00:00,false,-1,,2 ', "junk", "9"],
        2: ["id;note"],
    }
    option = '{"sep": ";"}'
    files = [(n, "employees", f"landing/{n}.csv", "csv", option if n == 2 else None, None, datetime.datetime(2025, 1, 1), 1) for n in text]
    manifest = "load_id long, dataset string, file_path string, file_format string, reader_options string, declared_schema string, delivered_at timestamp, byte_size long"
    spark.createDataFrame(files, manifest).write.parquet(f"{tmp_path}/deliveries.parquet")
    lines = [(n, k, line) for n, all_lines in text.items() for k, line in enumerate(all_lines, 1)]
    spark.createDataFrame(lines, "load_id long, line_no int, line string").write.parquet(f"{tmp_path}/raw_lines.parquet")
    records = "load_id long, id long, name string, age int, city string, salary double, bonus long, note string, updated_at timestamp"
    spark.createDataFrame([], records).write.parquet(f"{tmp_path}/employee_rows.parquet")
    got = sorted(map(tuple, ingest.infer_csv_schemas(spark, str(tmp_path)).collect()))
    assert got == [
        (1, 1, "id", "STRING", 4, 1), (1, 2, "age", "STRING", 2, 1), (1, 3, "salary", "DOUBLE", 2, 0), (1, 4, "updated_at", "STRING", 2, 1),
        (1, 5, "flag", "BOOLEAN", 2, 0), (1, 6, "big", "BIGINT", 2, 0), (1, 7, "blank", "STRING", 0, 0), (1, 8, "mix", "STRING", 2, 0),
        (2, 1, "id", "STRING", 0, 0), (2, 2, "note", "STRING", 0, 0),
    ]

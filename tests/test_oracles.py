"""Jobs with equivalent SQL: Spark's result equals DuckDB's over the same Parquet tables."""

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from strata.jobs import ingest, records

PAIRS = {
    "band_counts": (records.band_counts, records.BAND_COUNTS_SQL),
    "filter_low_band": (records.filter_low_band, records.FILTER_LOW_BAND_SQL),
    "salary_bands": (records.salary_bands, records.SALARY_BANDS_SQL),
    "transform_chain": (records.transform_chain, records.TRANSFORM_CHAIN_SQL),
    "check_unique_ids": (records.check_unique_ids, records.CHECK_UNIQUE_IDS_SQL),
    "check_not_null_ids": (records.check_not_null_ids, records.CHECK_NOT_NULL_IDS_SQL),
    "drop_null_rows": (records.drop_null_rows, records.DROP_NULL_ROWS_SQL),
    "fill_missing": (records.fill_missing, records.FILL_MISSING_SQL),
    "drop_named_columns": (records.drop_named_columns, records.DROP_NAMED_COLUMNS_SQL),
    "dedupe_exact_records": (records.dedupe_exact_records, records.DEDUPE_EXACT_RECORDS_SQL),
    "salary_stats_by_city": (records.salary_stats_by_city, records.SALARY_STATS_BY_CITY_SQL),
    "scan_parquet_deliveries": (ingest.scan_parquet_deliveries, ingest.SCAN_PARQUET_DELIVERIES_SQL),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.timestamp()
    if isinstance(v, (bool, str)):
        return v
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in t) for t in rows), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("deliveries", "raw_lines", "employee_rows", "column_tests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb(spark, sf001, name):
    job, sql = PAIRS[name]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = job(spark, sf001)
    cols, exp = duck(sf001, sql)
    assert df.columns == cols
    assert _rows(df.collect()) == _rows(exp)

"""The Spark record parser against a plain-Python reading of the same deliveries."""

import csv
import io
import json
import math
import re
from datetime import datetime, timezone

import pandas as pd
import pytest

from strata.jobs.tables import feed
from strata.sources import records

COLS = ["id", "name", "age", "city", "salary", "bonus", "note", "updated_at"]
INT = re.compile(r"[+-]?[0-9]+")
DBL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity|INF)")


def _int(s, bits):
    if not INT.fullmatch(s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def convert(col, s):
    if col in ("id", "bonus"):
        return _int(s, 64)
    if col == "age":
        return _int(s, 32)
    if col == "salary":
        return float(s.replace("INF", "inf").replace("Infinity", "inf")) if DBL.fullmatch(s) else None
    if col == "updated_at":
        try:
            return datetime.strptime(s, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
        except ValueError:
            return None
    return s


def csv_expected(lines, sep):
    text = "\n".join(lines)
    reader = csv.reader(io.StringIO(text), delimiter=sep, quotechar='"', doublequote=True, strict=False)
    out, header, prev = [], None, 0
    for row in reader:
        start = prev + 1
        prev = reader.line_num
        if row == []:
            continue
        if header is None:
            header = [h.strip() for h in row]
            continue
        raw_lines = lines[start - 1 : prev]
        raw = "\n".join(raw_lines)
        if len(row) != len(header):
            out.append((start, None, "parse", raw))
            continue
        vals, ok = {}, True
        for c in COLS:
            if c in header:
                s = row[header.index(c)]
                if s == "":
                    vals[c] = None
                else:
                    v = convert(c, s)
                    ok = ok and v is not None
                    vals[c] = v
            else:
                vals[c] = None
        out.append((start, vals if ok else None, None if ok else "type", raw))
    return out


def json_value(col, v):
    if v is None:
        return None, True
    if col in ("id", "bonus", "age"):
        if isinstance(v, bool) or not isinstance(v, int):
            return None, False
        bits = 32 if col == "age" else 64
        return (v, True) if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else (None, False)
    if col == "salary":
        if isinstance(v, bool):
            return None, False
        if isinstance(v, (int, float)):
            return float(v), True
        if v in ("NaN", "Infinity", "-Infinity", "+INF", "-INF", "+Infinity"):
            return float(v.replace("INF", "inf")), True
        return None, False
    if col == "updated_at":
        if not isinstance(v, str):
            return None, False
        try:
            return datetime.strptime(v, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc), True
        except ValueError:
            return None, False
    if isinstance(v, str):
        return v, True
    return json.dumps(v), True


def json_expected(items):
    out = []
    for line_no, text in items:
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            out.append((line_no, None, "parse", text))
            continue
        vals, ok = {}, True
        for c in COLS:
            v, good = json_value(c, obj.get(c))
            vals[c] = v
            ok = ok and good
        out.append((line_no, vals if ok else None, None if ok else "type", text))
    return out


def expected(d, lines):
    exp = []
    for row in d.itertuples():
        fmt = str(row.file_format).strip().lower()
        opts = json.loads(row.reader_options) if isinstance(row.reader_options, str) else {}
        mine = lines[lines.load_id == row.load_id].sort_values("line_no")
        ls = list(mine.line)
        if fmt == "csv":
            recs = csv_expected(ls, opts.get("sep", ","))
        elif fmt == "json" and str(opts.get("multiLine", "false")).lower() == "true":
            items = [
                (n, re.sub(r",\s*$", "", l.strip()))
                for n, l in zip(mine.line_no, ls)
                if l.strip() not in ("", "[", "]")
            ]
            recs = json_expected(items)
        elif fmt == "json":
            recs = json_expected([(n, l) for n, l in zip(mine.line_no, ls) if l.strip() != ""])
        else:
            continue
        for start, vals, reason, raw in recs:
            exp.append((row.load_id, start, vals, reason, raw))
    return exp


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, datetime):
        return pd.Timestamp(a).tz_convert("UTC") == pd.Timestamp(b).tz_localize("UTC") if pd.Timestamp(b).tzinfo is None else pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


@pytest.mark.parametrize("sf", ["sf0001", "sf001"])
def test_text_records_match_python(spark, request, sf):
    folder = request.getfixturevalue(sf)
    d, lines, rows = feed(spark, folder)
    parsed = records.parse_deliveries(d, lines, rows).where("kind != 'parquet'")
    got = {(r["load_id"], r["line_no"]): r for r in parsed.collect()}
    exp = expected(d.toPandas(), lines.toPandas())
    assert len(got) == len(exp)
    for load_id, start, vals, reason, raw in exp:
        r = got[(load_id, start)]
        assert r["reason"] == reason, (load_id, start, raw)
        assert r["raw_text"] == raw
        if vals is not None:
            for c in COLS:
                assert same(vals[c], r[c]), (load_id, start, c, vals[c], r[c])


def test_parquet_records_all_valid(spark, sf0001):
    d, lines, rows = feed(spark, sf0001)
    parsed = records.parse_deliveries(d, lines, rows)
    pq = parsed.where("kind = 'parquet'")
    assert pq.where("reason is not null").count() == 0
    ids = d.where("lower(trim(file_format)) = 'parquet'").select("load_id")
    assert pq.count() == rows.join(ids, "load_id", "left_semi").count()

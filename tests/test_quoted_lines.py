"""Records that span lines, against Python's csv module; all lines are made up for the test."""

import csv
import random

import pytest

from strata.sources import delimited


def spans_by_csv(lines, sep):
    """Spans of multi-line records. A quote that is never closed leaves its line, and the next ones, alone."""
    found, at = [], 0
    while at < len(lines):
        end = at
        while end < len(lines):
            # A mark on a line of its own is a record of its own only when no quote is open before it.
            rows = list(csv.reader([line + "\n" for line in [*lines[at : end + 1], "end-mark"]], delimiter=sep))
            if rows[-1] == ["end-mark"]:
                break
            end += 1
        if end == len(lines):
            end = at
        if end > at:
            found.append((at + 1, end + 1))
        at = end + 1
    return found


def spans(spark, files, block_bits):
    rows = [(load, n, line) for load, (_, lines) in enumerate(files) for n, line in enumerate(lines, 1)]
    table = spark.createDataFrame(rows, "load_id long, line_no int, line string")
    seps = spark.createDataFrame([(load, sep) for load, (sep, _) in enumerate(files)], "load_id long, sep string")
    found = {load: [] for load in range(len(files))}
    for r in delimited.quote_spans(table, seps, block_bits).collect():
        found[r["load_id"]].append((r["a"], r["b"]))
    return [sorted(found[load]) for load in range(len(files))]


@pytest.mark.parametrize("block_bits", [1, 2, 16])
def test_spans_match_csv_module(spark, block_bits):
    rng = random.Random(7)
    files = []
    for _ in range(300):
        sep = rng.choice(",;|")
        files.append((sep, ["".join(rng.choices(['"', sep, "a", '""', f'{sep}"', f'"{sep}'], k=rng.randint(0, 5))) for _ in range(rng.randint(1, 9))]))
    assert spans(spark, files, block_bits) == [spans_by_csv(lines, sep) for sep, lines in files]


def test_stray_and_unclosed_quotes_cost_only_their_own_line(spark):
    lines = ["id,name", '1,5" pipe', "2,b", '3,"two', 'lines"', "4,d", '5,"open', "6,f"]
    table = spark.createDataFrame([(1, n, t) for n, t in enumerate(lines, 1)], "load_id long, line_no int, line string")
    files = spark.createDataFrame([(1, ",")], "load_id long, sep string")
    parsed = delimited.parse_records(delimited.assemble_records(table, files), files)
    got = {r["line_no"]: (r["id"], r["name"], r["well_formed"]) for r in parsed.collect()}
    assert {n: v[:2] for n, v in got.items() if v[2]} == {3: (2, "b"), 4: (3, "two\nlines"), 6: (4, "d"), 8: (6, "f")}
    assert {n for n, v in got.items() if not v[2]} == {2, 7}


def test_quotes_are_looked_at_once(spark, tmp_path):
    lines = ["id,name", '1,"a"', '2,"b', 'c"', '3,"d"']
    table = spark.createDataFrame([(1, n, t) for n, t in enumerate(lines, 1)], "load_id long, line_no int, line string")
    table.write.parquet(f"{tmp_path}/lines")
    files = spark.createDataFrame([(1, ",")], "load_id long, sep string")
    found = delimited.quote_spans(spark.read.parquet(f"{tmp_path}/lines"), files)
    assert [tuple(r) for r in found.collect()] == [(1, 3, 4)]
    # The steps after the first one read the few stored marks, not the lines.
    assert "FileScan parquet" not in found._jdf.queryExecution().executedPlan().toString()

import json
import os
import tempfile

import pytest

from strata.plans import ingest as ingest_plan
from strata.plans.lake import Lake
from strata.session import run_folder
from strata.sources import files


def _write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_inference_and_schema(spark):
    # Made-up employee sample.
    path = _write("id,name,age,city,salary\n7,Ada Quill,41,Lindqvara,61200\n9,Tom Reed,33,Ostmere,58400\n", "sample.csv")
    inferred = files.read_csv(spark, path)
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "string", "int", "string", "int"]
    typed = files.read_csv(spark, path, schema="id BIGINT, name STRING, age INT, city STRING, salary DOUBLE")
    assert typed.collect()[1]["salary"] == 58400.0


def test_validate_bad_csv(spark):
    path = _write("a,b\n1,x\n2\n3,y,z\noops,w\n5,\n", "bad.csv")
    valid, rejected = files.validate_file(spark, path, "csv", "a INT, b STRING")
    assert sorted((r["a"], r["b"]) for r in valid.collect()) == [(1, "x"), (5, None)]
    assert sorted(r[files.CORRUPT] for r in rejected.collect()) == ["2", "3,y,z", "oops,w"]


def test_nested_json_line_and_array(spark):
    line = _write('{"z":1,"a":{"k":[1,2]}}\n', "n.json")
    arr = _write('[\n  {"z": 1,\n   "a": {"k": [1, 2]}}\n]\n', "arr.json")
    for df in (files.read_json(spark, line), files.read_json(spark, arr, multiline=True)):
        assert df.schema.simpleString() == "struct<a:struct<k:array<bigint>>,z:bigint>"
        assert df.collect()[0]["a"]["k"] == [1, 2]


def test_ingest_file_names_and_formats(spark):
    path = _write("id,name\n1,a\n", "test_sample.v2.csv")
    lake = Lake(spark, run_folder(spark, "test_files"))
    df, out = ingest_plan.ingest_file(lake, path, " CSV ")
    assert "/raw/test_sample/" in out and df.count() == 1
    again, out2 = ingest_plan.ingest_file(lake, path, "csv")
    assert out2 != out and again.count() == 1
    with pytest.raises(ingest_plan.IngestError):
        ingest_plan.ingest_file(lake, path, "xml")
    assert ingest_plan.dataset_name("landing/x/employees_2025/") == "employees_2025"


def test_cli_ingest_file(spark, capsys):
    from strata import cli

    path = _write("id,name\n1,a\n", "cli.csv")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert cli.main(["ingest-file", "--path", path, "--format", "csv", "--root", root]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["ok"] and "/raw/cli/" in out["path"]


def test_json_text_after_a_value_is_not_an_object(spark):
    from pyspark.sql import functions as F

    from strata.sources.jsonl import is_array, is_object

    texts = ['{"id":1}', ' {"a":{"b":[1]}} ', '{"id":1} junk', '{"id":1}{"id":2}', '{"id":1},{"id":2}', "[1]", "7", "null", "", '{"id":', "{}"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(is_object(F.col("t"))).collect()
    assert [r[0] for r in got] == [True, True] + [False] * 8 + [True]
    arrays = ['[{"id":1},{"id":2}]', "[]", '[{"id":1}] junk', '{"id":1}', '[{"id":1}']
    got = spark.createDataFrame([(t,) for t in arrays], "t string").select(is_array(F.col("t"))).collect()
    assert [r[0] for r in got] == [True, True, False, False, False]


def test_csv_round_trip_of_the_null_marker(spark):
    from strata.sinks.files import read_csv, write_csv

    df = spark.createDataFrame([(1, "\\N"), (2, None), (3, ""), (4, "\\\\N"), (5, "\\"), (6, ' "a",\n')], "n int, s string")
    path = run_folder(spark, "marker")
    write_csv(df, path)
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == sorted(map(tuple, df.collect()))

"""JSON arrays in several layouts; all lines are made up for the test."""

from strata.sources import jsonl

LAYOUTS = {
    1: ["[", '{"id":1},', '{"id":2}', "]"],
    2: ['[{"id":1},{"id":2},{"id":3}]'],
    3: ['[{"id":1},', '{"id":2}]'],
    4: ["[", '{"id":1}, {"id":2},', '{"id":3,"name":"a},{b"}', "]"],
    5: ["[]"],
    6: ["[", '{"id":1,"meta":{"tags":["x"]', '{"id":2}', "]"],
    7: ['[{"id":1},null,{"id":"2"}]'],
}

SPANNING = {
    1: ["[", "  {", '    "id": 1,', '    "name": "a}{[\\"",', '    "meta": {"tags": [', '      "x"', "    ]}", "  },", "  {", '    "id": 2', "  }", "]"],
    2: ["[{", '"id": 1', "}, {", '"id": 2', "}]"],
    3: ["[", '{"id": 1,', '{"id": 2},', '"age": 3},', '{"id": 4}', "]"],
}


def test_every_element_is_one_record(spark):
    rows = [(load, n, line) for load, lines in LAYOUTS.items() for n, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "load_id long, line_no int, line string")
    found = jsonl.parse_objects(jsonl.line_elements(lines)).collect()
    valid = sorted((r["load_id"], r["line_no"], r["id"]) for r in found if r["converts"])
    assert valid == [(1, 2, 1), (1, 3, 2), (2, 1, 1), (2, 1, 2), (2, 1, 3), (3, 1, 1), (3, 2, 2), (4, 2, 1), (4, 2, 2), (4, 3, 3), (6, 3, 2), (7, 1, 1)]
    rejected = sorted((r["load_id"], r["text"]) for r in found if not r["converts"])
    assert rejected == [(6, LAYOUTS[6][1]), (7, "null"), (7, '{"id":"2"}')]
    assert [r["name"] for r in found if r["load_id"] == 4 and r["id"] == 3] == ["a},{b"]


def test_elements_may_span_lines(spark):
    rows = [(load, n, line) for load, lines in SPANNING.items() for n, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "load_id long, line_no int, line string")
    found = jsonl.parse_objects(jsonl.line_elements(lines)).collect()
    valid = sorted((r["load_id"], r["line_no"], r["id"]) for r in found if r["converts"])
    assert valid == [(1, 2, 1), (1, 9, 2), (2, 1, 1), (2, 1, 2), (3, 3, 2), (3, 5, 4)]
    assert [r["name"] for r in found if r["load_id"] == 1 and r["id"] == 1] == ['a}{["']
    assert sorted(r["line_no"] for r in found if not r["converts"]) == [2, 4]


def test_brackets_are_counted_once(spark, tmp_path):
    texts = {1: ["[", '{"id":1},', '{"id":2}', "]"], 2: ["[", '{"id":3,', '"age":4}', "]"]}
    rows = [(load, n, t) for load, lines in texts.items() for n, t in enumerate(lines, 1)]
    spark.createDataFrame(rows, "load_id long, line_no int, line string").write.parquet(f"{tmp_path}/lines")
    found = jsonl.line_elements(spark.read.parquet(f"{tmp_path}/lines"))
    assert {(r["load_id"], r["line_no"]) for r in found.collect()} == {(1, 2), (1, 3), (2, 2)}
    # One scan for files with one element per line, one for those whose elements span lines.
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("FileScan parquet") == 2

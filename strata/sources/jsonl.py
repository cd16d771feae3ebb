"""JSON records held as lines: JSON Lines files, and arrays in any layout.

Parsing is Spark's own ``from_json``. A first pass with a loose schema only asks whether
the text is a JSON object; a second, typed pass converts the record columns. In permissive
mode the typed pass keeps the fields that convert and flags the record, so a value of the
wrong JSON kind (a quoted number, say) is told apart from text that is not JSON at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.row_ids import rank_in_groups
from ..schema import RECORD_COLUMNS
from .delimited import FILE_BROADCAST_ROWS

JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ssX"
META_TYPE = T.StructType(
    [T.StructField("system", T.StringType()), T.StructField("tags", T.ArrayType(T.StringType()))]
)
_CORRUPT = "__corrupt"
_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}

# Typed view of a record: timestamps stay text here and are converted with an exact pattern.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("bonus", T.LongType()),
        T.StructField("note", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)
_PROBE_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField(_CORRUPT, T.StringType())])
_ENDED_SCHEMA = T.ArrayType(T.StructType([T.StructField("__end", T.IntegerType())]))
_META_SCHEMA = T.StructType([T.StructField("meta", META_TYPE), T.StructField(_CORRUPT, T.StringType())])


def json_timestamp(s: Column) -> Column:
    return F.try_to_timestamp(s, F.lit(JSON_TIMESTAMP))


def is_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else.

    Spark's parser ignores what follows a complete value. The text is therefore read as the
    first of two array elements, the second being a known end mark.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',{"__end":1}]')), _ENDED_SCHEMA)
    whole = (F.size(pair) == 2) & pair[0].isNotNull() & F.coalesce(pair[1]["__end"] == 1, F.lit(False))
    return F.coalesce(whole, F.lit(False)) & F.from_json(text, _PROBE_SCHEMA, _OPTS)[_CORRUPT].isNull()


def is_array(text: Column) -> Column:
    """True when the text is one JSON array and nothing else."""
    return F.ltrim(text).startswith("[") & is_object(F.concat(F.lit('{"items":'), text, F.lit("}")))


def parse_objects(records: DataFrame, with_meta: bool = False) -> DataFrame:
    """Type JSON texts (column ``text``) into the record columns.

    Adds the eight record columns, ``is_object`` (the text is a JSON object) and
    ``converts`` (every present value has the right JSON kind and converts). Columns of a
    text that is not an object are all NULL. With ``with_meta`` the ``meta`` struct is kept.
    """
    typed = F.from_json(F.col("text"), TYPED_SCHEMA, _OPTS)
    staged = records.withColumn("__j", typed).withColumn("__obj", is_object(F.col("text")))
    ts = json_timestamp(F.col("__j.updated_at"))
    cols = []
    for c in RECORD_COLUMNS:
        v = ts if c == "updated_at" else F.col(f"__j.{c}")
        cols.append(F.when(F.col("__obj"), v).alias(c))
    converts = F.col("__j").getField(_CORRUPT).isNull() & (F.col("__j.updated_at").isNull() | ts.isNotNull())
    extra = []
    if with_meta:
        extra.append(F.when(F.col("__obj"), F.from_json(F.col("text"), _META_SCHEMA, _OPTS)["meta"]).alias("meta"))
    keep = [c for c in records.columns if c not in RECORD_COLUMNS]
    return staged.select(
        *keep, *cols, *extra, F.col("__obj").alias("is_object"), (F.col("__obj") & converts).alias("converts")
    )


def line_records(lines: DataFrame) -> DataFrame:
    """JSON Lines: each non-blank line is one record text."""
    return lines.where(F.trim("line") != F.lit("")).select("load_id", "line_no", F.col("line").alias("text"))


def _element_text(line: Column) -> Column:
    return F.regexp_replace(F.trim(line), r",\s*$", "")


def element_records(lines: DataFrame) -> DataFrame:
    """Arrays written one element per line: each element line is one record text.

    The bracket lines and blank lines are not records. ``position`` is the element's
    1-based place in its array.
    """
    t = F.trim("line")
    elems = lines.where((t != F.lit("")) & (t != F.lit("[")) & (t != F.lit("]"))).select(
        "load_id", "line_no", _element_text(F.col("line")).alias("text")
    )
    return rank_in_groups(elems, ["load_id"], "line_no", name="position").withColumn(
        "position", F.col("position").cast("int")
    )


def _joined_elements(lines: DataFrame) -> DataFrame:
    """The lines, with those of an element that spans several made one, numbered as its first.

    JSON strings hold no line feeds, so each line's brackets can be counted by itself. Files
    whose brackets do not balance stay as they are, and so do lines that make no element together.
    """
    bare = F.regexp_replace("line", r'"(?:[^"\\]|\\.)*+"', "")
    opened = F.length(F.regexp_replace(bare, r"[^\[{]+", "")) - F.length(F.regexp_replace(bare, r"[^\]}]+", ""))
    counted = lines.select("load_id", "line_no", "line", opened.alias("opened"))
    spans = (F.col("opened") != 0) & ~F.trim("line").isin("[", "]")
    files = counted.groupBy("load_id").agg(F.sum("opened").alias("left"), F.max(spans).alias("spans"))
    # Both joins below need this list, at most one row per file: store it instead of counting brackets again.
    files = files.where("left = 0 AND spans").select("load_id").checkpoint(eager=True)
    if files.count() <= FILE_BROADCAST_ROWS:
        files = F.broadcast(files)

    order = Window.partitionBy("load_id").orderBy("line_no")
    depth = F.coalesce(F.sum("opened").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = counted.join(files, "load_id", "left_semi").withColumn("depth", depth)
    within = within.withColumn("element", F.sum(F.when(F.col("depth") <= 1, 1).otherwise(0)).over(order))
    parts = within.groupBy("load_id", "element").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    text = F.array_join(F.transform("parts", lambda p: p["line"]), "\n")
    whole = is_array(F.concat(F.lit("["), F.regexp_replace(text, r"^\s*\[\s*|\s*\]\s*$|\s*,\s*$", ""), F.lit("]")))
    one = F.array(F.struct(F.col("parts")[0]["line_no"].alias("line_no"), text.alias("line")))
    joined = parts.select("load_id", F.inline(F.when((F.size("parts") > 1) & whole, one).otherwise(F.col("parts"))))
    return lines.select("load_id", "line_no", "line").join(files, "load_id", "left_anti").unionByName(joined)


def line_elements(lines: DataFrame) -> DataFrame:
    """Arrays in any layout: each element is one record text.

    The brackets may stand on lines of their own or beside elements. An element may span lines,
    and a line may hold several elements, up to the whole array. An element has the
    ``line_no`` of its first line; those that share lines may share it.
    """
    texts = _joined_elements(lines).where(~F.trim("line").rlike(r"^\[?\s*\]?$")).select(
        "load_id", "line_no", _element_text(F.col("line")).alias("text")
    )
    text = F.col("text")
    inner = F.regexp_replace(text, r"^\[\s*|\s*\]$", "")
    array = F.concat(F.lit("["), inner, F.lit("]"))
    items = F.transform(F.from_json(array, T.ArrayType(T.StringType())), lambda i: F.coalesce(i, F.lit("null")))
    packed = text.rlike(r"^\[|\]$|\}\s*,\s*\{") & inner.startswith("{") & is_array(array)
    # A single element keeps its own spelling; several are written anew by the JSON parser.
    found = F.when(packed & (F.size(items) > 1), items).when(packed, F.array(inner)).otherwise(F.array(text))
    return texts.select("load_id", "line_no", F.explode(found).alias("text"))


def array_layout_ok(lines: DataFrame) -> DataFrame:
    """Per file, whether its lines form one JSON array laid out one element per line.

    ``load_id, layout_ok``: the first non-blank line is ``[``, the last is ``]``, every
    line between is an object followed by a comma except the last element, which has none.
    """
    t = F.trim("line")
    nb = lines.where(t != F.lit("")).select("load_id", "line_no", t.alias("t"))
    is_elem = (F.col("t") != F.lit("[")) & (F.col("t") != F.lit("]"))
    probe = nb.withColumn("__elem", is_elem).withColumn(
        "__good", F.when(F.col("__elem"), is_object(F.regexp_replace("t", r",\s*$", "")))
    ).withColumn("__comma", F.col("t").endswith(","))
    agg = probe.groupBy("load_id").agg(
        F.min_by("t", "line_no").alias("first"),
        F.max_by("t", "line_no").alias("last"),
        F.min("line_no").alias("lo"),
        F.max("line_no").alias("hi"),
        F.count(F.when(F.col("__elem"), 1)).alias("n"),
        F.count(F.when(F.col("__elem") & ~F.col("__good"), 1)).alias("bad"),
        F.count(F.when(F.col("__elem") & F.col("__comma"), 1)).alias("commas"),
        F.max_by(F.col("__comma"), F.when(F.col("__elem"), F.col("line_no"))).alias("last_comma"),
        F.count(F.when(~F.col("__elem"), 1)).alias("brackets"),
    )
    ok = (
        (F.col("first") == F.lit("["))
        & (F.col("last") == F.lit("]"))
        & (F.col("brackets") == F.lit(2))
        & (F.col("bad") == F.lit(0))
        & ((F.col("n") == F.lit(0)) | ((F.col("commas") == F.col("n") - 1) & ~F.coalesce(F.col("last_comma"), F.lit(False))))
    )
    return agg.select("load_id", ok.alias("layout_ok"))


def whole_file_arrays(lines: DataFrame) -> DataFrame:
    """Parse files as one JSON array of the whole text (lines joined by line feeds).

    Used only for files that do not follow the one-element-per-line layout, as the whole
    text of such a file must meet in one place to be parsed. Returns
    ``load_id, position, <record columns>, corrupt_record``.
    """
    texts = lines.groupBy("load_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda p: p["line"]), "\n"
        ).alias("text")
    )
    elem = T.StructType([f for f in TYPED_SCHEMA.fields if f.name != _CORRUPT])
    arr = F.from_json(F.col("text"), T.ArrayType(elem))
    parsed = texts.withColumn("__arr", F.when(is_array(F.col("text")), arr))
    good = parsed.where(F.col("__arr").isNotNull()).select(
        "load_id", F.posexplode("__arr").alias("__pos", "__e")
    )
    good_rows = good.select(
        "load_id",
        (F.col("__pos") + 1).cast("int").alias("position"),
        *[
            (json_timestamp(F.col("__e.updated_at")) if c == "updated_at" else F.col(f"__e.{c}")).alias(c)
            for c in RECORD_COLUMNS
        ],
        F.lit(None).cast("string").alias("corrupt_record"),
    )
    bad_rows = parsed.where(F.col("__arr").isNull()).select(
        "load_id",
        F.lit(None).cast("int").alias("position"),
        *[F.lit(None).cast(t).alias(c) for c, t in _record_types()],
        F.col("text").alias("corrupt_record"),
    )
    return good_rows.unionByName(bad_rows)


def _record_types():
    from ..schema import RECORD_FIELDS

    return [(n, t) for n, t in RECORD_FIELDS]

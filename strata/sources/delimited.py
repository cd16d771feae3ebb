"""RFC 4180 delimited text held as lines: reassemble records, split and type their fields.

Input is a line table (``load_id, line_no, line``) plus per-file ``sep``. A quoted field may
hold line breaks, so a record can span lines. A quote opens a field only where the field
starts; elsewhere in a bare field it is plain text. Whether a line ends inside a quoted field
is worked out for both states it can start in. The few lines where the state changes are then
found per block of lines, with each block's starting state from a small per-block table, and
paired into the spans of multi-line records. Every other line is a record by itself; no step
orders a whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import RECORD_COLUMNS

_REGEX_META = r"([\\^$.|?*+()\[\]{}\-])"


def ends_open(text: Column, sep: Column) -> Column:
    """1 when text read from the start of a field ends inside a quoted field, else 0.

    Complete fields are taken off the front one after another. Only a field whose quote is
    not closed stays.
    """
    esc = F.regexp_replace(sep, _REGEX_META, r"\\$1")
    field = F.concat(F.lit(r"\G"), esc, F.lit(r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^'), esc, F.lit("]*+"))
    return (F.regexp_replace(F.concat(sep, text), field, F.lit("")) != "").cast("int")


def field_pattern(sep: Column) -> Column:
    """Regex for one field preceded by the separator: quoted (``""`` escapes) or bare."""
    esc = F.regexp_replace(sep, _REGEX_META, r"\\$1")
    return F.concat(esc, F.lit(r'("[^"]*+(?:""[^"]*+)*+"|[^"'), esc, F.lit(r'\n]*+)'))


def split_fields(text: Column, sep: Column) -> tuple[Column, Column]:
    """Raw field tokens of a record and whether they tile the whole text exactly.

    The separator is prepended so every field, the first included, is matched as
    ``sep field``. The tokens cover the text exactly when their lengths plus one separator
    each add up to the prefixed text; anything else (a stray quote inside a bare field, text
    after a closing quote) is not a well-formed record.
    """
    prefixed = F.concat(sep, text)
    tokens = F.regexp_extract_all(prefixed, field_pattern(sep), 1)
    covered = F.length(F.array_join(tokens, "")) + F.size(tokens) * F.length(sep)
    return tokens, covered == F.length(prefixed)


def unquote(token: Column) -> Column:
    """Field value: quotes removed and ``""`` unescaped; an empty field is NULL, quoted or not."""
    inner = F.substring(token, F.lit(2), F.length(token) - F.lit(2))
    return (
        F.when(token.startswith('"'), F.nullif(F.regexp_replace(inner, '""', '"'), F.lit("")))
        .when(token == F.lit(""), F.lit(None).cast("string"))
        .otherwise(token)
    )


# Spans of multi-line records are broadcast to the line scan only below this many lines;
# beyond it the lines are joined to them by a shuffle.
SPAN_BROADCAST_ROWS = 2_000_000
# Per-file header rows are broadcast to the records only below this many files.
FILE_BROADCAST_ROWS = 1_000_000


def quote_spans(lines: DataFrame, files: DataFrame, block_bits: int = 16) -> DataFrame:
    """``load_id, a, b``: a record opens a quoted field on line ``a`` that ends on line ``b``.

    A line with quotes either sets the state it ends in or flips the state it started in. The
    state after a line therefore follows from the last line that set it and the number of
    flips since. It is counted inside blocks of ``2**block_bits`` line numbers, and once more
    over the blocks. A quote that no later line closes opens nothing: its line stands alone.

    Most quoted lines close what they open, so they set the state that the quoted line before
    them set already. They are left out; the few others are stored, as several steps read them.
    """
    block = F.shiftright(F.col("line_no").cast("bigint"), block_bits).alias("blk")
    quoted = lines.where(F.col("line").contains('"')).join(files.select("load_id", "sep").distinct(), "load_id")
    ends = quoted.select(
        "load_id",
        "line_no",
        block,
        ends_open(F.col("line"), F.col("sep")).alias("after_out"),
        ends_open(F.concat(F.lit('"'), "line"), F.col("sep")).alias("after_in"),
    )
    in_block = Window.partitionBy("load_id", "blk").orderBy("line_no")
    flip = (F.col("after_out") > F.col("after_in")).cast("int")
    # A line that sets the state to "open" counts as one flip after a line that closes.
    marks = ends.where("after_out >= after_in").withColumn("flips", F.sum(flip).over(in_block))
    marks = marks.withColumn(
        "last_set",
        F.last(F.when(flip == 0, F.col("flips") - F.col("after_out")), ignorenulls=True).over(in_block),
    )
    sets = F.when(flip == 0, F.col("after_out"))
    marks = marks.withColumn("repeats", F.coalesce(F.lag(sets).over(in_block) == sets, F.lit(False))).where("NOT repeats")
    marks = marks.select("load_id", "blk", "line_no", "flips", "last_set").checkpoint(eager=True)
    blocks = marks.groupBy("load_id", "blk").agg(
        F.max("flips").alias("n"), F.max_by("last_set", "line_no").alias("set_at")
    )
    earlier = Window.partitionBy("load_id").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("n_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    set_before = F.last(F.col("n_before") + F.col("set_at"), ignorenulls=True).over(earlier)
    starts = blocks.select(
        "load_id", "blk", F.pmod(F.col("n_before") - F.coalesce(set_before, F.lit(0)), F.lit(2)).alias("start")
    )
    state = F.pmod(F.col("flips") - F.coalesce("last_set", -F.col("start")), F.lit(2))
    states = marks.join(starts, ["load_id", "blk"]).select("load_id", "blk", "line_no", "start", state.alias("open"))
    before = F.coalesce(F.lag("open").over(in_block), "start")
    changes = states.withColumn("before", before).where("open != before")
    firsts = changes.groupBy("load_id", "blk").agg(F.min("line_no").alias("first"))
    next_first = F.lead("first").over(Window.partitionBy("load_id").orderBy("blk"))
    firsts = firsts.select("load_id", "blk", next_first.alias("next_first"))
    return (
        changes.withColumn("next", F.lead("line_no").over(in_block))
        .join(firsts, ["load_id", "blk"])
        .where("open = 1")
        .select("load_id", F.col("line_no").alias("a"), F.coalesce("next", "next_first").alias("b"))
        .where("b IS NOT NULL")
    )


def assemble_records(lines: DataFrame, files: DataFrame, block_bits: int = 16) -> DataFrame:
    """Group physical lines into records: ``load_id, line_no`` (first line), ``text``, ``n_lines``.

    ``lines`` holds ``load_id, line_no, line`` of the files to read, each (load_id, line_no)
    once; ``files`` holds each file's ``load_id, sep``. Lines of a multi-line record are joined by a line feed in line order. Empty lines
    outside quotes are not records; the header is still among the returned records.
    """
    base = lines.select("load_id", "line_no", "line")
    # The spans are small and needed twice (sizing, then the join): checkpoint them to the
    # shared checkpoint folder rather than holding a cache that outlives the query.
    members = quote_spans(base, files, block_bits).select(
        "load_id", F.col("a").alias("rec_start"), F.explode(F.sequence("a", "b")).alias("line_no")
    ).checkpoint(eager=True)
    if members.count() <= SPAN_BROADCAST_ROWS:
        members = F.broadcast(members)
    tagged = base.join(members, ["load_id", "line_no"], "left")
    single = tagged.where(F.col("rec_start").isNull()).select(
        "load_id", "line_no", F.col("line").alias("text"), F.lit(1).alias("n_lines")
    )
    multi = (
        tagged.where(F.col("rec_start").isNotNull())
        .groupBy("load_id", "rec_start")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
        .select(
            "load_id",
            F.col("rec_start").alias("line_no"),
            F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("text"),
            F.size("parts").alias("n_lines"),
        )
    )
    return single.unionByName(multi).where(F.col("text") != F.lit(""))


def _strict_integer(s: Column, type_name: str) -> Column:
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast(type_name))


def _strict_double(s: Column) -> Column:
    ok = s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$") | s.rlike(
        r"^[+-]?(NaN|Infinity|INF)$"
    )
    return F.when(ok, s.try_cast("double"))


def convert_text(column: str, s: Column, timestamp_pattern: str) -> Column:
    """Convert one text field to its standard record type; NULL when it does not convert."""
    if column in ("id", "bonus"):
        return _strict_integer(s, "bigint")
    if column == "age":
        return _strict_integer(s, "int")
    if column == "salary":
        return _strict_double(s)
    if column == "updated_at":
        # Written in UTC without a zone: pin the zone so the session setting never matters.
        return F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit(timestamp_pattern + "X"))
    return s


CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"


def header_names(records: DataFrame, files: DataFrame) -> DataFrame:
    """``load_id, sep, __hl, __names``: each file's header line number and the column names on it, as written."""
    heads = records.groupBy("load_id").agg(F.min_by("text", "line_no").alias("__head"), F.min("line_no").alias("__hl"))
    tokens, _ = split_fields(F.col("__head"), F.col("sep"))
    names = F.transform(tokens, lambda t: F.coalesce(unquote(t), F.lit("")))
    return heads.join(files.select("load_id", "sep"), "load_id").select("load_id", "sep", "__hl", names.alias("__names"))


def field_values(records: DataFrame, files: DataFrame) -> DataFrame:
    """``load_id, position, column_name, value``: every field under a header name, one row each; empty ones are NULL.

    Names without any record get one row with a NULL value. Inputs as for :func:`parse_records`.
    """
    names = header_names(records, files)
    tokens, _ = split_fields(F.col("text"), F.col("sep"))
    fields = records.join(names, "load_id").select(
        "load_id",
        F.posexplode(F.when(F.col("line_no") == F.col("__hl"), F.transform("__names", lambda n: F.lit(""))).otherwise(tokens)),
        "__names",
    )
    named = fields.where(F.col("pos") < F.size("__names"))
    return named.select(
        "load_id", (F.col("pos") + 1).alias("position"), F.col("__names")[F.col("pos")].alias("column_name"), unquote(F.col("col")).alias("value")
    )


def parse_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Split and type CSV records against their file's header.

    ``records``: ``load_id, line_no, text`` from :func:`assemble_records`.
    ``files``: ``load_id, sep`` for each CSV file.
    Returns one row per data record (the header line excluded) with the eight record columns
    (absent header columns are NULL), ``raw_text``, ``field_count``, ``header_count`` and:

    * ``well_formed``: the text tiles into fields and the count equals the header's;
    * ``converts``: every present, non-empty field converts to its type.

    The work is staged (field positions per file, raw field text, typed values, flags) so
    each expression is evaluated once per record and stays inside generated code.
    """
    # Header names are split once per file, and each record column's position looked up there.
    names = header_names(records, files).withColumn("__names", F.transform("__names", lambda n: F.trim(n)))
    names = names.select(
        "load_id",
        "sep",
        "__hl",
        F.size("__names").alias("header_count"),
        *[F.array_position("__names", F.lit(c)).cast("int").alias(f"__i_{c}") for c in RECORD_COLUMNS],
    )
    # One small row per file. Broadcast it when the file count is proven small, which also
    # keeps the typing below out of a sort-merge join's generated code.
    if files.count() <= FILE_BROADCAST_ROWS:
        names = F.broadcast(names)
    data = records.join(names, "load_id").where(F.col("line_no") != F.col("__hl"))
    tokens, tiles = split_fields(F.col("text"), F.col("sep"))
    staged = data.select(
        "load_id",
        "line_no",
        F.col("text").alias("raw_text"),
        tokens.alias("__tok"),
        tiles.alias("__tiles"),
        "header_count",
        *[f"__i_{c}" for c in RECORD_COLUMNS],
    )
    text_fields = staged.select(
        "load_id",
        "line_no",
        "raw_text",
        "__tiles",
        "header_count",
        F.size("__tok").alias("field_count"),
        *[
            F.when(F.col(f"__i_{c}") > 0, unquote(F.try_element_at(F.col("__tok"), F.col(f"__i_{c}")))).alias(f"__r_{c}")
            for c in RECORD_COLUMNS
        ],
    )
    typed = text_fields.select(
        "*", *[convert_text(c, F.col(f"__r_{c}"), CSV_TIMESTAMP).alias(c) for c in RECORD_COLUMNS]
    )
    converts = F.lit(True)
    for c in RECORD_COLUMNS:
        converts = converts & (F.col(f"__r_{c}").isNull() | F.col(c).isNotNull())
    return typed.select(
        "load_id",
        "line_no",
        *RECORD_COLUMNS,
        "raw_text",
        "field_count",
        "header_count",
        (F.col("__tiles") & (F.col("field_count") == F.col("header_count"))).alias("well_formed"),
        converts.alias("converts"),
    )

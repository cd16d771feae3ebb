"""Gap-free row numbering that never funnels rows through one task.

``row_number()`` over an un-partitioned window plans a single-partition exchange, so a
global number is built here from per-partition positions plus partition offsets instead:
each partition counts its rows, the tiny table of counts (one row per partition) is turned
into running offsets, and every row gets ``offset + position + 1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_MASK = (1 << 33) - 1  # monotonically_increasing_id keeps the in-partition position in its low 33 bits


def _with_positions(df: DataFrame) -> DataFrame:
    return df.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK))
    )


def _attach_ids(numbered: DataFrame, name: str, columns: list[str]) -> DataFrame:
    counts = numbered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__off",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__pid", "__off")
    # One row per input partition: a size bound that does not grow with the rows.
    out = numbered.join(F.broadcast(offsets), "__pid").withColumn(
        name, (F.col("__off") + F.col("__pos") + F.lit(1)).cast("bigint")
    )
    keep = [f"`{c}`" for c in columns if c != name]
    if name in columns:
        return out.select(*[F.col(f"`{c}`") if c != name else F.col(name) for c in columns])
    return out.select(*keep, F.col(name))


def dense_row_ids(df: DataFrame, name: str = "row_id", materialize: bool = True) -> DataFrame:
    """Number all rows 1..N with no gaps or repeats, in no particular assignment.

    The numbering reads the input twice (counts, then ids). When the input is not a plain
    file scan, its partitions may come back in another order on recomputation, so by default
    the positioned rows are first checkpointed to the session's checkpoint folder. Pass
    ``materialize=False`` for deterministic inputs such as a Parquet scan. An existing column
    called ``name`` is replaced in its place.
    """
    numbered = _with_positions(df)
    if materialize:
        numbered = numbered.checkpoint(eager=True)
    return _attach_ids(numbered, name, df.columns)


def ordered_row_ids(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "row_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..N by a total order given as sort columns (with their null ordering).

    Rows are range-partitioned on the order plus a per-row hash, so a hot key value is
    spread over several partitions instead of landing in one; rows equal on the order take
    consecutive numbers in any order among themselves. The sorted partitions are
    checkpointed once so the counting pass and the numbering pass see the same layout.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias("__salt")
    keys = [*order_by, F.col("__salt").asc()]
    ranged = df.withColumn("__salt", salt.cast("bigint")).repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    numbered = _with_positions(ranged).checkpoint(eager=True)
    return _attach_ids(numbered, name, df.columns)


def rank_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    name: str = "rank",
    block_bits: int = 16,
) -> DataFrame:
    """1-based position of each row within its group, by an integer order column.

    A two-level running count: rows are ranked inside blocks of ``2**block_bits`` consecutive
    order values, and block sizes are summed into offsets per group. No window holds more
    than one block of a group, however large the group (a single hot file, say) grows.
    Order values must be unique within a group.
    """
    key_cols = [F.col(k) for k in keys]
    blk = F.shiftright(F.col(order_col).cast("bigint"), block_bits)
    staged = df.withColumn("__blk", blk)
    local = staged.withColumn(
        "__local", F.row_number().over(Window.partitionBy(*key_cols, F.col("__blk")).orderBy(order_col))
    )
    sizes = staged.groupBy(*keys, "__blk").agg(F.count(F.lit(1)).alias("__bn"))
    offsets = sizes.withColumn(
        "__boff",
        F.coalesce(
            F.sum("__bn").over(
                Window.partitionBy(*key_cols).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("__bn")
    return (
        local.join(offsets, [*keys, "__blk"])
        .withColumn(name, (F.col("__boff") + F.col("__local")).cast("bigint"))
        .drop("__blk", "__local", "__boff")
    )

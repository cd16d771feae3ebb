"""Column and row cleaning: named drops, sparse-column drops, NULL rows, fills, de-duplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop every column whose name equals a listed name ignoring case; unknown names are ignored."""
    wanted = {n.lower() for n in names}
    return df.select(*[q(c) for c in df.columns if c.lower() not in wanted])


def null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and per-column SQL NULL counts, in one aggregate job over the table."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.when(q(c).isNull(), 1)).alias(f"__n{i}") for i, c in enumerate(df.columns)
    ]
    row = df.agg(*aggs).collect()[0]
    return int(row["__rows"]), {c: int(row[f"__n{i}"]) for i, c in enumerate(df.columns)}


def is_sparse(nulls: int, rows: int, threshold: float) -> bool:
    """``nulls / rows > threshold`` compared exactly as fractions; an empty table is never sparse."""
    if rows == 0:
        return False
    return Fraction(nulls, rows) > Fraction(str(threshold))


def sparse_column_profile(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per column: ``position, column_name, rows, nulls, null_share, kept``.

    NaN and empty strings are values, not NULL. The profile is one aggregate over the table
    whatever the column count; only its single summary row reaches the driver.
    """
    rows, nulls = null_counts(df)
    out = []
    for i, c in enumerate(df.columns, start=1):
        n = nulls[c]
        share = (n / rows) if rows else None
        out.append((i, c, rows, n, share, not is_sparse(n, rows, threshold)))
    return df.sparkSession.createDataFrame(
        out, "position INT, column_name STRING, rows BIGINT, nulls BIGINT, null_share DOUBLE, kept BOOLEAN"
    )


def drop_sparse_columns(
    df: DataFrame, threshold: float = 0.8, keep: Sequence[str] = (), required: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Drop columns whose NULL share is strictly above ``threshold``; return the frame and the dropped names.

    Columns in ``keep`` are never dropped. Raises when a ``required`` column would be dropped,
    or when no column would be left.
    """
    rows, nulls = null_counts(df)
    keep_l = {k.lower() for k in keep}
    dropped = [c for c in df.columns if c.lower() not in keep_l and is_sparse(nulls[c], rows, threshold)]
    lost = [c for c in required if c in dropped]
    if lost:
        raise ValueError(f"sparse-column drop would remove required columns: {lost}")
    if len(dropped) == len(df.columns):
        raise ValueError("sparse-column drop would remove every column")
    return df.select(*[q(c) for c in df.columns if c not in dropped]), dropped


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None, how: str = "any") -> DataFrame:
    """Remove rows with a SQL NULL in any (``how='any'``) or all (``'all'``) of ``subset``.

    Unlike ``na.drop`` this never treats NaN as missing.
    """
    cols = list(subset) if subset else df.columns
    if how not in ("any", "all"):
        raise ValueError("how must be 'any' or 'all'")
    checks = [q(c).isNotNull() for c in cols]
    cond = checks[0]
    for c in checks[1:]:
        cond = (cond & c) if how == "any" else (cond | c)
    return df.where(cond)


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace SQL NULLs of listed columns by constants, keeping each column's type.

    Unlike ``na.fill`` NaN is left alone. Unknown column names are ignored.
    """
    out = []
    for c in df.columns:
        if c in values:
            dtype = df.schema[c].dataType
            out.append(F.coalesce(q(c), F.lit(values[c]).cast(dtype)).alias(c))
        else:
            out.append(q(c))
    return df.select(*out)


def distinct_with_copies(df: DataFrame, columns: Sequence[str], name: str = "copies") -> DataFrame:
    """One row per distinct combination of ``columns`` with the number of input rows holding it.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; text compares exactly.
    The count is combined map-side before the shuffle, so a hot combination costs one
    partial count per task, not one row per copy.
    """
    return df.groupBy(*[q(c) for c in columns]).agg(F.count(F.lit(1)).alias(name))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (ties broken arbitrarily but deterministically)."""
    w = Window.partitionBy(*[q(k) for k in keys]).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")

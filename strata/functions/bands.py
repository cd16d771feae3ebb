"""Salary banding: the one computed business rule of the project."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed cut points and labels: below 70000 is Low, below 85000 Medium, anything else High.
SALARY_CUTS: tuple[float, ...] = (70000.0, 85000.0)
SALARY_LABELS: tuple[str, ...] = ("Low", "Medium", "High")


def band(
    value: Column | str,
    cuts: Sequence[float] = SALARY_CUTS,
    labels: Sequence[str] = SALARY_LABELS,
    null_label: str | None = None,
) -> Column:
    """Label ``value`` by the first cut it is strictly below; otherwise the last label.

    NULL and NaN are never below a cut, so they take the last label unless ``null_label``
    is given. String input is read with ``try_cast`` so dirty text (``n/a``) bands like
    NULL instead of raising under ANSI mode.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need exactly one more label than cut points")
    c = F.col(value) if isinstance(value, str) else value
    x = c.try_cast("double")
    expr = None
    for cut, label in zip(cuts, labels[:-1]):
        cond = (x < F.lit(float(cut))) & ~F.isnan(x)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(labels[-1]))
    if null_label is not None:
        expr = F.when(x.isNull() | F.isnan(x), F.lit(null_label)).otherwise(expr)
    return expr


def add_salary_category(df: DataFrame, column: str = "salary", name: str = "salary_category") -> DataFrame:
    """Append (or replace in place) the salary band column."""
    return df.withColumn(name, band(F.col(f"`{column}`")))

"""Record history: latest record per key, change versions (SCD type 2), as-of reads, diffs.

Picking one record per key uses ``max`` over a struct that starts with the ordering
columns. That is an ordinary aggregate, combined map-side, so an employee updated far more
often than others costs one partial result per task rather than a huge sort group.
Struct ordering puts NULL below every value, which is the "NULL lowest" rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cleaning import q

ATTRIBUTES = ["name", "age", "city", "salary", "bonus", "note"]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order`` (left to right, NULL lowest).

    ``columns`` (default: all) are returned in that order. Rows tied on ``order`` that still
    differ resolve to the greatest remaining values, so the choice is deterministic.
    """
    cols = list(columns or df.columns)
    payload = [c for c in cols if c not in keys and c not in order]
    packed = F.struct(*[q(c).alias(f"o{i}") for i, c in enumerate(order)], *[q(c).alias(f"p{i}") for i, c in enumerate(payload)])
    best = df.groupBy(*[q(k) for k in keys]).agg(F.max(packed).alias("__best"))
    names = {c: f"__best.o{i}" for i, c in enumerate(order)}
    names.update({c: f"__best.p{i}" for i, c in enumerate(payload)})
    return best.select(*[q(c) if c in keys else F.col(names[c]).alias(c) for c in cols])


def versions(records: DataFrame, keys: Sequence[str] = ("dataset", "id"), tie_order: Sequence[str] = ("delivered_at", "load_id", "line_no")) -> DataFrame:
    """Change history with validity intervals from records carrying ``updated_at``.

    One version per key and distinct ``updated_at`` (records with NULL id or updated_at are
    left out); several records of one instant resolve by ``tie_order``, greatest wins.
    ``valid_to`` is the next version's ``updated_at``; the last version is current. The
    window holds one row per version of one key, never the raw record copies.
    """
    keys = list(keys)
    base = records.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
    chosen = latest_per_key(base, [*keys, "updated_at"], list(tie_order), [*keys, "updated_at", *ATTRIBUTES])
    w = Window.partitionBy(*[q(k) for k in keys]).orderBy("updated_at")
    return chosen.select(
        *[q(k) for k in keys],
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        *[q(a) for a in ATTRIBUTES],
    ).withColumn("is_current", F.col("valid_to").isNull()).select(
        *keys, "valid_from", "valid_to", "is_current", *ATTRIBUTES
    )


def as_of(history: DataFrame, instant: Column, keys: Sequence[str] = ("dataset", "id")) -> DataFrame:
    """Each key's version in force at ``instant``: greatest ``valid_from`` not after it."""
    upto = history.where(F.col("valid_from") <= instant)
    return latest_per_key(upto, list(keys), ["valid_from"], [*keys, "valid_from", *ATTRIBUTES])


def transitions(history: DataFrame, band_of: Column, keys: Sequence[str] = ("dataset", "id")) -> DataFrame:
    """Pairs of consecutive versions per key whose band differs: ``from_band, to_band``."""
    w = Window.partitionBy(*[q(k) for k in keys]).orderBy("valid_from")
    banded = history.withColumn("__band", band_of)
    return (
        banded.withColumn("__prev", F.lag("__band").over(w))
        .where(F.col("__prev").isNotNull() & (F.col("__prev") != F.col("__band")))
        .select(F.col("__prev").alias("from_band"), F.col("__band").alias("to_band"))
    )


def same_values(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Row equality where NULL equals NULL and NaN equals NaN (Spark's ``<=>`` does both)."""
    cond = F.lit(True)
    for x, y in zip(a, b):
        cond = cond & x.eqNullSafe(y)
    return cond


def diff_keys(left: DataFrame, right: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """``key, change`` for keys added (only right), removed (only left) or changed."""
    l = left.select(q(key), F.struct(*[q(c) for c in compare]).alias("__l"))
    r = right.select(q(key), F.struct(*[q(c) for c in compare]).alias("__r"))
    j = l.join(r, key, "full_outer")
    change = (
        F.when(F.col("__l").isNull(), F.lit("added"))
        .when(F.col("__r").isNull(), F.lit("removed"))
        .when(~same_values([F.col(f"__l.{c}") for c in compare], [F.col(f"__r.{c}") for c in compare]), F.lit("changed"))
    )
    return j.select(q(key), change.alias("change")).where(F.col("change").isNotNull())

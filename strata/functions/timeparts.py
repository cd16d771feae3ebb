"""Calendar parts of instants, computed in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a TIMESTAMP."""
    return F.trunc(utc_day(ts), "month")


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole days (floored) from ``earlier`` to ``later``."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(_MICROS_PER_DAY)).cast("bigint")

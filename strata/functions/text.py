"""Text keys for grouping spellings of one value together."""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@functools.cache
def _nfc_udf():
    # Spark has no Unicode normalisation function; this Arrow-batched helper does only that.
    # Defined inside so it is shipped to Python workers by value, not by module reference.
    def nfc_batch(s: pd.Series) -> pd.Series:
        import unicodedata

        return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)

    return F.pandas_udf(nfc_batch, "string")


def nfc(text: Column) -> Column:
    """Unicode NFC form of a text column."""
    return _nfc_udf()(text)


def city_key(city: Column) -> Column:
    """NFC, edge spaces removed, inner white-space runs made one space, lower case; '' is NULL."""
    k = F.lower(F.trim(F.regexp_replace(nfc(city), r"(?U)\s+", " ")))
    return F.when(k != F.lit(""), k)

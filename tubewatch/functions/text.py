"""Text matching helpers.

Spark has no Unicode normalization function, so NFC runs in an Arrow-batched
pandas UDF: a vectorised per-value helper, applied only after the data has
been reduced to the values that need it.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tubewatch.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])


def fold_text(value: str, trim: bool = False) -> str:
    """NFC-normalize then lower-case with full Unicode rules (optionally trim)."""
    if trim:
        value = value.strip()
    return unicodedata.normalize("NFC", value).lower()


@F.pandas_udf(T.StringType())
def _nfc_lower(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else fold_text(v))


@F.pandas_udf(T.StringType())
def _trim_nfc_lower(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else fold_text(v, trim=True))


def nfc_lower(c: Column) -> Column:
    """Column form of :func:`fold_text` (accents and marks are kept)."""
    return _nfc_lower(c)


def loose_name(c: Column) -> Column:
    """Edge white space trimmed, NFC-normalized and lower-cased."""
    return _trim_nfc_lower(c)

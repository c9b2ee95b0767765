"""Unicode clean-up of names.

Spark has no built-in for Unicode normalisation (NFC) or full case folding, so
these run as Arrow-batched pandas UDFs: one vectorised call per batch, with the
per-value work in Python's ``unicodedata`` and ``str.casefold``.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


# Ship these helpers to the Python workers with the UDFs themselves, so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value)


def _clean(value):
    if value is None:
        return None
    cleaned = " ".join(unicodedata.normalize("NFC", value).split())
    return cleaned or None


def _fold(value):
    if value is None:
        return None
    folded = " ".join(unicodedata.normalize("NFC", value).casefold().split())
    return folded or None


@pandas_udf(T.StringType())
def _nfc_udf(values: pd.Series) -> pd.Series:
    return values.map(_nfc, na_action="ignore")


@pandas_udf(T.StringType())
def _clean_udf(values: pd.Series) -> pd.Series:
    return values.map(_clean, na_action="ignore")


@pandas_udf(T.StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return values.map(_fold, na_action="ignore")


def nfc(col: Column | str) -> Column:
    """Unicode NFC form of a string column."""
    return _nfc_udf(F.col(col) if isinstance(col, str) else col)


def clean_text(col: Column | str) -> Column:
    """NFC, trimmed, inner white space runs as one space; empty becomes NULL."""
    return _clean_udf(F.col(col) if isinstance(col, str) else col)


def fold_text(col: Column | str) -> Column:
    """As :func:`clean_text`, then full Unicode case folding."""
    return _fold_udf(F.col(col) if isinstance(col, str) else col)


def clean_code(col: Column | str) -> Column:
    """Trimmed and upper case; empty becomes NULL. Runs in the JVM."""
    c = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)

"""NULL-safe comparisons of tracked state columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def same_state(left: list[Column], right: list[Column]) -> Column:
    """True when every pair is equal, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left, right)], F.lit(True))


def differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL."""
    return ~same_state(left, right)

"""Tier labels from a measure, as one JVM-side CASE expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimhistory.spec import TierRule


def assign_tier(measure: Column | str, rule: TierRule) -> Column:
    """First threshold the measure is strictly above wins; NULL gets the default.

    NaN compares above every number in Spark, so a NaN measure gets the top label.
    """
    col = F.col(measure) if isinstance(measure, str) else measure
    expr = None
    for threshold, label in rule.thresholds:
        cond = col > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(rule.default)
    return expr.otherwise(F.lit(rule.default))

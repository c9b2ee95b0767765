"""Reads of a snapshot table: as-of rows, reports, flattened history, ratios.

The history array makes first and latest values available without a join or
grouping, so none of these shuffle except the report's sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.spec import DimensionSpec


def snapshot_at(snapshots: DataFrame, spec: DimensionSpec, period: int) -> DataFrame:
    """The dimension as it stood at one period (partition-pruned when stored)."""
    return snapshots.where(F.col(spec.snapshot_period) == F.lit(period))


def state_report(
    snapshots: DataFrame, spec: DimensionSpec, period: int, name_col: str, tracked=None
) -> DataFrame:
    """Key, name and tracked state at one period, ordered by name (NULL last), then key."""
    tracked = list(tracked or spec.default_tracked)
    return (
        snapshot_at(snapshots, spec, period)
        .select(*spec.keys, name_col, *tracked)
        .orderBy(F.col(name_col).asc_nulls_last(), *[F.col(k).asc_nulls_last() for k in spec.keys])
    )


def flatten_history(
    snapshots: DataFrame, spec: DimensionSpec, period: int, carry=(), where=None
) -> DataFrame:
    """One row per history element of the snapshot at ``period``.

    The period is required: every snapshot repeats the history, so flattening
    more than one period would repeat facts.
    """
    snap = snapshot_at(snapshots, spec, period)
    if where is not None:
        snap = snap.where(where)
    return snap.select(*spec.keys, *carry, F.inline(F.col(spec.history)))


def percent_of_first(first: Column, latest: Column) -> Column:
    """``latest`` over ``first`` times 100, in double; a first value of 0 counts as 1."""
    first, latest = first.cast("double"), latest.cast("double")
    return latest / F.when(first == 0, F.lit(1.0)).otherwise(first) * F.lit(100.0)


def first_vs_latest(
    snapshots: DataFrame, spec: DimensionSpec, period: int, measure: str, name: str = "performance"
) -> DataFrame:
    """Latest over first value of ``measure`` in the history, times 100, in double.

    A first value of 0 counts as 1; a NULL on either side gives NULL.
    """
    hist = F.col(spec.history)
    first = F.try_element_at(hist, F.lit(1)).getField(measure)
    latest = F.try_element_at(hist, F.lit(-1)).getField(measure)
    ratio = percent_of_first(first, latest)
    cols = [*spec.keys]
    if spec.tier is not None:
        cols.append(spec.tier_col)
    return snapshot_at(snapshots, spec, period).select(*cols, ratio.alias(name))

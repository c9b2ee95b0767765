"""One timeline from several Type 2 tables, by a sweep over the bounds of all their rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.functions.compare import same_state


def _bounds(spans: DataFrame, keys: list[str], source: int) -> DataFrame:
    """The times at which a source's state changes, with the state from then on; NULL where its row ends."""
    state = F.struct(*(c for c in spans.columns if c not in (*keys, "valid_from", "valid_to")))
    starts = F.struct(F.col("valid_from").alias("at"), state.alias("state"))
    ends = F.struct(F.col("valid_to").alias("at"), F.lit(None).cast(spans.select(state).schema[0].dataType).alias("state"))
    return spans.select(*keys, F.lit(source).alias("source"), F.inline(F.array(starts, ends))).where("at is not null")


def merge_timelines(tables: list[DataFrame], keys: list[str]) -> DataFrame:
    """The spans over which the state of every table stays the same, where at least one has a row.

    Each table has the keys, ``valid_from`` and ``valid_to`` (exclusive, NULL without end) and its
    state columns, no two rows of a key that overlap, and names that no other table has. Returns
    the keys, all state columns, a struct ``in_<k>`` that is NULL where table k has no row, and the
    bounds. The rows of a key are swept in order of time; no two rows are joined by a range.
    """
    sources = range(len(tables))
    events = []
    for k, spans in enumerate(tables):
        states = [(F.col("state") if j == k else F.lit(None).cast(tables[j].select(F.struct(*_state(tables[j], keys))).schema[0].dataType)).alias(f"in_{j}") for j in sources]
        events.append(_bounds(spans, keys, k).select(*keys, "at", "source", *states))
    # Where one row of a table ends and the next begins, the new state counts.
    points = reduce(DataFrame.union, events).groupBy(*keys, "at").agg(
        *(F.max(f"in_{k}").alias(f"new_{k}") for k in sources), *(F.max(F.col("source") == k).alias(f"moved_{k}") for k in sources))
    w = Window.partitionBy(*keys).orderBy("at")

    def now(k: int) -> Column:
        # Wrapped, so that the end of a row is a value too, which ``last`` doesn't skip.
        return F.last(F.when(F.col(f"moved_{k}"), F.struct(f"new_{k}")), ignorenulls=True).over(w)[f"new_{k}"]

    names = [f"in_{k}" for k in sources]
    swept = points.select(*keys, "at", *(now(k).alias(f"in_{k}") for k in sources))
    same = same_state([F.col(c) for c in names], [F.lag(c).over(w) for c in names])
    changes = swept.withColumn("same", same & F.lag("at").over(w).isNotNull()).where("not same")
    spans = changes.select(*keys, *names, F.col("at").alias("valid_from"), F.lead("at").over(w).alias("valid_to"))
    covered = reduce(Column.__or__, (F.col(c).isNotNull() for c in names))
    states = [F.col(f"in_{k}")[c].alias(c) for k in sources for c in _state(tables[k], keys)]
    return spans.where(covered).select(*keys, *states, *names, "valid_from", "valid_to")


def _state(spans: DataFrame, keys: list[str]) -> list[str]:
    return [c for c in spans.columns if c not in (*keys, "valid_from", "valid_to")]

"""Type 2 slowly changing dimensions over any snapshot table.

A Type 2 row is one unbroken run of equal tracked state for a key, with
inclusive start and end periods, stamped with the version (the period the
table is as of). A row whose end equals the version is open.

State comparisons are NULL-safe, a key's first snapshot never counts as a
change, and a missing period starts a new run; with these rules merging one
period into the previous version gives the same rows as a backfill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.functions.compare import differs, same_state
from dimhistory.functions.tiers import assign_tier
from dimhistory.spec import DimensionSpec


def _tracked(spec: DimensionSpec, tracked) -> list[str]:
    return list(tracked) if tracked else list(spec.default_tracked)


def flag_changes(
    snapshots: DataFrame, spec: DimensionSpec, tracked=None, as_of: int | None = None,
    prefix: str = "previous_",
) -> DataFrame:
    """Adds the previous period's tracked values and a 0/1 change indicator.

    Previous values are those of the snapshot at ``period - 1`` (NULL when it is
    missing). The indicator is 0 on a key's first row, 1 after a missing period
    or when any tracked value differs, else 0.
    """
    tracked = _tracked(spec, tracked)
    p = spec.snapshot_period
    snap = snapshots if as_of is None else snapshots.where(F.col(p) <= F.lit(as_of))
    w = Window.partitionBy(*spec.keys).orderBy(p)
    prev_p = F.lag(p).over(w)
    adjacent = prev_p == F.col(p) - 1
    prev_vals = [F.when(adjacent, F.lag(t).over(w)) for t in tracked]
    lag_vals = [F.lag(t).over(w) for t in tracked]
    indicator = (
        F.when(prev_p.isNull(), F.lit(0))
        .when(~adjacent, F.lit(1))
        .when(differs([F.col(t) for t in tracked], lag_vals), F.lit(1))
        .otherwise(F.lit(0))
    )
    return snap.select(
        *spec.keys, p, *tracked,
        *[v.alias(prefix + t) for v, t in zip(prev_vals, tracked)],
        indicator.alias("change_indicator"),
    )


def assign_streaks(flagged: DataFrame, spec: DimensionSpec, name: str = "streak_identifier") -> DataFrame:
    """Numbers each run of equal state from 0: the running sum of the indicator."""
    w = (
        Window.partitionBy(*spec.keys)
        .orderBy(spec.snapshot_period)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return flagged.withColumn(name, F.sum("change_indicator").over(w).cast("bigint"))


def scd2_backfill(snapshots: DataFrame, spec: DimensionSpec, tracked=None, as_of: int = None) -> DataFrame:
    """Collapses the snapshots up to ``as_of`` into one row per run.

    Both windows and the aggregation share one shuffle by key.
    """
    tracked = _tracked(spec, tracked)
    streaks = assign_streaks(flag_changes(snapshots, spec, tracked, as_of), spec)
    p = spec.snapshot_period
    rows = streaks.groupBy(*spec.keys, "streak_identifier").agg(
        *[F.first(t).alias(t) for t in tracked],
        F.min(p).alias(spec.start_col),
        F.max(p).alias(spec.end_col),
    )
    return rows.select(
        *spec.keys, *tracked, spec.start_col, spec.end_col,
        F.lit(as_of).cast("int").alias(spec.version_col),
    )


def scd2_from_facts(facts: DataFrame, spec: DimensionSpec, start: int, as_of: int) -> DataFrame:
    """The runs of tier and active flag through ``as_of``, straight from the facts since ``start``.

    Equals a backfill of the facts' snapshots, but builds no snapshots: a run of active
    periods ends where the next fact isn't adjacent or has another tier, and a gap after it
    is one inactive run. Facts are unique by key and period.
    """
    p = spec.period
    tier = [spec.tier_col] if spec.tier is not None else []
    w = Window.partitionBy(*spec.keys).orderBy(p)
    state = facts.where(F.col(p).between(start, as_of)).select(
        *spec.keys, p, *[assign_tier(spec.tier.measure, spec.tier).alias(t) for t in tier]
    )
    continues = (F.lag(p).over(w) == F.col(p) - 1) & same_state([F.col(t) for t in tier], [F.lag(t).over(w) for t in tier])
    marked = state.withColumns({
        "_starts": F.when(continues, 0).otherwise(1), "_until": F.coalesce(F.lead(p).over(w) - 1, F.lit(as_of)),
    })
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = marked.withColumn("_run", F.sum("_starts").over(running)).groupBy(*spec.keys, "_run", *tier).agg(
        F.min(p).alias("_first"), F.max(p).alias("_last"), F.max("_until").alias("_until")
    )

    def run(active: bool, first: Column, last: Column) -> Column:
        return F.struct(*tier, F.lit(active).alias(spec.active_col),
                        first.cast("int").alias(spec.start_col), last.cast("int").alias(spec.end_col))

    played = run(True, F.col("_first"), F.col("_last"))
    idle = run(False, F.col("_last") + 1, F.col("_until"))
    both = F.when(F.col("_until") > F.col("_last"), F.array(played, idle)).otherwise(F.array(played))
    return runs.select(*spec.keys, F.inline(both)).withColumn(spec.version_col, F.lit(as_of).cast("int"))


def scd2_attributes_from_facts(facts: DataFrame, spec: DimensionSpec, tracked, start: int, as_of: int) -> DataFrame:
    """The runs of carried-forward attributes through ``as_of``, straight from the facts since ``start``.

    Equals a backfill of the facts' snapshots, but builds no snapshots: they have no gaps, and an
    attribute changes only with a fact, so a run lasts until the next fact that changes one.
    Facts are unique by key and period.
    """
    p = spec.period
    w = Window.partitionBy(*spec.keys).orderBy(p)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = facts.where(F.col(p).between(start, as_of)).select(
        *spec.keys, p, *[F.last(t, ignorenulls=True).over(running).alias(t) for t in tracked]
    )
    starts = F.lag(p).over(w).isNull() | differs([F.col(t) for t in tracked], [F.lag(t).over(w) for t in tracked])
    runs = state.withColumn("_starts", starts).where("_starts")
    return runs.select(
        *spec.keys, *tracked, F.col(p).cast("int").alias(spec.start_col),
        F.coalesce(F.lead(p).over(w) - 1, F.lit(as_of)).cast("int").alias(spec.end_col),
        F.lit(as_of).cast("int").alias(spec.version_col),
    )


def scd2_open(scd: DataFrame, spec: DimensionSpec, as_of: int) -> DataFrame:
    """Rows of the version with ``end = as_of``: each key's current run."""
    return scd.where(F.col(spec.end_col) == F.lit(as_of))


def scd2_closed(scd: DataFrame, spec: DimensionSpec, as_of: int) -> DataFrame:
    """Rows of the version that ended before ``as_of``."""
    return scd.where(F.col(spec.end_col) < F.lit(as_of))


def _snapshot_state(snapshot: DataFrame, spec: DimensionSpec, tracked, period: int) -> DataFrame:
    snap = snapshot.where(F.col(spec.snapshot_period) == F.lit(period))
    return snap.select(*spec.keys, *[F.col(t).alias("_new_" + t) for t in tracked],
                       F.col(spec.snapshot_period).alias("_new_period"))


def _open_state(open_rows: DataFrame, spec: DimensionSpec, tracked) -> DataFrame:
    return open_rows.select(*spec.keys, *[F.col(t).alias("_old_" + t) for t in tracked],
                            F.col(spec.start_col).alias("_old_start"),
                            F.col(spec.end_col).alias("_old_end"))


def _run(spec, tracked, state_prefix, start: Column, end: Column) -> Column:
    fields = [F.col(state_prefix + t).alias(t) for t in tracked]
    return F.struct(*fields, start.cast("int").alias(spec.start_col), end.cast("int").alias(spec.end_col))


def _merge_runs(open_rows: DataFrame, snapshot: DataFrame, spec: DimensionSpec, tracked, period: int,
                cases=("unchanged", "changed", "new", "missing")) -> DataFrame:
    """One full outer join of open rows and the snapshot, each side found by its period.

    Emits, as (keys, tracked, start, end): unchanged runs extended to
    ``period``; changed runs closed as they were plus a one-period run; new keys
    as one-period runs; open rows whose key is missing unchanged (now closed).
    """
    old = _open_state(open_rows, spec, tracked)
    new = _snapshot_state(snapshot, spec, tracked, period)
    j = old.join(new, list(spec.keys), "full")
    has_old = F.col("_old_start").isNotNull()
    has_new = F.col("_new_period").isNotNull()
    same = same_state([F.col("_old_" + t) for t in tracked], [F.col("_new_" + t) for t in tracked])
    p = F.lit(period)
    kept_old = _run(spec, tracked, "_old_", F.col("_old_start"), F.col("_old_end"))
    extended = _run(spec, tracked, "_old_", F.col("_old_start"), p)
    fresh = _run(spec, tracked, "_new_", p, p)
    choices = {
        "unchanged": (has_old & has_new & same, F.array(extended)),
        "changed": (has_old & has_new & ~same, F.array(kept_old, fresh)),
        "new": (~has_old & has_new, F.array(fresh)),
        "missing": (has_old & ~has_new, F.array(kept_old)),
    }
    expr = None
    for case in cases:
        cond, value = choices[case]
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    # Rows matching no chosen case get a NULL array, which inline drops.
    return j.select(*spec.keys, F.inline(expr)).select(*spec.keys, *tracked, spec.start_col, spec.end_col)


def scd2_unchanged(open_rows: DataFrame, snapshot: DataFrame, spec: DimensionSpec, tracked=None,
                   period: int = None) -> DataFrame:
    """Open runs whose key has the same state at ``period``: end moves to ``period``."""
    return _merge_runs(open_rows, snapshot, spec, _tracked(spec, tracked), period, ("unchanged",))


def scd2_changed(open_rows: DataFrame, snapshot: DataFrame, spec: DimensionSpec, tracked=None,
                 period: int = None) -> DataFrame:
    """Open runs whose key has a different state: the old run as it was plus a one-period run."""
    return _merge_runs(open_rows, snapshot, spec, _tracked(spec, tracked), period, ("changed",))


def scd2_new(open_rows: DataFrame, snapshot: DataFrame, spec: DimensionSpec, tracked=None,
             period: int = None) -> DataFrame:
    """Keys of the snapshot with no open run: one-period runs."""
    tracked = _tracked(spec, tracked)
    snap = snapshot.where(F.col(spec.snapshot_period) == F.lit(period))
    fresh = snap.join(open_rows.select(*spec.keys), list(spec.keys), "left_anti")
    return fresh.select(
        *spec.keys, *tracked,
        F.lit(period).cast("int").alias(spec.start_col),
        F.lit(period).cast("int").alias(spec.end_col),
    )


def scd2_merge(scd: DataFrame, snapshots: DataFrame, spec: DimensionSpec, tracked=None,
               period: int = None) -> DataFrame:
    """Version ``period`` from version ``period - 1`` and the snapshot at ``period``.

    Closed rows pass through without a shuffle; open rows and the snapshot meet
    in one full outer join on the key. Every row is stamped with ``period``.
    """
    tracked = _tracked(spec, tracked)
    prev = period - 1
    previous = scd.where(F.col(spec.version_col) == F.lit(prev))
    is_open = F.col(spec.end_col) == F.lit(prev)
    closed = previous.where(~F.coalesce(is_open, F.lit(False)))
    open_rows = previous.where(is_open)
    merged = _merge_runs(open_rows, snapshots, spec, tracked, period)
    cols = [*spec.keys, *tracked, spec.start_col, spec.end_col]
    return (
        closed.select(*cols)
        .unionByName(merged.select(*cols))
        .withColumn(spec.version_col, F.lit(period).cast("int"))
    )


def scd2_expand(scd: DataFrame, spec: DimensionSpec, tracked=None, period_name: str | None = None) -> DataFrame:
    """One row per run and period from start through end."""
    tracked = _tracked(spec, tracked)
    name = period_name or spec.period
    return scd.select(
        *spec.keys,
        F.explode(F.sequence(F.col(spec.start_col), F.col(spec.end_col))).alias(name),
        *tracked,
    )


def scd2_as_of(scd: DataFrame, spec: DimensionSpec, period: int, tracked=None) -> DataFrame:
    """Each key's tracked state at ``period``, from the run that covers it."""
    tracked = _tracked(spec, tracked)
    p = F.lit(period)
    return scd.where((F.col(spec.start_col) <= p) & (F.col(spec.end_col) >= p)).select(*spec.keys, *tracked)

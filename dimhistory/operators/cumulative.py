"""Cumulative snapshots: one row per key and period since the key first appeared.

``cumulate_step`` builds one period from the previous snapshot and that
period's facts (a full outer join on the key). ``cumulate_range`` builds every
period of a range at once without a loop: one window over the facts of each key,
then each fact is expanded over the periods until the key's next fact. The
window shuffles once by key, and a following window or aggregate on the same key
reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimhistory.functions.tiers import assign_tier
from dimhistory.spec import DimensionSpec

PREV = "prev_"
FACT = "fact_"
NEXT = "next_"


def first_period(facts: DataFrame, spec: DimensionSpec, name: str | None = None) -> DataFrame:
    """One row: the earliest period of the facts, NULL when there are none."""
    return facts.agg(F.min(spec.period).alias(name or f"first_{spec.period}"))


def element(spec: DimensionSpec, prefix: str = "") -> Column:
    """One history element: the period, then the measures."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in spec.element_fields])


def empty_snapshot(spark, spec: DimensionSpec, facts: DataFrame) -> DataFrame:
    """An empty, typed previous snapshot: the seed of a load."""
    return spark.createDataFrame([], snapshot_schema(spec, facts.schema))


def snapshot_schema(spec: DimensionSpec, fact_schema: T.StructType, tiered: bool = True,
                    with_active: bool = True) -> T.StructType:
    """Schema of the snapshots built from facts of ``fact_schema``."""
    types = {f.name: f.dataType for f in fact_schema.fields}
    fields = [T.StructField(k, types[k]) for k in spec.keys]
    fields.append(T.StructField(spec.snapshot_period, types[spec.period]))
    fields += [T.StructField(a, types[a]) for a in spec.attributes]
    elem = T.StructType([T.StructField(c, types[c]) for c in spec.element_fields])
    fields.append(T.StructField(spec.history, T.ArrayType(elem)))
    if tiered and spec.tier is not None:
        fields.append(T.StructField(spec.tier_col, T.StringType()))
    if tiered:
        fields.append(T.StructField(spec.inactive_col, T.IntegerType()))
    if with_active:
        fields.append(T.StructField(spec.active_col, T.BooleanType()))
    return T.StructType(fields)


def align_periods(previous: DataFrame, facts: DataFrame, spec: DimensionSpec, period: int) -> DataFrame:
    """The snapshot at ``period - 1`` beside the facts at ``period``, by key.

    Keeps keys found on one side only. Snapshot columns get the prefix ``prev_``
    and fact columns ``fact_``; the key columns are merged. Filters sit before
    the full outer join, where they must be: after it they would change the result.
    """
    prev = previous.where(F.col(spec.snapshot_period) == F.lit(period - 1))
    prev = prev.select(*spec.keys, *[F.col(c).alias(PREV + c) for c in prev.columns if c not in spec.keys])
    cur = facts.where(F.col(spec.period) == F.lit(period))
    cur = cur.select(*spec.keys, *[F.col(c).alias(FACT + c) for c in cur.columns if c not in spec.keys])
    return prev.join(cur, list(spec.keys), "full")


def cumulate_step(
    previous: DataFrame,
    facts: DataFrame,
    spec: DimensionSpec,
    period: int,
    variant: str = "full",
) -> DataFrame:
    """Snapshot at ``period`` from the snapshot at ``period - 1`` and the facts.

    ``variant``: ``history`` carries attributes forward and extends the history;
    ``tiered`` adds the tier (kept while idle) and the inactivity counter;
    ``full`` adds the active flag.
    """
    a = align_periods(previous, facts, spec, period)
    has_prev = F.col(PREV + spec.snapshot_period).isNotNull()
    has_fact = F.col(FACT + spec.period).isNotNull()
    new_elem = F.array(element(spec, FACT))
    prev_hist = F.col(PREV + spec.history)
    history = (
        F.when(~has_prev | prev_hist.isNull(), new_elem)
        .when(~has_fact, prev_hist)
        .otherwise(F.concat(prev_hist, new_elem))
    )
    cols = [F.col(k) for k in spec.keys]
    cols.append(
        F.when(has_fact, F.col(FACT + spec.period))
        .otherwise(F.col(PREV + spec.snapshot_period) + 1)
        .alias(spec.snapshot_period)
    )
    cols += [F.coalesce(F.col(FACT + c), F.col(PREV + c)).alias(c) for c in spec.attributes]
    cols.append(F.when(has_fact, history).otherwise(prev_hist).alias(spec.history))
    if variant in ("tiered", "full"):
        if spec.tier is not None:
            cols.append(
                F.when(has_fact, assign_tier(F.col(FACT + spec.tier.measure), spec.tier))
                .otherwise(F.col(PREV + spec.tier_col))
                .alias(spec.tier_col)
            )
        cols.append(
            F.when(has_fact, F.lit(0))
            .otherwise(F.col(PREV + spec.inactive_col) + 1)
            .cast("int")
            .alias(spec.inactive_col)
        )
    if variant == "full":
        cols.append(has_fact.alias(spec.active_col))
    return a.select(*cols)


def cumulate_range(facts: DataFrame, spec: DimensionSpec, start: int, end: int, since: int | None = None, upcoming: bool = False) -> DataFrame:
    """Every snapshot from ``start`` to ``end``, as repeated steps from an empty table.

    Facts outside the range are ignored. Each key gets one row per period from
    its first fact through ``end``; with ``since``, only the periods from then on are built.
    With ``upcoming``, each row also has the next period's active flag and tier (``next_`` and
    their names; NULL at ``end``). They are looked up among the facts, so that the many
    more rows of the snapshots need no sort.
    """
    f = facts.where(F.col(spec.period).between(start, end))
    w = Window.partitionBy(*spec.keys).orderBy(spec.period)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.col(k) for k in spec.keys]
    cols.append(F.col(spec.period).alias("_fact_period"))
    cols += [F.last(c, ignorenulls=True).over(running).alias(c) for c in spec.attributes]
    cols.append(F.collect_list(element(spec)).over(running).alias(spec.history))
    if spec.tier is not None:
        cols.append(assign_tier(spec.tier.measure, spec.tier).alias(spec.tier_col))
    cols.append(F.lead(spec.period).over(w).alias("_next"))
    if upcoming and spec.tier is not None:
        cols.append(F.lead(assign_tier(spec.tier.measure, spec.tier)).over(w).alias("_next_tier"))
    per_fact = f.select(*cols)
    until = F.coalesce(F.col("_next") - 1, F.lit(end))
    begin = F.col("_fact_period")
    if since is not None and since > start:
        per_fact, begin = per_fact.where(until >= since), F.greatest(begin, F.lit(since))
    stays = F.col(spec.snapshot_period) < until
    expanded = per_fact.withColumn(spec.snapshot_period, F.explode(F.sequence(begin, until)))
    inactive = (F.col(spec.snapshot_period) - F.col("_fact_period")).cast("int")
    out = [F.col(k) for k in spec.keys]
    out.append(F.col(spec.snapshot_period))
    out += [F.col(c) for c in spec.attributes]
    out.append(F.col(spec.history))
    if spec.tier is not None:
        out.append(F.col(spec.tier_col))
    out.append(inactive.alias(spec.inactive_col))
    out.append((inactive == 0).alias(spec.active_col))
    if upcoming:
        out.append(F.when(stays, False).when(F.col("_next").isNotNull(), True).alias(NEXT + spec.active_col))
        if spec.tier is not None:
            out.append(F.when(stays, F.col(spec.tier_col)).otherwise(F.col("_next_tier")).alias(NEXT + spec.tier_col))
    return expanded.select(*out)


def cumulate_at(facts: DataFrame, spec: DimensionSpec, period: int, start: int | None = None) -> DataFrame:
    """The snapshot at one period straight from the facts, by one aggregation.

    Equals the ``period`` rows of ``cumulate_range(facts, spec, start, period)``
    but needs no window sort and no expansion: a grouped aggregation with
    map-side partial aggregation, so a key with many facts never lands whole in
    one task before it is combined.
    """
    f = facts.where(F.col(spec.period) <= F.lit(period))
    if start is not None:
        f = f.where(F.col(spec.period) >= F.lit(start))
    p = F.col(spec.period)
    aggs = [F.max(p).alias("_last")]
    aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), p)).alias(c) for c in spec.attributes]
    aggs.append(F.array_sort(F.collect_list(element(spec))).alias(spec.history))
    if spec.tier is not None:
        aggs.append(F.max_by(F.col(spec.tier.measure), p).alias("_tier_measure"))
    g = f.groupBy(*spec.keys).agg(*aggs)
    inactive = (F.lit(period) - F.col("_last")).cast("int")
    out = [F.col(k) for k in spec.keys]
    out.append(F.lit(period).cast(f.schema[spec.period].dataType).alias(spec.snapshot_period))
    out += [F.col(c) for c in spec.attributes]
    out.append(F.col(spec.history))
    if spec.tier is not None:
        out.append(assign_tier("_tier_measure", spec.tier).alias(spec.tier_col))
    out.append(inactive.alias(spec.inactive_col))
    out.append((inactive == 0).alias(spec.active_col))
    return g.select(*out)

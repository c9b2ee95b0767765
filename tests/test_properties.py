"""Random small state tables: merge equals backfill, and runs expand back to the snapshots."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimhistory.operators.cumulative import cumulate_range
from dimhistory.operators.scd2 import scd2_backfill, scd2_expand, scd2_from_facts, scd2_merge
from dimhistory.spec import PLAYER_SPEC

from tests.fixtures import STATE_SPEC as SPEC, states

T = ["state"]
COLS = ["k", "state", "start_period", "end_period", "as_of_period"]

# Per key: a set of periods 1..6 (holes allowed) with a state each, NULL included.
tables = st.dictionaries(
    st.sampled_from(["a", "b", "c"]),
    st.dictionaries(st.integers(1, 6), st.sampled_from(["A", "B", None]), min_size=1),
    min_size=1,
)


def _rows(d):
    return [(k, p, v) for k, per in d.items() for p, v in per.items()]


def _set(df, cols):
    return sorted(tuple("~" if x is None else x for x in r) for r in df.select(*cols).collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables, st.integers(2, 6))
def test_merge_equals_backfill(spark, table, period):
    snaps = states(spark, _rows(table))
    merged = scd2_merge(scd2_backfill(snaps, SPEC, T, period - 1), snaps, SPEC, T, period)
    assert _set(merged, COLS) == _set(scd2_backfill(snaps, SPEC, T, period), COLS)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables)
def test_runs_expand_to_snapshots(spark, table):
    snaps = states(spark, _rows(table))
    back = scd2_backfill(snaps, SPEC, T, 6)
    out = scd2_expand(back, SPEC, T, "current_period")
    assert _set(out, ["k", "current_period", "state"]) == _set(snaps, ["k", "current_period", "state"])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(
    st.tuples(st.sampled_from([1, 2, 3]), st.integers(1995, 2003)), st.sampled_from([None, 5.0, 12.0, 25.0]), min_size=1))
def test_runs_from_facts_equal_backfill_of_snapshots(spark, points):
    facts = spark.createDataFrame(
        [(k, s, "n", "6-8", None, None, None, None, 1, p, None, None) for (k, s), p in points.items()],
        "player_id long, season int, player_name string, height string, college string, country string,"
        " draft_year string, draft_number string, gp int, pts float, reb float, ast float")
    runs = scd2_from_facts(facts, PLAYER_SPEC, 1996, 2002)
    snaps = cumulate_range(facts, PLAYER_SPEC, 1996, 2002)
    assert _set(runs, runs.columns) == _set(scd2_backfill(snaps, PLAYER_SPEC, None, 2002), runs.columns)

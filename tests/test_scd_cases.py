from pyspark.sql import functions as F
from dimhistory.operators.scd2 import assign_streaks, flag_changes, scd2_backfill, scd2_expand, scd2_merge

from tests.fixtures import STATE_SPEC as SPEC, states

T = ["state"]


def _runs(df):
    return sorted((r.state, r.start_period, r.end_period) for r in df.collect())


def _seq(spark, values, key="a", first=1):
    return states(spark, [(key, first + i, v) for i, v in enumerate(values)])


def test_streak_example(spark):
    snaps = _seq(spark, list("AAABBC"))
    flagged = assign_streaks(flag_changes(snaps, SPEC, T), SPEC).orderBy("current_period").collect()
    assert [r.change_indicator for r in flagged] == [0, 0, 0, 1, 0, 1]
    assert [r.streak_identifier for r in flagged] == [0, 0, 0, 1, 1, 2]


def test_run_example(spark):
    snaps = states(spark, [("a", 1996 + i, v) for i, v in enumerate(["average"] * 3 + ["star"] * 2)])
    assert _runs(scd2_backfill(snaps, SPEC, T, 2000)) == [("average", 1996, 1998), ("star", 1999, 2000)]


def test_recurring_state_gets_new_row(spark):
    assert _runs(scd2_backfill(_seq(spark, list("ABA")), SPEC, T, 3)) == [("A", 1, 1), ("A", 3, 3), ("B", 2, 2)]


def test_null_state_is_its_own_run(spark):
    runs = scd2_backfill(_seq(spark, ["A", None, None, "A"]), SPEC, T, 4).collect()
    got = sorted(((r.state or ""), r.start_period, r.end_period) for r in runs)
    assert got == [("", 2, 3), ("A", 1, 1), ("A", 4, 4)]


def test_hole_starts_new_run(spark):
    snaps = states(spark, [("a", 1, "A"), ("a", 3, "A")])
    assert _runs(scd2_backfill(snaps, SPEC, T, 3)) == [("A", 1, 1), ("A", 3, 3)]


def test_missing_key_is_closed_by_merge(spark):
    snaps = _seq(spark, ["A", "A"])
    v2 = scd2_backfill(snaps, SPEC, T, 2)
    v3 = scd2_merge(v2, snaps, SPEC, T, 3)
    rows = v3.collect()
    assert [(r.state, r.start_period, r.end_period, r.as_of_period) for r in rows] == [("A", 1, 2, 3)]


def test_merge_equals_backfill_with_nulls_and_holes(spark):
    rows = [("a", 1, "A"), ("a", 2, None), ("a", 3, None), ("a", 4, "A"), ("a", 5, "A"),
            ("b", 1, "B"), ("b", 3, "B"), ("b", 4, "C"), ("b", 5, "C"),
            ("c", 5, None), ("d", 2, "D"), ("d", 3, "D"), ("d", 4, "D")]
    snaps = states(spark, rows)
    for p in range(2, 6):
        merged = scd2_merge(scd2_backfill(snaps, SPEC, T, p - 1), snaps, SPEC, T, p)
        back = scd2_backfill(snaps, SPEC, T, p)
        cols = ["k", "state", "start_period", "end_period", "as_of_period"]
        assert sorted(map(tuple, merged.select(*cols).fillna("~").collect())) == sorted(
            map(tuple, back.select(*cols).fillna("~").collect())
        )


def test_expand_returns_snapshot_states(spark):
    rows = [("a", 1, "A"), ("a", 2, "B"), ("a", 3, "B"), ("b", 2, None), ("b", 3, "A")]
    snaps = states(spark, rows)
    back = scd2_backfill(snaps, SPEC, T, 3)
    out = scd2_expand(back, SPEC, T, "current_period").select("k", "current_period", "state")
    assert sorted(map(tuple, out.fillna("~").collect())) == sorted(map(tuple, snaps.fillna("~").collect()))

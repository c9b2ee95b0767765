from pyspark.sql import functions as F

from dimhistory.operators.cumulative import cumulate_range, cumulate_step, empty_snapshot, cumulate_at
from dimhistory.operators.history import first_vs_latest, flatten_history, state_report
from dimhistory.operators.scd2 import scd2_backfill, scd2_merge

from tests.fixtures import GOLDEN_SPEC as SPEC, golden_facts

TRACKED = ["tier", "is_active"]


def _snap_2000(df):
    rows = df.where(F.col("current_period") == 2000).collect()
    return {r.player_name: r for r in rows}


def test_full_load_has_twenty_rows_and_expected_2000_state(spark):
    snaps = cumulate_range(golden_facts(spark), SPEC, 1996, 2000)
    assert snaps.count() == 20
    s = _snap_2000(snaps)
    expect = {
        "ana": ("West", [1996, 1997, 1998, 1999, 2000], "good", 0, True),
        "bo": ("North", [1996, 1999], "average", 1, False),
        "cy": ("South", [1997, 1998, 1999, 2000], "star", 0, True),
        "di": (None, [1996], "bad", 4, False),
        "ed": ("East", [2000], "average", 0, True),
    }
    for name, (college, seasons, tier, idle, active) in expect.items():
        r = s[name]
        assert r.college == college
        assert [e.season for e in r.history] == seasons
        assert (r.tier, r.periods_inactive, r.is_active) == (tier, idle, active)


def test_stepping_from_empty_equals_range(spark):
    facts = golden_facts(spark)
    prev = empty_snapshot(spark, SPEC, facts)
    steps = []
    for p in range(1996, 2001):
        prev = cumulate_step(prev, facts, SPEC, p)
        steps.append(prev)
    stepped = steps[0]
    for s in steps[1:]:
        stepped = stepped.unionByName(s)
    ranged = cumulate_range(facts, SPEC, 1996, 2000)
    cols = SPEC.snapshot_columns
    assert sorted(map(tuple, stepped.select(*cols).collect())) == sorted(map(tuple, ranged.select(*cols).collect()))


def test_cumulate_at_equals_range_rows(spark):
    facts = golden_facts(spark)
    cols = SPEC.snapshot_columns
    for p in (1996, 1998, 2000):
        direct = cumulate_at(facts, SPEC, p).select(*cols).collect()
        ranged = cumulate_range(facts, SPEC, 1996, p).where(F.col("current_period") == p).select(*cols).collect()
        assert sorted(map(tuple, direct)) == sorted(map(tuple, ranged))


def test_first_vs_latest_ratios(spark):
    snaps = cumulate_range(golden_facts(spark), SPEC, 1996, 2000)
    got = {r.player_name: r.performance for r in first_vs_latest(snaps, SPEC, 2000, "pts").collect()}
    assert round(got["ana"], 4) == 78.5714
    assert got["bo"] == 75.0
    assert got["cy"] == 2500.0
    assert got["di"] is None
    assert got["ed"] == 100.0


def test_flatten_round_trip(spark):
    facts = golden_facts(spark)
    snaps = cumulate_range(facts, SPEC, 1996, 2000)
    flat = flatten_history(snaps, SPEC, 2000).select("player_name", "season", "gp", "pts")
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, facts.select("player_name", "season", "gp", "pts").collect()))


def test_state_report_order(spark):
    snaps = cumulate_range(golden_facts(spark), SPEC, 1996, 2000)
    names = [r.player_name for r in state_report(snaps, SPEC, 2000, "player_name").collect()]
    assert names == ["ana", "bo", "cy", "di", "ed"]


EXPECTED_SCD_2000 = {
    ("ana", "star", True, 1996, 1997),
    ("ana", "good", True, 1998, 2000),
    ("bo", "good", True, 1996, 1996),
    ("bo", "good", False, 1997, 1998),
    ("bo", "average", True, 1999, 1999),
    ("bo", "average", False, 2000, 2000),
    ("cy", "bad", True, 1997, 1998),
    ("cy", "average", True, 1999, 1999),
    ("cy", "star", True, 2000, 2000),
    ("di", "bad", True, 1996, 1996),
    ("di", "bad", False, 1997, 2000),
    ("ed", "average", True, 2000, 2000),
}


def _rows(df):
    return {tuple(r) for r in df.select("player_name", "tier", "is_active", "start_period", "end_period").collect()}


def test_backfill_and_merge_agree_with_golden(spark):
    snaps = cumulate_range(golden_facts(spark), SPEC, 1996, 2000)
    back = scd2_backfill(snaps, SPEC, TRACKED, 2000)
    assert _rows(back) == EXPECTED_SCD_2000
    v1999 = scd2_backfill(snaps, SPEC, TRACKED, 1999)
    assert v1999.count() == 9
    merged = scd2_merge(v1999, snaps, SPEC, TRACKED, 2000)
    assert _rows(merged) == EXPECTED_SCD_2000
    assert {r.as_of_period for r in merged.collect()} == {2000}

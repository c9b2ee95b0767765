from pyspark.sql import functions as F

from dimhistory.operators.cumulative import cumulate_step, empty_snapshot, cumulate_range

from tests.fixtures import GOLDEN_SPEC as SPEC, golden_facts


def test_empty_previous_makes_every_key_new(spark):
    facts = golden_facts(spark)
    step = cumulate_step(empty_snapshot(spark, SPEC, facts), facts, SPEC, 1996).collect()
    assert sorted(r.player_name for r in step) == ["ana", "bo", "di"]
    assert all(r.periods_inactive == 0 and r.is_active and len(r.history) == 1 for r in step)


def test_period_without_facts_carries_everyone_forward(spark):
    facts = golden_facts(spark)
    snaps = cumulate_range(facts, SPEC, 1996, 2000)
    nothing = facts.where(F.lit(False))
    step = cumulate_step(snaps, nothing, SPEC, 2001).collect()
    assert len(step) == 5
    assert all(not r.is_active and r.current_period == 2001 for r in step)
    prev = {r.player_name: r for r in snaps.where(F.col("current_period") == 2000).collect()}
    for r in step:
        assert r.periods_inactive == prev[r.player_name].periods_inactive + 1
        assert r.history == prev[r.player_name].history
        assert r.tier == prev[r.player_name].tier


def test_null_never_erases_an_attribute(spark):
    snaps = cumulate_range(golden_facts(spark), SPEC, 1996, 2000)
    bo = snaps.where((F.col("player_name") == "bo") & (F.col("current_period") == 1999)).collect()[0]
    assert bo.college == "North"

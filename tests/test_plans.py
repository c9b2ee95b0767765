"""Plan shape: no Python in the dimension plans, no nested loops, one shuffle by player."""

from dimhistory.operators.cumulative import cumulate_range
from dimhistory.operators.scd2 import scd2_attributes_from_facts, scd2_backfill, scd2_merge
from dimhistory.plans.dimension import players_scd_attributes

from tests.conftest import sf_dir
from tests.fixtures import GOLDEN_SPEC as SPEC, golden_facts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_has_one_shuffle_and_no_python(spark):
    facts = golden_facts(spark).repartition(4)
    plan = _plan(scd2_backfill(cumulate_range(facts, SPEC, 1996, 2000), SPEC, ["tier", "is_active"], 2000))
    assert "Python" not in plan and "NestedLoop" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_merge_is_one_equi_join(spark):
    facts = golden_facts(spark)
    snaps = cumulate_range(facts, SPEC, 1996, 2000)
    v = scd2_backfill(snaps, SPEC, ["tier", "is_active"], 1999)
    plan = _plan(scd2_merge(v, snaps, SPEC, ["tier", "is_active"], 2000))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "Python" not in plan


def test_attribute_history_lays_out_no_snapshots(spark):
    assert "Generate" not in _plan(players_scd_attributes(spark, sf_dir("sf0.001")))
    facts, tracked = golden_facts(spark), ["college", "country"]
    for as_of in (1996, 1999, 2003):
        want = scd2_backfill(cumulate_range(facts, SPEC, 1996, as_of), SPEC, tracked, as_of)
        got = scd2_attributes_from_facts(facts, SPEC, tracked, 1996, as_of)
        assert got.dtypes == want.dtypes
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))

"""Approximate answers against brute force; models against held-out seasons."""

import bisect

from dimhistory.plans import approx, models
from dimhistory.plans.facts import season_facts_frame
from dimhistory.plans.snapshots import build_snapshots
from dimhistory.plans.sql import expected_sql

from tests.conftest import sf_dir


def test_distinct_estimates_within_five_percent(spark, duck):
    for scale in ("sf0.01", "odd"):
        got = {(r.league_code, r.season): r.players_estimate
               for r in approx.approx_players_by_league_season(spark, sf_dir(scale)).collect()}
        exact = {(a, b): c for a, b, c in duck(scale).execute(
            f"SELECT league_code, season, count(DISTINCT player_id) FROM ({expected_sql('season_facts')}) GROUP BY 1, 2"
        ).fetchall()}
        assert got.keys() == exact.keys()
        assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_percentiles_meet_rank_bound(spark, duck):
    for scale in ("sf0.01", "odd"):
        values = {}
        for s, p in duck(scale).execute(
            f"SELECT season, pts FROM ({expected_sql('season_facts')}) WHERE pts IS NOT NULL"
        ).fetchall():
            values.setdefault(s, []).append(p)
        rows = approx.approx_pts_quantiles_by_season(spark, sf_dir(scale)).collect()
        assert {r.season for r in rows} == set(values)
        for r in rows:
            v = sorted(values[r.season])
            assert r.n == len(v)
            for level, x in ((50, r.p50), (90, r.p90), (99, r.p99)):
                assert x in v
                assert abs(bisect.bisect_right(v, x) - level / 100 * len(v)) <= 0.01 * len(v) + 1


def test_top_colleges_bounds(spark, duck):
    snaps = expected_sql("player_snapshots")
    counts = dict(duck("sf0.01").execute(
        f"SELECT college, count(*) FROM ({snaps}) WHERE current_season = 2022 AND college IS NOT NULL GROUP BY 1"
    ).fetchall())
    n = sum(counts.values())
    got = {r.college: r.players_estimate for r in approx.approx_top_colleges(spark, sf_dir("sf0.01")).collect()}
    assert all(c in got for c, k in counts.items() if k > 0.01 * n)
    assert all(counts[c] >= 0.005 * n and abs(got[c] - counts[c]) <= 0.005 * n for c in got)


def test_models_beat_their_baselines_on_held_out_seasons(spark):
    """Same class as now for players who play on; chance for activity."""
    scores = models.holdout_scores(spark, sf_dir("sf0.01"))
    assert scores["class_accuracy"] > scores["class_baseline"] + 0.01
    assert scores["active_auc"] > 0.5


def test_examples_hold_the_next_season_without_sorting_snapshots(spark):
    facts = season_facts_frame(spark, sf_dir("sf0.001"))
    state = {(r.player_id, r.current_season): (r.isactive, r.scoring_class) for r in build_snapshots(facts).collect()}
    examples = models.next_season_examples(build_snapshots(facts, upcoming=True))
    got = {(r.player_id, r.current_season): (r.next_active, r.next_class) for r in examples.collect()}
    assert got == {(p, s): state[p, s + 1] for p, s in state if (p, s + 1) in state}
    plan = examples._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan[: plan.index("Generate")]


def test_clusters_cover_every_player_once(spark):
    out = models.player_career_clusters(spark, sf_dir("sf0.001"))
    rows = out.collect()
    assert len({r.player_id for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= set(range(5))


def test_clusters_read_the_feed_once(spark):
    """Scoring reads the stored career shapes; deriving them again would shuffle the feed again."""
    plan = models.player_career_clusters(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "FileScan" not in plan

"""Training rows as known, the star schema, league levels and person links against direct computations."""

import datetime
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimhistory.operators.surrogates import with_surrogate_keys
from dimhistory.plans import levels, outlook, star
from dimhistory.plans.facts import build_facts, season_facts_frame
from dimhistory.plans.games import game_lines_frame
from dimhistory.plans.profiles import profile_history
from dimhistory.plans.scd import history_of
from dimhistory.plans.snapshots import snapshot_of
from dimhistory.session import new_work_dir
from dimhistory.sources import read_source

from tests.conftest import sf_dir

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_outlook_uses_only_what_was_known(spark, scale):
    raw = read_source(spark, sf_dir(scale), "player_seasons").cache()
    got = defaultdict(dict)
    for r in outlook.season_outlook_as_known(spark, sf_dir(scale)).collect():
        assert r.player_id not in got[r.season]
        got[r.season][r.player_id] = tuple(r)[2:]
    profiles = defaultdict(list)
    for r in profile_history(spark, sf_dir(scale)).collect():
        profiles[r.player_id].append(r)
    outcome = {(r.player_id, r.season): r.pts for r in build_facts(raw).collect()}
    for s in (1996, 1997, 2008, 2021):
        close = datetime.datetime(s + 2, 1, 1)
        want = {}
        for r in snapshot_of(build_facts(raw.where(F.col("loaded_at") < F.lit(close))), s).collect():
            p = [(v.birth_date, v.weight_lb) for v in profiles[r.player_id] if v.valid_from < close and (v.valid_to is None or v.valid_to >= close)]
            then = (r.player_id, s + 1)
            want[r.player_id] = (r.season_stats, r.scoring_class, r.years_since_last_played, r.isactive, *(p or [(None, None)])[0], then in outcome, outcome.get(then))
        assert got.pop(s, {}) == want
    assert max(got) <= 2020


def test_outlook_lays_out_seasons_last(spark):
    raw, changes = (read_source(spark, sf_dir("sf0.001"), t) for t in ("player_seasons", "player_profiles"))
    after, _ = outlook.season_outlook(raw, changes)._jdf.queryExecution().executedPlan().toString().split("Generate", 1)
    assert not any(step in after for step in ("Sort", "Exchange", "Join"))


def test_outlook_of_empty_tables(spark):
    raw, changes = (read_source(spark, sf_dir("sf0.001"), t).limit(0) for t in ("player_seasons", "player_profiles"))
    assert outlook.season_outlook(raw, changes).count() == 0


def test_surrogate_keys_last(spark):
    path = new_work_dir(spark, "keys")
    load = lambda rows, version: {r.k: (r.id, r.first_version) for r in with_surrogate_keys(
        spark, spark.createDataFrame(rows, "k string, v int"), ["k"], path, "id", version).collect()}
    first = load([("a", 1), ("b", 2), (None, 3)], 1)
    assert set(first) == {"a", "b"} and min(first.values())[0] > 0
    second = load([("b", 9), ("c", 1)], 2)
    assert second["b"] == first["b"] and second["c"][1] == 2
    assert load([("b", 9), ("c", 1), ("a", 0)], 3) == {**first, **second}
    assert len({k for k, _ in {**first, **second}.values()}) == 3
    assert load([], 4) == {}


@pytest.mark.parametrize("scale", SCALES)
def test_star_schema(spark, scale):
    path = new_work_dir(spark, "star")
    rows = star.player_star_schema(spark, sf_dir(scale), path).collect()
    facts = season_facts_frame(spark, sf_dir(scale)).cache()
    old, now = ({(r.player_id, r.start_season): r for r in history_of(facts, v).collect()} for v in (2021, 2022))
    lines, points = Counter(), Counter()
    covering = defaultdict(list)
    for k, r in now.items():
        covering[r.player_id].append((r.start_season, r.end_season, k))
    for r in game_lines_frame(spark, sf_dir(scale)).collect():
        k = next((k for a, b, k in covering[r.player_id] if a <= r.season <= b), (None, None))
        lines[k] += 1
        points[k] += r.pts or 0
    assert len({r.player_key for r in rows}) == len(rows) == len(now) + 1
    for r in rows:
        k = (r.player_id, r.start_season)
        assert (r.game_lines, r.points) == (lines[k], points[k])
        assert (r.player_key == 0) == (k == (None, None))
        if r.player_key:
            assert tuple(r)[1:7] == (*tuple(now[k])[:5], 2021 if k in old else 2022)
    # A repeated load gives out no new keys.
    again = star.load_dimension(spark, history_of(facts, 2022), path, 2022).collect()
    assert {(r.player_id, r.start_season, r.player_key) for r in again} == {(r.player_id, r.start_season, r.player_key) for r in rows if r.player_key}


@pytest.mark.parametrize("scale", SCALES)
def test_league_levels_are_the_least_squares_fit(spark, scale):
    facts = season_facts_frame(spark, sf_dir(scale))
    rows = [(r.player_id, r.league_code, r.pts) for r in facts.collect() if r.league_code is not None and r.pts is not None and np.isfinite(r.pts)]
    got = {r.league_code: r for r in levels.league_levels(facts).collect()}
    assert set(got) == {c for _, c, _ in rows}
    group = {c: {c} for c in got}
    of = defaultdict(set)
    for p, c, _ in rows:
        of[p].add(c)
    for linked in of.values():
        merged = set().union(*(group[c] for c in linked))
        for c in merged:
            group[c] = merged
    size = Counter(c for _, c, _ in rows)
    best = min(group.values(), key=lambda g: (-sum(size[c] for c in g), min(g)))
    inside = [r for r in rows if r[1] in best]
    players, leagues = ({x: i for i, x in enumerate(sorted({r[k] for r in inside}))} for k in (0, 1))
    design = np.zeros((len(inside), len(players) + len(leagues)))
    for i, (p, c, _) in enumerate(inside):
        design[i, players[p]] = design[i, len(players) + leagues[c]] = 1
    # One league's level is set to 0, since only differences are fixed.
    free = design[:, :-1]
    fit = np.append(np.linalg.solve(free.T @ free, free.T @ np.array([r[2] for r in inside])), 0)
    level = np.mean([fit[players[r[0]]] for r in inside])
    for c, r in got.items():
        own = [x for x in rows if x[1] == c]
        assert (r.facts, r.players) == (len(own), len({x[0] for x in own}))
        assert r.mean_pts == pytest.approx(np.mean([x[2] for x in own]))
        assert r.adjusted_pts == (pytest.approx(fit[len(players) + leagues[c]] + level, abs=1e-6) if c in best else None)


def test_leagues_without_common_players(spark):
    rows = [(1, "A", 4.0), (1, "B", 8.0), (2, "B", 10.0), (3, "C", 5.0), (4, "D", float("nan")), (5, None, 3.0), (6, "E", None)]
    got = levels.league_levels(spark.createDataFrame(rows, "player_id long, league_code string, pts float"))
    found = {r.league_code: r.adjusted_pts for r in got.collect()}
    assert found["C"] is None and set(found) == {"A", "B", "C"}
    assert found["B"] - found["A"] == pytest.approx(4)
    assert levels.league_levels(spark.createDataFrame([], "player_id long, league_code string, pts float")).count() == 0

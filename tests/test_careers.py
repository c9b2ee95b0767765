"""Histories over two time axes and career analyses against direct computations."""

import datetime
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimhistory.operators.timeline import merge_timelines
from dimhistory.plans import bitemporal, careers, master, overlap
from dimhistory.plans.facts import build_facts, season_facts_frame
from dimhistory.plans.profiles import profile_history
from dimhistory.plans.scd import history_of
from dimhistory.plans.snapshots import snapshot_of
from dimhistory.sources import read_source

from tests.conftest import sf_dir

SCALES = ["sf0.001", "odd"]


def test_runs_carry_no_load_times(spark):
    known = bitemporal.players_scd_as_known(spark, sf_dir("sf0.001"))
    after, _ = known._jdf.queryExecution().executedPlan().toString().split("Join", 1)
    assert "Window" not in after and "Aggregate" not in after  # the times come last, to finished spans


@pytest.mark.parametrize("scale", SCALES)
def test_history_as_known(spark, scale):
    raw = read_source(spark, sf_dir(scale), "player_seasons").cache()
    known = bitemporal.players_scd_as_known(spark, sf_dir(scale)).collect()
    times = sorted({r.loaded_at for r in raw.select("loaded_at").distinct().collect() if r.loaded_at})
    row = lambda r: tuple(r[c] for c in ("player_id", *bitemporal.RUN))
    for t in [times[0] - datetime.timedelta(1), times[0], *times[:: max(1, len(times) // 4)], times[-1]]:
        want = sorted(map(row, history_of(build_facts(raw.where(F.col("loaded_at") <= F.lit(t))), 2022).collect()))
        assert sorted(row(r) for r in known if r.known_from <= t and (r.known_to is None or r.known_to > t)) == want
    spans = defaultdict(list)
    for r in known:
        spans[row(r)].append((r.known_from, r.known_to))
    for found in spans.values():  # longest spans: none touches the next
        assert all(a[1] < b[0] for a, b in zip(sorted(found), sorted(found)[1:]))


@pytest.mark.parametrize("scale", SCALES)
def test_timeline_shows_both_tables_at_every_moment(spark, scale):
    line = defaultdict(list)
    for r in bitemporal.player_state_timeline(spark, sf_dir(scale)).collect():
        line[r.player_id].append(r)
    runs, profiles = defaultdict(list), defaultdict(list)
    for r in history_of(season_facts_frame(spark, sf_dir(scale)), 2022).collect():
        end = datetime.datetime(r.end_season + 1, 1, 1) if r.end_season < 2022 else None
        runs[r.player_id].append((datetime.datetime(r.start_season, 1, 1), end, (r.scoring_class, r.isactive)))
    for r in profile_history(spark, sf_dir(scale)).collect():
        profiles[r.player_id].append((r.valid_from, r.valid_to, (True, r.college, r.country)))
    at = lambda spans, t, none: next((x for a, b, x in spans if a <= t and (b is None or t < b)), none)
    assert set(line) == set(runs) | set(profiles)
    for player, rows in line.items():
        rows.sort(key=lambda r: r.valid_from)
        held = [(r.valid_from, r.valid_to, tuple(r)[1:6]) for r in rows]
        for a, b in zip(held, held[1:]):
            assert a[1] <= b[0] and (a[1] < b[0] or a[2] != b[2])
        for t in {x for spans in (held, runs[player], profiles[player]) for a, b, _ in spans for x in (a, b) if x}:
            both = at(runs[player], t, (None, None)) + at(profiles[player], t, (False, None, None))
            assert at(held, t, (None, None, False, None, None)) == both


def test_timeline_of_three_tables(spark):
    rows = [[(1, "a", 0, 5), (1, "b", 5, None), (None, "n", 1, 2)], [(1, 7, 2, 3), (1, 7, 3, 9)], [(2, True, 4, 6)]]
    tables = [spark.createDataFrame(r, f"k int, {c}, valid_from int, valid_to int") for r, c in zip(rows, ("x string", "y int", "z boolean"))]
    got = merge_timelines(tables, ["k"]).select("k", "x", "y", "z", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, "a", None, None, 0, 2), (1, "a", 7, None, 2, 5), (1, "b", 7, None, 5, 9), (1, "b", None, None, 9, None), (2, None, None, True, 4, 6), (None, "n", None, None, 1, 2)], key=str)
    assert merge_timelines([t.limit(0) for t in tables], ["k"]).count() == 0


def test_survival(spark):
    runs = history_of(season_facts_frame(spark, sf_dir("sf0.001")), 2022)
    lengths = defaultdict(list)
    for r in runs.where("isactive").collect():
        lengths[r.scoring_class].append((r.end_season - r.start_season + 1, r.end_season == 2022))
    want = {}
    for c, found in lengths.items():
        share = 1.0
        for n in range(1, max(found)[0] + 1):
            at_risk, ended = sum(m >= n for m, _ in found), found.count((n, False))
            share *= 1 - ended / at_risk
            want[c, n] = (at_risk, ended, found.count((n, True)), pytest.approx(share))
    got = {(r[0], r[1]): tuple(r)[2:] for r in careers.class_survival(runs).collect()}
    assert got == want


def test_paths(spark):
    facts = season_facts_frame(spark, sf_dir("sf0.001"))
    history = defaultdict(list)
    for r in facts.select("player_id", "season", "pts").orderBy("player_id", "season").collect():
        c = next((name for limit, name in ((20, "star"), (15, "good"), (10, "average")) if r.pts is not None and r.pts > limit), "bad")
        if history[r.player_id][-1:] != [c]:
            history[r.player_id].append(c)
    found = Counter(p for h in history.values() for p in {">".join(x) for n in (2, 3, 4) for x in combinations(h, n)})
    want = {p: n for p, n in found.items() if n >= 0.01 * len(history)}
    got = {r.path: r for r in careers.class_paths(facts).collect()}
    assert {p: r.players for p, r in got.items() if r.classes <= 4} == want
    assert all(r.share == r.players / len(history) and r.classes == len(p.split(">")) for p, r in got.items())


def test_cheapest_cuts_equal_a_search_over_all():
    rng = np.random.default_rng(2)
    for n in range(1, 9):
        points = np.round(np.repeat(rng.normal(12, 8, (40, n)), rng.integers(1, 3), 1)[:, :n] + rng.normal(0, 1, (40, n)), 1)
        points[:5] = np.tile([0.0, 10.0], n)[:n] * np.sqrt(0.5)  # equal costs with and without a cut
        for career, starts in zip(points, careers.best_cuts(points)):
            costs = []
            for k in range(n):
                for cuts in combinations(range(1, n), k):
                    parts = np.split(career, cuts)
                    costs.append((sum(((p - p.mean()) ** 2).sum() + careers.STRETCH_COST for p in parts), k, tuple(-len(p) for p in parts), cuts))
            least = min(costs)[0]
            best = min(c[1:] for c in costs if c[0] <= least * (1 + careers.TIE))
            assert tuple(np.flatnonzero(starts).tolist()) == (0, *best[2])


@pytest.mark.parametrize("scale", SCALES)
def test_turning_points_cover_every_career(spark, scale):
    snapshot = snapshot_of(season_facts_frame(spark, sf_dir(scale)), 2022)
    want = {r.player_id: [(s.season, s.pts) for s in r.season_stats if s.pts is not None] for r in snapshot.collect()}
    got = defaultdict(list)
    for r in careers.turning_points(snapshot).orderBy("player_id", "stretch").collect():
        part = want[r.player_id][sum(s.seasons for s in got[r.player_id]):][: r.seasons]
        assert (r.start_season, r.end_season, r.stretch) == (part[0][0], part[-1][0], len(got[r.player_id]) + 1)
        assert r.mean_pts == pytest.approx(sum(p for _, p in part) / len(part))
        got[r.player_id].append(r)
    assert {k: sum(s.seasons for s in v) for k, v in got.items()} == {k: len(v) for k, v in want.items() if v}


def test_shared_players(spark):
    groups = defaultdict(set)
    for r in season_facts_frame(spark, sf_dir("sf0.01")).select("player_id", "league_code", "season").collect():
        groups["season", str(r.season)].add(r.player_id)
        if r.league_code is not None:
            groups["league", r.league_code].add(r.player_id)
    got = {(r.kind, r.group_a, r.group_b): tuple(r)[3:] for r in overlap.shared_players_estimate(spark, sf_dir("sf0.01")).collect()}
    assert set(got) == {(k, a, b) for k, a in groups for j, b in groups if k == j and a < b}
    near = 0
    for (kind, a, b), found in got.items():
        x, y = groups[kind, a], groups[kind, b]
        near += all(n >= 0 and abs(n - len(true)) <= 0.03 * len(x | y) for n, true in zip(found, (x & y, x - y, y - x)))
    assert near >= 0.95 * len(got)


def test_heights_and_numbers(spark):
    heights = {"6-8": 80, " 6-11 ": 83, "6-12": None, "203 cm": 80, "203cm": None, "tall": None, "": None, None: None, "999999999999-1": None, "200000000-1": None}
    rows = spark.createDataFrame([(h,) for h in heights], "h string").select("h", master.inches(F.col("h")).alias("n")).collect()
    assert {r.h: r.n for r in rows} == heights
    numbers = {"2003": 2003, " 7": 7, "Undrafted": None, "99999999999": None, "-3": None, "": None, None: None}
    rows = spark.createDataFrame([(h,) for h in numbers], "h string").select("h", master.whole_number(F.col("h")).alias("n")).collect()
    assert {r.h: r.n for r in rows} == numbers


@pytest.mark.parametrize("scale", SCALES)
def test_master(spark, scale):
    changes = {}
    for r in read_source(spark, sf_dir(scale), "player_profiles").collect():
        if r.player_id not in changes or (r.updated_at, r.change_id) > changes[r.player_id][0]:
            changes[r.player_id] = ((r.updated_at, r.change_id), r)
    seasons = {r.player_id: r for r in snapshot_of(season_facts_frame(spark, sf_dir(scale)), 2022).collect()}
    got = {r.player_id: r for r in master.player_master(spark, sf_dir(scale)).collect()}
    assert set(got) == (set(changes) | set(seasons)) - {k for k, (_, r) in changes.items() if r.op == "D"}
    for k, r in got.items():
        p, s = changes.get(k, (0, None))[1], seasons.get(k)
        assert r.college == next((" ".join(x.college.split()) for x in (p, s) if x and (x.college or "").strip()), None)
        assert (r.birth_date, r.weight_lb) == ((p.birth_date, p.weight_lb) if p else (None, None))
        assert (r.scoring_class, r.isactive) == ((s.scoring_class, s.isactive) if s else (None, None))
        if p and p.draft_year is not None:
            assert r.draft_year == p.draft_year

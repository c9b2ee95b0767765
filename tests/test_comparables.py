"""Career matches against a comparison of all pairs."""

import numpy as np
import pytest

from dimhistory.operators import neighbours
from dimhistory.operators.neighbours import CellTree, closest
from dimhistory.plans import comparables
from dimhistory.plans.facts import season_facts_frame
from dimhistory.plans.snapshots import snapshot_of

from tests.conftest import sf_dir


def all_pairs(rows):
    """Ranked matches of every active player, and the points of a player's seasons."""
    careers = {r.player_id: np.array([[s[f] or 0 for f in ("pts", "reb", "ast")] for s in r.season_stats], float) for r in rows}
    want = {}
    for r in rows:
        if r.isactive:
            own = careers[r.player_id]
            want[r.player_id] = sorted((np.sqrt(((x[: len(own)] - own) ** 2).sum()), k) for k, x in careers.items() if len(x) > len(own))[: comparables.MATCHES]
    return want, {r.player_id: [s.pts for s in r.season_stats] for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_equal_all_pairs(spark, scale, monkeypatch):
    snapshot = snapshot_of(season_facts_frame(spark, sf_dir(scale)), 2022).cache()
    want, points = all_pairs(snapshot.collect())
    seasons = {k: len(v) for k, v in points.items()}
    for cell_size, part_size in ((500, 20_000), (40, 15)):
        monkeypatch.setattr(comparables, "CELL_SIZE", cell_size)
        monkeypatch.setattr(comparables, "PART_SIZE", part_size)
        got = comparables.career_matches(snapshot).collect()
        assert len(got) == sum(map(len, want.values())) == len({(r.player_id, r.match_rank) for r in got})
        near = 0
        for r in got:
            assert r.next_pts == points[r.similar_player_id][seasons[r.player_id]]
            true = want[r.player_id][r.match_rank - 1][0]
            assert r.distance >= true - 1e-9
            near += r.distance <= true + max(0.1, true / 10)
        assert near >= 0.95 * len(got)
        if cell_size == 500:  # so few players lie in a handful of cells, all of which are asked
            assert all((pytest.approx(r.distance), r.similar_player_id) == want[r.player_id][r.match_rank - 1] for r in got)


def test_cells():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(size=(4000, 6)), np.zeros((500, 6))])
    tree = CellTree.fit(points, 64)
    assert (tree.nearest_cells(points, 64)[:, 0] == tree.cell(points)).all()
    assert (np.sort(tree.nearest_cells(points[:50], 64)) == np.arange(64)).all()
    assert np.bincount(tree.cell(points[:4000]), minlength=64).max() < 400
    query, point, distance = closest(np.zeros((2, 6)), points, np.arange(4500)[::-1], 3)
    assert (query.tolist(), point.tolist(), distance.tolist()) == ([0] * 3 + [1] * 3, [4499, 4498, 4497] * 2, [0.0] * 6)
    assert CellTree.fit(np.empty((0, 3)), 10).cell(np.ones((2, 3))).tolist() == [0, 0]


def test_closest_in_blocks_of_queries(monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)  # a few queries at a time
    rng = np.random.default_rng(2)
    points, queries, ids = rng.integers(0, 4, (30, 3)) / 10, rng.integers(0, 4, (50, 3)) / 10, rng.permutation(30)
    for n in (1, 5, 40):
        want = [sorted((np.sqrt(((p - q) ** 2).sum()), i) for p, i in zip(points, ids))[:n] for q in queries]
        query, point, distance = closest(queries, points, ids, n)
        assert query.tolist() == [k for k, found in enumerate(want) for _ in found]
        assert list(zip(distance, ids[point])) == [pair for found in want for pair in found]

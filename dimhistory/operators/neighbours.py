"""Nearest neighbours among points of many dimensions, through a tree of cells fitted on a sample.

Each level of the tree halves the sample across the direction in which it spreads most. Points
are stored by cell; a query looks into the few cells that lie nearest to it. All distances in the
result are exact; only a neighbour in a cell that wasn't looked into can be missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Sample points that a cell must hold at least, or the tree isn't deepened.
SAMPLE_PER_CELL = 8
#: Distances that are computed at once, and how far rounding may put a squared one off, as a share of the squared lengths.
BLOCK, ROUNDING = 1 << 20, 1e-10


@dataclass(frozen=True)
class CellTree:
    """A complete binary tree: node k has the children 2k + 1 and 2k + 2."""

    directions: np.ndarray
    limits: np.ndarray
    depth: int

    @staticmethod
    def fit(sample: np.ndarray, cells: int) -> CellTree:
        """A tree of about ``cells`` cells, fewer if the sample is too small to place them."""
        cells = max(1, min(cells, len(sample) // SAMPLE_PER_CELL))
        depth = int(np.log2(cells))
        directions = np.zeros((2**depth - 1, sample.shape[1]))
        limits = np.zeros(2**depth - 1)
        members = {0: sample}
        for node in range(2**depth - 1):
            points = members.pop(node)
            centred = points - points.mean(0)
            direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            along = points @ direction
            directions[node], limits[node] = direction, np.median(along)
            # Ties go both ways here, so that no side of the sample runs empty.
            order = np.argsort(along, kind="stable")
            members[2 * node + 1], members[2 * node + 2] = points[order[: len(order) // 2]], points[order[len(order) // 2 :]]
        return CellTree(directions, limits, depth)

    def _beyond(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        """How far each point lies above the limit of its node (negative: below)."""
        return np.einsum("ij,ij->i", points, self.directions[node]) - self.limits[node]

    def cell(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point, from 0."""
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (self._beyond(points, node) > 0)
        return node - (2**self.depth - 1)

    def nearest_cells(self, points: np.ndarray, n: int) -> np.ndarray:
        """The n cells (all, if fewer) whose limits each point is least far beyond, the nearest first."""
        node, far = np.zeros((len(points), 1), np.int64), np.zeros((len(points), 1))
        for _ in range(self.depth):
            beyond = self._beyond(np.repeat(points, node.shape[1], 0), node.ravel()).reshape(node.shape)
            far = np.concatenate([far + np.maximum(beyond, 0) ** 2, far + np.minimum(beyond, 0) ** 2], 1)
            node = np.concatenate([2 * node + 1, 2 * node + 2], 1)
            best = np.argsort(far, 1, kind="stable")[:, :n]
            node, far = np.take_along_axis(node, best, 1), np.take_along_axis(far, best, 1)
        return node - (2**self.depth - 1)


def closest(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the n nearest points: positions of queries and points, and distances. Ties go to the least id."""
    distinct, of_query = np.unique(queries, axis=0, return_inverse=True)
    sizes = min(n, len(points))
    lengths = (points**2).sum(1)
    chosen, distances = [], []
    block = max(1, BLOCK // max(1, len(points)))
    for at in range(0, len(distinct), block):
        asked = distinct[at : at + block]
        # Squared distances by one matrix product are rounded, so points within the rounding of the n-th are measured exactly.
        far = (asked**2).sum(1)[:, None] + lengths - 2 * (asked @ points.T)
        limit = np.partition(far, sizes - 1, 1)[:, sizes - 1] + ROUNDING * ((asked**2).sum(1) + lengths.max())
        query, near = np.nonzero(far <= limit[:, None])
        exact = np.sqrt(((points[near] - asked[query]) ** 2).sum(1))
        order = np.lexsort((ids[near], exact, query))
        first = np.searchsorted(query, np.arange(len(asked)))
        picked = order[(first[:, None] + np.arange(sizes)).ravel()]
        chosen.append(near[picked])
        distances.append(exact[picked])
    chosen, distances = (np.concatenate(x).reshape(-1, sizes)[of_query.ravel()].ravel() for x in (chosen, distances))
    return np.repeat(np.arange(len(queries)), sizes), chosen, distances

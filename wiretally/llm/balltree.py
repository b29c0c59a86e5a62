"""Ball tree for maximum inner product search over the integer vectors of one shard."""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Relative margin added to each radius so upper bounds stay valid despite floating-point rounding.
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Ball:
    """A tree node whose points, indexed by `rows`, all lie within `radius` of `centre`."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple[Ball, ...]

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> Ball:
        """Build a tree with at most `leaf_rows` points per leaf.

        Each node is split at the median along the axis between two distant pivot points.
        """
        node_points = points[rows]
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        radius = distances.max() + _ROUNDING_MARGIN * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) <= leaf_rows:
            return cls(rows, centre, radius, ())
        pivot_a = node_points[distances.argmax()]
        pivot_b = node_points[np.linalg.norm(node_points - pivot_a, axis=1).argmax()]
        halves = np.array_split(
            rows[np.argsort(node_points @ (pivot_b - pivot_a), kind="stable")], 2
        )
        return cls(
            rows,
            centre,
            radius,
            tuple(cls.around(points, half, leaf_rows) for half in halves),
        )


class BallTreeSearch:
    """Branch-and-bound top-k search for a batch of queries (Ram and Gray, 2012).

    Scores within a ball are at most `dot(query, centre) + norm(query) * radius`. A query prunes
    every ball whose upper bound is below its threshold: the kth best score so far from any shard.
    """

    def __init__(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        skip_own_id: bool,
    ) -> None:
        self._ids = ids
        self._queries = queries
        self._k = k
        self._skip_own_id = skip_own_id
        self._reals = queries.astype(float)
        self._norms = np.linalg.norm(self._reals, axis=1)
        self._floors = thresholds.copy()
        self._best_scores = np.full((len(ids), k), LOWEST)
        self._best_ids = np.full((len(ids), k), HIGHEST)
        self.products = 0

    def run(
        self, ids: np.ndarray, points: np.ndarray, leaf_rows: int
    ) -> tuple[np.ndarray, ...]:
        """Return query ids, point ids and scores for each query's top k that meet its threshold."""
        self._point_ids, self._points, self._real_points = (
            ids,
            points,
            points.astype(float),
        )
        max_norm_product = (
            np.linalg.norm(self._real_points, axis=1).max() * self._norms.max()
        )
        self._reals_are_exact = max_norm_product < 2.0**52
        root = Ball.around(self._real_points, np.argsort(ids), leaf_rows)
        all_query_idx = np.arange(len(self._ids))
        first_leaf = np.empty(len(all_query_idx), np.int64)
        self._descend(root, all_query_idx, first_leaf)

        tiebreaker = count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                root,
                all_query_idx,
                self._bounds(root, all_query_idx),
            )
        ]
        while heap:
            _, _, ball, active, bounds = heappop(heap)
            active = active[bounds >= self._floors[active]]
            if not ball.children:
                self._scan(ball, active[first_leaf[active] != ball.rows[0]])
            for child in ball.children if len(active) else ():
                bounds = self._bounds(child, active)
                heappush(heap, (-bounds.max(), next(tiebreaker), child, active, bounds))

        query_idx, rank = np.nonzero(self._best_scores > LOWEST)
        return (
            self._ids[query_idx],
            self._best_ids[query_idx, rank],
            self._best_scores[query_idx, rank],
        )

    def _bounds(self, ball: Ball, active: np.ndarray) -> np.ndarray:
        return self._reals[active] @ ball.centre + self._norms[active] * ball.radius

    def _descend(self, ball: Ball, active: np.ndarray, first_leaf: np.ndarray) -> None:
        """Greedily follow each query's highest bounds to one leaf to raise its threshold early."""
        if not ball.children:
            first_leaf[active] = ball.rows[0]
            self._scan(ball, active)
        elif len(active):
            left, right = ball.children
            goes_left = self._bounds(left, active) >= self._bounds(right, active)
            self._descend(left, active[goes_left], first_leaf)
            self._descend(right, active[~goes_left], first_leaf)

    def _scan(self, leaf: Ball, active: np.ndarray) -> None:
        """Score a leaf's points and merge the qualifying ones into each active query's top k."""
        ids = self._point_ids[leaf.rows]
        scores = self._scores(active, leaf.rows)
        self.products += scores.size
        thresholds = self._floors[active]
        num_candidates = self._k + 1
        if len(ids) > num_candidates and (thresholds == LOWEST).any():
            thresholds = np.maximum(
                thresholds,
                np.partition(scores, -num_candidates, axis=1)[:, -num_candidates],
            )
        row, column = np.nonzero(scores >= thresholds[:, None])
        query_idx = active[row]
        ids = ids[column]
        scores = scores[row, column]
        is_candidate = (scores > self._best_scores[query_idx, -1]) | (
            ids < self._best_ids[query_idx, -1]
        )
        if self._skip_own_id:
            is_candidate &= ids != self._ids[query_idx]

        updated_idx = np.unique(query_idx[is_candidate])
        query_idx = np.concatenate(
            [query_idx[is_candidate], updated_idx.repeat(self._k)]
        )
        ids = np.concatenate([ids[is_candidate], self._best_ids[updated_idx].ravel()])
        scores = np.concatenate(
            [scores[is_candidate], self._best_scores[updated_idx].ravel()]
        )
        sort_order = np.lexsort([ids, ~scores, query_idx])
        top_k_idx = sort_order[
            np.searchsorted(query_idx[sort_order], updated_idx)[:, None]
            + np.arange(self._k)
        ]
        self._best_ids[updated_idx], self._best_scores[updated_idx] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )
        self._floors[updated_idx] = np.maximum(
            self._floors[updated_idx], scores[top_k_idx[:, -1]]
        )

    def _scores(self, active: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self._reals_are_exact:
            return (self._reals[active] @ self._real_points[rows].T).astype(np.int64)
        exact_scores = (
            self._queries[active].astype(object) @ self._points[rows].astype(object).T
        )
        return exact_scores.clip(LOWEST + 1, HIGHEST).astype(np.int64)

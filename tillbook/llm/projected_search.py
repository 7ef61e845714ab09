"""Nearest-neighbour search in NumPy using a kd-tree over Gaussian projections (Sun et al. 2014).

The Gaussian distribution is 2-stable: after m projections, the ratio of projected to true squared
distance is chi-square distributed with m degrees of freedom. A query that verifies candidates in
order of projected distance can therefore terminate early, once the next candidate is far enough
away that it is unlikely to be a true neighbour.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

LEAF_POINTS = 256
# Rounding error in matrix products varies by row and must not break ties between equal vectors.
_ROUNDING_TOLERANCE = 1e-9


class SearchResult(NamedTuple):
    """Neighbours as parallel arrays of query index, vector id and cosine similarity."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def chi_square_quantile(probability: float, dof: int) -> float:
    def cdf(x: float) -> float:
        half_x = x / 2
        powers = (dof / 2 + term for term in range(999))
        return sum(
            math.exp(p * math.log(half_x) - half_x - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


class KdTree:
    """A kd-tree that repeatedly splits points at the median of the highest-variance dimension."""

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_POINTS):
        self.leaves: list[np.ndarray] = []
        stack = [np.arange(len(points))]
        while stack:
            rows = stack.pop()
            if len(rows) <= leaf_size:
                self.leaves.append(rows)
            else:
                split_dim = points[rows].var(axis=0).argmax()
                stack += np.array_split(
                    rows[points[rows, split_dim].argsort(kind="stable")], 2
                )
        self._low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self._high = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def leaf_distances(self, queries: np.ndarray) -> np.ndarray:
        """Return the squared distance from each query to each leaf's bounding box."""
        deltas = queries[:, None, :] - queries[:, None, :].clip(self._low, self._high)
        return np.einsum("qlm,qlm->ql", deltas, deltas)


class _Vectors:
    """Scaled, unit-length and projected representations of a set of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: np.ndarray):
        self.ids = ids
        # Scaling by a power of two preserves cosines and avoids overflow or underflow in the norms.
        self.scaled = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.scaled * self.scaled).sum(axis=1))
        self.unit = self.scaled / self.norms[:, None]
        self.projected = self.unit @ projection


class ProjectedIndex:
    """A cosine similarity index over finite, non-zero vectors of the same dimension.

    `verified` counts the query-vector pairs compared in the original space across all searches.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int):
        self._projection = np.random.default_rng(0).normal(
            size=(vectors.shape[1], projections)
        )
        self._points = _Vectors(ids, vectors, self._projection)
        self._tree = KdTree(self._points.projected)
        self.verified = 0

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, chi2_quantile: float
    ) -> SearchResult:
        """Return each query's top k neighbours, excluding its own id. Ties go to the smaller id.

        `chi2_quantile` sets the threshold for early termination. Queries run as a batch, with each
        visiting its own next-nearest leaf on every iteration.
        """
        queries = _Vectors(ids, vectors, self._projection)
        leaf_distances = self._tree.leaf_distances(queries.projected)
        best_scores = np.full((len(ids), k), -np.inf)
        best_ids = np.zeros((len(ids), k), np.int64)

        for next_leaves in leaf_distances.argsort(axis=1, kind="stable").T:
            kth_scores = best_scores[:, -1]
            sq_radii = chi2_quantile * (2 - 2 * kth_scores) + _ROUNDING_TOLERANCE
            is_active = leaf_distances[np.arange(len(ids)), next_leaves] <= sq_radii
            if not is_active.any():
                break
            results = [
                SearchResult(
                    np.arange(len(ids)).repeat(k), best_ids.ravel(), best_scores.ravel()
                )
            ]
            for leaf in np.unique(next_leaves[is_active]):
                query_rows = np.flatnonzero(is_active & (next_leaves == leaf))
                leaf_rows = self._tree.leaves[leaf]
                results.append(
                    self._verify(queries, query_rows, leaf_rows, sq_radii, kth_scores)
                )
            candidates = SearchResult(*map(np.concatenate, zip(*results)))
            order = np.lexsort((candidates.ids, -candidates.scores, candidates.queries))
            query_offsets = candidates.queries[order].searchsorted(np.arange(len(ids)))
            top_k = order[query_offsets[:, None] + np.arange(k)]
            best_ids = candidates.ids[top_k]
            best_scores = candidates.scores[top_k]

        has_result = np.isfinite(best_scores)
        return SearchResult(
            np.nonzero(has_result)[0], best_ids[has_result], best_scores[has_result]
        )

    def _verify(
        self,
        queries: _Vectors,
        query_rows: np.ndarray,
        leaf_rows: np.ndarray,
        sq_radii: np.ndarray,
        kth_scores: np.ndarray,
    ) -> SearchResult:
        """Score leaf points within each query's projected radius and return top-k candidates."""
        points = self._points
        query_proj = queries.projected[query_rows]
        leaf_proj = points.projected[leaf_rows]
        sq_distances = (
            (query_proj**2).sum(axis=1)[:, None]
            + (leaf_proj**2).sum(axis=1)
            - 2 * query_proj @ leaf_proj.T
        )
        ids_differ = queries.ids[query_rows, None] != points.ids[leaf_rows]
        in_radius = (sq_distances <= sq_radii[query_rows, None]) & ids_differ
        self.verified += int(in_radius.sum())

        is_candidate = in_radius.any(axis=0)
        leaf_rows = leaf_rows[is_candidate]
        in_radius = in_radius[:, is_candidate]
        cosines = queries.unit[query_rows] @ points.unit[leaf_rows].T
        query_idx, point_idx = np.nonzero(
            in_radius & (cosines >= kth_scores[query_rows, None] - _ROUNDING_TOLERANCE)
        )
        query_idx = query_rows[query_idx]
        point_idx = leaf_rows[point_idx]
        dot_products = (queries.scaled[query_idx] * points.scaled[point_idx]).sum(
            axis=1
        )
        return SearchResult(
            query_idx,
            points.ids[point_idx],
            dot_products / (queries.norms[query_idx] * points.norms[point_idx]),
        )

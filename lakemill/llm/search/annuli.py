"""Top-k search over the vectors assigned to one pivot, pruned by annulus (a range of distances from the pivot)."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple, TypeVar

import numpy as np

T = TypeVar("T")

# Much larger than the rounding error in the distances, so upper bounds are never underestimated.
_MARGIN = 1e-6


class Vectors(NamedTuple):
    """Vectors stored as the rows of ``matrix``, with their ``ids`` and ``distances`` from the pivot."""

    ids: np.ndarray
    matrix: np.ndarray
    distances: np.ndarray


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix, dtype=float)


def score_upper_bound(
    distance: T,
    squared_norm: T,
    inner: T,
    outer: T,
    top_squared_norm: T,
    max_fn: Callable,
) -> T:
    """Return an upper bound on a query's score within an annulus. Accepts Spark columns or NumPy arrays.

    By the triangle inequality, a vector between the two radii is at least ``gap`` away from a query at
    ``distance`` from the pivot. The bound follows from dot(q, v) = (|q|^2 + |v|^2 - |q - v|^2) / 2.
    """
    gap = max_fn(
        max_fn(distance - outer, inner - distance) - _MARGIN * (distance + outer),
        distance * 0,
    )
    return ((squared_norm + top_squared_norm) * (1 + _MARGIN) - gap * gap) / 2


def search_annuli(
    stored: Vectors,
    queries: Vectors,
    min_scores: np.ndarray,
    count: int,
    annulus_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``count`` matches as (query indices, vector ids, scores).

    Matches scoring below the query's entry in ``min_scores`` are excluded. ``stored`` must be sorted by distance
    and is split into annuli. Each query scans them in descending order of upper bound, in rounds that double in
    size, and stops once no remaining annulus can reach its current score threshold.
    """
    starts = np.arange(0, len(stored.ids), annulus_size)
    bounds = score_upper_bound(
        queries.distances[:, None],
        squared_norms(queries.matrix)[:, None],
        stored.distances[starts],
        np.maximum.reduceat(stored.distances, starts),
        np.maximum.reduceat(squared_norms(stored.matrix), starts),
        np.maximum,
    )
    _, rounds = np.frexp(np.argsort(np.argsort(-bounds, axis=1), axis=1) + 1)
    top_k = _TopK(min_scores, count)
    for round_num in range(1, rounds.max() + 1):
        if not ((rounds >= round_num) & (bounds >= top_k.floors[:, None])).any():
            break
        for annulus, start in enumerate(starts):
            query_idx = np.flatnonzero(
                (rounds[:, annulus] == round_num) & (bounds[:, annulus] >= top_k.floors)
            )
            if len(query_idx):
                members = slice(start, start + annulus_size)
                scores = _inner_products(
                    queries.matrix[query_idx], stored.matrix[members]
                )
                top_k.offer(
                    query_idx,
                    stored.ids[members],
                    scores,
                    queries.ids[query_idx, None] != stored.ids[members],
                )
    return top_k.rows()


class _TopK:
    """Running top-k matches for each query, with ties broken by lowest id."""

    def __init__(self, min_scores: np.ndarray, count: int):
        self.floors = min_scores.copy()
        self._count = count
        self._scores = np.zeros((len(min_scores), count), min_scores.dtype)
        self._ids = np.zeros((len(min_scores), count), np.int64)
        self._is_filled = np.zeros((len(min_scores), count), bool)

    def offer(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_allowed: np.ndarray,
    ) -> None:
        min_scores = self.floors[query_idx, None]
        if len(ids) > self._count:
            kth_scores = np.partition(
                np.where(is_allowed, scores, min_scores), -self._count, axis=1
            )[:, [-self._count]]
            min_scores = np.maximum(min_scores, kth_scores)
        new_rows, columns = np.nonzero(is_allowed & (scores >= min_scores))
        old_rows, ranks = np.nonzero(self._is_filled[query_idx])
        match_queries = query_idx[np.append(new_rows, old_rows)]
        ids = np.append(ids[columns], self._ids[query_idx[old_rows], ranks])
        scores = np.append(
            scores[new_rows, columns], self._scores[query_idx[old_rows], ranks]
        )

        order = np.lexsort((ids, -scores, match_queries))
        ranks = np.arange(len(order)) - np.searchsorted(
            match_queries[order], match_queries[order]
        )
        selected = order[ranks < self._count]
        ranks = ranks[ranks < self._count]
        cells = match_queries[selected], ranks
        self._ids[cells], self._scores[cells], self._is_filled[cells] = (
            ids[selected],
            scores[selected],
            True,
        )
        full_queries = query_idx[self._is_filled[query_idx, -1]]
        self.floors[full_queries] = self._scores[full_queries, -1]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            np.nonzero(self._is_filled)[0],
            self._ids[self._is_filled],
            self._scores[self._is_filled],
        )


def _inner_products(queries: np.ndarray, stored: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using much faster float arithmetic when it is exact (sums below 2 ** 53)."""
    if (
        np.sqrt(squared_norms(queries).max()) * np.sqrt(squared_norms(stored).max())
        < 2.0**52
    ):
        return (queries.astype(float) @ stored.astype(float).T).astype(stored.dtype)
    return queries @ stored.T

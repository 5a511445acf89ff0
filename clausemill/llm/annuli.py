"""Top-k maximum inner product search, pruned using score upper bounds for annuli around pivots."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

_FLOAT64_EXACT_LIMIT = 2.0**52


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.linalg.norm(vectors.astype(float), axis=1)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between vectors and pivots."""
    vectors = vectors.astype(float)
    squared_dists = (
        np.square(vectors).sum(axis=1)[:, None]
        - 2 * (vectors @ pivots.T)
        + np.square(pivots).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def ranks_before(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    """Return whether each match ranks before the other, ordering by descending score, then ascending ID."""
    return (scores > other_scores) | (scores == other_scores) & (ids < other_ids)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer vectors, clamping results that overflow int64."""
    if lengths(queries).max() * lengths(vectors).max() < _FLOAT64_EXACT_LIMIT:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T, -HIGHEST, HIGHEST
    ).astype(np.int64)


@dataclass(frozen=True)
class Annuli:
    """Groups of vectors that lie between an `inner` and an `outer` radius around an integer-valued pivot."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray
    lowest_id: np.ndarray

    def highest_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus.

        By the triangle inequality, a vector x is no closer to the query q than its annulus is, which bounds
        2 q.x = |q|^2 + |x|^2 - |q - x|^2. The pivot p gives a second bound: q.x <= q.p + |q| |x - p|.
        """
        query_norms = lengths(queries)[:, None]
        distances = pivot_distances(queries, self.pivots)
        min_distances = np.maximum(
            np.maximum(self.inner - distances, distances - self.outer), 0
        )
        distance_bound = (query_norms**2 + self.longest**2 - min_distances**2) / 2
        pivot_bound = queries.astype(float) @ self.pivots.T + query_norms * self.outer
        # When the squared terms are rounded, distances near zero lose half of their significant digits.
        scale = (query_norms + lengths(self.pivots) + self.longest) ** 2
        precision = (queries.shape[1] + 2) * np.finfo(float).eps
        error_margin = (
            4
            * scale
            * np.where(scale < _FLOAT64_EXACT_LIMIT, precision, np.sqrt(precision))
        )
        return np.maximum(
            np.floor(np.minimum(distance_bound, pivot_bound) + error_margin), LOWEST / 2
        )


class TopKMatches:
    """The running top `k` `scores` and `ids`, one row per query, initialized with copies of its threshold match."""

    def __init__(self, scores: np.ndarray, ids: np.ndarray, k: int):
        self.scores = np.repeat(scores[:, None], k, axis=1)
        self.ids = np.repeat(ids[:, None], k, axis=1)

    def admit(
        self,
        scores: np.ndarray,
        ids: np.ndarray,
        rows: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return a mask of the scores (one row per query, one column per ID) that would enter the top k."""
        return ranks_before(scores, ids, self.scores[rows, -1:], self.ids[rows, -1:])

    def offer(self, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Merge candidate matches into the top k of the given query rows."""
        has_better_match = self.admit(scores, ids, rows).any(axis=1)
        scores = scores[has_better_match]
        rows = rows[has_better_match]
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[rows], scores])
        top_k = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)


class SortedVectors:
    """Vectors sorted by pivot and distance to it, partitioned into annuli of at most `ring_rows` vectors."""

    def __init__(
        self,
        pivots: np.ndarray,
        cells: np.ndarray,
        distances: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        ring_rows: int,
    ):
        starts = np.flatnonzero(
            (np.arange(len(cells)) - np.searchsorted(cells, cells)) % ring_rows == 0
        )
        outer = np.maximum.reduceat(distances, starts)
        max_norms = np.maximum.reduceat(lengths(vectors), starts)
        self._annuli = Annuli(
            pivots[cells[starts]],
            distances[starts],
            outer,
            max_norms,
            np.minimum.reduceat(ids, starts),
        )
        self._ids = np.split(ids, starts[1:])
        self._vectors = np.split(vectors, starts[1:])

    def improve(
        self, matches: TopKMatches, queries: np.ndarray, excluded_ids: np.ndarray | None
    ) -> None:
        """Update `matches` by scanning each query's annuli in descending bound order until the rest can be pruned.

        The number of annuli probed doubles each iteration, so each annulus is scored for many queries at once.
        """
        bounds = self._annuli.highest_scores(queries)
        ranks = np.argsort(np.argsort(-bounds, axis=1, stable=True), axis=1)
        n_probed = 0
        while (
            is_candidate := (ranks >= n_probed)
            & matches.admit(bounds, self._annuli.lowest_id)
        ).any():
            n_probed = 2 * n_probed + 1
            should_probe = is_candidate & (ranks < n_probed)
            for annulus in np.flatnonzero(should_probe.any(axis=0)):
                rows = np.flatnonzero(should_probe[:, annulus])
                ids = self._ids[annulus]
                scores = inner_products(queries[rows], self._vectors[annulus])
                if excluded_ids is not None:
                    scores[excluded_ids[rows, None] == ids] = LOWEST
                matches.offer(scores, ids, rows)

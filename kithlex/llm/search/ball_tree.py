"""Branch-and-bound maximum inner product search over a ball tree (Ram and Gray, 2012).

Scores within a ball are bounded above by `query @ centre + |query| * radius`. Queries traverse the
tree as a batch. Nodes are visited best-first by that bound, and only for the queries whose k-th
best score the bound can still beat.
"""

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np

from kithlex.llm.arrays import run_start_mask

LEAF_SIZE = 128

# Relative tolerance added to the bounds to absorb floating-point error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ball:
    """A ball tree node. Leaves have no children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    least_id: int
    children: tuple["Ball", ...]


class TopK:
    """The running top-k scores and IDs for each query. Ties go to the smaller ID.

    All k entries are initialised to the query's threshold, which a candidate must beat.
    """

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self._floor = threshold_scores[:, None], threshold_ids[:, None]
        self._scores, self._ids = (
            np.repeat(values, k, axis=1) for values in self._floor
        )

    def beaten_by(
        self, query_indices: np.ndarray, scores: np.ndarray, ids
    ) -> np.ndarray:
        """Return a mask of the `scores` (one row per query) that would enter the top k."""
        return _outranks(
            scores, ids, self._scores[query_indices, -1:], self._ids[query_indices, -1:]
        )

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the top k. They must be sorted by query index."""
        k = self._scores.shape[1]
        affected = query_indices[run_start_mask(query_indices)]
        query_indices = np.append(np.repeat(affected, k), query_indices)
        scores = np.append(self._scores[affected], scores)
        ids = np.append(self._ids[affected], ids)
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.flatnonzero(run_start_mask(query_indices[order]))[:, None] + np.arange(k)
        ]
        self._scores[affected], self._ids[affected] = (
            scores[top_indices],
            ids[top_indices],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, score and ID of every top-k entry that beats its threshold."""
        beats_threshold = _outranks(self._scores, self._ids, *self._floor)
        return (
            np.nonzero(beats_threshold)[0],
            self._scores[beats_threshold],
            self._ids[beats_threshold],
        )


class BallTree:
    """A ball tree over one shard's vectors, stored as 64-bit integers or doubles."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._points = vectors.astype(float, copy=False)
        self._root = self._ball(np.argsort(ids))
        self._longest = np.linalg.norm(self._points, axis=1).max()

    def _ball(self, rows: np.ndarray) -> Ball:
        """Build a subtree, splitting at the median along the axis between two distant pivots."""
        points = self._points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(rows) > LEAF_SIZE:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            sorted_rows = rows[
                np.argsort(points @ (right_pivot - left_pivot), kind="stable")
            ]
            children = tuple(map(self._ball, np.array_split(sorted_rows, 2)))
        return Ball(rows, centre, distances.max(), self._ids[rows].min(), children)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, results: TopK) -> int:
        """Add the best matches to `results`, excluding self-matches. Return the scored pair count."""
        points = queries.astype(float, copy=False)
        norms = np.linalg.norm(points, axis=1)
        # Doubles multiply far faster than integers, and are exact while scores stay below 2**53.
        fits_in_double = norms.max() * self._longest < 2.0**52
        left, right = (
            (points, self._points) if fits_in_double else (queries, self._vectors)
        )
        heap, tie_breaker, n_scored = [], count(), 0

        def push(ball: Ball, active: np.ndarray) -> None:
            padded_radius = ball.radius + _TOLERANCE * self._longest
            bounds = (points[active] @ ball.centre + norms[active] * padded_radius)[
                :, None
            ]
            if queries.dtype.kind == "i":
                bounds = np.floor(bounds)
            heappush(heap, (-bounds.max(), next(tie_breaker), ball, active, bounds))

        push(self._root, np.arange(len(queries)))
        while heap:
            _, _, ball, active, bounds = heappop(heap)
            active = active[results.beaten_by(active, bounds, ball.least_id)[:, 0]]
            if not len(active):
                continue
            for child in ball.children:
                push(child, active)
            if not ball.children:
                ids = self._ids[ball.rows]
                scores = (left[active] @ right[ball.rows].T).astype(queries.dtype)
                is_candidate = results.beaten_by(active, scores, ids) & (
                    query_ids[active, None] != ids
                )
                query_indices, vector_indices = np.nonzero(is_candidate)
                results.admit(
                    active[query_indices], scores[is_candidate], ids[vector_indices]
                )
                n_scored += scores.size
        return n_scored


def _outranks(
    scores: np.ndarray, ids, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))

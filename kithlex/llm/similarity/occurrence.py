"""T-occurrence search over an inverted index using DivideSkip (Li, Lu and Lu, 2008).

A set that shares T shingles with a query appears in T of the query's posting lists. The lists are
split by length. The short ones are merged with a heap, skipping sets that cannot reach the
threshold, and only the remaining candidates are looked up in the long ones by binary search.

Near duplicates produce many identical posting lists. These are deduplicated and weighted.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from kithlex.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    run_start_mask,
    search_sorted_keys,
    mix64,
    runs,
    spans,
    tally,
)
from kithlex.llm.similarity.threshold import Threshold

# Cost ratio of a probe to a merge step, taken from the paper.
_PROBE_COST = 0.0085

_EMPTY = np.empty(0, np.int64)


class InvertedIndex:
    """Index of a block's sets, identified by row number. `sizes` holds their unpruned sizes."""

    def __init__(self, sets: Ragged, sizes: np.ndarray, threshold: Threshold):
        self._sizes = sizes
        self._smallest = int(sizes.min())
        self._threshold = threshold
        order = np.argsort(sets.values, kind="stable")
        shingles = sets.values[order]
        set_ids = sets.owners()[order]
        starts, lengths = runs(run_start_mask(shingles))
        list_hashes = np.add.reduceat(
            mix64(set_ids.view(np.uint64) + GOLDEN_GAMMA), starts
        )
        by_length = np.lexsort((list_hashes, lengths))
        is_new = run_start_mask(list_hashes[by_length], lengths[by_length])
        self._shingles = shingles[starts]
        self._list_of = np.empty(len(starts), np.int64)
        self._list_of[by_length] = np.cumsum(is_new) - 1
        unique_idx = by_length[is_new]
        lists = Ragged.from_lengths(
            set_ids[spans(starts[unique_idx], lengths[unique_idx])], lengths[unique_idx]
        )
        self._lists = [postings.tolist() for postings in lists]
        self._postings = lists.owners() * len(sizes) + lists.values

    def partners(self, shingles: np.ndarray, size: int, stop: int) -> np.ndarray:
        """Return the set ids below `stop` that match a query whose unpruned size is `size`."""
        positions, found = search_sorted_keys(self._shingles, shingles)
        min_size = max(self._smallest, self._threshold.least_overlap(size))
        min_overlap = self._threshold.overlap(size, min_size)
        if not stop or np.count_nonzero(found) < min_overlap:
            return _EMPTY
        list_ids, weights = tally(self._list_of[positions[found]])

        max_length = len(self._lists[list_ids[-1]])
        max_long_weight = min(
            min_overlap / (_PROBE_COST * math.log2(max_length) + 1), min_overlap - 1
        )
        n_short = len(list_ids) - np.searchsorted(
            np.cumsum(weights[::-1]), max_long_weight, "right"
        )
        short_lists = [self._lists[list_id] for list_id in list_ids[:n_short].tolist()]
        min_short_weight = min_overlap - int(weights[n_short:].sum())
        merged = list(
            merge_skip(short_lists, weights[:n_short].tolist(), min_short_weight, stop)
        )
        if not merged:
            return _EMPTY

        candidates, overlaps = np.array(merged).T
        _, hits = search_sorted_keys(
            self._postings, list_ids[n_short:, None] * len(self._sizes) + candidates
        )
        overlaps = overlaps + weights[n_short:] @ hits
        return candidates[
            overlaps >= self._threshold.overlap(size, self._sizes[candidates])
        ]


def merge_skip(
    lists: Sequence[list[int]], weights: Sequence[int], min_weight: int, stop: int
) -> Iterator[tuple[int, int]]:
    """Merge sorted lists, yielding (id, total weight) for ids below `stop` that reach `min_weight`."""
    heap = [(postings[0], list_id) for list_id, postings in enumerate(lists)]
    heapify(heap)
    while heap and heap[0][0] < stop:
        set_id, weight, popped = heap[0][0], 0, []
        while heap and heap[0][0] == set_id:
            popped.append(heappop(heap)[1])
            weight += weights[popped[-1]]
        if weight >= min_weight:
            yield set_id, weight
            target = set_id + 1
        else:
            while heap and weight + weights[heap[0][1]] < min_weight:
                popped.append(heappop(heap)[1])
                weight += weights[popped[-1]]
            if not heap:
                return
            target = heap[0][0]
        for list_id in popped:
            postings = lists[list_id]
            if postings[-1] >= target:
                heappush(heap, (postings[bisect_left(postings, target)], list_id))

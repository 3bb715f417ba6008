"""DivideSkip T-occurrence search (Li, Lu and Lu, 2008): find the sets in at least T of a query's posting lists."""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from math import log2

import numpy as np

from scorebook.llm.arrays import parent_indices, run_offsets

# Cost of a binary search probe relative to a merge step, as measured in the paper.
_PROBE_COST = 0.0085


def merge_skip(
    postings: Sequence[int],
    starts: Sequence[int],
    ends: Sequence[int],
    threshold: int,
    candidate_mask: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Heap-merge the sorted, non-empty posting lists ``postings[start:end]``.

    Yields each candidate id that occurs in at least ``threshold`` lists, with its count. An id below the current head
    of all but ``threshold - 1`` lists cannot qualify, so those lists skip ahead to the next candidate id that can.
    """
    heap = sorted((postings[start], start, end) for start, end in zip(starts, ends))
    while len(heap) >= threshold:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            if candidate_mask[min_id]:
                yield min_id, len(popped)
            target = min_id + 1
        else:
            popped += [heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        if not candidate_mask[target:].any():
            return
        target += int(candidate_mask[target:].argmax())
        for _, position, end in popped:
            if (position := bisect_left(postings, target, position, end)) < end:
                heapq.heappush(heap, (postings[position], position, end))


class InvertedIndex:
    """Maps each token to a sorted posting list of the indices of the sets that contain it."""

    token_type = np.uint64

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        self._bounds = offsets
        self._list_bounds = run_offsets(tokens[order])
        self._list_of = parent_indices(self._list_bounds)
        postings = parent_indices(offsets)[order]
        self._entries = memoryview(postings)
        self._search_keys = self._list_of * len(offsets) + postings
        self._place_of = np.empty_like(order)
        self._place_of[order] = np.arange(len(order))

    def partners(
        self, row: int, min_overlaps: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[int]:
        """Yield the candidate sets before ``row`` that meet their minimum token overlap with it."""
        # Truncating each posting list at this set's own entry leaves only the earlier sets.
        ends = self._place_of[self._bounds[row] : self._bounds[row + 1]]
        starts = self._list_bounds[self._list_of[ends]]
        longest_first = np.argsort(starts - ends)[: np.count_nonzero(ends > starts)]
        starts = starts[longest_first]
        ends = ends[longest_first]
        threshold = int(min_overlaps[candidate_mask].min())
        if len(starts) < threshold:
            return
        num_long = min(
            int(threshold / (_PROBE_COST * log2(ends[0] - starts[0]) + 1)),
            threshold - 1,
        )
        long_list_keys = self._list_of[ends[:num_long]] * len(self._bounds)
        short_list_ranges = starts[num_long:].tolist(), ends[num_long:].tolist()
        for candidate, overlap in merge_skip(
            self._entries, *short_list_ranges, threshold - num_long, candidate_mask
        ):
            keys = long_list_keys + candidate
            overlap += np.count_nonzero(
                self._search_keys[np.searchsorted(self._search_keys, keys)] == keys
            )
            if overlap >= min_overlaps[candidate]:
                yield candidate

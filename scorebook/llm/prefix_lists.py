"""Assign lines to inverted lists so that similar lines share a list and every list fits in one task.

The rarest word shared by two similar lines appears in both prefixes. The list of a frequent word is too long for one
task, and the cost of probing all its slices would grow with the corpus. However, the second shared word lies at most
one position past the prefixes (Wang et al., 2012), so such a list is partitioned by that word instead. Lines too long
to benefit stay in the single-word list, which then holds only long lines. Either way, the number of lists per word is
bounded by the prefix length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scorebook.llm.arrays import (
    lookup_sorted,
    mix64,
    parent_indices,
    concat_ranges,
    slices_by_weight,
    unpack_binary,
)
from scorebook.llm.clusters import prefix_lengths

PROBES, INDEXED = 1, 2
NUM_SLOTS = 2**21

# A word's frequency is stored in the bits above its hash, so that sorting a line puts its rarest words first.
_HASH_BITS = np.uint64(54)
_STEPS_PER_DOUBLING = 16
_POSTING_BATCH_SIZE = 2**18


def rank_by_frequency(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    frequencies = (
        (np.log2(counts) * _STEPS_PER_DOUBLING + 0.5).astype(np.int64).view(np.uint64)
    )
    return frequencies << _HASH_BITS | hashes >> (64 - _HASH_BITS)


def is_repeated(words: np.ndarray) -> np.ndarray:
    return words >> _HASH_BITS > 0


def slice_counts(words: np.ndarray, slice_lines: int) -> np.ndarray:
    """Return the number of slices needed to hold all occurrences of each ranked word."""
    return np.ceil(
        np.exp2((words >> _HASH_BITS) / _STEPS_PER_DOUBLING).round() / slice_lines
    ).astype(np.int64)


def hash_slots(keys: np.ndarray) -> np.ndarray:
    """Map word or list keys to slots in a fixed-size hash table."""
    return keys.view(np.int64) & (NUM_SLOTS - 1)


class Postings(NamedTuple):
    """Inverted list entries: each line's row in its chunk, its maximum word overlap (``rooms``) and the list key."""

    rows: np.ndarray
    rooms: np.ndarray
    keys: np.ndarray

    def pick(self, selector: np.ndarray) -> Postings:
        return Postings(*(column[selector] for column in self))


class Tiling(NamedTuple):
    """Slice counts for the indexed and probe sides of oversized lists, keyed by sorted hash slot.

    Every indexed slice is paired with every probe slice. Lists that collide on a slot are split the same way.
    """

    slots: np.ndarray
    indexed_slices: np.ndarray
    probe_slices: np.ndarray

    def spread(
        self, postings: Postings, salts: np.ndarray, role: int
    ) -> Iterator[Postings]:
        """Replicate each posting to all tiles of the slice selected by its line's salt."""
        slices_by_side = [
            lookup_sorted(self.slots, counts, hash_slots(postings.keys), 1)
            for counts in self[1:]
        ]
        own_slices, other_slices = (
            slices_by_side if role == INDEXED else reversed(slices_by_side)
        )
        for batch in slices_by_weight(other_slices, _POSTING_BATCH_SIZE):
            source_indices = np.arange(batch.start, batch.stop).repeat(
                other_slices[batch]
            )
            replicas = postings.pick(source_indices)
            tile_coords = salts[replicas.rows] % own_slices[
                source_indices
            ], concat_ranges(0, other_slices[batch])
            indexed_slice, probe_slice = (
                tile_coords if role == INDEXED else reversed(tile_coords)
            )
            yield replicas._replace(
                keys=mix64(
                    replicas.keys + (indexed_slice << 32 | probe_slice).view(np.uint64)
                )
            )


class Prefixes:
    """The prefix words of a chunk of lines. ``draws`` holds a deterministic pseudorandom salt for each line."""

    def __init__(self, chunk: pa.RecordBatch, threshold_percent: int, slice_lines: int):
        self._chunk = chunk
        self._percent = threshold_percent
        self._sizes = chunk["size"].to_numpy()
        self.words, offsets = unpack_binary(chunk["prefix"], np.uint64)
        self._rows, self._slices = parent_indices(offsets), slice_counts(
            self.words, slice_lines
        )
        self._left = offsets[1:][self._rows] - np.arange(len(self.words))
        self._rooms = (self._sizes - prefix_lengths(self._sizes, threshold_percent))[
            self._rows
        ] + self._left
        self.is_frequent = self._slices > 1
        line_hashes = mix64(
            mix64(chunk["doc_id"].to_numpy())
            + chunk["line_no"].to_numpy().view(np.uint64)
        )
        self.draws = (line_hashes >> np.uint64(1)).view(np.int64)

    def in_drawn_slices(self) -> Postings:
        """Return one salted posting per word. Lines that share only frequent words may end up in different slices."""
        slice_ids = self.draws[self._rows] % self._slices
        return Postings(
            self._rows, self._rooms, mix64(self.words + slice_ids.view(np.uint64))
        )

    def in_all_lists(
        self, role: int, word_mask: np.ndarray | bool = True
    ) -> Iterator[Postings]:
        """Yield the postings needed to pair a probe with every similar indexed line, for the words in ``word_mask``.

        A probe's size determines whether it uses the single-word list or the lists partitioned by second word. A line
        is therefore indexed in whichever its shortest and longest possible matches would use.
        """
        sizes = self._sizes
        threshold_percent = self._percent
        size_bounds = (
            (sizes, sizes)
            if role == PROBES
            else (
                -(-threshold_percent * sizes // 100),
                100 * sizes // threshold_percent,
            )
        )
        shortest_uses_pairs, longest_uses_pairs = (
            self.is_frequent
            & (prefix_lengths(size, threshold_percent)[self._rows] <= self._slices)
            for size in size_bounds
        )
        yield Postings(self._rows, self._rooms, self.words).pick(
            word_mask & ~longest_uses_pairs
        )
        yield from self._by_second_word(np.flatnonzero(word_mask & shortest_uses_pairs))

    def _by_second_word(self, first_indices: np.ndarray) -> Iterator[Postings]:
        next_words = self._chunk["next_word"].to_numpy().view(np.uint64)
        for batch in slices_by_weight(self._left[first_indices], _POSTING_BATCH_SIZE):
            counts = self._left[first_indices[batch]]
            prev_indices = concat_ranges(first_indices[batch], counts)
            rows = self._rows[prev_indices]
            second_words = np.where(
                self._left[prev_indices] > 1,
                self.words.take(prev_indices + 1, mode="clip"),
                next_words[rows],
            )
            yield Postings(
                rows,
                self._rooms[prev_indices],
                mix64(
                    mix64(self.words[first_indices[batch]]).repeat(counts)
                    + second_words
                ),
            )

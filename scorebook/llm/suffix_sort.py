"""Non-recursive suffix array construction using the GSACA algorithm (Baier, 2016).

Phase one groups suffixes by their longest Lyndon prefix. It starts with groups by first byte and processes them in
descending order. Each group member points to its previous smaller suffix, whose Lyndon prefix is extended and which
moves to a new group directly above its old one. Phase two processes the groups in ascending order and sorts each
group by the smaller, already ranked suffixes that follow the prefixes.

Both phases are sequential within a text, so the work is vectorized across texts, one group per text in each step.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from scorebook.llm.arrays import parent_indices, concat_ranges, run_offsets


class _Step(NamedTuple):
    """One finalized group per text. Each member is ``repeats`` copies of the prefix, then its suffix in ``followers``."""

    members: np.ndarray
    repeats: np.ndarray
    followers: np.ndarray


class _Groups:
    """Groups of suffix positions. A group's id is its first slot in the suffix array, and slots are 1-based."""

    def __init__(
        self, sorted_positions: np.ndarray, offsets: np.ndarray, n_positions: int
    ):
        n_suffixes = len(sorted_positions)
        # The sentinel positions around the texts stay in slot 0, so they sort before every suffix.
        self.of = np.zeros(n_positions, np.int64)
        self._end = np.zeros(n_suffixes + 2, np.int64)
        self._ending_at = np.zeros(n_suffixes + 2, np.int64)
        # Lazy deletion: members are recorded once, when a group is created. Those that have moved are skipped on read.
        self._roll = np.empty(2 * n_suffixes, np.int32)
        self._rolled = 0
        self._listed_at = np.zeros(n_suffixes + 1, np.int32)
        self._listed = np.zeros(n_suffixes + 1, np.int32)
        self._make(sorted_positions, offsets, offsets[:-1] + 1)

    def _make(
        self, members: np.ndarray, offsets: np.ndarray, slots: np.ndarray
    ) -> None:
        sizes = offsets[1:] - offsets[:-1]
        self.of[members] = slots.repeat(sizes)
        self._end[slots], self._ending_at[slots + sizes] = slots + sizes, slots
        self._listed_at[slots], self._listed[slots] = self._rolled + offsets[:-1], sizes
        self._roll[self._rolled : self._rolled + len(members)] = members
        self._rolled += len(members)

    def below(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups that end at the given slots, and their members sorted by position."""
        group_ids = self._ending_at[slots]
        sizes = self._listed[group_ids]
        candidates = self._roll[
            concat_ranges(self._listed_at[group_ids], sizes)
        ].astype(np.int64)
        return group_ids, candidates[self.of[candidates] == group_ids.repeat(sizes)]

    def promote(self, positions: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Split positions into new groups at the end of their current groups, ordered by ascending repeat count."""
        keys = self.of[positions] << 32 | repeat_counts
        order = keys.argsort(kind="stable")[np.count_nonzero(keys < 2**32) :]
        keys = keys[order]
        old_offsets = run_offsets(keys >> 32)
        new_offsets = run_offsets(keys)
        old_groups = keys[old_offsets[:-1]] >> 32
        n_moved = old_offsets[1:] - old_offsets[:-1]
        ends = self._end[old_groups] - n_moved
        self._end[old_groups] = ends
        is_nonempty = ends > old_groups
        self._ending_at[ends[is_nonempty]] = old_groups[is_nonempty]
        self._make(
            positions[order],
            new_offsets,
            concat_ranges(ends, n_moved)[new_offsets[:-1]],
        )


def _group_by_lyndon_prefix(groups: _Groups, offsets: np.ndarray) -> Iterator[_Step]:
    # Unprocessed positions form a doubly linked list. All processed suffixes are greater, so the node before a chain
    # of members is its previous smaller suffix, and the node after it is its next smaller suffix.
    prev_links = np.arange(len(groups.of)) - 1
    next_links = np.arange(len(groups.of)) + 1
    start_slots = offsets[:-1] + 1
    end_slots = offsets[1:] + 1
    while (is_active := end_slots > start_slots).any():
        start_slots = start_slots[is_active]
        end_slots, members = groups.below(end_slots[is_active])
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = prev_links[members[1:]] != members[:-1]
        chain_offsets = is_boundary.nonzero()[0]
        chain_lengths = chain_offsets[1:] - chain_offsets[:-1]
        prev_smaller = prev_links[members[is_boundary[:-1]]]
        next_smaller = next_links[members[is_boundary[1:]]]
        next_links[prev_smaller], prev_links[next_smaller] = next_smaller, prev_smaller
        groups.promote(prev_smaller, chain_lengths)
        yield _Step(
            members,
            chain_offsets[1:].repeat(chain_lengths) - np.arange(len(members)),
            next_smaller.repeat(chain_lengths),
        )


def _assign_suffix_ranks(ranks: np.ndarray, steps: list[_Step]) -> None:
    """Replace each position's group id with its rank, in place, ordering by repeat count, then next smaller suffix."""
    for members, repeats, next_smaller in reversed(steps):
        group_ids = ranks[members]
        order = ((group_ids + repeats) << 32 | ranks[next_smaller]).argsort()
        ranks[members[order]] = (
            group_ids + np.arange(len(group_ids)) - group_ids.searchsorted(group_ids)
        )


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts ``data[offsets[i]:offsets[i + 1]]``, as positions in ``data``."""
    text_indices = parent_indices(offsets)
    first_byte_keys = text_indices << 8 | data
    # Reserve a sentinel position before each text and after the last.
    positions = np.arange(len(data)) + text_indices + 1
    order = first_byte_keys.argsort(kind="stable")
    groups = _Groups(
        positions[order], run_offsets(first_byte_keys[order]), len(data) + len(offsets)
    )
    del text_indices, first_byte_keys
    _assign_suffix_ranks(groups.of, list(_group_by_lyndon_prefix(groups, offsets)))
    order[groups.of[positions] - 1] = np.arange(len(data))
    return order

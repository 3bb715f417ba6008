"""Re-Pair (Larsson and Moffat, 1999): repeatedly replace the most frequent pair of symbols with a new symbol.

Replacing a pair never increases the frequency of adjacent pairs. A pair that outranks every pair it overlaps would
therefore eventually have all its occurrences replaced, so all such pairs are replaced in one vectorized step. Ties are
broken by hash, so a run of equally frequent pairs takes a logarithmic number of steps. Pairs that no longer repeat are
merged in the same way, until each sequence is a single symbol.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from scorebook.llm.arrays import mix64, parent_indices, concat_ranges, run_offsets


class Grammar(NamedTuple):
    """Binary production rules and the nodes of their derivation trees.

    Rule ``i`` expands to the input range ``starts[i]:ends[i]``, with its second symbol starting at ``middles[i]``.
    The same expansion occurs at every position in ``node_starts`` whose entry in ``node_rules`` is ``i``.
    """

    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray
    node_rules: np.ndarray
    node_starts: np.ndarray


def _select_pairs_to_replace(
    symbols: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the pairs to replace in this step, with a zero-based id per distinct pair."""
    pair_ids, unique_pairs = pd.factorize(
        symbols[positions] << 32 | symbols[positions + 1]
    )
    # Pairs overlap within a run of identical symbols, so count only every other one.
    offsets = run_offsets(pair_ids, positions - np.arange(len(positions)))
    is_counted = concat_ranges(0, np.diff(offsets)) % 2 == 0
    ranks = (np.bincount(pair_ids[is_counted]) << 32 | np.argsort(mix64(unique_pairs)))[
        pair_ids
    ]
    is_adjacent = np.diff(positions) == 1
    is_outranked = np.zeros(len(unique_pairs), bool)
    is_outranked[pair_ids[:-1][is_adjacent & (ranks[:-1] < ranks[1:])]] = True
    is_outranked[pair_ids[1:][is_adjacent & (ranks[1:] < ranks[:-1])]] = True
    is_selected = is_counted & ~is_outranked[pair_ids]
    return positions[is_selected], np.cumsum(~is_outranked)[pair_ids[is_selected]] - 1


def re_pair(ids: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Build one grammar for multiple sequences of non-negative ids. Rules never cross sequence boundaries."""
    symbols, sequence_ids, boundaries = (
        ids.astype(np.int64),
        parent_indices(offsets),
        np.arange(len(ids) + 1),
    )
    num_terminals = symbols.max(initial=0) + 1
    num_rules = 0
    steps = [[np.empty(0, np.int64)] * len(Grammar._fields)]
    while len(positions := np.flatnonzero(sequence_ids[1:] == sequence_ids[:-1])):
        positions, pair_ids = _select_pairs_to_replace(symbols, positions)
        rule_positions = np.zeros(pair_ids.max() + 1, np.int64)
        rule_positions[pair_ids] = positions
        steps.append(
            [
                boundaries[rule_positions],
                boundaries[rule_positions + 1],
                boundaries[rule_positions + 2],
                num_rules + pair_ids,
                boundaries[positions],
            ]
        )
        symbols[positions] = num_terminals + num_rules + pair_ids
        symbols, sequence_ids, boundaries = (
            np.delete(values, positions + 1)
            for values in (symbols, sequence_ids, boundaries)
        )
        num_rules += len(rule_positions)
    return Grammar(*map(np.concatenate, zip(*steps)))

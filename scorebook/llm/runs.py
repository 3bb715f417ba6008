"""Find periodic runs (exact consecutive repeats of a word sequence) using a word-level Re-Pair grammar.

A run crosses the boundary between the two symbols of the lowest rule that derives all of it. Each rule is therefore
searched once, at its boundary, however often it is used (following I et al., 2015). Matches are then mapped to every
occurrence of the rule in the derivation tree. Rules inside a run yield partial runs, which are merged into the maximal
interval.

Runs never span documents, so this is a map-only scan with no shuffle or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    expr,
    format_string,
    get,
    sha2,
    size,
    transform,
)

from scorebook.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    to_list_array,
    mix64,
    parent_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    slices_by_weight,
)
from scorebook.llm.corpus import long_id, sanitize_utf8
from scorebook.llm.grammar import Grammar, re_pair
from scorebook.llm.spans import merge_spans
from scorebook.llm.text import WORD_BYTE_MASK, Texts, split_batches

MIN_WORDS = 6
MIN_REPEATS = 4

_CHUNK_BYTES = 2 * 2**20
_PERIODS_PER_BATCH = 2**20


def _longest_common_extension(
    word_ids: np.ndarray,
    positions: np.ndarray,
    shifts: np.ndarray,
    limits: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Return the match length in words between each position and that position plus its shift, capped at its limit.

    ``direction`` is 1 to compare forwards or -1 to compare backwards.
    """
    match_lengths = np.zeros(len(positions), np.int64)
    active = np.flatnonzero(limits > 0)
    stride = 4
    while len(active):
        sizes = np.minimum(limits[active] - match_lengths[active], stride)
        steps = concat_ranges(match_lengths[active], sizes)
        window_ends = match_lengths[active] + sizes
        indices = positions[active].repeat(sizes) + direction * steps
        is_mismatch = (
            word_ids[indices] != word_ids[indices + shifts[active].repeat(sizes)]
        )
        match_lengths[active] = np.minimum.reduceat(
            np.where(is_mismatch, steps, window_ends.repeat(sizes)),
            sizes_to_offsets(sizes)[:-1],
        )
        active = active[
            (match_lengths[active] == window_ends) & (window_ends < limits[active])
        ]
        stride = 2 * stride
    return match_lengths


def _find_candidate_squares(
    word_ids: np.ndarray, boundaries: np.ndarray, max_periods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted rules and periods whose first two periods after the boundary have equal Karp-Rabin hashes."""
    powers = np.cumprod(np.full(len(word_ids), GOLDEN_GAMMA))
    prefix_hashes = sizes_to_offsets((mix64(word_ids) * powers).view(np.int64)).view(
        np.uint64
    )
    candidates = [(np.empty(0, np.int64),) * 2]
    for rule_slice in slices_by_weight(max_periods, _PERIODS_PER_BATCH):
        rules, periods = np.arange(rule_slice.start, rule_slice.stop).repeat(
            max_periods[rule_slice]
        ), concat_ranges(1, max_periods[rule_slice])
        start_hash, mid_hash, end_hash = (
            prefix_hashes[boundaries[rules] + i * periods] for i in range(3)
        )
        is_match = (mid_hash - start_hash) * powers[periods - 1] == end_hash - mid_hash
        candidates.append((rules[is_match], periods[is_match]))
    return tuple(map(np.concatenate, zip(*candidates)))


def _find_runs_after_boundaries(
    word_ids: np.ndarray,
    starts: np.ndarray,
    boundaries: np.ndarray,
    ends: np.ndarray,
    min_repeats: int,
) -> np.ndarray:
    """Return (rule, start, end, minimal period) rows for repetitions with two periods right after a rule's boundary."""
    max_periods = np.minimum((ends - boundaries) // 2, (ends - starts) // min_repeats)
    rules, periods = _find_candidate_squares(word_ids, boundaries, max_periods)
    runs = [np.empty((0, 4), np.int64)]
    while len(rules):
        rule_offsets = run_offsets(rules)
        rule = rules[rule_offsets[:-1]]
        period = periods[rule_offsets[:-1]]
        boundary = boundaries[rule]
        right_length = period + _longest_common_extension(
            word_ids, boundary, period, ends[rule] - boundary - period, 1
        )
        left_length = _longest_common_extension(
            word_ids, boundary - 1, period, boundary - starts[rule], -1
        )
        runs.append(
            np.column_stack(
                [rule, boundary - left_length, boundary + right_length, period]
            )[right_length >= 2 * period]
        )
        # Skip longer periods whose square fits within this repetition, since they are multiples of this period.
        is_pending = 2 * periods > np.maximum(right_length, 2 * period).repeat(
            np.diff(rule_offsets)
        )
        rules = rules[is_pending]
        periods = periods[is_pending]
    return np.concatenate(runs)


def find_crossing_runs(
    word_ids: np.ndarray, grammar: Grammar, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return sorted (rule, start, end, period) rows for the runs at each rule's boundary, relative to the rule's start.

    With four or more repeats, at least two lie on one side of the boundary. The left side is searched by reversing
    the input.
    """
    rule_positions = (grammar.starts, grammar.middles, grammar.ends)
    n_words = len(word_ids)
    left_runs = _find_runs_after_boundaries(
        word_ids[::-1],
        *(n_words - positions for positions in reversed(rule_positions)),
        min_repeats,
    )
    left_runs[:, [1, 2]] = n_words - left_runs[:, [2, 1]]
    runs = np.concatenate(
        [_find_runs_after_boundaries(word_ids, *rule_positions, min_repeats), left_runs]
    )
    runs = runs[
        runs[:, 2] - runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 3])
    ]
    runs[:, 1:3] -= grammar.starts[runs[:, :1]]
    return np.unique(runs, axis=0)


def _expand_and_merge_runs(
    crossing_runs: np.ndarray, grammar: Grammar, n_words: int
) -> tuple[np.ndarray, ...]:
    """Return the starts, ends and periods of the maximal runs, merging partial runs that overlap by a full period."""
    rule_offsets = sizes_to_offsets(
        np.bincount(crossing_runs[:, 0], minlength=len(grammar.starts))
    )
    counts = np.diff(rule_offsets)[grammar.node_rules]
    _, starts, ends, periods = crossing_runs[
        concat_ranges(rule_offsets[grammar.node_rules], counts)
    ].T
    base_offsets = grammar.node_starts.repeat(counts) + periods * n_words
    order = np.argsort(base_offsets + starts)
    periods, starts, ends = merge_spans(
        periods[order],
        (base_offsets + starts)[order],
        (base_offsets + ends - periods)[order],
    )
    return starts - periods * n_words, ends - periods * n_words + periods, periods


def _find_candidate_regions(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int, min_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of regions that may contain a run: those whose bigrams all recur in the same text."""
    doc_indices = parent_indices(offsets)
    bigram_ids = pd.factorize(
        mix64(word_ids[:-1] << 32 | word_ids[1:]) + doc_indices[1:].view(np.uint64)
    )[0]
    is_repeated = (np.bincount(bigram_ids)[bigram_ids] >= min_repeats - 1) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    region_offsets = run_offsets(is_repeated)
    starts = region_offsets[:-1]
    sizes = np.diff(region_offsets) + 1
    is_candidate = is_repeated[starts] & (sizes >= min_words)
    return starts[is_candidate], sizes[is_candidate]


def find_periodic_runs(
    word_ids: np.ndarray,
    offsets: np.ndarray,
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts in ``word_ids``, lengths and periods of each document's runs, sorted by start, then period."""
    region_starts, region_sizes = _find_candidate_regions(
        word_ids, offsets, min_words, min_repeats
    )
    positions = concat_ranges(region_starts, region_sizes)
    grammar = re_pair(word_ids[positions], sizes_to_offsets(region_sizes))
    crossing_runs = find_crossing_runs(
        word_ids[positions], grammar, min_words, min_repeats
    )
    starts, ends, periods = _expand_and_merge_runs(
        crossing_runs, grammar, len(positions)
    )
    order = np.lexsort([periods, starts])
    return positions[starts[order]], (ends - starts)[order], periods[order]


def _collapse_chunk(
    chunk: pa.RecordBatch, min_words: int, min_repeats: int
) -> pa.RecordBatch:
    texts = Texts(chunk["text"])
    tokens = texts.tokens()
    words = pack_binary(
        texts.bytes[texts.classes(WORD_BYTE_MASK).view(bool)],
        sizes_to_offsets(tokens.ends - tokens.starts),
    )
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    starts, lengths, periods = find_periodic_runs(
        word_ids, tokens.bounds, min_words, min_repeats
    )

    start_counts, end_counts = (
        np.bincount(positions, minlength=len(word_ids) + 1)
        for positions in (starts + periods, starts + lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    row_offsets = np.searchsorted(starts, tokens.bounds)
    run_fields = [starts - tokens.bounds[parent_indices(row_offsets)], lengths, periods]
    collapsed_text = pc.binary_join(
        to_list_array(
            words.filter(keep_mask), sizes_to_offsets(keep_mask)[tokens.bounds]
        ),
        b" ",
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(tokens.bounds),
            "runs": to_list_array(
                pa.StructArray.from_arrays(run_fields, ["start", "length", "period"]),
                row_offsets,
            ),
            "text": collapsed_text.view(pa.string()),
        }
    )


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs``, and ``text`` with every run collapsed to its first period.

    Words are split on ASCII whitespace and compared exactly. A run has a ``start``, ``length`` and minimal ``period``
    in words. It spans at least ``min_words`` words and ``min_repeats`` full periods (which must be four or more), and
    cannot be extended in either direction. Runs may nest and overlap; they are sorted by start, then period. A word
    is removed if it falls after the first period of any run containing it. The rest are joined with single spaces.

    Null or empty text produces no runs and an empty string. Long texts are not truncated. Rows with a null or
    duplicate id are processed normally. Empty input returns no rows, and other columns are ignored.
    """
    if min_repeats < 4:
        raise ValueError("A run must have at least four repeats.")

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _collapse_chunk(chunk, min_words, min_repeats)
            for chunk in split_batches(batches, limit=_CHUNK_BYTES)
        )

    schema = "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, text string"
    return docs.select(long_id(), sanitize_utf8()).mapInArrow(collapse_batches, schema)


def summarize_runs(docs: DataFrame, **options) -> DataFrame:
    """Summarize ``collapse_runs`` per row: ``n_runs``, the longest run, and SHA-256 hashes of the runs and output text.

    Ties for the longest run are broken by start, then period. ``exponent_milli`` is its repeat count in thousandths.
    Its four columns are null if there are no runs. Runs are hashed as lines of ``start,length,period``.
    """
    collapsed_df = collapse_runs(docs, **options)
    lengths = col("runs.length")
    longest_run = get(
        "runs", array_position(lengths, array_max(lengths)).cast("int") - 1
    )
    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return collapsed_df.withColumn("longest", longest_run).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("text", 256).alias("collapsed_sha256"),
    )

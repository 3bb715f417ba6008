from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm.arrays import sizes_to_offsets
from scorebook.llm.grammar import re_pair
from scorebook.llm.runs import (
    collapse_runs,
    find_crossing_runs,
    find_periodic_runs,
    summarize_runs,
)
from tests.builders import values
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text

# Generates lists with repeated sublists, including nested repeats.
NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda children: st.lists(st.tuples(children, st.integers(1, 7)), max_size=3).map(
        lambda repeats: [value for unit, count in repeats for value in unit * count][
            :400
        ]
    ),
)


def brute_force_runs(
    tokens: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for all periodic runs by checking every period at every position."""
    token_ids = np.unique(np.array(tokens, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(token_ids) // min_repeats + 1):
        match_spans = np.flatnonzero(
            np.diff(
                token_ids[:-period] == token_ids[period:], prepend=False, append=False
            )
        ).reshape(-1, 2)
        for start, end in match_spans[
            match_spans[:, 1] - match_spans[:, 0] + period
            >= max(min_words, min_repeats * period)
        ].tolist():
            period_by_span.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_report(tokens: list[bytes]) -> tuple:
    runs = brute_force_runs(tokens)
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest_run = max(runs, key=lambda run: run[1], default=None)
    return (
        len(runs),
        *(
            (*longest_run, 1000 * longest_run[1] // longest_run[2])
            if runs
            else [None] * 4
        ),
        sha256(b"".join(b"%d,%d,%d\n" % run for run in runs)).hexdigest(),
        sha256(
            b" ".join(
                word for pos, word in enumerate(tokens) if pos not in removed_positions
            )
        ).hexdigest(),
    )


def find_runs_by_grammar(texts: list[list[int]], *thresholds: int) -> list[tuple]:
    token_ids = np.array([value for text in texts for value in text], np.int64)
    return list(
        zip(
            *(
                column.tolist()
                for column in find_periodic_runs(
                    token_ids, sizes_to_offsets([*map(len, texts)]), *thresholds
                )
            )
        )
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(NESTED_REPEATS, max_size=4), st.integers(1, 9), st.integers(4, 6))
def test_grammar_based_run_detection_matches_brute_force(texts, min_words, min_repeats):
    expected = [
        (offset + start, length, period)
        for offset, text in zip(sizes_to_offsets([*map(len, texts)]), texts)
        for start, length, period in brute_force_runs(text, min_words, min_repeats)
    ]
    assert find_runs_by_grammar(texts, min_words, min_repeats) == expected


def test_handles_near_periodic_and_rolling_hash_collision_inputs():
    thue_morse = [i.bit_count() % 2 for i in range(2**14)]
    prev_fibonacci = [0]
    fibonacci = [0, 1]
    while len(fibonacci) < 2000:
        prev_fibonacci, fibonacci = fibonacci, fibonacci + prev_fibonacci
    increasing_runs = [
        value for run_length in range(90) for value in [0] * run_length + [1]
    ]
    for text in (
        thue_morse,
        thue_morse[:2048] * 5,
        fibonacci,
        fibonacci * 4,
        increasing_runs,
    ):
        assert find_runs_by_grammar([text]) == brute_force_runs(text)


def test_detects_very_long_runs_without_splitting():
    text = [0] * 300_000 + [1] + [0] * 299_999 + list(range(2, 50_002)) * 4
    assert find_runs_by_grammar([text]) == [
        (0, 300_000, 1),
        (300_001, 299_999, 1),
        (600_000, 200_000, 50_000),
    ]


@settings(deadline=None, max_examples=200)
@given(NESTED_REPEATS)
def test_grammar_rules_match_sequential_re_pair(text):
    def merge_pair(symbols: list[tuple], pair: tuple) -> list[tuple]:
        merged = []
        for symbol in symbols:
            merged.append(
                merged.pop() + symbol
                if merged and (merged[-1], symbol) == pair
                else symbol
            )
        return merged

    grammar = re_pair(np.array(text, np.int64), np.array([0, len(text)]))
    rules = [
        (tuple(text[start:middle]), tuple(text[middle:end]))
        for start, middle, end in zip(*grammar[:3])
    ]
    for rule, start in zip(grammar.node_rules, grammar.node_starts):
        expansion = sum(rules[rule], ())
        assert tuple(text[start : start + len(expansion)]) == expansion

    rule_counts, symbols = Counter(rules[rule] for rule in grammar.node_rules), [
        (value,) for value in text
    ]
    while len(symbols) > 1:
        pair_counts = {
            pair: len(symbols) - len(merge_pair(symbols, pair))
            for pair in set(zip(symbols, symbols[1:]))
        }
        most_frequent_pairs = [
            pair
            for pair, count in pair_counts.items()
            if count == max(pair_counts.values()) == rule_counts[pair]
        ]
        symbols = merge_pair(symbols, min(most_frequent_pairs, key=rules.index))


def test_run_in_repeated_passage_is_computed_once_and_reported_per_occurrence():
    passage = [1, 2, *[3, 4] * 5, 5]
    text = [value for i in range(500) for value in (*passage, 100 + i)]
    grammar = re_pair(np.array(text), np.array([0, len(text)]))
    assert len(find_crossing_runs(np.array(text), grammar, 6, 4)) < 8
    assert find_runs_by_grammar([text]) == [(14 * i + 2, 10, 2) for i in range(500)]


def test_collapse_runs_keeps_first_period_of_each_run(spark):
    expected_by_text = {
        "Go\tgo  go go\ngo go go on": ("Go go on", [(1, 6, 1)]),
        "no no no no no": ("no no no no no", []),
        "a b a b a b a": ("a b a b a b a", []),
        "x a b a b a b a b a y": ("x a b y", [(1, 9, 2)]),
        "la la la la la la di "
        * 4: ("la di", [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)]),
        "a b a b a b a b b b b b b": ("a b", [(0, 8, 2), (7, 6, 1)]),
    }
    actual = (
        collapse_runs(make_documents_df(enumerate(expected_by_text)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, [tuple(run) for run in row.runs]) for row in actual] == list(
        expected_by_text.values()
    )


def test_summary_handles_edge_cases_and_reports_first_longest_run(spark):
    rng = random.Random(3)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "é " * 8 + "and " + "😀 字 " * 4),
        *[(2, "again " * 9)] * 2,
        *(
            (
                i,
                f"{generate_text(9, i)} "
                + f"{generate_text(i, 0)}\n" * rng.randint(3, 6),
            )
            for i in range(3, 60)
        ),
    ]
    expected = [
        (doc_id, *brute_force_report((text or "").encode().split()))
        for doc_id, text in rows
    ]
    actual = values(summarize_runs(make_documents_df(rows)))
    assert Counter(actual) == Counter(expected)
    assert [row[1:6] for row in actual if row[0] == 1] == [(2, 0, 8, 1, 8000)]


def test_empty_input_returns_no_rows_and_invalid_min_repeats_raises(spark):
    assert summarize_runs(make_documents_df([])).isEmpty()
    with pytest.raises(ValueError):
        collapse_runs(make_documents_df([]), min_repeats=3)

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm.arrays import sizes_to_offsets
from scorebook.llm.repeats import remove_repeated_substrings, repeated_substring_report
from scorebook.llm.suffix_sort import build_suffix_arrays
from tests.comparison import assert_matches_definition
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    by_id,
    make_documents_df,
    replace_words,
    generate_text,
    collect_sorted_records,
)

PERIODIC_BYTES = st.builds(
    lambda unit, count: unit * count, st.binary(max_size=3), st.integers(0, 20)
)


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=40)
        | st.text("ab", max_size=60).map(str.encode)
        | PERIODIC_BYTES,
        max_size=6,
    )
)
def test_suffix_arrays_match_naive_suffix_sort(texts):
    offsets = sizes_to_offsets([len(text) for text in texts])
    expected = [
        offset + start
        for offset, text in zip(offsets, texts)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def brute_force_repeats(rows: list, min_length: int) -> list[dict]:
    seen, results = set(), []
    for doc_id, text in by_id(rows).items():
        data = (text or "").encode()
        substrings, duplicate_mask = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ], bytearray(len(data))
        for start in (
            start for start, substring in enumerate(substrings) if substring in seen
        ):
            duplicate_mask[start : start + min_length] = b"x" * min_length
        seen.update(substrings)
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "n_removed": duplicate_mask.count(b"x"),
                "spans": [
                    {"start": match.start(), "end": match.end()}
                    for match in re.finditer(b"x+", duplicate_mask)
                ],
                "kept": bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            }
        )
    return results


@pytest.mark.parametrize(
    "length, holders", [(50, 256), (20, 4)], ids=["whole_shards", "divided_shards"]
)
def test_substring_removal_matches_brute_force(spark, length, holders):
    base_text = generate_text(300, "base", "south")
    passage = generate_text(14, "passage")
    boundary_text = generate_text(20, "exact")
    rows = [
        *EDGE_CASE_ROWS,
        *((i, replace_words(base_text, i, i)) for i in range(12)),
        *(
            (100 + i, f"{generate_text(5, i)} {passage} {generate_text(5, -i)}")
            for i in range(40)
        ),
        *[
            (200, f"<{boundary_text[:50]}>"),
            (201, f"[{boundary_text[:50]}]"),
            (202, f"({boundary_text[:49]})"),
        ],
        *[
            (300, base_text[:30]),
            (301, base_text[30:60]),
            (302, "y" * 70),
            (303, "ab" * 200),
            (304, "ba" * 40),
        ],
        (400, generate_text(30, "twice") * 2),
    ]
    assert collect_sorted_records(
        remove_repeated_substrings(make_documents_df(rows), length, holders)
    ) == brute_force_repeats(rows, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df([])).isEmpty()


def test_report_matches_definition(spark, small_dir):
    assert_matches_definition(spark, repeated_substring_report, small_dir)

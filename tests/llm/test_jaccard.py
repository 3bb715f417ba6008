from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm.arrays import sizes_to_offsets
from scorebook.llm.divide_skip import InvertedIndex, merge_skip
from scorebook.llm.jaccard import jaccard_components, near_duplicate_components
from tests.builders import values
from tests.comparison import assert_matches_definition
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    by_id,
    make_documents_df,
    replace_words,
    brute_force_components,
    generate_text,
    shingle_set,
    words,
)

SETS = st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=12)
FLAGS = st.lists(st.booleans(), min_size=12, max_size=12)


@settings(deadline=None)
@given(SETS, st.integers(1, 6), FLAGS)
def test_merge_skip_finds_eligible_ids_meeting_threshold(postings, threshold, eligible):
    offsets = sizes_to_offsets(list(map(len, postings))).tolist()
    entries = [entry for ids in postings for entry in sorted(ids)]
    counts = [(entry, entries.count(entry)) for entry in range(12) if eligible[entry]]
    actual = merge_skip(
        entries, offsets[:-1], offsets[1:], threshold, np.array(eligible)
    )
    assert list(actual) == [
        (entry, count) for entry, count in counts if count >= threshold
    ]


@settings(deadline=None)
@given(SETS, st.integers(1, 9))
def test_divide_skip_finds_earlier_sets_with_required_overlap(sets, min_overlap):
    tokens = np.array([token for tokens in sets for token in tokens], np.uint64)
    index = InvertedIndex(tokens, sizes_to_offsets(list(map(len, sets))))
    row = len(sets) - 1
    required_overlap = min_overlap + np.arange(row) % 3
    expected = [
        other
        for other in range(row)
        if len(sets[row] & sets[other]) >= required_overlap[other]
    ]
    assert list(index.partners(row, required_overlap, np.ones(row, bool))) == expected


@pytest.mark.parametrize("tile_sets", [256, 2], ids=["whole_groups", "divided_groups"])
def test_components_match_brute_force(spark, tile_sets):
    base = generate_text(120, "base")
    chain_words = words(400, "chain")
    tie_words = words(8, "tie")
    rows = [
        *EDGE_CASE_ROWS,
        *((i, replace_words(base, i % 6, i)) for i in range(1, 40)),
        *(
            (100 + i, replace_words(replace_words(base, 4, i // 2), i % 2, i))
            for i in range(20)
        ),
        *(
            (300 - start, " ".join(chain_words[start * 11 : start * 11 + 90]))
            for start in range(25)
        ),
        *[
            (400, " ".join(tie_words)),
            (401, " ".join(tie_words[:7])),
            (402, " ".join(tie_words[:6])),
        ],
        *[
            (500, "Two WORDS"),
            (501, "two\twords\n"),
            (502, "two words more"),
            (503, "É"),
            (504, "é"),
        ],
        (600, replace_words(generate_text(30_000, "very long"), 100, "long")),
    ]
    shingles = {doc_id: shingle_set(text) for doc_id, text in by_id(rows).items()}
    components = brute_force_components(shingles, 75)
    assert [components[doc_id] for doc_id in (300, 401, 402, 501, 504, 9004)] == [
        276,
        400,
        402,
        500,
        504,
        600,
    ]
    actual = values(jaccard_components(make_documents_df(rows), tile_sets=tile_sets))
    assert actual == [
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df([])).isEmpty()


def test_components_match_sql_definition(spark, small_dir):
    assert_matches_definition(spark, near_duplicate_components, small_dir)

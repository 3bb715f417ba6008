from __future__ import annotations

import random

import numpy as np
import pytest

from scorebook.llm import lines as line_dedup
from scorebook.llm.arrays import unpack_binary
from scorebook.llm.lines import remove_similar_lines
from scorebook.llm.prefix_lists import PROBES
from tests.builders import values
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    by_id,
    make_documents_df,
    replace_words,
    is_similar,
    generate_text,
)


def brute_force_line_dedup(rows: list, threshold_pct: int) -> list[tuple]:
    seen_word_sets, results = [], []
    for doc_id, text in by_id(rows).items():
        lines, retained_lines = (text or "").split("\n"), []
        for line in lines:
            words = set(line.encode().lower().split())
            if not any(
                is_similar(words, other, threshold_pct) for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        num_nonblank = sum(bool(line.encode().split()) for line in lines)
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                num_nonblank,
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize(
    "percent, slice_lines", [(80, 8192), (60, 7)], ids=["whole_lists", "sliced_lists"]
)
def test_line_dedup_matches_brute_force(spark, percent, slice_lines):
    rng = random.Random(1)

    def generate_line() -> str:
        """Generate a few stop words, or a variant of a line that is either short or too long for the bitmap filter."""
        size = rng.choice([0, 0, 10, 30, 600])
        if not size:
            return " ".join(
                rng.choices("the of and to a in is it".split(), k=rng.randint(1, 7))
            )
        return replace_words(
            generate_text(size, size),
            rng.randint(0, size * (100 - percent) // 150),
            rng.random(),
        )

    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, "\n".join(generate_line() for _ in range(6)))
            for doc_id in range(50)
        ),
        (
            100,
            "one two three four\n\nFOUR three  two one five\n \none two three four five six seven\r\n",
        ),
        (101, "one two three"),
        (102, "\n".join(f"w{i if i < 64 or i > 190 else 0}" for i in range(200))),
    ]
    deduped_df = remove_similar_lines(make_documents_df(rows), percent, slice_lines)
    assert values(
        deduped_df, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == brute_force_line_dedup(rows, percent)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_removed_lines",
    ]


def generate_common_word_lines(
    count: int, vocab_size: int, sizes: range
) -> list[tuple[int, str]]:
    """Generate single-line documents of only frequent words. Every fourth is a one-word edit of an earlier one."""
    rng, lines = random.Random(count), []
    for i in range(count):
        words = rng.sample(range(vocab_size), rng.choice(sizes))
        lines.append(
            [*rng.choice(lines)[rng.randint(0, 1) :], words[0]] if i % 4 == 3 else words
        )
    return [
        (doc_id, " ".join(f"w{word}" for word in words))
        for doc_id, words in enumerate(lines)
    ]


@pytest.fixture
def exhaustive_entries(monkeypatch) -> list[np.ndarray]:
    """Capture the entries passed to each exhaustive candidate search."""
    captured_entries = []
    candidate_pairs = line_dedup._candidate_pairs

    def spy(entries_df, percent: int, exhaustive: bool):
        if exhaustive:
            captured_entries.append(
                unpack_binary(entries_df.toArrow()["entries"], line_dedup._ENTRY_DTYPE)[
                    0
                ]
            )
        return candidate_pairs(entries_df, percent, exhaustive)

    monkeypatch.setattr(line_dedup, "_candidate_pairs", spy)
    return captured_entries


@pytest.mark.parametrize(
    "percent, sizes, slice_lines",
    [(80, range(1, 45), 20), (50, range(1, 4), 1)],
    ids=["partners_that_choose_different_lists", "partners_with_one_common_word"],
)
def test_splitting_posting_lists_preserves_all_matches(
    spark, percent, sizes, slice_lines
):
    rows = generate_common_word_lines(800, 200, sizes)
    deduped_df = remove_similar_lines(make_documents_df(rows), percent, slice_lines)
    assert values(
        deduped_df, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == brute_force_line_dedup(rows, percent)


def test_probe_count_scales_linearly_when_all_words_are_frequent(
    spark, exhaustive_entries
):
    for count in (500, 2000):
        rows = generate_common_word_lines(count, 300, range(8, 15))
        deduped_df = remove_similar_lines(make_documents_df(rows), slice_lines=5)
        assert values(
            deduped_df, "doc_id", "text", "n_lines", "n_removed_lines"
        ) == brute_force_line_dedup(rows, 80)
    small_run_probes, large_run_probes = (
        np.count_nonzero(entries["role"] == PROBES) for entries in exhaustive_entries
    )
    assert 500 < small_run_probes and large_run_probes < 5 * small_run_probes


def test_skewed_word_pair_group_is_split_into_tiles(spark, exhaustive_entries):
    rows = generate_common_word_lines(1500, 16, range(7, 9))
    slice_lines = 20
    deduped_df = remove_similar_lines(make_documents_df(rows), slice_lines=slice_lines)
    assert values(
        deduped_df, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == brute_force_line_dedup(rows, 80)
    (entries,) = exhaustive_entries
    assert (
        slice_lines
        < np.unique(entries["list"], return_counts=True)[1].max()
        < 4 * slice_lines
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(make_documents_df([])).isEmpty()

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import product

import pytest

from scorebook.llm import passages
from scorebook.llm.corpus import read_corpus
from scorebook.llm.paragraphs import (
    find_repeated_paragraphs,
    remove_repeated_paragraphs,
    tune_bands,
)
from tests.builders import values
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    by_id,
    make_documents_df,
    replace_words,
    is_similar,
    brute_force_components,
    generate_text,
    collect_sorted_records,
    shingle_set,
    words,
)


def test_tune_bands_picks_most_selective_config_meeting_recall():
    assert tune_bands(0.75, 0.99, 64) == (13, 4)
    assert tune_bands(0.75, 0.99, 51) == (9, 3)
    with pytest.raises(ValueError):
        tune_bands(0.1, 0.99, 8)


@pytest.mark.parametrize(
    "tile_sets", [256, 2], ids=["whole_buckets", "divided_buckets"]
)
def test_near_duplicate_line_components_match_brute_force(spark, tile_sets):
    rows = [
        (i, replace_words(generate_text(100, i % 7), i // 7 % 5, i)) for i in range(140)
    ]
    component_ids = brute_force_components(
        {doc_id: shingle_set(text) for doc_id, text in rows}, 75
    )
    options = {"min_recall": 0.9999, "passage_words": 1000, "tile_sets": tile_sets}
    actual = values(
        find_repeated_paragraphs(make_documents_df(rows), **options),
        "doc_id",
        "start",
        "end",
        "first_doc_id",
    )
    assert actual == [
        (doc_id, 0, len(text), component_ids[doc_id])
        for doc_id, text in rows
        if component_ids[doc_id] != doc_id
    ]
    assert 50 < len(actual) < 120


def test_removes_long_duplicate_passages_and_preserves_other_text(spark):
    def make_text_with_passage(doc_id: int) -> str:
        passage = words(50, doc_id % 10, "south")
        passage[doc_id % 49] += "\n"
        return " ".join(
            [
                generate_text(doc_id, f"before {doc_id}"),
                *passage,
                generate_text(70 - doc_id, f"after {doc_id}"),
            ]
        )

    rows = [
        *EDGE_CASE_ROWS,
        *((i, make_text_with_passage(i)) for i in range(60)),
        *(
            (
                100 + i,
                f"{generate_text(80, f'clean {i}')}\n{generate_text(20, 'short footer')}",
            )
            for i in range(20)
        ),
        (200, "\n".join([generate_text(60, "within one text")] * 3)),
    ]
    results = {
        row["doc_id"]: row
        for row in collect_sorted_records(
            remove_repeated_paragraphs(make_documents_df(rows))
        )
    }
    assert {doc_id for doc_id, row in results.items() if row["n_removed"]} == {
        *range(10, 60),
        2**63 - 1,
    }
    assert results[2**63 - 1]["text"] == ""
    for doc_id, text in by_id(rows).items():
        data = bytearray((text or "").encode())
        for span in reversed(results[doc_id]["spans"]):
            assert len(data[span["start"] : span["end"]].split()) >= 27
            del data[span["start"] : span["end"]]
        assert results[doc_id]["text"] == data.decode()


def test_duplicate_passage_removal_matches_brute_force_over_50_word_windows(spark):
    source_words = words(400, "source", "south")
    rng = random.Random(7)

    def make_text_with_quotes(doc_id: int) -> str:
        """Build a text with random quotes from one source.

        Quotes overlap arbitrarily, so a passage and its excerpts rarely first occur in the same document.
        """
        tokens = []
        for quote_index in range(1 + doc_id % 2):
            start = rng.randrange(300)
            tokens += [*words(rng.randrange(150, 200), f"own {doc_id} {quote_index}")]
            tokens += source_words[start : start + rng.randrange(30, 101)]
        return "".join(
            word + rng.choice([" ", " ", "  ", "\t", "\n"]) for word in tokens
        )

    rows = [(i, make_text_with_quotes(i)) for i in range(40)]
    spans_by_doc = {
        row["doc_id"]: row["spans"]
        for row in collect_sorted_records(
            remove_repeated_paragraphs(make_documents_df(rows))
        )
    }
    seen, required_word_count = set(), 0
    for doc_id, text in rows:
        word_matches = list(re.finditer(rb"\S+", text.encode().lower()))
        windows = {
            range(start, start + width): tuple(
                word[0] for word in word_matches[start : start + width]
            )
            for width in (24, 50)
            for start in range(len(word_matches) - width + 1)
        }
        required = {
            pos
            for window, ngram in windows.items()
            if ngram in seen and len(window) == 50
            for pos in window
        }
        # Two 27-word paragraphs with the same first 24 words share 20 of 26 shingles, meeting the Jaccard threshold.
        allowed = {
            window.start + offset
            for window, ngram in windows.items()
            if ngram in seen
            for offset in range(27)
        }
        removed = {
            pos
            for pos, word in enumerate(word_matches)
            if any(
                span["start"] <= word.start() and word.end() <= span["end"]
                for span in spans_by_doc[doc_id]
            )
        }
        assert required <= removed
        assert removed <= allowed
        seen.update(windows.values())
        required_word_count += len(required)
    assert required_word_count > 2000


def find_near_duplicate_words(rows: list[tuple[int, str]]) -> set[tuple[int, int]]:
    """Return (doc_id, position) for words in 50-word windows similar to a window in an earlier document.

    Only words from the first shared shingle through the last are included.
    """
    previous_windows, duplicates = [], set()
    for doc_id, text in rows:
        tokens = text.split()
        shingles = [
            " ".join(tokens[start : start + 5]) for start in range(len(tokens) - 4)
        ]
        windows = [
            set(shingles[start : start + 46]) for start in range(len(tokens) - 49)
        ]
        for (start, window), candidate in product(enumerate(windows), previous_windows):
            if is_similar(window, candidate, 75):
                shared_positions = [
                    pos
                    for pos in range(start, start + 46)
                    if shingles[pos] in candidate
                ]
                duplicates.update(
                    (doc_id, pos)
                    for pos in range(shared_positions[0], shared_positions[-1] + 5)
                )
        previous_windows += windows
    return duplicates


def find_near_duplicate_words_indexed(
    rows: list[tuple[int, str]],
) -> set[tuple[int, int]]:
    """Find near-duplicate words like `find_near_duplicate_words`, using an inverted index for larger corpora.

    Each window is compared with every earlier window that shares at least one shingle.
    """
    inverted_index = defaultdict(list)
    seen = set()
    duplicates = set()
    for doc_id, text in rows:
        tokens = text.encode().lower().split()
        shingles = [
            b" ".join(tokens[start : start + 5]) for start in range(len(tokens) - 4)
        ]
        windows = [
            tuple(shingles[start : start + 46]) for start in range(len(tokens) - 49)
        ]
        for start, window in enumerate(windows):
            if window in seen:
                duplicates.update((doc_id, pos) for pos in range(start, start + 50))
            elif 4 * len(known_shingles := inverted_index.keys() & window) >= 3 * len(
                set(window)
            ):
                candidates = {
                    id(candidate): candidate
                    for shingle in known_shingles
                    for postings in inverted_index[shingle]
                    for candidate in postings
                }
                for candidate in map(set, candidates.values()):
                    if is_similar(set(window), candidate, 75):
                        shared_positions = [
                            pos
                            for pos in range(start, start + 46)
                            if shingles[pos] in candidate
                        ]
                        duplicates.update(
                            (doc_id, pos)
                            for pos in range(
                                shared_positions[0], shared_positions[-1] + 5
                            )
                        )
        new_windows = [None if window in seen else window for window in windows]
        for pos, shingle in enumerate(shingles):
            inverted_index[shingle].append(
                list(filter(None, new_windows[max(pos - 45, 0) : pos + 1]))
            )
        seen.update(windows)
    return duplicates


def get_removed_words(rows: list[tuple[int, str]], **options) -> set[tuple[int, int]]:
    spans_by_doc = {
        row["doc_id"]: row["spans"]
        for row in collect_sorted_records(
            remove_repeated_paragraphs(make_documents_df(rows), **options)
        )
    }
    return {
        (doc_id, pos)
        for doc_id, text in rows
        for pos, word in enumerate(re.finditer(rb"\S+", text.encode()))
        if any(
            span["start"] <= word.start() and word.end() <= span["end"]
            for span in spans_by_doc[doc_id]
        )
    }


@pytest.mark.parametrize("line_words", [1000, 9], ids=["inside_a_line", "wrapped"])
def test_near_duplicate_passage_removal_matches_brute_force_over_50_word_windows(
    spark, line_words
):
    def make_text_with_edited_passage(doc_id: int) -> str:
        """Embed a passage with one more edit per version, so the third is similar to the second but not the first."""
        source_id, version = doc_id % 12, doc_id // 12
        passage = words(50 + source_id, source_id, "south")
        if source_id % 4 == 0:
            passage[38:48] = passage[:10]
        for pos in [25, 14, 33][:version]:
            passage[pos] = f"edit{pos}"
        tokens = [
            *words(20 + doc_id % 7, f"before {doc_id}"),
            *passage,
            *words(20, f"after {doc_id}"),
        ]
        return "".join(
            word + " \n"[(pos + doc_id + 1) % line_words == 0]
            for pos, word in enumerate(tokens)
        )

    rows = [(i, make_text_with_edited_passage(i)) for i in range(48)]
    removed = get_removed_words(rows)
    required = find_near_duplicate_words(rows)
    assert find_near_duplicate_words_indexed(rows) == required
    assert {doc_id for doc_id, _ in required} == set(range(12, 48))
    assert len(required & removed) == len(required)
    # Near-duplicate paragraphs may differ in their last three words.
    assert removed <= {
        (doc_id, pos + offset) for doc_id, pos in required for offset in range(4)
    }


def generate_lsh_collisions(num_docs: int) -> list[tuple[int, str]]:
    """Generate documents containing copies of one passage with four edits each.

    Most copies collide in LSH bands but fall below the similarity threshold.
    """
    rng, rows = random.Random(5), []
    for doc_id in range(num_docs):
        passage = words(120, "crowd", "south")
        for pos in rng.sample(range(120), 4):
            passage[pos] = f"edit{pos}-{rng.randrange(3)}"
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(60, f"before {doc_id}"),
                        *passage,
                        generate_text(60, f"after {doc_id}"),
                    ]
                ),
            )
        )
    return rows


def test_tiling_skewed_bucket_preserves_all_matches(spark):
    assert get_removed_words(
        generate_lsh_collisions(40), min_recall=0.9999, tile_regions=32
    ) == find_near_duplicate_words_indexed(generate_lsh_collisions(40))


def test_verified_pair_count_scales_linearly_with_skewed_bucket_size(
    spark, monkeypatch
):
    verified_counts = defaultdict(int)
    original_search = passages._search

    def search_spy(assignments_df, layout):
        result_df = original_search(assignments_df, layout)
        verified_counts[num_docs] += sum(values(result_df, "verified"))
        return result_df

    monkeypatch.setattr(passages, "_search", search_spy)
    for num_docs in (100, 200, 400):
        find_repeated_paragraphs(make_documents_df(generate_lsh_collisions(num_docs)))
    assert (
        verified_counts[400]
        < 2.5 * verified_counts[200]
        < 2.5**2 * verified_counts[100]
        and verified_counts[400] < 10 * 400
    )


def test_corpus_deduplication_has_high_recall_against_brute_force(spark, medium_dir):
    rows = values(read_corpus(spark, medium_dir), "doc_id", "text")
    required = find_near_duplicate_words_indexed(rows)
    removed = get_removed_words(rows)
    assert len(required & removed) >= 0.99 * len(required) > 10_000


def test_deduplicates_consecutive_short_lines_and_short_documents_but_keeps_short_footers(
    spark,
):
    verse = "\n".join(generate_text(9, f"verse {i}") for i in range(4))
    footer = f"{generate_text(13, 'footer')}\n\n{generate_text(13, 'more footer')}"
    lead = generate_text(40, "lead")
    expected_by_text = {
        verse: verse,
        verse.upper(): "",
        f"{lead}\n{verse}": f"{lead}\n",
        footer: footer,
        f"{footer} again": "",
        **dict.fromkeys(
            f"{generate_text(40, seed)}\n{footer}" for seed in ("one", "other")
        ),
        "Two words": "Two words",
        " two\twords\n": " \n",
    }
    rows = enumerate([*expected_by_text, " two\twords\n", " ", " "])
    actual = [
        row["text"]
        for row in collect_sorted_records(
            remove_repeated_paragraphs(make_documents_df(rows))
        )
    ]
    assert actual == [
        *(
            text if expected is None else expected
            for text, expected in expected_by_text.items()
        ),
        " \n",
        " ",
        " ",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_paragraphs(make_documents_df([])).isEmpty()


def test_group_indexed_regions_joins_buckets_as_lists_and_keeps_all_members(
    spark, monkeypatch
):
    joined_dfs, original_lookup = [], passages.lookup

    def lookup_spy(*args):
        joined_dfs.append(original_lookup(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(passages, "lookup", lookup_spy)
    members_df = spark.range(2000 * 30).selectExpr(
        "id div 30 AS partner", "id % 30 AS key", "46L AS size"
    )
    buckets_df = spark.range(20).selectExpr(
        "id AS key", "46L AS size", "id % 2 AS home"
    )
    assert values(passages._group_indexed_regions(members_df, buckets_df)) == list(
        product(range(2), range(2000))
    )
    assert [df.count() for df in joined_dfs] == [2 * 20]

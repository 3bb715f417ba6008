from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm.arrays import mix64
from scorebook.llm.corpus import read_corpus
from scorebook.llm.decontamination import (
    contaminated_documents,
    drop_contaminated,
    find_benchmark_items,
    greedy_string_tiling,
)
from tests.builders import make_df, values
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text, words

TOKENS = st.lists(st.integers(0, 2), max_size=25)


def make_benchmark_df(*items: tuple):
    return make_df(
        "item_id long, text string",
        [{"item_id": item_id, "text": text} for item_id, text in items],
    )


def brute_force_tiling(item: list, doc: list, min_match: int) -> list[tuple]:
    """Compute a greedy string tiling by repeatedly finding and marking the longest unmarked match."""
    item, doc, tiles = [*item, "item ends"], [*doc, "doc ends"], []

    def get_match_length(i: int, j: int) -> int:
        return next(
            offset
            for offset, (left, right) in enumerate(zip(item[i:], doc[j:]))
            if left != right
        )

    while True:
        positions = ((i, j) for i in range(len(item)) for j in range(len(doc)))
        i, j = max(positions, key=lambda position: get_match_length(*position))
        if (length := get_match_length(i, j)) < min_match:
            return tiles
        item[i : i + length], doc[j : j + length] = ["item tile"] * length, [
            "doc tile"
        ] * length
        tiles.append((i, j, length))


@settings(deadline=None, max_examples=200)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_running_karp_rabin_tiling_matches_brute_force(item, doc, min_match):
    hashed = (mix64(np.array(tokens, np.int64)) for tokens in (item, doc))
    assert greedy_string_tiling(*hashed, min_match) == brute_force_tiling(
        item, doc, min_match
    )


@pytest.mark.parametrize(
    "block_bytes", [10**6, 300], ids=["one_block", "several_blocks"]
)
def test_finds_full_reordered_and_partial_matches(spark, block_bytes):
    item = words(40, "item", "south")
    other = generate_text(30, "other", "east")
    quarters = [" ".join(item[start : start + 10]) for start in range(0, 40, 10)]
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(20_000, 1)} “{', '.join(item).upper()}”"),
        (2, f" {generate_text(9, 2)}.\n".join(reversed(quarters))),
        (3, " ".join([*item[:12], *item[32:]])),
        (4, " ".join([*item[:12], *item[33:]])),
        (5, " ".join([quarters[0]] * 9)),
        (6, " ".join(reversed(item))),
        *[(7, other), (7, other), (None, other)],
        (8, " ".join(item[5:18])),
    ]
    items_df = make_benchmark_df(
        (1, " ".join(item)),
        (1, " ".join(item)),
        (None, other),
        (3, None),
        (4, ""),
        (5, "x"),
    )
    matches_df = find_benchmark_items(
        make_documents_df(rows), items_df, block_bytes=block_bytes
    )
    expected = [
        (None, None, 1),
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 0.5),
        (7, None, 1),
        (7, None, 1),
        (8, 1, 13 / 40),
    ]
    assert values(matches_df, "doc_id", "item_id", "coverage") == [
        *expected,
        (9002, 5, 1),
    ]
    assert [tuple(tile) for tile in matches_df.filter("doc_id = 2").first().tiles] == [
        (10 * quarter, 57 - 19 * quarter, 10) for quarter in range(4)
    ]


def test_search_matches_brute_force_tiling_of_all_pairs(spark):
    rng = random.Random(2)
    items = {size: words(size, size, "south") for size in (3, 4, 6, 9, 14, 20, 40)}

    def generate_document(seed: int) -> list[str]:
        tokens = []
        for item in rng.choices(list(items.values()), k=2) * 3:
            start = rng.choice([0, rng.randrange(len(item))])
            tokens += item[start : start + rng.randint(2, 15)] + words(
                rng.randrange(3), seed
            )
        return tokens

    docs, expected = {i: generate_document(i) for i in range(80)}, []
    for (doc_id, doc), (size, item) in product(docs.items(), items.items()):
        lengths = [
            length for _, _, length in brute_force_tiling(item, doc, min(size, 4))
        ]
        if sum(lengths) >= max(size / 2, min(size, 8)) or max(lengths, default=0) >= 13:
            expected.append((doc_id, size, sum(lengths) / size))
    docs, items = (
        [(key, " ".join(tokens)) for key, tokens in texts.items()]
        for texts in (docs, items)
    )
    assert (
        values(
            find_benchmark_items(make_documents_df(docs), make_benchmark_df(*items)),
            "doc_id",
            "item_id",
            "coverage",
        )
        == expected
    )
    assert len({size for _, size, _ in expected}) == len(items)


def test_requires_full_match_for_short_items_and_handles_ties_and_null_ids(
    spark, tmp_path
):
    items = (9, "Who wrote Hamlet?"), (4, "What is the capital of France?"), (5, "Yes")
    rows = [
        (None, "Who wrote Hamlet?"),
        (
            1,
            "I wonder what is the capital gains rate this year. Yes, and who wrote it?",
        ),
        (2, "Quiz: who wrote Hamlet, and what is the capital of France?"),
        (3, "yes!"),
    ]
    make_benchmark_df(*items).write.parquet(f"{tmp_path}/benchmark.parquet")
    make_documents_df(rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = values(
        contaminated_documents(spark, str(tmp_path)),
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
    )
    assert actual == [
        (None, True, 1, 9),
        (1, False, 0, None),
        (2, True, 2, 4),
        (3, True, 1, 5),
    ]


def test_drop_contaminated_handles_empty_inputs(spark):
    assert values(
        drop_contaminated(
            make_documents_df([(1, generate_text(9, 1)), (2, None)]),
            make_benchmark_df(),
        ),
        "doc_id",
    ) == [1, 2]
    assert drop_contaminated(
        make_documents_df([]), make_benchmark_df((1, generate_text(9, 1)))
    ).isEmpty()


def test_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        " ".join(text.split())
        for text in values(read_corpus(spark, medium_dir, "benchmark"), "text")
    ]
    texts = values(read_corpus(spark, medium_dir), "doc_id", "text")
    expected = [
        (doc_id, any(item in " ".join(text.split()) for item in items))
        for doc_id, text in texts
    ]
    assert (
        values(contaminated_documents(spark, medium_dir), "doc_id", "contaminated")
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm.arrays import (
    sort_and_deduplicate,
    sizes_to_offsets,
    mix64,
    pack_binary,
    sliding_min,
    unpack_binary,
    whole_groups,
)
from scorebook.llm.corpus import deduplicate_by_id, save_result, working_tables
from scorebook.llm.tally import (
    MAX_PARTITION_BYTES,
    map_with_key_counts,
    choose_partition_count,
)
from scorebook.llm.text import Texts, split_batches, shingles
from scorebook.sources.files import Folder
from tests.builders import values
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    by_id,
    make_documents_df,
    generate_text,
    shingle_set,
)

TEXTS = st.lists(
    st.none() | st.text("ab\x00é \t\n\x85", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_token_and_line_hashes_match_iff_content_matches(raw_texts):
    texts = Texts(pa.array(["skipped", *raw_texts])[1:])
    encoded = [(text or "").encode() for text in raw_texts]
    for spans, separator in [(texts.tokens(), None), (texts.lines(), b"\n")]:
        expected = [text.split(separator) for text in encoded]
        actual = [
            texts.bytes[start:end].tobytes()
            for start, end in zip(spans.starts, spans.ends)
        ]
        assert [actual[start:end] for start, end in pairwise(spans.bounds)] == expected
        hashes = texts.hashes(spans).tolist()
        assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_distinct_shingle_counts_match_reference(raw_texts, shingle_size):
    texts = Texts(pa.array(raw_texts, pa.string()))
    tokens = texts.tokens()
    _, offsets = sort_and_deduplicate(
        *shingles(texts.hashes(tokens), tokens.bounds, shingle_size)
    )
    assert np.diff(offsets).tolist() == [
        len(shingle_set(text, shingle_size)) for text in raw_texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_min(numbers, window_size):
    expected = [
        min(numbers[start : start + window_size])
        for start in range(len(numbers) - window_size + 1)
    ]
    assert sliding_min(np.array(numbers), window_size).tolist() == expected


def test_unpack_binary_handles_sliced_arrays():
    packed = pack_binary(np.arange(6, dtype=np.uint32), sizes_to_offsets([2, 0, 3, 1]))
    unpacked, offsets = unpack_binary(
        pa.chunked_array([packed[1:3], packed[:1]]), np.uint32
    )
    assert (unpacked.tolist(), offsets.tolist()) == ([2, 3, 4, 0, 1], [0, 0, 3, 5])


def test_splitting_and_rebatching_preserve_all_rows():
    batches = [
        pa.record_batch({"key": keys, "text": ["abc"] * len(keys)})
        for keys in ([1, 1], [1, 2, 3], [3], [4])
    ]
    assert [len(chunk) for chunk in split_batches(batches, limit=8)] == [2, 2, 1, 1, 1]
    assert [batch["key"].to_pylist() for batch in whole_groups(batches, "key")] == [
        [1, 1, 1, 2],
        [3, 3, 4],
    ]


def test_map_with_key_counts_provides_global_count_and_min_doc_id(spark):
    rows = [
        (doc_id, generate_text(1, doc_id % 40) if doc_id % 3 else "hot")
        for doc_id in range(300)
    ]

    def extract_keys(batch):
        texts = Texts(batch["text"])
        return mix64(texts.hashes(texts.tokens())), batch["doc_id"].to_numpy()

    def lookup_key_stats(batch, key_counts):
        keys, doc_ids = extract_keys(batch)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "count": key_counts.count(keys),
                "first": key_counts.least_mark(keys),
            }
        )

    docs_df = make_documents_df([*rows, (300, "alone")]).select("doc_id", "text")
    result_df = map_with_key_counts(
        docs_df, extract_keys, lookup_key_stats, "doc_id long, count long, first long"
    )
    counts = Counter(text for _, text in rows)
    min_doc_ids = {text: doc_id for doc_id, text in reversed(rows)}
    assert values(result_df) == [
        *((doc_id, counts[text], min_doc_ids[text]) for doc_id, text in rows),
        (300, 1, 0),
    ]


def test_partition_size_scales_with_corpus_up_to_max_bytes(spark):
    corpus_sizes = [0, 2**30, 2**39, 2**47]
    assert [
        choose_partition_count(spark.range(0), size, 2**22) for size in corpus_sizes
    ] == [3, 2**8, 2**14, 2**47 / MAX_PARTITION_BYTES]


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    assert dict(
        values(deduplicate_by_id(make_documents_df(EDGE_CASE_ROWS)), "doc_id", "text")
    ) == by_id(EDGE_CASE_ROWS)


def test_working_tables_are_deleted_on_failure_and_saved_results_persist(spark):
    with pytest.raises(InterruptedError), working_tables(spark) as materialize:
        intermediate_df = materialize(spark.range(3))
        files = intermediate_df.inputFiles()
        result_df = save_result(intermediate_df)
        raise InterruptedError
    assert not any(Folder(spark, file).exists() for file in files)
    assert values(result_df, "id") == [0, 1, 2]

from __future__ import annotations

import os
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorebook.llm.corpus import read_corpus
from scorebook.llm.packing import (
    END_ID,
    TOKENIZER_FILE,
    assemble_sequences,
    pack_documents,
    packed_pieces,
)
from scorebook.llm.tokens import tokenize_batches
from tests.builders import values
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_sorted_records,
)

EDGE_CASE_FRAGMENTS = [*"aJÉßsΣ1.,!$'( \n", "\u030c", "\u0338", "\xa0", "<|endoftext|>"]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_with_end_id(tokenizer: Tokenizer, text: str | None) -> tuple[int, ...]:
    return *tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID


@settings(deadline=None, max_examples=20)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=50,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ((_, (token_ids, offsets)),) = tokenize_batches(
        [pa.record_batch({"text": texts})], tokenizer.to_str(), by_word=True
    )
    assert [(*part, END_ID) for part in np.split(token_ids, offsets[1:-1])] == [
        encode_with_end_id(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_round_trip_all_document_tokens(spark, name, by_word):
    rows = [
        *EDGE_CASE_ROWS,
        *((i, generate_text(i * 7, i, "south")) for i in range(20)),
    ]
    pieces_df = pack_documents(
        make_documents_df(rows), tokenizer_path(name), length=64, by_word=by_word
    )
    sequences = collect_sorted_records(
        assemble_sequences(pieces_df, length=64), ["sequence_id"]
    )
    assert [sequence["sequence_id"] for sequence in sequences] == list(
        range(len(sequences))
    )

    reconstructed = []
    for sequence in sequences:
        offset = 0
        for piece in sequence["boundaries"]:
            if piece["start"] == 0:
                reconstructed.append((piece["doc_id"], []))
            assert (piece["offset"], piece["start"]) == (
                offset,
                len(reconstructed[-1][1]),
            )
            reconstructed[-1][1].extend(
                sequence["input_ids"][offset : offset + piece["length"]]
            )
            offset += piece["length"]
        assert offset == 64 or sequence is sequences[-1]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = Counter(
        (doc_id, encode_with_end_id(tokenizer, text)) for doc_id, text in rows
    )
    assert (
        Counter((doc_id, tuple(token_ids)) for doc_id, token_ids in reconstructed)
        == expected
    )


@pytest.mark.parametrize(
    "count, expected", [(0, []), (3, [[2, 2, 2, 0, 0, 0, 0, 0]]), (4, [[2, 2, 2, 2]])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, count, expected):
    pieces_df = pack_documents(
        make_documents_df([(1, None)] * count), tokenizer_path(), length=8, by_word=True
    )
    assert values(assemble_sequences(pieces_df, length=8), "input_ids") == expected


def test_corpus_piece_checksums_match_token_ids(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_ids_by_doc = {
        doc_id: encode_with_end_id(tokenizer, text)
        for doc_id, text in values(read_corpus(spark, small_dir), "doc_id", "text")
    }
    pieces = collect_sorted_records(packed_pieces(spark, small_dir))
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        token_ids = token_ids_by_doc[piece["doc_id"]]
        assert (
            piece["doc_tokens"] == len(token_ids)
            and piece["offset"] + piece["length"] <= 4096
        )
        assert piece["ids_crc32"] == crc32(
            np.array(token_ids[piece["start"] :][: piece["length"]], "<u4")
        )

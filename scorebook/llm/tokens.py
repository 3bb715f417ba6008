"""Batch tokenization. Most words in a corpus repeat, so word-level tokenizers can encode deduplicated words instead."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scorebook.llm.arrays import sizes_to_offsets, concat_ranges, slices_by_weight
from scorebook.llm.text import CHUNK_BYTES, split_batches

TOKEN_ID = np.dtype("<u4")

_VOCABULARY_CHUNK_BYTES = 32 * 2**20
_WORDS_PER_CALL = 64
_WORDS_PER_CHUNK = 2**15
# Characters that normalization never combines with adjacent ones: Latin-1 letters and trailing punctuation.
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(128), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_PUNCTUATION = '.,:;!?")#$%&*'

# Flattened token ids and the offsets that delimit each text.
TokenIds = tuple[np.ndarray, np.ndarray]
EncodedBatch = tuple[pa.RecordBatch, TokenIds]


def _encode_texts(
    tokenizer: Tokenizer, batch: pa.RecordBatch
) -> Iterator[EncodedBatch]:
    encodings = tokenizer.encode_batch_fast(
        batch["text"].to_pylist(), add_special_tokens=False
    )
    ids = [np.array(encoding.ids, TOKEN_ID) for encoding in encodings]
    yield batch, (
        np.concatenate(ids),
        sizes_to_offsets([len(text_ids) for text_ids in ids]),
    )


def _encode_each_word(tokenizer: Tokenizer, words: pa.Array) -> TokenIds:
    ids = array("I")
    sizes = np.zeros(len(words), np.int64)
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        ids.extend(encoding.ids)
        sizes[start : start + len(chunk)] = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunk)
        )
    return np.array(ids, TOKEN_ID), sizes_to_offsets(sizes)


def _encode_units(tokenizer: Tokenizer, units: pa.Array) -> TokenIds:
    """Encode runs of letters or punctuation faster than ``_encode_each_word`` by splitting on end-of-word tokens."""
    ids = array("I")
    suffix = tokenizer.model.end_of_word_suffix
    for start in range(0, len(units), _WORDS_PER_CALL):
        joined = " ".join(
            units[start : start + _WORDS_PER_CALL].to_numpy(zero_copy_only=False)
        )
        ids.extend(
            tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids
        )
    end_of_word_ids = [
        token_id
        for token, token_id in tokenizer.get_vocab().items()
        if suffix and token.endswith(suffix)
    ]
    end_offsets = np.flatnonzero(np.isin(ids, end_of_word_ids)) + 1
    if len(end_offsets) != len(units):
        raise ValueError(
            "This tokenizer does not mark the end of every word, so it cannot be used by word."
        )
    return np.array(ids, TOKEN_ID), np.append(0, end_offsets)


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on whitespace and return the distinct words, flattened word indices and per-text offsets."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()


def _gather_token_ids(
    ids: np.ndarray,
    id_offsets: np.ndarray,
    word_indices: np.ndarray,
    text_offsets: np.ndarray,
) -> TokenIds:
    """Gather per-word token ids for the texts that ``text_offsets`` delimits in ``word_indices``."""
    indices = word_indices[text_offsets[0] : text_offsets[-1]].astype(np.intp)
    starts = id_offsets[indices]
    sizes = id_offsets[1:][indices] - starts
    return (
        ids[concat_ranges(starts, sizes)],
        sizes_to_offsets(sizes)[text_offsets - text_offsets[0]],
    )


def _encode_vocabulary(tokenizer: Tokenizer, words: pa.Array) -> TokenIds:
    """Encode distinct words. Variants that differ only in case or trailing punctuation are tokenized once."""
    stems = pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION))
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_simple = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
    units, *word_to_units = _dictionary_encode_words(
        pc.ascii_trim(
            pc.binary_join_element_wise(stems, suffixes, " ").filter(is_simple), " "
        )
    )
    is_nonempty = pc.not_equal(units, "")
    ids, offsets = _encode_units(tokenizer, units.filter(is_nonempty))
    simple_ids, simple_offsets = _gather_token_ids(
        ids, offsets[sizes_to_offsets(np.array(is_nonempty))], *word_to_units
    )
    fallback_ids, fallback_offsets = _encode_each_word(
        tokenizer, words.filter(pc.invert(is_simple))
    )
    ids = np.append(simple_ids, fallback_ids)
    offsets = np.append(simple_offsets[:-1], len(simple_ids) + fallback_offsets)
    inverse_permutation = np.argsort(np.argsort(~np.array(is_simple), kind="stable"))
    return _gather_token_ids(
        ids, offsets, inverse_permutation, np.arange(len(inverse_permutation) + 1)
    )


def _encode_words(
    tokenizer: Tokenizer, batch: pa.RecordBatch
) -> Iterator[EncodedBatch]:
    """Like ``_encode_texts``, but each distinct word of the batch is tokenized only once."""
    vocabulary, word_indices, offsets = _dictionary_encode_words(batch["text"])
    encoded_vocabulary = _encode_vocabulary(tokenizer, vocabulary)
    for rows in slices_by_weight(np.diff(offsets), _WORDS_PER_CHUNK):
        yield batch[rows], _gather_token_ids(
            *encoded_vocabulary, word_indices, offsets[rows.start : rows.stop + 1]
        )


def tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, by_word: bool
) -> Iterator[EncodedBatch]:
    """Tokenize all rows with the JSON-serialized tokenizer, yielding batch slices with their token ids."""
    encode, max_bytes = (
        (_encode_words, _VOCABULARY_CHUNK_BYTES)
        if by_word
        else (_encode_texts, CHUNK_BYTES)
    )
    # Disable tokenizer threads because Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = None
    for chunk in split_batches(batches, limit=max_bytes):
        if tokenizer is None:
            tokenizer = Tokenizer.from_str(tokenizer_json)
            tokenizer.no_truncation()
            tokenizer.no_padding()
        yield from encode(tokenizer, chunk)

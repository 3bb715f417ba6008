"""Compute exact phrase counts per language without creating a Spark row for each rare phrase.

Each task pre-aggregates one chunk of text at a time and emits one packed row of partial counts per hash bucket. Each
bucket sums its partial counts, and only frequent phrases become rows. This avoids skew: even the most common phrase
costs one entry per chunk, and a language of any size is distributed over all buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, octet_length

from scorebook.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    pack_binary,
    run_offsets,
    unpack_binary,
)
from scorebook.llm.tally import choose_partition_count
from scorebook.llm.text import Texts, split_batches, hash_ngrams

# Phrases never cross a segment delimiter. Word delimiters only separate the words within a phrase.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"

_BLANK, _WORD, _PIECE_END = range(3)
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if byte in WORD_DELIMITERS
        else _PIECE_END if byte in SEGMENT_DELIMITERS else _WORD
    )
    for byte in range(256)
)
_CHUNK_BYTES = 4 * 2**20
_BUCKET_BYTES = 16 * 2**20


class _TokenizedTexts:
    """Tokenized texts in one language: per-word vocabulary ``ids``, ``hashes`` and segment ids (``pieces``)."""

    def __init__(self, lang: str, column: pa.Array):
        texts = Texts(pc.ascii_lower(column))
        classes = texts.classes(_BYTE_CLASSES)
        tokens = texts.tokens(_BYTE_CLASSES)
        is_word = classes[tokens.starts] == _WORD
        words = pack_binary(
            texts.bytes[classes == _WORD],
            sizes_to_offsets((tokens.ends - tokens.starts)[is_word]),
        )
        encoded = words.dictionary_encode()
        self.lang = lang
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.pieces = np.cumsum(~is_word, dtype=np.int32)[is_word]
        vocab_texts = Texts(self.vocabulary)
        self.hashes = mix64(
            vocab_texts.hashes(vocab_texts.lines())
            ^ np.uint64(xxhash.xxh64_intdigest(lang.encode()))
        )[self.ids]

    def fits(self, size: int) -> np.ndarray:
        """Return whether each window of ``size`` words lies within a single segment."""
        end_segments = self.pieces[size - 1 :]
        return self.pieces[: len(end_segments)] == end_segments

    def counted(
        self, size: int, starts: np.ndarray
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct phrases of ``size`` words beginning at ``starts``, with their hashes and counts."""
        phrase_ids = self.ids[starts].astype(np.int64)
        for offset in range(1, size):
            phrase_ids = pd.factorize(
                phrase_ids * len(self.vocabulary) + self.ids[starts + offset]
            )[0]
        counts = np.bincount(phrase_ids)
        phrase_starts = np.zeros(len(counts), np.int64)
        hashes = np.zeros(len(counts), np.uint64)
        phrase_starts[phrase_ids] = starts
        for offset in range(size):
            hashes = hashes * GOLDEN_GAMMA + self.hashes[phrase_starts + offset]
        words = (
            self.vocabulary.take(self.ids[phrase_starts + offset])
            for offset in range(size)
        )
        return pc.binary_join_element_wise(*words, b" "), mix64(hashes), counts


def _tokenize_by_language(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[_TokenizedTexts]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode().indices.to_numpy()
        order = np.argsort(languages, kind="stable")
        for rows in np.split(order, run_offsets(languages[order])[1:-1]):
            for chunk in split_batches([batch.take(rows)], column, _CHUNK_BYTES):
                yield _TokenizedTexts(chunk["lang"][0].as_py(), chunk[column])


def _pack_phrase_counts(
    lang: str, phrase_counts: list[tuple], num_buckets: int
) -> pa.RecordBatch:
    phrases, hashes, counts = zip(*phrase_counts)
    bucket_ids = (np.concatenate(hashes) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_offsets = run_offsets(bucket_ids[order])
    lines, line_offsets = unpack_binary(
        pc.binary_join_element_wise(pa.concat_arrays(phrases).take(order), b"", b"\n"),
        "u1",
    )
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(bucket_offsets) - 1),
            "bucket": bucket_ids[order[bucket_offsets[:-1]]].astype(np.int64),
            "phrases": pack_binary(lines, line_offsets[bucket_offsets]),
            "counts": pack_binary(
                np.concatenate(counts).astype(np.uint32)[order], bucket_offsets
            ),
        }
    )


def _aggregate_frequent_phrases(partial_counts: pa.Table, min_count: int) -> pa.Table:
    lines = unpack_binary(partial_counts["phrases"], np.uint8)[0]
    encoded = pack_binary(
        lines, np.append(0, np.flatnonzero(lines == ord("\n")) + 1)
    ).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(
        totals,
        encoded.indices.to_numpy(),
        unpack_binary(partial_counts["counts"], np.uint32)[0].astype(np.int64),
    )
    frequent_ids = np.flatnonzero(totals >= min_count)
    phrases = pc.utf8_rtrim(
        encoded.dictionary.take(frequent_ids).cast(pa.string()), "\n"
    )
    return pa.table(
        {
            "lang": pa.repeat(partial_counts["lang"][0], len(frequent_ids)),
            "phrase": phrases,
            "count": totals[frequent_ids],
        }
    )


class PhraseCounter:
    """Count phrases that occur at least ``min_count`` times, returning ``lang``, ``phrase`` and ``count``.

    The input ``lang`` and ``text`` columns must not be null. Phrases are ASCII-lowercased words joined by one space.
    """

    def __init__(self, docs: DataFrame, min_count: int):
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        self._docs = docs
        self._min_count = min_count
        self._buckets = choose_partition_count(docs, total_bytes, _BUCKET_BYTES)

    def _count(
        self, count_chunk: Callable[[_TokenizedTexts], list[tuple]]
    ) -> DataFrame:
        min_count = self._min_count
        num_buckets = self._buckets

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _pack_phrase_counts(words.lang, count_chunk(words), num_buckets)
                for words in _tokenize_by_language(batches, "text")
            )

        def aggregate_bucket(bucket_counts: pa.Table) -> pa.Table:
            return _aggregate_frequent_phrases(bucket_counts, min_count)

        partial_counts = self._docs.mapInArrow(
            emit_partial_counts,
            "lang string, bucket long, phrases binary, counts binary",
        )
        return partial_counts.groupBy("lang", "bucket").applyInArrow(
            aggregate_bucket, "lang string, phrase string, count long"
        )

    def words_and_pairs(self) -> DataFrame:
        """Count unigrams and bigrams. The empty phrase holds the total word count."""

        def count_chunk(words: _TokenizedTexts) -> list[tuple]:
            total_entry = (
                pa.array([b""]),
                np.zeros(1, np.uint64),
                np.array([len(words.ids)]),
            )
            return [
                total_entry,
                *(
                    words.counted(size, np.flatnonzero(words.fits(size)))
                    for size in (1, 2)
                ),
            ]

        return self._count(count_chunk)

    def extensions(
        self, phrases: DataFrame, max_words: int, filter_bytes: int
    ) -> DataFrame:
        """Count one-word left and right extensions of the phrases and of their suffixes of at least two words.

        The phrases are sent to every task in a single-hash Bloom filter of ``filter_bytes`` bytes. False positives are
        extended in every task too, which adds correct counts and changes no others. One scan therefore handles any
        number of phrases.
        """
        num_blocks = np.uint64(-(-filter_bytes // 8))

        def get_filter_bits(
            words: _TokenizedTexts, size: int
        ) -> tuple[np.ndarray, np.ndarray]:
            keys = hash_ngrams(words.hashes, size)
            shift = np.uint64(32)
            blocks = (keys >> shift) * num_blocks >> shift
            masks = np.uint64(1) << (keys & np.uint64(63))
            return blocks.view(np.int64), masks.view(np.int64)

        def emit_suffix_bits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for words in _tokenize_by_language(batches, "phrase"):
                is_last = np.diff(words.pieces, append=-1) != 0
                for size in range(2, max_words):
                    ngram_bits = pa.record_batch(
                        [*get_filter_bits(words, size)], ["cell", "bits"]
                    )
                    yield ngram_bits.filter(words.fits(size) & is_last[size - 1 :])

        suffix_bits = phrases.select("lang", "phrase").mapInArrow(
            emit_suffix_bits, "cell long, bits long"
        )
        nonzero_blocks = suffix_bits.groupBy("cell").agg(bit_or("bits")).toArrow()
        bloom_filter = np.zeros(num_blocks, np.int64)
        bloom_filter[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()

        def count_chunk(words: _TokenizedTexts) -> list[tuple]:
            phrase_counts = []
            for size in range(2, max_words):
                blocks, masks = get_filter_bits(words, size)
                in_filter = bloom_filter[blocks] & masks != 0
                starts = np.flatnonzero(
                    (in_filter[:-1] | in_filter[1:]) & words.fits(size + 1)
                )
                phrase_counts.append(words.counted(size + 1, starts))
            return phrase_counts

        return self._count(count_chunk)

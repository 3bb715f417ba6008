"""Split batches of texts into words, lines and shingles, represented as arrays of offsets and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    run_offsets,
    slices_by_weight,
    segment_sums,
    unpack_binary,
)

CHUNK_BYTES = 2**20

WHITE_SPACE = b" \t\n\v\f\r"

# Lookup tables that map each byte to a class. A token is a run of bytes with the same nonzero class.
WORD_BYTE_MASK = bytes(byte not in WHITE_SPACE for byte in range(256))
BARE_WORD_BYTE_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
WORD_AND_PUNCTUATION_CLASSES = bytes(
    is_word + is_bare_word
    for is_word, is_bare_word in zip(WORD_BYTE_MASK, BARE_WORD_BYTE_MASK)
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in a ``Texts`` buffer. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts:
    """A text column stored as one UTF-8 buffer, with a newline after each text. Nulls are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        terminated_texts = pc.binary_join_element_wise(
            column.cast(pa.string()).fill_null(""), "", "\n"
        )
        values, self.bounds = unpack_binary(terminated_texts, np.uint8)
        self._padded = values.tobytes() + b"\n" * 8
        self.bytes = np.frombuffer(self._padded, np.uint8, len(values))

    def classes(self, class_table: bytes) -> np.ndarray:
        return np.frombuffer(
            self._padded.translate(class_table), np.uint8, len(self.bytes)
        )

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def tokens(self, class_table: bytes = WORD_BYTE_MASK) -> Spans:
        classes = self.classes(class_table)
        offsets = run_offsets(classes)
        token_runs = np.flatnonzero(classes[offsets[:-1]] != 0)
        return self._spans(offsets[token_runs], offsets[token_runs + 1])

    def lines(self) -> Spans:
        """Split each text on newlines and return the line spans, including empty lines."""
        ends = np.flatnonzero(self.bytes == ord("\n"))
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Hash each span's bytes in 8-byte blocks."""
        windows = sliding_uint64_view(self._padded)
        lengths = spans.ends - spans.starts
        hashes = (
            windows[spans.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        ) + lengths.view(np.uint64) * GOLDEN_GAMMA
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        block_indices = concat_ranges(1, n_extra_blocks)
        block_starts = (
            spans.starts[long_spans].repeat(n_extra_blocks) + 8 * block_indices
        )
        blocks = windows[block_starts] & _LOW_BYTE_MASKS.take(
            spans.ends[long_spans].repeat(n_extra_blocks) - block_starts, mode="clip"
        )
        blocks = mix64(blocks + block_indices.view(np.uint64) * GOLDEN_GAMMA).view(
            np.int64
        )
        hashes[long_spans] += segment_sums(
            blocks, sizes_to_offsets(n_extra_blocks)
        ).view(np.uint64)
        return mix64(hashes)


def sliding_uint64_view(buffer: bytes | np.ndarray) -> np.ndarray:
    """Return a uint64 view whose element ``i`` holds the eight bytes starting at offset ``i``."""
    return np.ndarray((len(buffer) - 7,), "<u8", buffer, strides=(1,))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sliding window of ``ngram_size`` consecutive tokens."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:n_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + n_ngrams]
    return mix64(ngram_hashes)


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of each token list, and their offsets.

    A list shorter than ``ngram_size`` yields one shingle, and an empty list yields none.
    """
    sizes = np.diff(offsets)
    padded_offsets = sizes_to_offsets(np.maximum(sizes, ngram_size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], sizes)] = hashes
    counts = np.where(sizes > 0, np.maximum(sizes - ngram_size + 1, 1), 0)
    return hash_ngrams(padded, ngram_size)[
        concat_ranges(padded_offsets[:-1], counts)
    ], sizes_to_offsets(counts)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by text size to limit per-task memory use. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in slices_by_weight(sizes + 1, limit):
            yield batch[row_slice]

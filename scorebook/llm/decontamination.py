"""Find benchmark items in documents by greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Tiling covers an item with the longest runs of words that a document has too, in any order and each word once.
It therefore catches an item whose sentences were shuffled, or that has other text in between. Only pairs whose
shared seeds could reach the required coverage are tiled, which loses none.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    isnotnull,
    min_by,
    octet_length,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from scorebook.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from scorebook.llm.corpus import long_id, read_corpus, sanitize_utf8, save_result
from scorebook.llm.text import BARE_WORD_BYTE_MASK, Texts, split_batches, hash_ngrams
from scorebook.operators.joins import lookup, union_all
from scorebook.operators.sequences import with_preceding_sum

MIN_MATCH = 4
MIN_COVERAGE = 0.5
QUOTE_WORDS = 13
# A match with fewer words than this may be a common phrase, so it counts only if it covers the whole item.
MIN_MATCHED_WORDS = 8
# An item with fewer words than this matches only documents that contain no other words.
MIN_PHRASE = 3
BLOCK_BYTES = 16 * 2**20

_FILTER_BITS = 22
# Typographic quotes, dashes and spaces are word separators, like their ASCII equivalents.
_UNICODE_PUNCTUATION = r"[\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3002}]"
_TILE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_start", "doc_start", "length")]
)
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)

Tile = tuple[int, int, int]


class _WordSequence:
    """The words of an item or document, with rolling hashes and a ``free`` mask of the unmarked words."""

    def __init__(self, words: np.ndarray, powers: np.ndarray):
        self.words = words
        self.free = np.ones(len(words), bool)
        self._running = sizes_to_offsets(
            (words * powers[: len(words)]).view(np.int64)
        ).view(np.uint64)
        self._levellers = powers[::-1]

    def free_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and Karp-Rabin hashes of all windows of ``width`` unmarked words."""
        cumulative_unmarked = sizes_to_offsets(self.free)
        starts = np.flatnonzero(
            cumulative_unmarked[width:] - cumulative_unmarked[:-width] == width
        )
        return (
            starts,
            (self._running[starts + width] - self._running[starts])
            * self._levellers[starts],
        )


def _find_unmarked_matches(
    item: _WordSequence, doc: _WordSequence, diagonal: int, width: int
) -> list[Tile]:
    """Return a diagonal's maximal unmarked matches of at least ``width`` words, as (-length, item start, doc start)."""
    item_slice = slice(
        max(0, -diagonal), min(len(item.words), len(doc.words) - diagonal)
    )
    doc_slice = slice(item_slice.start + diagonal, item_slice.stop + diagonal)
    is_match = (
        (item.words[item_slice] == doc.words[doc_slice])
        & item.free[item_slice]
        & doc.free[doc_slice]
    )
    runs = pairwise(run_offsets(is_match).tolist())
    return [
        (start - end, item_slice.start + start, doc_slice.start + start)
        for start, end in runs
        if end - start >= width and is_match[start]
    ]


def _find_matching_diagonals(
    item: _WordSequence, doc: _WordSequence, width: int
) -> list[int]:
    """Return the diagonals (document position minus item position) where two unmarked windows have the same hash."""
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item.free_windows(
        width
    ), doc.free_windows(width)
    has_match = np.zeros(len(item.words) + len(doc.words), bool)
    for window in np.flatnonzero(np.isin(item_hashes, doc_hashes)):
        has_match[
            doc_starts[doc_hashes == item_hashes[window]]
            - item_starts[window]
            + len(item.words)
        ] = True
    return (np.flatnonzero(has_match) - len(item.words)).tolist()


def greedy_string_tiling(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Return tiles as (item start, doc start, length), longest first. Break ties by item start, then doc start."""
    powers = np.cumprod(np.full(max(len(item_words), len(doc_words)), GOLDEN_GAMMA))
    item = _WordSequence(item_words, powers)
    doc = _WordSequence(doc_words, powers)
    tiles = []
    width = 2 * max(min(len(item_words), len(doc_words)), min_match)
    while width > min_match and np.count_nonzero(item.free) >= min_match:
        width = max(width // 2, min_match)
        diagonals = _find_matching_diagonals(item, doc, width)
        heap = sorted(
            min(matches)
            for diagonal in diagonals
            if (matches := _find_unmarked_matches(item, doc, diagonal, width))
        )
        while heap and np.count_nonzero(item.free) >= width:
            neg_length, item_start, doc_start = heapq.heappop(heap)
            item_unmarked = item.free[item_start : item_start - neg_length]
            doc_unmarked = doc.free[doc_start : doc_start - neg_length]
            if item_unmarked.all() and doc_unmarked.all():
                item_unmarked[:] = doc_unmarked[:] = False
                tiles.append((item_start, doc_start, -neg_length))
            # Requeue the diagonal with its longest remaining match.
            if matches := _find_unmarked_matches(
                item, doc, doc_start - item_start, width
            ):
                heapq.heappush(heap, min(matches))
    return tiles


def _words(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts, ignoring case and punctuation, and return the word hashes and per-text offsets."""
    texts = Texts(
        pc.replace_substring_regex(pc.utf8_lower(column), _UNICODE_PUNCTUATION, " ")
    )
    words = texts.tokens(BARE_WORD_BYTE_MASK)
    return texts.hashes(words), words.bounds


def _meets_coverage(
    words: np.ndarray | int, item_sizes: np.ndarray | int, min_coverage: float
) -> np.ndarray:
    return (words / item_sizes >= min_coverage) & (
        words >= np.minimum(item_sizes, MIN_MATCHED_WORDS)
    )


class _SeedIndex:
    """Hash-sorted index of the seeds (n-grams of ``min_match`` words) in a subset of the benchmark items."""

    def __init__(self, items: pa.Table, min_match: int):
        self.ids = items["item_id"].to_pylist()
        self.min_match = min_match
        self.words, self.bounds = _words(items["text"])
        self.item_of = parent_indices(self.bounds).astype(np.int32)
        positions = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - min_match + 1, 0)
        )
        seeds = hash_ngrams(self.words, min_match)[positions]
        order = np.argsort(seeds)
        self.seeds = seeds[order]
        self.places = positions[order].astype(np.int32)

    def sieve(self) -> np.ndarray:
        """Build a prefilter on the seeds' leading hash bits, so most windows can skip the binary search."""
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True
        return prefilter

    def candidates(
        self, seeds: np.ndarray, min_coverage: float, quote_words: int
    ) -> np.ndarray:
        """Return the items sufficiently covered by ``seeds``. Seed coverage is an upper bound on tile coverage."""
        seeds = np.unique(seeds)
        starts = np.searchsorted(self.seeds, seeds)
        positions = np.sort(
            self.places[
                concat_ranges(
                    starts, np.searchsorted(self.seeds, seeds, "right") - starts
                )
            ]
        )
        item_offsets = run_offsets(self.item_of[positions])
        items = self.item_of[positions[item_offsets[:-1]]]
        covered_words = segment_sums(
            np.minimum(np.diff(positions, append=len(self.words)), self.min_match),
            item_offsets,
        )
        item_sizes = self.bounds[items + 1] - self.bounds[items]
        return items[
            _meets_coverage(covered_words, item_sizes, min_coverage)
            | (covered_words >= quote_words)
        ]


def _build_seed_indexes(items: pa.Table, min_match: int) -> list[_SeedIndex]:
    """Build one index per seed width. An item shorter than ``min_match`` forms a single seed and a single tile."""
    widths = np.minimum(np.diff(_words(items["text"])[1]), min_match)
    return [
        _SeedIndex(items.filter(widths == width), width)
        for width in np.unique(widths[widths > 0]).tolist()
    ]


def _search(
    docs: DataFrame, indexes: list[_SeedIndex], min_coverage: float, quote_words: int
) -> DataFrame:
    def find_matches(
        words: np.ndarray, offsets: np.ndarray, index: _SeedIndex, prefilter: np.ndarray
    ) -> Iterator[tuple]:
        seeds = hash_ngrams(words, index.min_match)
        hits = np.flatnonzero(
            prefilter[(seeds >> np.uint64(64 - _FILTER_BITS)).view(np.int64)]
        )
        hits = hits[
            index.seeds.take(np.searchsorted(index.seeds, seeds[hits]), mode="clip")
            == seeds[hits]
        ]
        hit_offsets = np.searchsorted(hits, offsets)
        for row in np.flatnonzero(np.diff(hit_offsets)):
            doc_words = words[offsets[row] : offsets[row + 1]]
            for item in index.candidates(
                seeds[hits[hit_offsets[row] : hit_offsets[row + 1]]],
                min_coverage,
                quote_words,
            ):
                item_words = index.words[index.bounds[item] : index.bounds[item + 1]]
                if len(item_words) < min(MIN_PHRASE, len(doc_words)):
                    continue
                tiles = greedy_string_tiling(item_words, doc_words, index.min_match)
                lengths = [length for _, _, length in tiles]
                if tiles and (
                    _meets_coverage(sum(lengths), len(item_words), min_coverage)
                    or max(lengths) >= quote_words
                ):
                    yield row, index.ids[item], sum(lengths) / len(item_words), tiles

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes_with_filters = [(index, index.sieve()) for index in indexes]
        for batch in split_batches(batches):
            tokenized = _words(batch["text"])
            matches = [
                (batch["doc_id"][row].as_py(), *rest)
                for pair in indexes_with_filters
                for row, *rest in find_matches(*tokenized, *pair)
            ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_MATCH_SCHEMA.names, match)) for match in matches],
                _MATCH_SCHEMA,
            )

    return docs.select(long_id(), sanitize_utf8()).mapInArrow(
        search_partition, from_arrow_schema(_MATCH_SCHEMA)
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in blocks that exceed ``block_bytes`` of text by at most one item."""
    items = benchmark.select(long_id("item_id"), sanitize_utf8())
    item_bytes = octet_length("text") + 8
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.distinct().toArrow()
        return
    items_with_offsets = save_result(
        with_preceding_sum(
            items.distinct(), [], ["item_id", "text"], item_bytes, "before"
        )
    )
    for start in range(0, total_bytes, block_bytes):
        yield items_with_offsets.where(
            items_with_offsets.before.between(start, start + block_bytes - 1)
        ).toArrow()


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    quote_words: int = QUOTE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the document-item pairs where tiles of at least ``min_match`` words cover ``min_coverage`` of the item.

    A single tile of ``quote_words`` words also counts as a match, e.g. when cleaning left only one line of a long item.
    Items of up to ``MIN_MATCHED_WORDS`` words must be fully covered, and items shorter than ``min_match`` must match
    contiguously.

    Each row has ``doc_id``, ``item_id``, ``coverage`` and ``tiles``, with positions in words. Case and punctuation are
    ignored. The benchmark is sent to the executors in blocks of ``block_bytes``, with one document scan per block, so
    documents are never shuffled and frequently matched items cause no skew.

    Null texts and texts without words match nothing. Long texts are not truncated. Items are deduplicated, duplicate
    documents each produce their own rows, and null ids are preserved. Empty input returns no rows. Other columns
    are ignored.
    """
    blocks = (
        _build_seed_indexes(items, min_match)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    return union_all(
        save_result(_search(docs, indexes, min_coverage, quote_words))
        for indexes in blocks
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or has a benchmark match, preserving all columns."""
    contaminated_ids = find_benchmark_items(docs, benchmark, **options).select("doc_id")
    return lookup(
        docs.where("doc_id IS NOT NULL"),
        contaminated_ids,
        "doc_id",
        "left_anti",
        contaminated_ids.count(),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, whether it holds benchmark items, how many, and the best covered one.

    Of equally covered items the lowest id is named. Rows with the same id, or with none, share one verdict.
    """
    docs = read_corpus(spark, data_dir)
    matches = find_benchmark_items(docs, read_corpus(spark, data_dir, "benchmark"))
    join_key = struct("doc_id").alias("key")
    match_summary = matches.groupBy(join_key).agg(
        size(collect_set("item_id")).cast("long").alias("n_items"),
        F.max("coverage").alias("coverage"),
        min_by("item_id", struct(-matches.coverage, "item_id")).alias("item_id"),
    )
    return lookup(
        docs.select(long_id()).select("doc_id", join_key), match_summary, "key"
    ).select(
        "doc_id",
        isnotnull("coverage").alias("contaminated"),
        *(zeroifnull(name).alias(name) for name in ("n_items", "coverage")),
        "item_id",
    )

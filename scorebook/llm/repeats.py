"""Remove long byte strings that also occur in an earlier document, using suffix arrays (Lee et al., 2022).

A corpus does not fit in one suffix array, so the text is partitioned into small shards that co-locate equal strings:

1. Every window of the minimum length has an anchor (minimizer), its substring with the lowest hash. Equal windows
   have equal anchors, so a window whose anchor occurs in no other document cannot be a duplicate.
2. All documents containing an anchor pick the same occurrence of it and send their windows to that occurrence's shard.
   A copied passage has one such source throughout, so it is shuffled in long regions with little overhead.
3. The suffix array over a shard's distinct regions makes equal windows adjacent. All but those with the lowest
   ``doc_id`` are removed, as are later duplicates of a region.
4. An anchor that occurs in many documents is split across several shards. The windows remaining in these are processed
   again, and each round divides the number of documents containing a window by the number that fit in a shard.

Hashes are only used for partitioning. Windows are compared by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from scorebook.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    parent_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    slices_by_weight,
    sliding_min,
    segment_sums,
    unpack_binary,
    whole_groups,
)
from scorebook.llm.corpus import (
    long_id,
    deduplicate_by_id,
    read_corpus,
    save_result,
    working_tables,
)
from scorebook.llm.spans import as_bytes, remove_spans
from scorebook.llm.suffix_sort import build_suffix_arrays
from scorebook.llm.tally import KeyCounts, map_with_key_counts
from scorebook.llm.text import sliding_uint64_view
from scorebook.operators.joins import union_all

MIN_BYTES = 50
REGIONS_PER_SHARD = 256

_SOURCE_BYTES_PER_SHARD = 1024
_BYTES_PER_SORT = 3 * 2**19


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. A run's windows start at offsets ``[firsts, lasts)`` in
    ``data``, and ``starts`` is the offset of its first window in the document."""

    data: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray


def _load_offsets(length: int) -> list[int]:
    """Return the offsets of the 8-byte loads that cover a string of ``length`` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def _find_anchor_runs(
    chunk: pa.RecordBatch, window_length: int, anchor_length: int
) -> _AnchorRuns:
    data, _ = unpack_binary(chunk["text"], np.uint8)
    uint64_view = sliding_uint64_view(
        np.append(data, np.zeros(window_length, np.uint8))
    )
    hashes = np.zeros(len(data) + window_length - anchor_length, np.uint64)
    for offset in _load_offsets(anchor_length):
        hashes ^= uint64_view[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> np.uint64(32)
    anchors = sliding_min(hashes, window_length - anchor_length + 1)

    segment_offsets = sizes_to_offsets(chunk["sizes"].flatten().to_numpy())
    window_ends = np.maximum(
        segment_offsets[1:] - window_length + 1, segment_offsets[:-1]
    )
    boundaries = np.sort(
        np.concatenate([run_offsets(anchors), segment_offsets, window_ends])
    )
    boundaries = boundaries[run_offsets(boundaries)[:-1]]
    segment_ids = np.searchsorted(segment_offsets, boundaries[:-1], "right") - 1
    fits_segment = boundaries[:-1] < window_ends[segment_ids]
    run_starts = boundaries[:-1][fits_segment]
    segment_ids = segment_ids[fits_segment]
    doc_ids = chunk["doc_id"].to_numpy()[
        chunk["sizes"].value_parent_indices().to_numpy()[segment_ids]
    ]
    starts = (
        chunk["starts"].flatten().to_numpy()[segment_ids]
        + run_starts
        - segment_offsets[segment_ids]
    )
    return _AnchorRuns(
        data,
        run_starts,
        boundaries[1:][fits_segment],
        doc_ids,
        starts,
        mix64(anchors[run_starts]),
    )


def _shard_regions(
    texts: DataFrame, window_length: int, anchor_length: int, docs_per_shard: int
) -> DataFrame:
    """Assign a ``shard`` to each region that may occur in another document.

    ``partial`` flags shards that hold only some of an anchor's documents. ``texts`` has one row per document: its
    segments concatenated as ``text``, with their ``starts`` and ``sizes``.
    """

    def extract_keys(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        runs = _find_anchor_runs(chunk, window_length, anchor_length)
        doc_hashes = mix64(runs.doc_ids)
        _, unique_indices = np.unique(runs.anchors + doc_hashes, return_index=True)
        return (
            runs.anchors[unique_indices],
            doc_hashes[unique_indices].view(np.int64)
            + runs.starts[unique_indices] // _SOURCE_BYTES_PER_SHARD,
        )

    def assign_shards(chunk: pa.RecordBatch, key_counts: KeyCounts) -> pa.RecordBatch:
        data, *columns = _find_anchor_runs(chunk, window_length, anchor_length)
        doc_counts = key_counts.count(columns[-1])
        run_starts, run_ends, doc_ids, starts, anchors = (
            column[doc_counts > 1] for column in columns
        )
        # Rounding up to a power of two keeps adjacent anchors with similar document counts in the same shard.
        num_splits = np.exp2(
            np.ceil(np.log2(np.maximum(doc_counts[doc_counts > 1] / docs_per_shard, 1)))
        ).astype(np.uint64)
        shards = mix64(
            mix64(key_counts.least_mark(anchors))
            + num_splits
            + mix64(doc_ids) % num_splits
        ).view(np.int64)
        skipped = run_starts - sizes_to_offsets(run_ends - run_starts)[:-1]
        region_offsets = run_offsets(shards, skipped)
        first_runs = region_offsets[:-1]
        sizes = (
            run_ends[region_offsets[1:] - 1]
            - run_starts[first_runs]
            + window_length
            - 1
        )
        return pa.record_batch(
            {
                "shard": shards[first_runs],
                "partial": num_splits[first_runs] > 1,
                "doc_id": doc_ids[first_runs],
                "start": starts[first_runs],
                "text": pack_binary(
                    data[concat_ranges(run_starts[first_runs], sizes)],
                    sizes_to_offsets(sizes),
                ),
            }
        )

    return map_with_key_counts(
        texts,
        extract_keys,
        assign_shards,
        "shard long, partial boolean, doc_id long, start long, text binary",
    )


def _find_duplicate_windows(
    data: np.ndarray, suffix_array: np.ndarray, doc_ids: np.ndarray, window_length: int
) -> np.ndarray:
    """Return whether each window, in suffix order, also occurs in a document with a lower id."""
    uint64_view = sliding_uint64_view(data)
    ties = np.arange(1, len(suffix_array))
    for offset in _load_offsets(window_length):
        ties = ties[
            uint64_view[suffix_array[ties] + offset]
            == uint64_view[suffix_array[ties - 1] + offset]
        ]
    is_boundary = np.ones(len(suffix_array) + 1, bool)
    is_boundary[ties] = False
    group_offsets = np.flatnonzero(is_boundary)
    return doc_ids > np.minimum.reduceat(doc_ids, group_offsets[:-1]).repeat(
        np.diff(group_offsets)
    )


def _find_repeats_in_shards(
    regions: pa.RecordBatch, window_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans to remove (null ``text``), then the unresolved spans of partial shards (with ``text``)."""
    data, offsets = unpack_binary(regions["text"], np.uint8)
    doc_ids = regions["doc_id"].to_numpy()
    region_indices = parent_indices(offsets).astype(np.int32)
    suffix_array = build_suffix_arrays(
        data, offsets[run_offsets(regions["shard"].to_numpy())]
    )
    suffix_array = suffix_array[
        suffix_array + window_length <= offsets[1:][region_indices[suffix_array]]
    ]
    is_duplicate = _find_duplicate_windows(
        data, suffix_array, doc_ids[region_indices[suffix_array]], window_length
    )
    is_unresolved = (
        ~is_duplicate & np.array(regions["partial"])[region_indices[suffix_array]]
    )
    for mask in (is_duplicate, is_unresolved):
        marked = np.zeros(len(data) + 1, bool)
        marked[suffix_array[mask] + 1] = True
        run_starts, run_ends = np.flatnonzero(np.diff(marked)).reshape(-1, 2).T
        rows = region_indices[run_starts]
        sizes = run_ends - run_starts + window_length - 1
        starts = regions["start"].to_numpy()[rows] + run_starts - offsets[rows]
        text = (
            pack_binary(data[concat_ranges(run_starts, sizes)], sizes_to_offsets(sizes))
            if mask is is_unresolved
            else pa.nulls(len(rows))
        )
        columns = {
            "doc_id": doc_ids[rows],
            "start": starts,
            "end": starts + sizes,
            "text": text.cast(pa.binary()),
        }
        yield pa.record_batch(columns)


def _deduplicate_regions(
    regions: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the regions that still need sorting, and the spans of those found verbatim in an earlier document."""
    doc_ids = regions["doc_id"].to_numpy()
    text_ids = regions["text"].dictionary_encode().indices.to_numpy()
    first_doc_ids = np.full(len(regions), np.iinfo(np.int64).max)
    np.minimum.at(first_doc_ids, text_ids, doc_ids)
    is_first = doc_ids == first_doc_ids[text_ids]
    shard_offsets = run_offsets(regions["shard"].to_numpy())
    needs_sort = (segment_sums(is_first, shard_offsets) > 1).repeat(
        np.diff(shard_offsets)
    ) | np.array(regions["partial"])
    duplicates = regions.filter(~is_first)
    ends = pc.add(duplicates["start"], pc.binary_length(duplicates["text"]))
    spans = duplicates.select(["doc_id", "start"]).append_column("end", ends)
    return regions.filter(is_first & needs_sort), spans.append_column(
        "text", pa.nulls(len(spans), pa.binary())
    )


def _find_repeated_spans(regions: DataFrame, window_length: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sort_batches = []
        for batch in whole_groups(batches, "shard"):
            distinct, duplicate_spans = _deduplicate_regions(batch)
            yield duplicate_spans
            pending = pa.concat_batches([*sort_batches, distinct])
            shard_offsets = run_offsets(pending["shard"].to_numpy())
            shard_slices = slices_by_weight(
                segment_sums(
                    pc.binary_length(pending["text"]).to_numpy(), shard_offsets
                ),
                _BYTES_PER_SORT,
            )
            sort_batches = [
                pending[
                    shard_offsets[shard_slice.start] : shard_offsets[shard_slice.stop]
                ]
                for shard_slice in shard_slices
            ]
            # Keep the last batch buffered, since it may not be full yet.
            while len(sort_batches) > 1:
                yield from _find_repeats_in_shards(sort_batches.pop(0), window_length)
        for sort_batch in sort_batches:
            yield from _find_repeats_in_shards(sort_batch, window_length)

    # Shards sorted in one batch take as many steps as the longest, so batch shards of similar size together.
    sized_regions = regions.withColumn(
        "shard_bytes", F.sum(octet_length("text")).over(Window.partitionBy("shard"))
    )
    sorted_regions = sized_regions.sortWithinPartitions("shard_bytes", "shard")
    return sorted_regions.mapInArrow(
        search_partition, "doc_id long, start long, end long, text binary"
    )


def _group_by_document(segments: DataFrame) -> DataFrame:
    grouped = segments.groupBy("doc_id").agg(
        collect_list(struct("start", "text")).alias("pieces")
    )
    return grouped.select(
        "doc_id",
        array_join(col("pieces.text").cast("array<string>"), "")
        .cast("binary")
        .alias("text"),
        col("pieces.start").alias("starts"),
        transform("pieces.text", octet_length).alias("sizes"),
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, docs_per_shard: int = REGIONS_PER_SHARD
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a lower id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``, and the ``kept`` bytes, which may
    contain partial characters. Substrings are matched against the original input and never cross documents. Repeats
    within one document are kept, and among identical texts the lowest id keeps its bytes.

    Null text is treated as empty, text shorter than ``min_bytes`` is kept, and long texts are searched in full. Rows
    with a null id are dropped, and for duplicate ids the greatest text is used. Empty input returns no rows, and other
    columns are ignored.
    """
    if min_bytes < 8 or docs_per_shard < 4:
        raise ValueError(
            "Strings must have at least 8 bytes, and a shard room for at least 4 holders."
        )
    docs = deduplicate_by_id(docs.select(long_id(), as_bytes()))
    texts = docs.withColumns(
        {"starts": array(lit(0)), "sizes": array(octet_length("text"))}
    )
    anchor_length = max(2 * min_bytes // 5, 8)
    spans = []
    with working_tables(docs.sparkSession) as checkpoint:
        while True:
            regions = checkpoint(
                _shard_regions(texts, min_bytes, anchor_length, docs_per_shard)
            )
            search_results = checkpoint(_find_repeated_spans(regions, min_bytes))
            spans.append(search_results.filter("text IS NULL").drop("text"))
            unresolved = search_results.filter("text IS NOT NULL")
            if unresolved.isEmpty():
                return remove_spans(docs, save_result(union_all(spans)))
            # Distinct unresolved windows may share a short anchor, so later rounds use the whole window as the anchor.
            texts, anchor_length = checkpoint(_group_by_document(unresolved)), min_bytes


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 50 or more bytes of an earlier one, with a digest of the rest."""
    deduplicated = remove_repeated_substrings(read_corpus(spark, data_dir))
    n_spans = size("spans").cast("long")
    digest = sha2("kept", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )

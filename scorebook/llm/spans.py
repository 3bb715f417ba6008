"""Remove byte ranges from documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, lit, sort_array, struct

from scorebook.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    pack_binary,
    segment_sums,
    unpack_binary,
)
from scorebook.llm.text import split_batches
from scorebook.operators.joins import lookup


def as_bytes(column: str = "text") -> Column:
    return coalesce(col(column).cast("binary"), lit(b"")).alias(column)


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group.

    Spans must be sorted by start and index into a single buffer shared by all groups.
    """
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (group_ids[1:] != group_ids[:-1])
    return (
        group_ids[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]],
    )


def _remove_chunk_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = unpack_binary(chunk["text"], np.uint8)
    doc_indices = chunk["spans"].value_parent_indices().to_numpy()
    starts, ends = (
        field.to_numpy() + offsets[doc_indices]
        for field in chunk["spans"].flatten().flatten()
    )
    doc_indices, starts, ends = merge_spans(doc_indices, starts, ends)
    row_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = (np.arange(len(segment_lengths)) % 2 == 0).repeat(segment_lengths)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    n_removed = segment_sums(ends - starts, row_offsets)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "spans": to_list_array(spans, row_offsets),
            "kept": pack_binary(data[keep_mask], offsets - sizes_to_offsets(n_removed)),
        }
    )


def remove_spans(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Remove spans and return each document's ``doc_id``, ``n_bytes``, ``n_removed``, merged ``spans`` and ``kept`` bytes.

    ``spans_df`` has ``doc_id`` and the byte offsets ``start`` and ``end`` (exclusive). Spans may overlap.
    """

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_remove_chunk_spans, split_batches(batches))

    doc_spans_df = spans_df.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"
    return lookup(docs.select("doc_id", as_bytes()), doc_spans_df, "doc_id").mapInArrow(
        remove_from_batches, schema
    )

"""Compute corpus-wide counts of each row's hashed keys without exploding to one Spark row per key.

Rows are hash-partitioned into blocks. Each block pre-aggregates its key counts and sends one packed array to each key
bucket. Each bucket sums the partial counts and returns totals only for keys that occur more than once. The totals are
then cogrouped with the original blocks. This avoids skew: a hot key costs one entry per block, like any other key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from scorebook.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    run_offsets,
    unpack_binary,
)
from scorebook.llm.text import split_batches

MIN_BLOCK_BYTES = 4 * 2**20
MAX_PARTITION_BYTES = 128 * 2**20

_BYTES_PER_MESSAGE = 2048
_CHUNK_BYTES = 2**17
_MESSAGE_SCHEMA = "block long, bucket long, tags binary, counts binary, marks binary"

# Returns a batch's uniformly hashed keys, and either one mark per key (an int64 aggregated by minimum) or None.
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | None]]


def choose_partition_count(
    df: DataFrame, total_bytes: int, min_partition_bytes: int
) -> int:
    """Return enough partitions for each to fit in task memory, and at least ``spark.sql.shuffle.partitions``.

    The shuffle is all-to-all, so partition size grows with the square root of the total to keep messages large.
    """
    partition_bytes = max(
        min(sqrt(total_bytes * _BYTES_PER_MESSAGE), MAX_PARTITION_BYTES),
        min_partition_bytes,
    )
    return max(
        ceil(total_bytes / partition_bytes),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def bucket_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Reduce each key to a bucket id (high 32 bits) and a tag (low 32 bits). Only the tag is shuffled per key."""
    tag_bits = np.uint64(32)
    tag_mask = np.uint64(2**32 - 1)
    return ((keys >> tag_bits) * np.uint64(buckets) & ~tag_mask | keys & tag_mask).view(
        np.int64
    )


class KeyCounts:
    """Lookup of corpus-wide counts and minimum marks for the keys in one block.

    About one key in several thousand collides with another on bucket and tag, and their counts are combined. Counts
    may therefore be overestimated but never underestimated, and all blocks see the same values for a given key.
    """

    def __init__(self, totals: pa.Table, buckets: int):
        tags, offsets = unpack_binary(totals["tags"], np.uint32)
        self._buckets = buckets
        self._keys = pd.Index(
            totals["bucket"].to_numpy().repeat(np.diff(offsets)) << 32 | tags
        )
        # Missing keys resolve to index -1, so append the default values.
        self._counts = np.append(
            unpack_binary(totals["counts"], np.uint32)[0].astype(np.int64), 1
        )
        self._marks = np.append(unpack_binary(totals["marks"], np.int64)[0], 0)

    def count(self, keys: np.ndarray) -> np.ndarray:
        return self._counts[self._keys.get_indexer(bucket_keys(keys, self._buckets))]

    def least_mark(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's minimum mark across the corpus. Only valid for keys that occur more than once."""
        return self._marks[self._keys.get_indexer(bucket_keys(keys, self._buckets))]


def _count_block(
    keys_and_marks: list[tuple[np.ndarray, np.ndarray | None]],
    block_id: int,
    buckets: int,
) -> pa.Table:
    keys = np.concatenate([bucket_keys(keys, buckets) for keys, _ in keys_and_marks])
    if keys_and_marks[0][1] is None:
        keys.sort()
        key_offsets, marks = run_offsets(keys), np.empty(0, np.int64)
    else:
        order = np.argsort(keys)
        keys = keys[order]
        key_offsets = run_offsets(keys)
        marks = np.minimum.reduceat(
            np.concatenate([marks for _, marks in keys_and_marks])[order],
            key_offsets[:-1],
        )
    keys = keys[key_offsets[:-1]]
    bucket_offsets = run_offsets(keys >> 32)
    return pa.table(
        {
            "block": np.full(len(bucket_offsets) - 1, block_id),
            "bucket": keys[bucket_offsets[:-1]] >> 32,
            "tags": pack_binary(keys.astype(np.uint32), bucket_offsets),
            "counts": pack_binary(
                np.diff(key_offsets).astype(np.uint32), bucket_offsets
            ),
            "marks": pack_binary(marks, np.minimum(bucket_offsets, len(marks))),
        }
    )


def _aggregate_bucket(messages: pa.Table) -> pa.Table:
    tags, offsets = unpack_binary(messages["tags"], np.uint32)
    counts = unpack_binary(messages["counts"], np.uint32)[0]
    marks = unpack_binary(messages["marks"], np.int64)[0]
    unique_tags, tag_indices = np.unique(tags, return_inverse=True)
    totals = np.minimum(np.bincount(tag_indices, counts), 2**32 - 1).astype(
        np.uint32
    )[tag_indices]
    is_repeated = totals > 1
    offsets = sizes_to_offsets(is_repeated)[offsets]
    if len(marks):
        min_marks = np.full(len(unique_tags), np.iinfo(np.int64).max)
        np.minimum.at(min_marks, tag_indices, marks)
        marks = min_marks[tag_indices[is_repeated]]
    columns = {
        "block": messages["block"],
        "bucket": messages["bucket"],
        "tags": pack_binary(tags[is_repeated], offsets),
        "counts": pack_binary(totals[is_repeated], offsets),
        "marks": pack_binary(marks, np.minimum(offsets, len(marks))),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def map_with_key_counts(
    df: DataFrame,
    extract_keys: KeyExtractor,
    map_fn: Callable[[pa.RecordBatch, KeyCounts], pa.RecordBatch],
    schema: str,
    partition_key: str = "doc_id",
    content_column: str = "text",
) -> DataFrame:
    """Count keys from ``extract_keys`` across all rows, then map batches to ``schema`` with ``map_fn(batch, key_counts)``.

    Rows are hash-partitioned by ``partition_key`` into blocks with a bounded amount of ``content_column`` data. Both
    passes reuse that shuffle. A task holds one block or one bucket in memory at a time.
    """
    n_partitions = choose_partition_count(
        df,
        df.agg(F.sum(octet_length(content_column) + 16)).first()[0] or 0,
        MIN_BLOCK_BYTES,
    )

    def iter_chunks(block: pa.Table) -> Iterator[pa.RecordBatch]:
        return split_batches(block.to_batches(), content_column, _CHUNK_BYTES)

    def count_keys(block: pa.Table) -> pa.Table:
        return _count_block(
            [extract_keys(chunk) for chunk in iter_chunks(block)],
            block["block"][0].as_py(),
            n_partitions,
        )

    def map_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        key_counts = KeyCounts(totals, n_partitions)
        return pa.Table.from_batches(
            [map_fn(chunk, key_counts) for chunk in iter_chunks(block)]
        )

    blocks = df.withColumn(
        "block", pmod(xxhash64(partition_key), lit(n_partitions))
    ).groupBy("block")
    totals_df = (
        blocks.applyInArrow(count_keys, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket, _MESSAGE_SCHEMA)
    )
    return blocks.cogroup(totals_df.groupBy("block")).applyInArrow(map_block, schema)

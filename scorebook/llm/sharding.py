"""Assign documents to shards by best-fit-decreasing bin packing, never splitting a group across shards.

Spark computes each group's total size and sorts the groups by it. Groups of equal size are interchangeable, so packing
needs only a size histogram. The distinct sizes sum to at most the corpus size, so there are fewer than
sqrt(2 * corpus bytes) of them: 45,000 for a gigabyte, and 14 million in the worst case for 100 TB. The plan maps each
range of sorted groups to a shard, and gives exactly the same result as packing the groups one at a time.

Group ranks and slots are computed in equal-sized blocks, so no group or shard is collected into a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from scorebook.llm.bins import best_fit_decreasing, balanced_capacity
from scorebook.llm.corpus import (
    CheckpointFn,
    long_id,
    read_corpus,
    save_result,
    working_tables,
)
from scorebook.llm.spans import as_bytes
from scorebook.operators.joins import lookup
from scorebook.operators.sequences import with_preceding_sum

SHARDS = 40
# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16

_SLOT_ORDER = ["group", "doc_id", "size", "text_crc32"]


def _sharding_columns(group_by: str) -> list[Column]:
    group_key = coalesce(col(group_by).cast("string"), lit(""))
    return [
        unhex(sha2(group_key, 256)).alias("group"),
        long_id(),
        (octet_length(as_bytes()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(as_bytes()).alias("text_crc32"),
    ]


def _plan_shards(
    groups_df: DataFrame, shards: int | None, capacity: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard id and exclusive end rank of each range of groups, with groups sorted by descending size."""
    size_histogram = (
        groups_df.groupBy("bytes").count().toArrow().sort_by([("bytes", "descending")])
    )
    sizes, counts = (column.to_numpy() for column in size_histogram.columns)

    def iter_size_counts() -> Iterator[tuple[int, int]]:
        return zip(map(int, sizes), map(int, counts))

    capacity = capacity or balanced_capacity(
        iter_size_counts(), int(sizes @ counts), shards
    )
    assignments = np.fromiter(
        best_fit_decreasing(iter_size_counts(), capacity, shards),
        np.dtype((np.int64, 2)),
    )
    return assignments[:, 0].astype(np.int32), assignments[:, 1].cumsum()


def _assign_groups_to_shards(
    sized_df: DataFrame,
    shards: int | None,
    capacity: int | None,
    checkpoint: CheckpointFn,
) -> DataFrame:
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or their positive capacity."
        )
    groups_df = checkpoint(sized_df.groupBy("group").agg(F.sum("size").alias("bytes")))
    shard_ids, range_ends = _plan_shards(groups_df, shards, capacity)

    def apply_plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            range_indices = np.searchsorted(
                range_ends, batch["place"].to_numpy(), "right"
            )
            yield pa.record_batch(
                {"group": batch["group"], "shard": shard_ids[range_indices]}
            )

    ranked_df = with_preceding_sum(
        groups_df, [], [desc("bytes"), "group"], lit(1), "place"
    )
    return checkpoint(
        ranked_df.select("group", "place").mapInArrow(
            apply_plan, "group binary, shard int"
        )
    )


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    capacity: int | None = None,
    group_by: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (0-based row number in the shard).

    Size is the text's UTF-8 byte length plus ``RECORD_OVERHEAD_BYTES``. Rows with the same ``group_by`` value share a
    shard and have consecutive slots, ordered by id. Groups are ordered by a hash of their key, which also breaks ties
    in size, so the result does not depend on input order or partitioning.

    If ``capacity`` is given in bytes, shards are created as needed, and none exceeds it unless a single group does.
    If ``shards`` is given instead, the total size is divided evenly to get the capacity. Shard sizes then differ by at
    most the size of one group (one of the smallest, in a corpus of mixed sizes), unless a group exceeds that capacity.

    A null text or group key is treated as empty. Long texts are not truncated. Every row gets a slot, including rows
    with a null or duplicate id. Empty input returns no rows, and other columns are ignored.
    """
    with working_tables(docs.sparkSession) as checkpoint:
        sized_df = checkpoint(docs.select(*_sharding_columns(group_by)))
        sharded_df = checkpoint(
            lookup(
                sized_df,
                _assign_groups_to_shards(sized_df, shards, capacity, checkpoint),
                "group",
                "inner",
            )
        )
        numbered_df = with_preceding_sum(
            sharded_df, ["shard"], _SLOT_ORDER, lit(1), "slot"
        )
        return save_result(
            numbered_df.select("doc_id", "size", "text_crc32", "shard", "slot")
        )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int | None = None,
    capacity: int | None = None,
    group_by: str = "text",
) -> None:
    """Write rows as Parquet to a new directory, in ``shard=N`` partitions that match ``assign_shards``.

    Reading a shard's files in name order yields its rows in slot order. All input columns are preserved, except one
    named ``shard``.
    """
    sized_df = docs.select(*_sharding_columns(group_by), struct("*").alias("row"))
    columns = [
        sized_df.row[name].alias(name)
        for name in docs.columns
        if name.lower() != "shard"
    ]
    with working_tables(docs.sparkSession) as checkpoint:
        sharded_df = lookup(
            sized_df,
            _assign_groups_to_shards(sized_df, shards, capacity, checkpoint),
            "group",
            "inner",
        )
        sorted_df = sharded_df.repartitionByRange(
            "shard", *_SLOT_ORDER
        ).sortWithinPartitions("shard", *_SLOT_ORDER)
        sorted_df.select(*columns, "shard").write.partitionBy("shard").parquet(path)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, keeping duplicate texts in the same shard."""
    return assign_shards(read_corpus(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )

"""Choose partition counts from row counts.

Spark sizes tasks by compressed bytes, but rows of small integers take twenty times as much space in a sort or hash
table as in Parquet. Sizing by row count means that more data produces more tasks rather than larger ones.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

# This many game log rows take about 100 MB in a sort or hash table.
ROWS_PER_TASK = 500_000

# Up to this input size, counting the rows costs more than a better plan could save.
LITTLE_BYTES = 8 * 2**20


def has_small_input(rows: DataFrame) -> bool:
    """Return whether the total size of the source tables, estimated from their files, is at most ``LITTLE_BYTES``."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return sum(int(str(size)) for size in sizes) <= LITTLE_BYTES


def choose_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return enough tasks to stay within ``ROWS_PER_TASK``, and at least one per core unless the input is small."""
    min_tasks = num_rows / ROWS_PER_TASK
    cores = spark.sparkContext.defaultParallelism
    return max(ceil(min_tasks), ceil(min(min_tasks, 1) * cores), 1)


def rows_per_file() -> int:
    """Return the target row count for files that are sorted in the scan task. Spark packs up to 32 into one task."""
    return ceil(ROWS_PER_TASK / 4)

"""Ordered window operations that avoid sending a hot key to a single task.

A window partitioned by key sorts all of that key's rows in one task. Here the rows are first range-partitioned
into equal-sized blocks by (keys, order_by), so a typical key fits in one block and a hot key spans many. Windows run
within each block, and a second, small window over per-block summaries carries state across block boundaries.

Every function takes ``keys``, which must not be null, and ``order_by`` columns, on which only duplicate rows may tie.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    least,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from scorebook.operators.running import before, cumulative_window
from scorebook.sources.scratch import checkpoint


def _split_into_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Return the rows with a ``block`` column, the window within a block, and the window across a key's blocks.

    Range boundaries are sampled, so the checkpoint is needed for every later read to see the same blocks.
    """
    blocks = checkpoint(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "block", spark_partition_id()
        )
    )
    return (
        blocks,
        Window.partitionBy(*keys, "block").orderBy(*order_by),
        Window.partitionBy(*keys).orderBy("block"),
    )


def _aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    aggregate: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add an aggregate of the key's preceding rows as two partial results: ``in_earlier_blocks`` and ``in_block``."""
    blocks, block_window, key_window = _split_into_blocks(rows, keys, order_by)
    summaries = blocks.groupBy(*keys, "block").agg(
        aggregate(value).alias("whole_block")
    )
    boundary_state = summaries.withColumn(
        "in_earlier_blocks", aggregate(summaries.whole_block).over(before(key_window))
    )
    return blocks.join(boundary_state, [*keys, "block"]).withColumn(
        "in_block", aggregate(value).over(before(block_window))
    )


def with_preceding_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value`` over the key's preceding rows, or 0 for its first row."""
    total = zeroifnull("in_earlier_blocks") + zeroifnull("in_block")
    return _aggregate_preceding_rows(rows, keys, order_by, F.sum, value).select(
        *rows.columns, total.alias(output_col)
    )


def with_preceding_min(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the minimum ``value`` over the key's preceding rows, or null if there is none."""
    minimum = least("in_earlier_blocks", "in_block")
    return _aggregate_preceding_rows(rows, keys, order_by, F.min, value).select(
        *rows.columns, minimum.alias(output_col)
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of the previous row's ordering and value columns, or null for a key's first row."""
    blocks, block_window, key_window = _split_into_blocks(rows, keys, order_by)
    current = struct(*order_by, *value_cols)
    boundary_state = (
        blocks.groupBy(*keys, "block")
        .agg(F.max(current).alias("closing"))
        .select(*keys, "block", lag("closing").over(key_window).alias("carried"))
    )
    previous = coalesce(lag(current).over(block_window), "carried")
    return blocks.join(boundary_state, [*keys, "block"]).select(
        *rows.columns, previous.alias("previous")
    )


def with_runs(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Number each key's runs of consecutive rows with equal ``value`` (gaps and islands). ``value`` must not be null.

    Adds ``run_no``, starting at 1 for each key; ``previous_value``, the previous row's value (null for a key's
    first row); and ``next_order``, the next row's first ``order_by`` column (null for a key's last row).
    """
    blocks, block_window, key_window = _split_into_blocks(rows, keys, order_by)
    windowed = blocks.withColumns(
        {
            "previous_value": lag(value).over(block_window),
            "next_order": lead(order_by[0]).over(block_window),
        }
    )
    change_count = count_if(value != windowed.previous_value)

    summaries = windowed.groupBy(*keys, "block").agg(
        F.min(order_by[0]).alias("opening_order"),
        F.max(when(windowed.previous_value.isNull(), value)).alias("opening_value"),
        F.max(when(windowed.next_order.isNull(), value)).alias("closing_value"),
        change_count.alias("changes"),
    )
    starts_new_run = ~col("opening_value").eqNullSafe(col("carried_value"))
    runs_by_block_end = F.sum(starts_new_run.cast("int") + col("changes")).over(
        cumulative_window(key_window)
    )
    boundary_state = summaries.withColumn(
        "carried_value", lag("closing_value").over(key_window)
    ).select(
        *keys,
        "block",
        "carried_value",
        lead("opening_order").over(key_window).alias("following_order"),
        (runs_by_block_end - col("changes")).alias("opening_run"),
    )

    numbered = windowed.withColumn(
        "changes", change_count.over(cumulative_window(block_window))
    )
    return numbered.join(boundary_state, [*keys, "block"]).select(
        *rows.columns,
        (col("opening_run") + col("changes")).alias("run_no"),
        coalesce("previous_value", "carried_value").alias("previous_value"),
        coalesce("next_order", "following_order").alias("next_order"),
    )

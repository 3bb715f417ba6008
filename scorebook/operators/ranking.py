"""Exact ranking within groups, such as seasons, that are too few and too large for one window partition each.

``filter_top_ranks`` and ``with_rank`` rank the distinct values and join the ranks back, so ties collapse to one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number, zeroifnull

from scorebook.functions.stats import row_count
from scorebook.operators.joins import lookup
from scorebook.operators.running import before
from scorebook.operators.sequences import with_preceding_sum


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return each group's first ``limit`` rows with their row number. Spark also applies the limit map-side."""
    numbered = rows.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return numbered.filter(col(output_col) <= limit)


def filter_top_ranks(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    max_rank: int,
    descending: bool = True,
) -> DataFrame:
    """Keep rows whose rank, added as ``place``, is at most ``max_rank``. Ties share a rank; nulls are excluded."""
    order_by = desc(value_col) if descending else asc(value_col)
    rows = rows.filter(col(value_col).isNotNull())
    top_values = top_n_per_group(
        rows.groupBy(*group_cols, value_col).agg(row_count("tied")),
        group_cols,
        [order_by],
        max_rank,
    )
    preceding_count = zeroifnull(
        F.sum("tied").over(before(Window.partitionBy(*group_cols).orderBy(order_by)))
    )
    top_ranks = top_values.withColumn("place", preceding_count + 1).filter(
        col("place") <= max_rank
    )
    return lookup(
        rows,
        top_ranks.select(*group_cols, value_col, col("place").cast("int")),
        [*group_cols, value_col],
        "inner",
    )


def with_rank(rows: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add ``place``, the descending rank (with gaps after ties) within each group. ``value_col`` must not be null."""
    value_counts = rows.groupBy(*group_cols, value_col).agg(row_count("tied"))
    cumulative_counts = with_preceding_sum(
        value_counts, group_cols, [desc(value_col)], col("tied"), "ahead"
    )
    ranks = cumulative_counts.select(
        *group_cols, value_col, (col("ahead") + 1).alias("place")
    )
    return lookup(rows, ranks, [*group_cols, value_col], "inner")

"""Running totals and season-to-date aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zeroifnull

from scorebook.functions.dates import season_of
from scorebook.functions.stats import sum_columns
from scorebook.operators import partitions


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def compute_running_sums(
    rows: DataFrame, keys: Sequence[str], order_by: str, measures: Sequence[str]
) -> DataFrame:
    """Replace each measure with its running sum, which is null until the first non-null value."""
    window = cumulative_window(Window.partitionBy(*keys).orderBy(order_by))
    return rows.withColumns({name: F.sum(name).over(window) for name in measures})


def compute_daily_totals(
    log: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    initial_totals: DataFrame | None = None,
) -> DataFrame:
    """Sum measures by key and ``game_date``, ready for a window over the key. ``initial_totals`` get a null date.

    Few rows share a key and date, so map-side aggregation would hold a whole scan in memory without reducing it.
    Large inputs are instead counted and range-partitioned by key in a single shuffle. They are shuffled by key
    and date first only if a single key exceeds ``ROWS_PER_TASK``.
    """
    rows = log.select(*keys, "game_date", *measures)
    rows = (
        rows
        if initial_totals is None
        else rows.unionByName(initial_totals, allowMissingColumns=True)
    )

    def sum_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "game_date").agg(*sum_columns(*measures))

    if partitions.has_small_input(log):
        return sum_by_day(rows)
    total_rows, max_rows_per_key = (
        log.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    num_partitions = partitions.choose_task_count(log.sparkSession, total_rows or 0)
    if total_rows and max_rows_per_key > partitions.ROWS_PER_TASK:
        return sum_by_day(
            rows.repartition(num_partitions, *keys, "game_date")
        ).repartitionByRange(num_partitions, *keys)
    return sum_by_day(rows.repartitionByRange(num_partitions, *keys))


def compute_season_to_date(
    log: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    prior_totals: DataFrame | None = None,
) -> DataFrame:
    """Return the season-to-date row count (``games_played``) and measure sums for each key and date played.

    Rows are aggregated by day first, so a window partition holds at most 366 rows regardless of skew.
    ``prior_totals`` is this function's output for earlier dates; each key's sums resume from its latest row.
    """
    season_key = ["season", *keys]
    total_cols = ["games_played", *measures]
    log = log.withColumns({"season": season_of(), "games_played": lit(1)})
    latest_exprs = (expr(f"max_by({name}, game_date) AS {name}") for name in total_cols)
    # Initial totals have a null date, so they sort before all dated rows.
    initial_totals = (
        None
        if prior_totals is None
        else prior_totals.groupBy(*season_key).agg(*latest_exprs)
    )
    daily_totals = compute_daily_totals(
        log, season_key, total_cols, initial_totals
    ).select(*keys, "season", "game_date", *total_cols)
    running_totals = compute_running_sums(
        daily_totals, season_key, "game_date", total_cols
    )
    return (
        running_totals
        if prior_totals is None
        else running_totals.filter("game_date IS NOT NULL")
    )


def compute_prior_totals(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """For each key and ``game_date``, sum each measure over strictly earlier dates, defaulting to 0."""
    preceding_window = before(Window.partitionBy(*keys).orderBy("game_date"))
    daily_totals = rows.groupBy(*keys, "game_date").agg(*sum_columns(*measures))
    return daily_totals.withColumns(
        {name: zeroifnull(F.sum(name).over(preceding_window)) for name in measures}
    )

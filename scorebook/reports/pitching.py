"""Pitching reports: season-to-date rates, weekly snapshots, rest and workload, and fielding-independent pitching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    lag,
    lead,
    least,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from scorebook.functions.dates import explode_date_range, week_end
from scorebook.functions.stats import (
    all_not_null,
    earned_run_average,
    ip_from_tenths,
    ip_tenths,
    outs,
    pitching_rates,
    row_count,
    sum_columns,
)
from scorebook.operators.running import (
    compute_running_sums,
    compute_season_to_date,
    cumulative_window,
)
from scorebook.schemas import DIM_GAMES, PITCHING_LOG
from scorebook.sources.scratch import checkpoint
from scorebook.sources.tables import read_tables
from scorebook.transforms.facts import PLAYER_SEASON_KEY, filter_to_stored_games

# Standard per-inning weights for fielding-independent pitching (FIP).
FIP_WEIGHTS = {"hr": 13, "bb": 3, "k": -2}


def standard_rates(log: DataFrame, games: DataFrame) -> DataFrame:
    """Compute season-to-date pitching rates, summing innings as outs so that 5.2 + 4.2 equals 10 1/3 innings."""
    lines = filter_to_stored_games(log, games).withColumn("outs", outs())
    totals = compute_season_to_date(
        lines, ["player_id"], ["outs", "hits", "earned_runs", "bb", "k"]
    )
    return totals.withColumn("ip", col("outs") / 3).withColumns(pitching_rates())


def build_sunday_snapshots(log: DataFrame, games: DataFrame) -> DataFrame:
    """Return each pitcher's season-to-date totals for every Sunday from their first week of the season to their last."""
    weekly_totals = (
        filter_to_stored_games(log, games)
        .withColumn("ip_tenths", ip_tenths())
        .groupBy(*PLAYER_SEASON_KEY, week_end("game_date").alias("week"))
        .agg(
            F.max("game_date").alias("last_game_date"),
            row_count("games"),
            *sum_columns("ip_tenths", "earned_runs", "k"),
        )
        .withColumn("games_played", col("games"))
    )
    running_totals = compute_running_sums(
        weekly_totals,
        PLAYER_SEASON_KEY,
        "week",
        ["games_played", "ip_tenths", "earned_runs", "k"],
    )
    next_week = lead("week").over(
        Window.partitionBy(*PLAYER_SEASON_KEY).orderBy("week")
    )
    intervals = running_totals.withColumns(
        {"until": coalesce(date_sub(next_week, 7), "week"), "ip": ip_from_tenths()}
    )
    return intervals.withColumn(
        "week_end", explode_date_range(intervals.week, intervals.until, step=7)
    ).select(
        *PLAYER_SEASON_KEY,
        "week_end",
        "last_game_date",
        "games_played",
        when(col("week_end") == intervals.week, intervals.games)
        .otherwise(0)
        .alias("games_in_week"),
        "ip",
        "earned_runs",
        "k",
        earned_run_average().alias("era"),
    )


def compute_rest_and_workload(log: DataFrame) -> DataFrame:
    """Compute rest days, consecutive days pitched and prior 7-day and 28-day pitch counts per pitcher and game date."""
    daily_totals = (
        log.groupBy("player_id", "game_date")
        .agg(row_count("games"), zeroifnull(F.sum("pitches")).alias("pitches"))
        .withColumn("day", unix_date("game_date"))
    )
    window = Window.partitionBy("player_id").orderBy("day")
    with_rest = daily_totals.withColumn(
        "rest_days", daily_totals.day - lag("day").over(window) - 1
    )
    streak_start = F.max(when(~with_rest.rest_days.eqNullSafe(0), with_rest.day)).over(
        cumulative_window(window)
    )
    workload_columns = {
        f"pitches_prior_{days}": zeroifnull(
            F.sum("pitches").over(window.rangeBetween(-days, -1))
        )
        for days in (7, 28)
    }
    return with_rest.withColumns(
        {"days_in_a_row": with_rest.day - streak_start + 1, **workload_columns}
    ).drop("day")


def compute_fip(log: DataFrame, games: DataFrame) -> DataFrame:
    """Compute ERA and FIP per pitcher and season. FIP estimates ERA from home runs, walks and strikeouts alone.

    The FIP constant makes league FIP equal league ERA in each season. Lines with null or negative stats are excluded.
    """
    measures = ["outs", "earned_runs", "hr", "bb", "k"]
    lines = filter_to_stored_games(
        log.withColumn("outs", outs()).filter(
            all_not_null(*measures) & (least(*measures) >= 0)
        ),
        games,
    )
    season_totals = checkpoint(
        lines.groupBy(*PLAYER_SEASON_KEY).agg(*sum_columns(*measures))
    )
    era = try_divide(27 * col("earned_runs"), "outs")
    raw_fip = try_divide(
        3 * sum(weight * col(name) for name, weight in FIP_WEIGHTS.items()), "outs"
    )
    # Safe to broadcast: there is one FIP constant per calendar year.
    fip_constants = (
        season_totals.groupBy("season")
        .agg(*sum_columns(*measures))
        .select("season", (era - raw_fip).alias("shift"))
    )
    return season_totals.join(broadcast(fip_constants), "season").select(
        *PLAYER_SEASON_KEY,
        *measures,
        era.alias("era"),
        (raw_fip + col("shift")).alias("fip"),
    )


def pitching_standard_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard pitching rates, which are comparable with published stats, unlike the fact table's custom rates."""
    return standard_rates(*read_tables(spark, data_dir, PITCHING_LOG, DIM_GAMES))


def weekly_pitching_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill sparse pitching totals into weekly snapshots so pitchers can be compared on the same dates."""
    return build_sunday_snapshots(
        *read_tables(spark, data_dir, PITCHING_LOG, DIM_GAMES)
    )


def pitcher_rest_and_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pitcher rest and workload. Lines without a stored game are included, as they still add to workload."""
    return compute_rest_and_workload(*read_tables(spark, data_dir, PITCHING_LOG))


def fielding_independent_pitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pitcher's ERA with FIP to show the effect of luck and fielding."""
    return compute_fip(*read_tables(spark, data_dir, PITCHING_LOG, DIM_GAMES))

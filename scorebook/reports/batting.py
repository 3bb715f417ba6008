"""Batting reports: season-to-date rates, point-in-time totals, game logs, career totals, rolling totals and streaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    date_sub,
    lit,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from scorebook.functions.dates import utc_date
from scorebook.functions.stats import (
    batting_average,
    row_count,
    standard_batting_rates,
    sum_columns,
    total_bases,
)
from scorebook.operators.joins import as_of_join, prefilter_by_keys
from scorebook.operators.running import (
    compute_daily_totals,
    compute_season_to_date,
    cumulative_window,
)
from scorebook.operators.sequences import with_runs, with_preceding_sum
from scorebook.schemas import BATTING_LOG, DIM_GAMES, REFRESH_REQUESTS
from scorebook.sources.tables import read_tables
from scorebook.transforms.facts import (
    PLAYER_SEASON_KEY,
    filter_to_stored_games,
    get_requested_seasons,
    with_game_type,
)
from scorebook.transforms.scopes import PlayerSeasonScope


def compute_standard_rates(log: DataFrame, games: DataFrame) -> DataFrame:
    """Compute season-to-date batting rates per player and game type using the standard formulas."""
    measures = ["ab", "hits", "bb", "doubles", "triples", "hr"]
    totals = compute_season_to_date(
        with_game_type(log, games), ["player_id", "game_type_id"], measures
    )
    derived_columns = {"total_bases": total_bases(), **standard_batting_rates()}
    return totals.withColumns(derived_columns).select(
        *PLAYER_SEASON_KEY,
        "game_type_id",
        "game_date",
        "games_played",
        "ab",
        "hits",
        "bb",
        *derived_columns,
    )


def get_totals_before_requests(
    requests: DataFrame, log: DataFrame, games: DataFrame
) -> DataFrame:
    """Return the batter's season totals as of the day before each request's UTC date."""
    measures = ["ab", "hits", "hr", "bb"]
    lines = prefilter_by_keys(
        filter_to_stored_games(log, games), requests.select(*PLAYER_SEASON_KEY)
    )
    totals = compute_season_to_date(lines, ["player_id"], measures)
    requests_with_cutoff = requests.withColumn(
        "eve", date_sub(utc_date("requested_at"), 1)
    )
    return as_of_join(
        requests_with_cutoff, totals, PLAYER_SEASON_KEY, "eve", "game_date"
    ).select(
        "request_id",
        *PLAYER_SEASON_KEY,
        col("game_date").alias("as_of_date"),
        zeroifnull("games_played").alias("games_played"),
        *measures,
        batting_average().alias("bat_avg"),
    )


def build_numbered_game_logs(
    log: DataFrame, games: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each requested player-season's lines for stored games, numbered by date and then game id."""
    output_columns = [
        "game_id",
        "game_date",
        "game_type_id",
        "opposing_team_id",
        "is_home",
        "ab",
        "hits",
        "hr",
        "bb",
    ]
    lines = with_game_type(
        PlayerSeasonScope.of(get_requested_seasons(requests)).lines(log), games
    )
    requested = lines.select(*PLAYER_SEASON_KEY, *output_columns)
    numbered = with_preceding_sum(
        requested, PLAYER_SEASON_KEY, ["game_date", "game_id"], lit(1), "earlier"
    )
    return numbered.select(
        *PLAYER_SEASON_KEY, (col("earlier") + 1).alias("game_no"), *output_columns
    )


def compute_career_totals(log: DataFrame, games: DataFrame) -> DataFrame:
    """Compute season totals, cumulative career totals and the year-over-year home run change per batter and season."""
    measures = ["ab", "bb", "hits", "hr"]
    by_season = filter_to_stored_games(log, games).groupBy(*PLAYER_SEASON_KEY)
    season_totals = by_season.agg(
        row_count("games_played"),
        count_distinct("team_id").alias("teams"),
        *sum_columns(*measures),
    )
    window = Window.partitionBy("player_id").orderBy("season")
    career_columns = {"career_games": "games_played"} | {
        f"career_{name}": name for name in measures
    }
    totals = season_totals.withColumns(
        {
            name: F.sum(source).over(cumulative_window(window))
            for name, source in career_columns.items()
        }
    )
    return totals.withColumns(
        {
            "bat_avg": batting_average(),
            "career_avg": batting_average("career_hits", "career_ab", "career_bb"),
            "hr_change": col("hr") - F.max("hr").over(window.rangeBetween(-1, -1)),
        }
    )


def compute_rolling_totals(
    log: DataFrame, games: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute each batter's totals over rolling calendar-day windows, up to and including each date played."""
    measures = ["ab", "bb", "hits", "hr"]
    daily_totals = compute_daily_totals(
        filter_to_stored_games(log, games).withColumn("games", lit(1)),
        ["player_id"],
        ["games", *measures],
    )
    window = Window.partitionBy("player_id").orderBy("day")
    columns = []
    for days in window_days:
        rolling_stats = {
            name: F.sum(name).over(window.rangeBetween(1 - days, 0))
            for name in ("games", *measures)
        }
        rolling_stats["bat_avg"] = try_divide(
            rolling_stats["hits"], rolling_stats["ab"] + rolling_stats["bb"]
        )
        columns += [
            value.alias(f"{name}_{days}") for name, value in rolling_stats.items()
        ]
    return daily_totals.withColumn("day", unix_date("game_date")).select(
        "player_id", "game_date", *columns
    )


def find_streaks(log: DataFrame, games: DataFrame, min_games: int = 5) -> DataFrame:
    """Find hitting streaks within each season. A game without an at-bat neither extends nor ends a streak."""
    lines = filter_to_stored_games(log.filter("ab > 0 AND hits IS NOT NULL"), games)
    outcomes = lines.select(*PLAYER_SEASON_KEY, "game_date", "game_id", "hits")
    had_hit = col("hits") > 0
    runs = with_runs(
        outcomes, PLAYER_SEASON_KEY, ["game_date", "game_id"], had_hit
    ).filter(had_hit)
    return (
        runs.groupBy(*PLAYER_SEASON_KEY, "run_no")
        .agg(
            F.max(when(~runs.previous_value.eqNullSafe(True), runs.game_id)).alias(
                "first_game_id"
            ),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            row_count("games"),
            *sum_columns("hits"),
            bool_or(runs.next_order.isNull()).alias("still_open"),
        )
        .filter(col("games") >= min_games)
        .drop("run_no")
    )


def batting_standard_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard batting rates, which are comparable with published stats, unlike the fact table's custom rates."""
    return compute_standard_rates(*read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES))


def batting_as_of_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time batting totals as of the day before each refresh request."""
    return get_totals_before_requests(
        *read_tables(spark, data_dir, REFRESH_REQUESTS, BATTING_LOG, DIM_GAMES)
    )


def requested_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game-by-game batting log for every requested player and season."""
    return build_numbered_game_logs(
        *read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES, REFRESH_REQUESTS)
    )


def career_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season and career-to-date totals for every batter."""
    return compute_career_totals(*read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES))


def rolling_batting_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day and 30-day batting totals and averages."""
    return compute_rolling_totals(*read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES))


def hitting_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every hitting streak of five games or more."""
    return find_streaks(*read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES))

"""Player rankings: leaderboards, percentiles and daily home run leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    floor,
    lead,
    lit,
    make_date,
    try_divide,
    when,
)

from scorebook.functions.dates import explode_date_range
from scorebook.functions.stats import (
    all_not_null,
    batting_average,
    ip_from_tenths,
    ip_tenths,
    plate_appearances,
    sum_columns,
    total_bases,
)
from scorebook.operators.ranking import top_n_per_group, filter_top_ranks, with_rank
from scorebook.operators.running import compute_season_to_date
from scorebook.schemas import (
    BATTING_LOG,
    DIM_GAMES,
    DIM_PLAYERS,
    DIM_TEAMS,
    PITCHING_LOG,
)
from scorebook.sources.scratch import checkpoint
from scorebook.sources.tables import read_tables
from scorebook.transforms.facts import (
    PLAYER_SEASON_KEY,
    filter_to_stored_games,
    filter_regular_season,
)

QUALIFYING_PA = 50
QUALIFYING_IP = 15


def rank_batters(
    log: DataFrame, games: DataFrame, players: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Rank each regular season's top batters by hits, home runs, RBI, steals and, for qualified batters, average."""
    measures = ["hits", "hr", "rbi", "sb"]
    totals = (
        filter_to_stored_games(log, filter_regular_season(games))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(*sum_columns("ab", "bb", *measures))
    )
    qualified_average = when(plate_appearances() >= QUALIFYING_PA, batting_average())
    season_stats = checkpoint(
        totals.select(*PLAYER_SEASON_KEY, *measures, qualified_average.alias("bat_avg"))
    )
    unpivoted = season_stats.unpivot(
        PLAYER_SEASON_KEY, [*measures, "bat_avg"], "category", "stat_value"
    )
    return (
        filter_top_ranks(unpivoted, ["season", "category"], "stat_value", max_rank)
        .join(players, "player_id", "left")
        .select("season", "category", "player_id", "player_name", "stat_value", "place")
    )


def rank_pitchers_by_team(
    log: DataFrame,
    games: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    max_rank: int = 3,
) -> DataFrame:
    """Rank each team's top pitchers by regular-season ERA. A traded pitcher is ranked separately for each team."""
    stints = (
        filter_to_stored_games(
            log.filter("ip >= 0 AND earned_runs >= 0"), filter_regular_season(games)
        )
        .groupBy("season", "team_id", "player_id")
        .agg(
            F.sum(floor(ip_tenths() + 0.5).cast("double")).alias("ip_tenths"),
            *sum_columns("earned_runs"),
        )
        .withColumn("ip", ip_from_tenths())
        .filter(col("ip") >= QUALIFYING_IP)
    )
    # Use a single division of whole numbers so that equal ratios tie exactly in floating point.
    stints_with_era = checkpoint(
        stints.withColumn("era", try_divide(90 * stints.earned_runs, stints.ip_tenths))
    )
    return (
        filter_top_ranks(
            stints_with_era, ["season", "team_id"], "era", max_rank, descending=False
        )
        .join(teams, "team_id", "left")
        .join(players, "player_id", "left")
        .select(
            "season",
            "team_id",
            "player_id",
            "team_name",
            "player_name",
            "ip",
            "earned_runs",
            "era",
            "place",
        )
    )


def compute_slugging_percentiles(log: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each qualified batter's exact slugging rank, percentile and index (100 is the season's league average)."""
    lines = filter_to_stored_games(
        log.filter(all_not_null("ab", "bb", "hits", "doubles", "triples", "hr")), games
    )
    totals = checkpoint(
        lines.groupBy(*PLAYER_SEASON_KEY).agg(
            F.sum(plate_appearances()).alias("pa"), F.sum(total_bases()).alias("bases")
        )
    )
    is_qualified = col("pa") >= QUALIFYING_PA
    league_stats = totals.groupBy("season").agg(
        count_if(is_qualified).alias("regulars"),
        try_divide(F.sum("bases"), F.sum("pa")).alias("league_slg"),
    )
    qualified = totals.filter(is_qualified).withColumn("slg", try_divide("bases", "pa"))
    # Safe to broadcast: the league stats have one row per calendar year.
    ranked = with_rank(qualified, ["season"], "slg").join(
        broadcast(league_stats), "season"
    )
    return ranked.select(
        *PLAYER_SEASON_KEY,
        "pa",
        "slg",
        "place",
        ((ranked.regulars - ranked.place + 1) / ranked.regulars).alias("percentile"),
        try_divide(100 * ranked.slg, "league_slg").alias("slg_index"),
    )


def find_daily_home_run_leaders(
    log: DataFrame, games: DataFrame, max_rank: int = 5
) -> DataFrame:
    """Return the regular-season home run leaders as of each game date, whether or not they played that day.

    Totals never decrease, so a total outside the top ranks on the date it was reached cannot enter them later.
    This leaves only a few candidates per date, and only those are forward-filled.
    """
    lines = filter_to_stored_games(log, filter_regular_season(games))
    rank_order = [desc("hr"), "player_id"]
    running_totals = compute_season_to_date(
        lines.filter("hr > 0"), ["player_id"], ["hr"]
    )
    candidates = top_n_per_group(
        running_totals.withColumnRenamed("game_date", "reached_on"),
        ["reached_on"],
        rank_order,
        max_rank,
    )
    next_reached_on = lead("reached_on").over(
        Window.partitionBy(*PLAYER_SEASON_KEY).orderBy("reached_on")
    )
    year_end = make_date("season", lit(12), lit(31))
    intervals = candidates.withColumn(
        "until", coalesce(date_sub(next_reached_on, 1), year_end)
    )
    forward_filled = intervals.withColumn(
        "game_date", explode_date_range(intervals.reached_on, intervals.until)
    )
    game_date_totals = forward_filled.join(
        lines.select("game_date").distinct(), "game_date", "left_semi"
    )
    return top_n_per_group(
        game_date_totals, ["game_date"], rank_order, max_rank
    ).select("season", "game_date", "place", "player_id", "hr", "reached_on")


def batting_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each regular season's top ten batters in five categories. Ties can produce more than ten rows."""
    return rank_batters(
        *read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES, DIM_PLAYERS)
    )


def pitching_leaders_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each team's top three pitchers by ERA for every regular season."""
    return rank_pitchers_by_team(
        *read_tables(spark, data_dir, PITCHING_LOG, DIM_GAMES, DIM_PLAYERS, DIM_TEAMS)
    )


def batting_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slugging rank and percentile of every qualified batter within each season."""
    return compute_slugging_percentiles(
        *read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES)
    )


def home_run_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five home run hitters as of each regular-season game date."""
    return find_daily_home_run_leaders(
        *read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES)
    )

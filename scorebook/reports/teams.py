"""Team and venue reports: running totals, standings, pregame matchups and park factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    lit,
    nvl,
    try_divide,
    year,
)

from scorebook.functions.dates import season_of
from scorebook.functions.stats import (
    FULL_GAME_INNINGS,
    batting_average,
    earned_run_average,
    ip_from_tenths,
    ip_tenths,
    row_count,
    sum_columns,
    as_long,
)
from scorebook.operators.joins import lookup, union_all
from scorebook.operators.ranking import top_n_per_group, with_rank
from scorebook.operators.running import (
    compute_running_sums,
    before,
    compute_prior_totals,
)
from scorebook.operators.sequences import with_runs
from scorebook.schemas import (
    BATTING_LOG,
    DIM_GAMES,
    DIM_TEAMS,
    DIM_VENUES,
    PITCHING_LOG,
)
from scorebook.sources.scratch import checkpoint
from scorebook.sources.tables import read_tables
from scorebook.transforms.facts import filter_to_stored_games, filter_regular_season
from scorebook.transforms.results import (
    TEAM_SEASON_KEY,
    exclude_same_team_games,
    build_team_results,
)


def compute_running_team_totals(
    batting: DataFrame, pitching: DataFrame, games: DataFrame
) -> DataFrame:
    """Compute each team's season-to-date totals for every date it appears in the batting or pitching log."""
    team_game_key = ["team_id", "game_id", "game_date"]
    batting_cols = ["ab", "hits", "bb", "runs"]
    measures = [*batting_cols, "ip_tenths", "runs_allowed", "earned_runs"]
    pitching_cols = [
        ip_tenths().alias("ip_tenths"),
        col("runs").alias("runs_allowed"),
        "earned_runs",
    ]
    lines = union_all(
        [
            batting.select(*team_game_key, *batting_cols),
            pitching.select(*team_game_key, *pitching_cols),
        ]
    )
    game_totals = lines.groupBy(*team_game_key).agg(*sum_columns(*measures))

    # Count a game with lines on multiple dates only once, on the earliest date.
    first_date = F.min("game_date").over(
        Window.partitionBy("team_id", "game_id", year("game_date"))
    )
    flagged_games = game_totals.withColumn(
        "games_played", (col("game_date") == first_date).cast("int")
    )
    daily_totals = (
        filter_to_stored_games(flagged_games, games)
        .groupBy(*TEAM_SEASON_KEY, "game_date")
        .agg(*sum_columns("games_played", *measures))
    )
    running_totals = compute_running_sums(
        daily_totals, TEAM_SEASON_KEY, "game_date", ["games_played", *measures]
    )
    return running_totals.withColumn("ip", ip_from_tenths()).select(
        "team_id",
        "season",
        "game_date",
        "games_played",
        *batting_cols,
        "ip",
        "runs_allowed",
        "earned_runs",
        batting_average().alias("bat_avg"),
        earned_run_average().alias("era"),
    )


def compute_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each team's regular-season record, wins in its last 10 games, longest win streak and rank."""
    run_cols = ["runs_scored", "runs_allowed"]
    results = build_team_results(filter_regular_season(games)).select(
        *TEAM_SEASON_KEY, "game_date", "game_id", *run_cols
    )
    scored, allowed = map(col, run_cols)
    outcomes = {
        "wins": scored > allowed,
        "losses": scored < allowed,
        "tied_games": scored == allowed,
    }

    streaks = (
        with_runs(results, TEAM_SEASON_KEY, ["game_date", "game_id"], outcomes["wins"])
        .groupBy(*TEAM_SEASON_KEY, "run_no")
        .agg(
            *(count_if(condition).alias(name) for name, condition in outcomes.items()),
            *sum_columns(*run_cols),
        )
    )
    season_records = streaks.groupBy(*TEAM_SEASON_KEY).agg(
        *sum_columns(*outcomes, *run_cols), F.max("wins").alias("longest_win_streak")
    )
    last_ten = top_n_per_group(
        results, TEAM_SEASON_KEY, [desc("game_date"), desc("game_id")], 10
    )
    recent_wins = last_ten.groupBy(*TEAM_SEASON_KEY).agg(
        count_if(outcomes["wins"]).alias("wins_last_10")
    )

    win_pct = try_divide("wins", col("wins") + col("losses"))
    standings = season_records.join(recent_wins, TEAM_SEASON_KEY).withColumns(
        {"win_pct": win_pct, "merit": nvl(win_pct, lit(-1.0))}
    )
    return (
        with_rank(checkpoint(standings), ["season"], "merit")
        .join(teams, "team_id", "left")
        .select(
            *TEAM_SEASON_KEY,
            "team_name",
            *outcomes,
            *run_cols,
            "win_pct",
            "wins_last_10",
            "longest_win_streak",
            "place",
        )
    )


def build_matchup_sheet(games: DataFrame) -> DataFrame:
    """Return both teams' season-to-date and head-to-head records per game, using strictly earlier dates."""
    results = build_team_results(games).withColumns(
        {"games": lit(1), "wins": (col("margin") > 0).cast("int")}
    )
    record_cols = ["games", "wins", "margin"]
    previous_game_date = F.max("game_date").over(
        before(Window.partitionBy(*TEAM_SEASON_KEY).orderBy("game_date"))
    )
    pregame_stats = compute_prior_totals(
        results, TEAM_SEASON_KEY, record_cols
    ).withColumn("rest_days", datediff("game_date", previous_game_date) - 1)
    head_to_head = compute_prior_totals(
        results, ["team_id", "opponent_id"], ["games", "wins"]
    ).toDF("home_team_id", "away_team_id", "game_date", "meetings", "meetings_won")

    matchups = exclude_same_team_games(games).select(
        "game_id", "game_date", season_of(), "home_team_id", "away_team_id"
    )
    stat_cols = []
    for side in ("home", "away"):
        renames = {name: f"{side}_{name}" for name in (*record_cols, "rest_days")}
        side_stats = pregame_stats.withColumnsRenamed(
            {"team_id": f"{side}_team_id", **renames}
        )
        matchups = lookup(
            matchups, side_stats, [f"{side}_team_id", "season", "game_date"]
        )
        stat_cols += renames.values()
    matchups = lookup(
        matchups, head_to_head, ["home_team_id", "away_team_id", "game_date"]
    )
    return matchups.select("game_id", *stat_cols, "meetings", "meetings_won")


def compute_park_factors(
    games: DataFrame, venues: DataFrame, min_games: int = 10
) -> DataFrame:
    """Compare runs per full regular-season game at a team's home venue with its road games at all other venues."""
    full_games = exclude_same_team_games(filter_regular_season(games)).filter(
        col("innings") >= FULL_GAME_INNINGS
    )
    total_runs = F.sum(as_long("home_score") + col("away_score"))

    def aggregate_by_venue(team_col: str, prefix: str) -> DataFrame:
        grouped = full_games.groupBy("venue_id", col(team_col).alias("team_id"))
        return grouped.agg(
            row_count(f"{prefix}_games"), total_runs.alias(f"{prefix}_runs")
        )

    home_by_venue = aggregate_by_venue("home_team_id", "home").filter(
        col("home_games") >= min_games
    )
    away_by_venue = aggregate_by_venue("away_team_id", "visit")
    away_totals = away_by_venue.groupBy("team_id").agg(
        F.sum("visit_games").alias("away_games"), F.sum("visit_runs").alias("away_runs")
    )
    venue_totals = lookup(
        home_by_venue.join(away_by_venue, ["venue_id", "team_id"], "left"),
        away_totals,
        "team_id",
    ).fillna(0)

    road_games = col("away_games") - col("visit_games")
    home_scoring = col("home_runs") / col("home_games")
    road_scoring = try_divide(col("away_runs") - col("visit_runs"), road_games)
    return venue_totals.join(venues, "venue_id", "left").select(
        "venue_id",
        "team_id",
        "venue_name",
        "home_games",
        road_games.alias("road_games"),
        home_scoring.alias("home_scoring"),
        road_scoring.alias("road_scoring"),
        try_divide(home_scoring, road_scoring).alias("park_factor"),
    )


def team_season_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build season-to-date team totals and rates, using the same formulas as the player fact tables."""
    return compute_running_team_totals(
        *read_tables(spark, data_dir, BATTING_LOG, PITCHING_LOG, DIM_GAMES)
    )


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standings for every regular season."""
    return compute_standings(*read_tables(spark, data_dir, DIM_GAMES, DIM_TEAMS))


def pregame_matchup_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report team records, rest days and head-to-head history as of the day before each game."""
    return build_matchup_sheet(*read_tables(spark, data_dir, DIM_GAMES))


def park_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each venue raises or lowers scoring."""
    return compute_park_factors(*read_tables(spark, data_dir, DIM_GAMES, DIM_VENUES))

"""Unpivot stored games into per-team results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from scorebook.functions.dates import season_of
from scorebook.functions.stats import as_long

TEAM_SEASON_KEY = ["season", "team_id"]


def exclude_same_team_games(games: DataFrame) -> DataFrame:
    """Keep games between two different teams. The placeholder ID for guest teams can appear on both sides."""
    return games.filter(col("home_team_id") != col("away_team_id"))


def build_team_results(games: DataFrame) -> DataFrame:
    """Return two rows per game between different teams: team, opponent, runs scored and allowed, and ``margin``."""

    def build_result_struct(side: str, opponent_side: str) -> Column:
        return struct(
            col(f"{side}_team_id").alias("team_id"),
            col(f"{opponent_side}_team_id").alias("opponent_id"),
            col(f"{side}_score").alias("runs_scored"),
            col(f"{opponent_side}_score").alias("runs_allowed"),
            (as_long(f"{side}_score") - col(f"{opponent_side}_score")).alias("margin"),
        )

    team_results = inline(
        array(build_result_struct("home", "away"), build_result_struct("away", "home"))
    )
    return exclude_same_team_games(games).select(
        "game_id", "game_date", season_of(), team_results
    )

"""Transform schedule records into game, team and venue rows.

Every candidate row has a ``reason`` column holding its reject reason, or null if the row is valid.
"""

from __future__ import annotations

from datetime import date
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from scorebook.functions.codes import game_type_id
from scorebook.functions.parsing import read_count, read_date
from scorebook.functions.rules import first_violation, longer_than
from scorebook.operators.joins import lookup
from scorebook.operators.latest import greatest_per_key, get_latest_fetch
from scorebook.schemas import TEAM_NAME_WIDTH, VENUE_NAME_WIDTH

# Required schedule fields mapped to their target columns, in validation order.
REQUIRED_FIELDS = {
    "game_type": "game_type_id",
    "game_date": "game_date",
    "home_id": "home_team_id",
    "away_id": "away_team_id",
    "home_score": "home_score",
    "away_score": "away_score",
    "current_inning": "innings",
    "venue_id": "venue_id",
}

_SOURCE_COLUMNS = ("game_id", "fetched_at", "precedence")


def filter_valid(candidates: DataFrame) -> DataFrame:
    return candidates.filter(col("reason").isNull())


def parse_schedule(schedule: DataFrame) -> DataFrame:
    """Parse schedule records into typed game rows, keeping team and venue names and the fetch time.

    When games disagree on a team or venue name, the one with the highest ``precedence`` is used.
    """
    games = schedule.select(
        "game_id",
        col("home_id").alias("home_team_id"),
        col("away_id").alias("away_team_id"),
        read_count("home_score").alias("home_score"),
        read_count("away_score").alias("away_score"),
        game_type_id("game_type").alias("game_type_id"),
        read_date("game_date").alias("game_date"),
        read_count("current_inning").alias("innings"),
        "venue_id",
        "home_name",
        "away_name",
        "venue_name",
        "fetched_at",
    )
    null_checks = {
        field: col(column).isNull() for field, column in REQUIRED_FIELDS.items()
    }
    precedence = struct("game_date", "fetched_at", "game_id")
    return games.withColumns(
        {"precedence": precedence, "reason": first_violation(null_checks)}
    )


def get_latest_games(schedule: DataFrame) -> DataFrame:
    """Parse the latest record for each game, with no fallback to an older record if it is invalid."""
    return parse_schedule(get_latest_fetch(schedule, "game_id"))


def find_game_ids_in_date_range(
    schedule: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the IDs of games with any record in the date range, not only the latest record.

    Dates are stored as strings, so the range's common prefix is pushed down as a scan filter.
    """
    prefix_filter = col("game_date").contains(
        commonprefix([start_date.isoformat(), end_date.isoformat()])
    )
    return (
        schedule.filter(
            prefix_filter & read_date("game_date").between(start_date, end_date)
        )
        .select("game_id")
        .distinct()
    )


def with_boxscore_flag(games: DataFrame, boxscores: DataFrame) -> DataFrame:
    """Add ``has_boxscore``. Nothing is loaded for a game without a box score, including its teams."""
    boxscore_flags = (
        boxscores.select("game_id").distinct().withColumn("has_boxscore", lit(True))
    )
    return games.join(boxscore_flags, "game_id", "left").fillna({"has_boxscore": False})


def get_games_with_boxscores(schedule: DataFrame, boxscores: DataFrame) -> DataFrame:
    """Return the latest record for each game that has a box score."""
    return get_latest_games(schedule).join(
        boxscores.select("game_id").distinct(), "game_id", "left_semi"
    )


def filter_by_games(df: DataFrame, games: DataFrame) -> DataFrame:
    """Filter a stored table to the given games.

    Game IDs mostly increase over time, so the ID range filter lets the scan skip files from other seasons.
    """
    game_ids = games.select("game_id")
    in_range = col("game_id").between(
        game_ids.agg(F.min("game_id")).scalar(), game_ids.agg(F.max("game_id")).scalar()
    )
    return lookup(df.filter(in_range), game_ids.distinct(), "game_id", "left_semi")


def extract_team_candidates(games: DataFrame) -> DataFrame:
    """Extract and validate the home and away teams of each game."""

    def build_team_struct(prefix: str, is_home: int) -> Column:
        return struct(
            lit(is_home).alias("is_home"),
            col(f"{prefix}_team_id").alias("team_id"),
            col(f"{prefix}_name").alias("team_name"),
        )

    rules = {
        "null_id": col("team_id").isNull(),
        "null_name": col("team_name").isNull(),
        "long_name": longer_than("team_name", TEAM_NAME_WIDTH),
    }
    candidates = games.select(
        *_SOURCE_COLUMNS,
        inline(array(build_team_struct("home", 1), build_team_struct("away", 0))),
    )
    return candidates.withColumn("reason", first_violation(rules))


def extract_venue_candidates(games: DataFrame) -> DataFrame:
    """Extract and validate the venue of each game. A null name is allowed."""
    rules = {
        "null_id": col("venue_id").isNull(),
        "long_name": longer_than("venue_name", VENUE_NAME_WIDTH),
    }
    return games.select(
        *_SOURCE_COLUMNS,
        "venue_id",
        "venue_name",
        first_violation(rules).alias("reason"),
    )


def build_team_rows(games: DataFrame, load_date: date) -> DataFrame:
    """Build one row per team, stamped with the load date. Within a game, the away name takes precedence."""
    teams = greatest_per_key(
        filter_valid(extract_team_candidates(games)),
        ["team_id"],
        ["precedence", -col("is_home")],
    )
    return teams.withColumn("modified", lit(load_date))


def build_venue_rows(games: DataFrame) -> DataFrame:
    return greatest_per_key(
        filter_valid(extract_venue_candidates(games)), ["venue_id"], ["precedence"]
    )

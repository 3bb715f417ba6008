"""Flatten nested box scores into typed batting and pitching lines.

A box score contains four arrays, called sides. The first element of each is always treated as a header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from scorebook.functions.parsing import parse_as
from scorebook.functions.rules import first_violation, longer_than
from scorebook.functions.stats import all_not_null
from scorebook.operators.joins import lookup, prefilter_by_keys
from scorebook.operators.latest import get_latest_fetch
from scorebook.operators.partitions import has_small_input, choose_task_count
from scorebook.schemas import BOXSCORE_FEED, POSITION_WIDTH
from scorebook.transforms.roles import Role

FETCH_KEY = ("game_id", "fetched_at")
GAME_CONTEXT_COLUMNS = ("game_date", "home_team_id", "away_team_id")
# Approximate size of one box score, with all stats as strings, measured in log lines.
_LINES_PER_BOXSCORE = 100
_MAX_SLICE_LENGTH = 2**31 - 2
_SIDE_COLUMNS = tuple(name for name in BOXSCORE_FEED.columns if name not in FETCH_KEY)


def without_header(side: Column) -> Column:
    """Drop a side's header element. A null side yields an empty array."""
    return coalesce(F.slice(side, 2, _MAX_SLICE_LENGTH), array())


def select_role_columns(boxscores: DataFrame, role: Role) -> DataFrame:
    """Drop the other role's arrays to reduce shuffle size."""
    return boxscores.select(*FETCH_KEY, role.home_list, role.away_list)


def deduplicate_fetches(boxscores: DataFrame) -> DataFrame:
    return boxscores.dropDuplicates(list(FETCH_KEY))


def with_game_context(
    boxscores: DataFrame, games: DataFrame, max_games: int | None = None
) -> DataFrame:
    """Inner join box scores to their game's date and teams. ``max_games`` bounds the game count, if known."""
    return lookup(
        boxscores,
        games.select("game_id", *GAME_CONTEXT_COLUMNS),
        "game_id",
        "inner",
        max_games,
    )


def estimate_boxscore_partitions(fetches: DataFrame) -> int:
    """Count ``fetches`` (one row per box score) to choose a partition count for the box scores or their lines."""
    return choose_task_count(
        fetches.sparkSession, fetches.count() * _LINES_PER_BOXSCORE
    )


def get_latest_boxscores(boxscores: DataFrame, games: DataFrame) -> DataFrame:
    """Return the latest box score for each given game, with the game's date and teams.

    For large feeds, the latest fetch times are computed first so most older fetches are dropped at scan time, without
    a sort. The remaining rows are repartitioned to keep partitions small, including when cached.
    """
    if not has_small_input(boxscores):
        latest_keys = boxscores.groupBy("game_id").agg(
            F.max("fetched_at").alias("fetched_at")
        )
        boxscores = prefilter_by_keys(boxscores, latest_keys).repartition(
            estimate_boxscore_partitions(latest_keys), "game_id"
        )
    return get_latest_fetch(boxscores, "game_id").join(
        games.select("game_id", *GAME_CONTEXT_COLUMNS), "game_id"
    )


def explode_sides(boxscores: DataFrame, role: Role) -> DataFrame:
    """Explode each box score into a home and an away row, with ``is_home`` and ``side`` columns."""
    sides = array(
        struct(lit(1).alias("is_home"), col(role.home_list).alias("side")),
        struct(lit(0).alias("is_home"), col(role.away_list).alias("side")),
    )
    return boxscores.select("*", inline(sides)).drop(*_SIDE_COLUMNS)


def explode_lines(boxscores: DataFrame, role: Role) -> DataFrame:
    """Explode box scores to one row per line, with ``is_home``, a 1-based ``line_no`` and the raw ``line``."""
    exploded = explode_sides(boxscores, role).select(
        "*", posexplode("side").alias("line_no", "line")
    )
    return exploded.drop("side").filter(col("line_no") > 0)


def _parse_fields(role: Role) -> dict[str, Column]:
    return {
        field.log: (
            parse_as(f"line.{field.feed}", field.kind)
            if field.is_stat
            else col(f"line.{field.feed}")
        )
        for field in role.fields
    }


def parse_lines(boxscores: DataFrame, role: Role) -> DataFrame:
    """Return one row per line, with fields renamed and parsed to match the log schema."""
    return explode_lines(boxscores, role).withColumns(_parse_fields(role)).drop("line")


def line_reject_reason(line: Column, role: Role) -> Column:
    """Return a line's reject reason, or null if it is valid. Requires the game context columns."""
    rules = {
        "null_player": line["person_id"].isNull(),
        "no_context": ~all_not_null(*GAME_CONTEXT_COLUMNS),
    }
    if "field_position" in role.log.columns:
        rules["long_position"] = longer_than(line["field_position"], POSITION_WIDTH)
    return first_violation(rules)


def build_log_lines(boxscores: DataFrame, role: Role) -> DataFrame:
    """Convert box scores with game context into log rows, each with a reject ``reason`` (null if valid)."""
    is_home = col("is_home") == 1
    home_team_id = col("home_team_id")
    away_team_id = col("away_team_id")
    context_columns = {
        "team_id": when(is_home, home_team_id).otherwise(away_team_id),
        "opposing_team_id": when(is_home, away_team_id).otherwise(home_team_id),
        "reason": line_reject_reason(col("line"), role),
    }
    return (
        explode_lines(boxscores, role)
        .withColumns(_parse_fields(role) | context_columns)
        .drop("line")
    )


def deduplicate_player_lines(lines: DataFrame) -> DataFrame:
    """Given one box score per game, keep each player's first line: home before away, then list order."""
    window = Window.partitionBy("game_id", "player_id").orderBy(
        desc("is_home"), "line_no"
    )
    ranked = lines.dropna(subset="player_id").withColumn(
        "turn", row_number().over(window)
    )
    return ranked.filter(col("turn") == 1).drop("turn")

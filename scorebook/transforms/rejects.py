"""Conform rejected records of any type to the rejects table schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from scorebook.operators.joins import join_stored, lookup, union_all
from scorebook.schemas import DIM_GAMES, DIM_TEAMS, DIM_VENUES, REJECTS, Table
from scorebook.transforms.games import extract_team_candidates, extract_venue_candidates


def extract_rejects(candidates: DataFrame, table: Table) -> DataFrame:
    """Return a table's candidates that have a reject ``reason``, filling missing key columns with nulls."""
    rejected = candidates.filter(col("reason").isNotNull()).withColumn(
        "table_name", lit(table.name)
    )
    available_columns = set(rejected.columns)
    return rejected.selectExpr(
        *(
            (
                name
                if name in available_columns
                else f"CAST(NULL AS {data_type}) AS {name}"
            )
            for name, data_type in REJECTS.columns.items()
        )
    )


def get_schedule_rejects(games: DataFrame) -> DataFrame:
    """Return the rejected games, teams and venues. ``games`` must have a ``has_boxscore`` column."""
    games_with_boxscores = games.filter("has_boxscore")
    game_reason = when(col("has_boxscore"), col("reason")).otherwise("no_boxscore")
    return union_all(
        [
            extract_rejects(games.withColumn("reason", game_reason), DIM_GAMES),
            extract_rejects(extract_team_candidates(games_with_boxscores), DIM_TEAMS),
            extract_rejects(extract_venue_candidates(games_with_boxscores), DIM_VENUES),
        ]
    )


def get_unscheduled_rejects(boxscores: DataFrame, games: DataFrame) -> DataFrame:
    """Return one reject for each game that has a box score but no schedule record."""
    unmatched_ids = lookup(
        boxscores.select("game_id").distinct(), games, "game_id", "left_anti"
    )
    return extract_rejects(
        unmatched_ids.withColumn("reason", lit("no_schedule")), DIM_GAMES
    )


def filter_new_rejects(rejects: DataFrame, existing_rejects: DataFrame) -> DataFrame:
    """Return the rejects not yet stored. Matching ignores ``reason``, so each record keeps its original reason."""
    record_key = struct(*(name for name in REJECTS.columns if name != "reason")).alias(
        "record"
    )
    return join_stored(
        rejects.select("*", record_key),
        existing_rejects.select(record_key),
        ["record"],
        "left_anti",
    ).drop("record")

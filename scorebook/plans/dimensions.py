"""Upsert games, teams, venues and players into their Type 1 dimensions (no history is kept)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators.execution import cached, measured, run_concurrently
from scorebook.operators.joins import KeySet
from scorebook.operators.latest import get_latest_fetch
from scorebook.plans.quarantine import record_rejects
from scorebook.schemas import (
    BOXSCORE_FEED,
    DIM_GAMES,
    DIM_PLAYERS,
    DIM_TEAMS,
    DIM_VENUES,
    PROFILE_FEED,
    SCHEDULE_FEED,
    Table,
)
from scorebook.sources.tables import read_tables, create_scratch_warehouse
from scorebook.sources.warehouse import Warehouse
from scorebook.transforms.games import (
    get_games_with_boxscores,
    filter_valid,
    extract_team_candidates,
    build_team_rows,
    extract_venue_candidates,
    build_venue_rows,
)
from scorebook.transforms.players import (
    appearances,
    latest_profiles,
    player_lists,
    with_team_ids,
)
from scorebook.transforms.rejects import extract_rejects


def merge_dimension(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame,
    candidates: DataFrame,
    keys: KeySet | None = None,
) -> DataFrame:
    """Upsert rows and record rejected candidates in one transaction, then return the updated table."""
    with warehouse.change("merge") as txn:
        run_concurrently(
            warehouse.spark,
            lambda: txn.merge(table, updates, keys),
            lambda: record_rejects(txn, extract_rejects(candidates, table)),
        )
    return warehouse.read(table)


def _read_fetched_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_games_with_boxscores(
        *read_tables(spark, data_dir, SCHEDULE_FEED, BOXSCORE_FEED)
    )


def upsert_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record of every game with a box score and return the game dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_GAMES)
    with measured(
        _read_fetched_games(spark, data_dir), *KeySet.measures("game_id")
    ) as (games, *metrics):
        return merge_dimension(
            warehouse,
            DIM_GAMES,
            filter_valid(games),
            games,
            KeySet(games.select("game_id"), *metrics),
        )


def upsert_teams(
    spark: SparkSession, data_dir: str, load_date: date = date(2025, 7, 31)
) -> DataFrame:
    """Upsert both teams of every fetched game, stamped with the load date, and return the team dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_TEAMS)
    with cached(_read_fetched_games(spark, data_dir)) as games:
        return merge_dimension(
            warehouse,
            DIM_TEAMS,
            build_team_rows(games, load_date),
            extract_team_candidates(games),
        )


def upsert_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the venue of every fetched game and return the venue dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_VENUES)
    with cached(_read_fetched_games(spark, data_dir)) as games:
        return merge_dimension(
            warehouse,
            DIM_VENUES,
            build_venue_rows(games),
            extract_venue_candidates(games),
        )


def merge_players(
    warehouse: Warehouse, schedule: DataFrame, boxscores: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Upsert the latest profile of each player in a scheduled game's latest box score and return the dimension."""
    latest_boxscores = get_latest_fetch(player_lists(boxscores), "game_id")
    player_appearances = appearances(
        latest_boxscores.join(
            schedule.select("game_id").distinct(), "game_id", "left_semi"
        )
    )
    with cached(latest_profiles(profiles, player_appearances)) as players:
        updates = with_team_ids(filter_valid(players), warehouse.read(DIM_TEAMS))
        return merge_dimension(warehouse, DIM_PLAYERS, updates, players)


def load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the players in each scheduled game's latest box score and return the player dimension."""
    feeds = read_tables(spark, data_dir, SCHEDULE_FEED, BOXSCORE_FEED, PROFILE_FEED)
    return merge_players(
        create_scratch_warehouse(spark, data_dir, DIM_TEAMS, DIM_PLAYERS), *feeds
    )

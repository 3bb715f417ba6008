"""Upsert individual fetches, which may arrive out of order, into the game and player dimensions.

Each dimension gains a ``fetched_at`` column, so that a late-arriving older fetch cannot overwrite a newer one.
A batch rewrites only the folders that contain its keys: a few recent months of games, or its players' buckets.
After every batch the files hold one row per id, so readers do not need to deduplicate.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.operators.execution import measured, run_concurrently
from scorebook.operators.joins import KeySet
from scorebook.operators.latest import get_latest_fetch
from scorebook.plans.facts import is_current, refresh_fact_after_load
from scorebook.plans.quarantine import record_rejects
from scorebook.schemas import (
    DIM_GAMES,
    DIM_PLAYERS,
    DIM_TEAMS,
    PROFILE_FEED,
    SCHEDULE_FEED,
    Table,
)
from scorebook.sources.tables import read_table, create_scratch_warehouse
from scorebook.sources.warehouse import Transaction, Warehouse
from scorebook.streaming.replay import BATCHES, replay
from scorebook.streaming.sinks import start_changes
from scorebook.transforms.games import parse_schedule, filter_valid
from scorebook.transforms.players import read_profiles, with_team_ids
from scorebook.transforms.rejects import extract_rejects
from scorebook.transforms.roles import ROLES

LIVE_GAMES = DIM_GAMES.with_columns(fetched_at="timestamp")
LIVE_PLAYERS = DIM_PLAYERS.with_columns(fetched_at="timestamp")


def upsert_if_newer(
    txn: Transaction,
    table: Table,
    source_df: DataFrame,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> KeySet:
    """Upsert the latest valid record per key if it is new or newer than the stored row, and record the rejects.

    ``enrich`` adds lookup columns, and is applied only to the rows being upserted. Returns the ids in ``source_df``.
    """
    (key,) = table.key
    txn.declare(table)
    ids = KeySet.of(source_df, key)
    stored_times = ids.narrow(
        txn.read(table).selectExpr(key, "fetched_at AS stored_at")
    )
    latest_df = get_latest_fetch(filter_valid(source_df), key).join(
        stored_times, key, "left"
    )

    def merge_updates() -> None:
        with measured(
            latest_df.filter("stored_at IS NULL OR stored_at < fetched_at"),
            F.count("*"),
        ) as (updates, count):
            if count:
                txn.merge(table, enrich(updates) if enrich else updates, ids)

    run_concurrently(
        txn.spark,
        merge_updates,
        lambda: record_rejects(txn, extract_rejects(source_df, table).distinct()),
    )
    return ids


def start_live_scores(
    schedule: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start upserting a stream of schedule records into the game dimension, without waiting for box scores.

    Stored stat lines count toward the facts once their game is accepted, so up-to-date fact tables are refreshed too.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        game_ids = upsert_if_newer(txn, LIVE_GAMES, parse_schedule(batch_df))
        current_roles = [role for role in ROLES if is_current(txn.base, role)]
        run_concurrently(
            txn.spark,
            *(
                partial(refresh_fact_after_load, txn, role, game_ids)
                for role in current_roles
            ),
        )

    return start_changes(schedule, warehouse, "live_scores", process_batch, every)


def start_player_upserts(
    profiles: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start upserting a stream of profiles into the player dimension, including players with no appearances."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        add_team_ids = partial(with_team_ids, teams=txn.read(DIM_TEAMS))
        upsert_if_newer(txn, LIVE_PLAYERS, read_profiles(batch_df), add_team_ids)

    return start_changes(profiles, warehouse, "player_upserts", process_batch, every)


def stream_live_scores(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Replay the schedule feed and return the updated game dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_GAMES)
    start_live_scores(
        replay(read_table(spark, data_dir, SCHEDULE_FEED), batches), warehouse
    ).awaitTermination()
    return warehouse.read(DIM_GAMES)


def stream_player_upserts(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Replay the profile feed and return the updated player dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_PLAYERS, DIM_TEAMS)
    start_player_upserts(
        replay(read_table(spark, data_dir, PROFILE_FEED), batches), warehouse
    ).awaitTermination()
    return warehouse.read(DIM_PLAYERS)

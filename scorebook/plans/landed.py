"""Load landed files end to end: into the feed tables, dimensions, logs and both fact tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from scorebook.functions.stats import row_count
from scorebook.operators.execution import run_concurrently
from scorebook.operators.joins import KeySet, lookup, union_all
from scorebook.plans.facts import refresh_fact, mark_still_current
from scorebook.plans.ingest import ingest_landing
from scorebook.plans.loads import Feeds, store_feeds
from scorebook.schemas import DIM_GAMES, FEEDS, LANDED_LINES, LOADED_TABLES
from scorebook.sources.landing import restore_landing
from scorebook.sources.scratch import create_scratch_folder
from scorebook.sources.tables import read_table, create_scratch_warehouse
from scorebook.sources.warehouse import Transaction, Snapshot, Warehouse
from scorebook.transforms.facts import (
    PLAYER_SEASON_KEY,
    filter_to_stored_games,
    get_requested_seasons,
)
from scorebook.transforms.roles import BATTING, PITCHING, ROLES, Role


def _find_affected_seasons(
    snapshot: Snapshot, role: Role, game_ids: KeySet
) -> DataFrame:
    """Return the player-seasons with a line, from any load, in a given game that exists in the game dimension."""
    return get_requested_seasons(
        filter_to_stored_games(
            game_ids.narrow(snapshot.read(role.log)),
            game_ids.narrow(snapshot.read(DIM_GAMES)),
        )
    )


def _get_latest_season_rows(
    snapshot: Snapshot, role: Role, game_ids: KeySet, rate_col: str
) -> DataFrame:
    fact_rows = lookup(
        snapshot.read(role.fact),
        _find_affected_seasons(snapshot, role, game_ids),
        PLAYER_SEASON_KEY,
        "left_semi",
    )
    latest_values = (
        max_by(name, "game_date").alias(name)
        for name in ("game_date", "games_played", "hits", rate_col)
    )
    return fact_rows.groupBy(lit(role.name).alias("fact"), *PLAYER_SEASON_KEY).agg(
        *latest_values, row_count("fact_rows")
    )


def load_landing(warehouse: Warehouse, landing_dir: str, load_date: date) -> DataFrame:
    """Ingest landed files, load all games in the feed tables, and return the latest row per refreshed player-season.

    Corrupt lines are quarantined and invalid records go to the rejects table. Every player-season with an eligible
    line in a loaded game is fully recomputed, which also fixes errors left by earlier refreshes. Files are ingested
    once and the load is a single transaction, so reruns are idempotent, even after an interruption.
    """
    ingest_landing(warehouse, landing_dir)
    with warehouse.change("landed") as txn:
        feeds = Feeds(*(txn.read(feed.table) for feed in FEEDS))
        games = feeds.all_games()
        loaded_game_ids = KeySet.of(games.filter("has_boxscore"), "game_id")

        def refresh_affected_seasons(txn: Transaction, role: Role, _: KeySet) -> None:
            refresh_fact(txn, role, _find_affected_seasons(txn, role, loaded_game_ids))
            mark_still_current(txn, role)

        store_feeds(txn, feeds, games, load_date, refresh_affected_seasons)
    snapshot = warehouse.snapshot()
    latest_rows = union_all(
        [
            _get_latest_season_rows(snapshot, BATTING, loaded_game_ids, "ops"),
            _get_latest_season_rows(snapshot, PITCHING, loaded_game_ids, "era"),
        ]
    )
    return latest_rows.select(
        "fact",
        *PLAYER_SEASON_KEY,
        "game_date",
        "games_played",
        "hits",
        "ops",
        "era",
        "fact_rows",
    )


def load_landed_files(
    spark: SparkSession, data_dir: str, load_date: date | None = None
) -> DataFrame:
    """Restore the archived lines as files and load them into a scratch copy of the stored tables and facts."""
    landing_dir = create_scratch_folder(spark, "landing")
    archive = read_table(spark, data_dir, LANDED_LINES)
    run_concurrently(
        spark, *(partial(restore_landing, archive, landing_dir, feed) for feed in FEEDS)
    )
    warehouse = create_scratch_warehouse(
        spark, data_dir, *LOADED_TABLES, *(role.fact for role in ROLES)
    )
    return load_landing(warehouse, landing_dir, load_date or date.today())

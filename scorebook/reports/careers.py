"""Player history that the player dimension does not track: team stints and profile versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, max_by, nullif, struct

from scorebook.functions.stats import row_count
from scorebook.operators.sequences import with_runs
from scorebook.schemas import (
    BATTING_LOG,
    PITCHING_LOG,
    PROFILE_FEED,
    Table,
    columns_of_type,
)
from scorebook.sources.tables import read_tables, create_scratch_warehouse
from scorebook.sources.warehouse import Warehouse

PROFILE_HISTORY = Table(
    "profile_history",
    {
        **columns_of_type("bigint", "player_id", "version_no"),
        **columns_of_type("string", "current_team", "field_position"),
        "active": "boolean",
        **columns_of_type("timestamp", "valid_from", "valid_to"),
        "fetches": "bigint",
    },
    key=("player_id", "version_no"),
    sort_by=("player_id", "version_no"),
)


def find_team_stints(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Group each player's consecutive games for one team into stints. The batting log takes precedence on conflict."""
    join_keys = ["player_id", "game_id"]
    line_struct = struct("game_date", "team_id")
    joined = batting.select(*join_keys, line_struct.alias("batted")).join(
        pitching.select(*join_keys, line_struct.alias("pitched")), join_keys, "full"
    )
    appearances = joined.select(
        *join_keys,
        *(
            coalesce("batted", "pitched")[name].alias(name)
            for name in ("game_date", "team_id")
        ),
        *(col(role).isNotNull().alias(role) for role in ("batted", "pitched")),
    )
    runs = with_runs(
        appearances, ["player_id"], ["game_date", "game_id"], col("team_id")
    )
    return runs.groupBy("player_id", runs.run_no.alias("stint_no"), "team_id").agg(
        F.max(nullif("previous_value", "team_id")).alias("previous_team_id"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        row_count("games"),
        count_if("batted").alias("games_batted"),
        count_if("pitched").alias("games_pitched"),
    )


def build_profile_versions(profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's team, position and active flag, with validity periods."""
    tracked_columns = ["current_team", "field_position", "active"]
    fetches = profiles.select("player_id", "fetched_at", *tracked_columns).distinct()
    runs = with_runs(fetches, ["player_id"], ["fetched_at"], struct(*tracked_columns))
    return runs.groupBy(
        "player_id", runs.run_no.alias("version_no"), *tracked_columns
    ).agg(
        F.min("fetched_at").alias("valid_from"),
        max_by("next_order", "fetched_at").alias("valid_to"),
        row_count("fetches"),
    )


def store_profile_history(warehouse: Warehouse, profiles: DataFrame) -> None:
    with warehouse.change("history") as txn:
        txn.replace(PROFILE_HISTORY, build_profile_versions(profiles))


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's team stints from the logs, with date ranges and game counts by role."""
    return find_team_stints(*read_tables(spark, data_dir, BATTING_LOG, PITCHING_LOG))


def player_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each player's team, position and active flag."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    store_profile_history(warehouse, *read_tables(spark, data_dir, PROFILE_FEED))
    return warehouse.read(PROFILE_HISTORY)

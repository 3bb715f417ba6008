"""Record rows rejected during loads, and report the rows that a full load of the feeds would reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, substring_index, when

from scorebook.operators.execution import cached
from scorebook.operators.joins import union_all
from scorebook.schemas import (
    BOXSCORE_FEED,
    DIM_GAMES,
    DIM_VENUES,
    REJECTS,
    SCHEDULE_FEED,
)
from scorebook.sources.scratch import staged
from scorebook.sources.tables import read_tables, create_scratch_warehouse
from scorebook.sources.warehouse import Transaction
from scorebook.transforms.conflicts import validate_sides
from scorebook.transforms.games import get_latest_games, with_boxscore_flag
from scorebook.transforms.lines import get_latest_boxscores
from scorebook.transforms.rejects import (
    filter_new_rejects,
    extract_rejects,
    get_schedule_rejects,
    get_unscheduled_rejects,
)
from scorebook.transforms.roles import ROLES


def record_rejects(txn: Transaction, *rejects: DataFrame) -> None:
    """Append rejects to the rejects table, skipping any that are already recorded."""
    if not txn.stored(REJECTS).has_data:
        txn.append(REJECTS, union_all(rejects))
        return
    with staged(union_all(rejects), collect_set("table_name")) as (
        staged_rejects,
        table_names,
    ):
        if table_names:
            txn.append(
                REJECTS,
                filter_new_rejects(staged_rejects, txn.read(REJECTS, table_names)),
            )


def quarantine_schedule_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return every game, team and venue that a load would reject, with the first failure reason."""
    schedule, boxscores = read_tables(spark, data_dir, SCHEDULE_FEED, BOXSCORE_FEED)
    warehouse = create_scratch_warehouse(spark, data_dir)
    flagged_games = with_boxscore_flag(get_latest_games(schedule), boxscores)
    with warehouse.change("quarantine") as txn, cached(flagged_games) as games:
        record_rejects(
            txn, get_schedule_rejects(games), get_unscheduled_rejects(boxscores, games)
        )
    target = (
        when(col("table_name") == DIM_GAMES.name, "game")
        .when(col("table_name") == DIM_VENUES.name, "venue")
        .when(col("is_home") == 1, "home_team")
        .otherwise("away_team")
    )
    return warehouse.read(REJECTS).select("game_id", target.alias("target"), "reason")


def quarantine_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return every batting and pitching line that a load would reject, with the first failure reason."""
    schedule, boxscore_feed = read_tables(spark, data_dir, SCHEDULE_FEED, BOXSCORE_FEED)
    warehouse = create_scratch_warehouse(spark, data_dir, *(role.log for role in ROLES))
    latest_boxscores = get_latest_boxscores(boxscore_feed, get_latest_games(schedule))
    with warehouse.change("quarantine") as txn, cached(latest_boxscores) as boxscores:
        rejects = [
            extract_rejects(
                validate_sides(boxscores, role, txn.read(role.log)), role.log
            )
            for role in ROLES
        ]
        record_rejects(txn, *rejects)
    log_name = substring_index("table_name", "_", 1).alias("log_name")
    return warehouse.read(REJECTS).select(
        log_name, "game_id", "is_home", "line_no", "player_id", "reason"
    )

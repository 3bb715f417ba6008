"""Raise an alert when fetching stops mid-game, because loading the game would freeze its incomplete stat lines.

Each game's fetches are sessionized into runs and stored in a table, from which the alerts are derived. The result
is therefore independent of arrival order: a fetch that is days late can still raise or clear an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, unix_micros
from pyspark.sql.streaming import StreamingQuery

from scorebook.functions.dates import HOUR, MICROS
from scorebook.functions.parsing import read_count
from scorebook.functions.stats import FULL_GAME_INNINGS
from scorebook.operators.joins import join_stored
from scorebook.schemas import SCHEDULE_FEED, SCHEDULE_STATUS, Table, columns_of_type
from scorebook.sources.tables import has_table, read_table, create_scratch_warehouse
from scorebook.sources.warehouse import Transaction, Warehouse
from scorebook.streaming.replay import BATCHES, replay
from scorebook.streaming.sessions import merge_sessions
from scorebook.streaming.sinks import start_changes

STALL_THRESHOLD_SECONDS = 6 * HOUR

FETCH_RUNS = Table(
    "fetch_runs",
    {
        "game_id": "bigint",
        **columns_of_type("timestamp", "first_at", "last_at"),
        "inning": "int",
    },
    key=("game_id", "first_at"),
    partition_by="last_at",
)


def record_fetches(txn: Transaction, schedule: DataFrame) -> None:
    """Merge schedule records into per-game fetch runs, keeping the inning from each run's last fetch."""
    time_bounds = (col("fetched_at").alias(name) for name in ("first_at", "last_at"))
    fetches = schedule.select(
        "game_id", *time_bounds, read_count("current_inning").alias("inning")
    )
    merge_sessions(
        txn,
        FETCH_RUNS,
        fetches,
        STALL_THRESHOLD_SECONDS,
        [max_by("inning", "last_at").alias("inning")],
    )


def find_stalled_games(runs: DataFrame, statuses: DataFrame | None = None) -> DataFrame:
    """Return the fetch runs that stalled before the ninth inning.

    A run is stalled if it ended more than ``STALL_THRESHOLD_SECONDS`` before the latest fetch of any game.
    If ``statuses`` is given, runs whose last fetch has a final status are excluded as shortened games.
    """
    last_micros = unix_micros("last_at")
    is_inactive = (
        runs.agg(F.max(last_micros)).scalar() - last_micros
        > STALL_THRESHOLD_SECONDS * MICROS
    )
    stalled_runs = runs.filter(
        is_inactive & runs.inning.between(1, FULL_GAME_INNINGS - 1)
    )
    if statuses is not None:
        final_fetches = (
            statuses.filter("status = 'final'")
            .selectExpr("game_id", "fetched_at AS last_at")
            .distinct()
        )
        stalled_runs = join_stored(
            stalled_runs, final_fetches, final_fetches.columns, "left_anti"
        )
    return stalled_runs.selectExpr(
        "game_id", "first_at AS first_fetch", "last_at AS last_fetch", "inning"
    )


def start_stall_alerts(
    schedule: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start merging a stream of schedule records into the fetch runs used by ``find_stalled_games``."""
    return start_changes(schedule, warehouse, "fetch_runs", record_fetches, every)


def get_current_alerts(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Return the active alerts, using the schedule statuses in ``data_dir`` if available."""
    spark = warehouse.spark
    statuses = (
        read_table(spark, data_dir, SCHEDULE_STATUS)
        if has_table(spark, data_dir, SCHEDULE_STATUS)
        else None
    )
    return find_stalled_games(warehouse.read(FETCH_RUNS), statuses)


def stream_stalled_games(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Replay the schedule feed in stored order, including late rows, and return the alerts active at the end."""
    fetches = read_table(spark, data_dir, SCHEDULE_FEED).select(
        "game_id", "fetched_at", "current_inning"
    )
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_stall_alerts(replay(fetches, batches), warehouse).awaitTermination()
    return get_current_alerts(warehouse, data_dir)

"""Sessionize refresh requests by player-season into a queue with one entry per burst."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.functions.dates import MINUTE
from scorebook.functions.stats import sum_columns
from scorebook.schemas import REFRESH_REQUESTS, Table, columns_of_type
from scorebook.sources.tables import read_table, create_scratch_warehouse
from scorebook.sources.warehouse import Transaction, Warehouse
from scorebook.streaming.replay import BATCHES, replay
from scorebook.streaming.sessions import merge_sessions
from scorebook.streaming.sinks import start_changes
from scorebook.transforms.facts import PLAYER_SEASON_KEY

SESSION_GAP_SECONDS = 30 * MINUTE

REFRESH_QUEUE = Table(
    "refresh_queue",
    {
        "player_id": "bigint",
        "season": "int",
        **columns_of_type("timestamp", "first_at", "last_at"),
        **columns_of_type("bigint", "requests", "first_request_id"),
    },
    key=("player_id", "season", "first_at"),
    partition_by="last_at",
)


def queue_requests(txn: Transaction, requests: DataFrame) -> None:
    """Merge a batch of requests into the stored bursts per player-season. A late request may bridge two bursts."""
    events = requests.dropna(subset=PLAYER_SEASON_KEY).selectExpr(
        *PLAYER_SEASON_KEY,
        "requested_at AS first_at",
        "requested_at AS last_at",
        "1L AS requests",
        "request_id AS first_request_id",
    )
    aggregates = [
        *sum_columns("requests"),
        F.min("first_request_id").alias("first_request_id"),
    ]
    merge_sessions(txn, REFRESH_QUEUE, events, SESSION_GAP_SECONDS, aggregates)


def start_refresh_queue(
    requests: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start queueing a stream of refresh requests. The queue's rows can be passed to ``refresh_fact`` as requests."""
    return start_changes(requests, warehouse, "refresh_queue", queue_requests, every)


def stream_refresh_bursts(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Replay the refresh requests and return the queue of bursts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_refresh_queue(
        replay(read_table(spark, data_dir, REFRESH_REQUESTS), batches), warehouse
    ).awaitTermination()
    return warehouse.read(REFRESH_QUEUE)

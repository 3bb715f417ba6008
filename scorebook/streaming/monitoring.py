"""Monitor the fetcher: hourly delivery counts, and schedule fetches with no matching box score."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scorebook.functions.dates import HOUR, MICROS, MINUTE, time_bucket
from scorebook.functions.stats import row_count, sum_columns
from scorebook.operators.execution import cached, run_concurrently
from scorebook.operators.joins import join_stored, lookup, union_all
from scorebook.operators.sequences import with_preceding_min
from scorebook.schemas import BOXSCORE, FEEDS, SCHEDULE, Feed, Table, columns_of_type
from scorebook.sources.tables import read_table, create_scratch_warehouse
from scorebook.sources.warehouse import Transaction, Warehouse
from scorebook.streaming.replay import BATCHES, replay
from scorebook.streaming.sinks import fold_into, start_changes, stored_around

MAX_WAIT_SECONDS = 10 * MINUTE

_FETCH_COLUMNS = {"feed": "string", "id": "bigint", "fetched_at": "timestamp"}

# Each job tracks the fetches it has processed in its own state table.
COUNTED_FETCHES = Table(
    "counted_fetches",
    _FETCH_COLUMNS,
    partition_by="fetched_at",
    sort_by=("fetched_at",),
)
PAIRED_FETCHES = Table(
    "paired_fetches", _FETCH_COLUMNS, partition_by="fetched_at", sort_by=("fetched_at",)
)

FEED_HEALTH = Table(
    "feed_health",
    {
        "feed": "string",
        "hour_start": "timestamp",
        **columns_of_type("bigint", "deliveries", "fetches", "repeats"),
        "last_fetch": "timestamp",
    },
    key=("feed", "hour_start"),
)

BOXSCORE_WAITS = Table(
    "boxscore_waits",
    {
        "game_id": "bigint",
        **columns_of_type("timestamp", "scheduled_at", "boxscore_at"),
        "wait_micros": "bigint",
    },
    key=("game_id", "scheduled_at"),
    partition_by="scheduled_at",
)


def to_deliveries(df: DataFrame, feed: Feed) -> DataFrame:
    """Project a feed's batch or streaming DataFrame to ``feed``, ``id`` and ``fetched_at``."""
    return df.select(
        lit(feed.name).alias("feed"), col(feed.id_column).alias("id"), "fetched_at"
    )


def count_deliveries(txn: Transaction, deliveries: DataFrame) -> None:
    """Add a batch to the hourly counts. Duplicates are aggregated before the shuffle, so a retry storm is one row."""
    with cached(
        deliveries.groupBy(*_FETCH_COLUMNS).agg(row_count("deliveries"))
    ) as batch_df:
        seen_fetches = stored_around(txn, COUNTED_FETCHES, batch_df).withColumn(
            "fetches", lit(0)
        )
        with cached(
            join_stored(batch_df, seen_fetches, list(_FETCH_COLUMNS)).fillna(
                {"fetches": 1}
            )
        ) as flagged_df:
            delivery_stats = flagged_df.withColumns(
                {
                    "hour_start": timestamp_seconds(
                        time_bucket("fetched_at", HOUR) * HOUR
                    ),
                    "repeats": flagged_df.deliveries - flagged_df.fetches,
                    "last_fetch": flagged_df.fetched_at,
                }
            )
            aggregates = [
                *sum_columns("deliveries", "fetches", "repeats"),
                F.max("last_fetch").alias("last_fetch"),
            ]
            run_concurrently(
                txn.spark,
                lambda: txn.append(COUNTED_FETCHES, flagged_df.filter("fetches = 1")),
                lambda: fold_into(txn, FEED_HEALTH, delivery_stats, aggregates),
            )


def compute_boxscore_waits(fetches: DataFrame) -> DataFrame:
    """Match each schedule fetch to the game's first box score fetched 0 to ``MAX_WAIT_SECONDS`` seconds later.

    A single pass over each game's fetches in descending time order finds the matches without a self-join.
    """
    is_boxscore = col("feed") == BOXSCORE.name
    descending_order = [desc("fetched_at"), is_boxscore.desc()]
    boxscore_at = when(is_boxscore, col("fetched_at"))
    matched_df = with_preceding_min(
        fetches, ["id"], descending_order, boxscore_at, "next_at"
    )
    wait_micros = unix_micros("next_at") - unix_micros("fetched_at")
    is_on_time = wait_micros <= MAX_WAIT_SECONDS * MICROS
    return matched_df.filter(~is_boxscore).select(
        matched_df.id.alias("game_id"),
        matched_df.fetched_at.alias("scheduled_at"),
        when(is_on_time, matched_df.next_at).alias("boxscore_at"),
        when(is_on_time, wait_micros).alias("wait_micros"),
    )


def pair_fetches(txn: Transaction, deliveries: DataFrame) -> None:
    """Match schedule fetches to box scores across a batch and the stored fetches close to it in time.

    An existing match can only be replaced by an earlier box score.
    """
    bucket = time_bucket("fetched_at", MAX_WAIT_SECONDS)
    with cached(
        deliveries.filter(col("feed").isin(SCHEDULE.name, BOXSCORE.name)).distinct()
    ) as batch_df:
        nearby_buckets = batch_df.select(
            "id", explode(sequence(bucket - 1, bucket + 1)).alias("slot")
        ).distinct()
        stored_df = stored_around(
            txn, PAIRED_FETCHES, batch_df, MAX_WAIT_SECONDS
        ).withColumn("slot", bucket)
        waits = compute_boxscore_waits(
            batch_df.unionByName(
                lookup(
                    stored_df, nearby_buckets, nearby_buckets.columns, "left_semi"
                ).drop("slot")
            )
        )
        aggregates = [
            F.min(name).alias(name) for name in ("boxscore_at", "wait_micros")
        ]
        run_concurrently(
            txn.spark,
            lambda: txn.append(PAIRED_FETCHES, batch_df),
            lambda: fold_into(txn, BOXSCORE_WAITS, waits, aggregates),
        )


def start_feed_health(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start counting fetches and duplicates per feed and UTC hour, from a union of ``to_deliveries`` streams."""
    return start_changes(deliveries, warehouse, "feed_health", count_deliveries, every)


def start_matching(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start matching schedule fetches to box scores, from a union of ``to_deliveries`` streams."""
    return start_changes(deliveries, warehouse, "matching", pair_fetches, every)


def _replay_deliveries(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed], batches: int
) -> DataFrame:
    delivery_dfs = [
        to_deliveries(read_table(spark, data_dir, feed.table), feed) for feed in feeds
    ]
    return union_all(
        run_concurrently(spark, *(partial(replay, df, batches) for df in delivery_dfs))
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Replay all three feeds and return the hourly counts used to detect outages and retry storms."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_feed_health(
        _replay_deliveries(spark, data_dir, FEEDS, batches), warehouse
    ).awaitTermination()
    return warehouse.read(FEED_HEALTH)


def stream_match_boxscores(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Replay both game feeds and return each schedule fetch with its box score time, or nulls if unmatched."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_matching(
        _replay_deliveries(spark, data_dir, (SCHEDULE, BOXSCORE), batches), warehouse
    ).awaitTermination()
    return warehouse.read(BOXSCORE_WAITS)

"""Ingest the landing folder: route each line to its feed or to quarantine, and record per-file statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from scorebook.functions.parsing import is_blank
from scorebook.functions.stats import sum_columns
from scorebook.operators.execution import cached, run_concurrently
from scorebook.schemas import LANDED_LINES, QUARANTINE, Table, columns_of_type
from scorebook.sources.landing import with_fetch_time
from scorebook.sources.tables import read_table, create_scratch_warehouse
from scorebook.sources.warehouse import Transaction, Warehouse
from scorebook.streaming.replay import BATCHES, replay
from scorebook.streaming.sinks import fold_into, start_changes

ROUTES = ("blank", "corrupt", "accepted")
_COUNT_COLUMNS = ("line_count", *(f"{route}_lines" for route in ROUTES))

ACCEPTED_LINES = Table(
    "accepted_lines",
    {**QUARANTINE.columns, "fetched_at": "timestamp"},
    partition_by="feed",
)

FILE_LEDGER = Table(
    "file_ledger",
    columns_of_type("string", "feed", "file_name")
    | columns_of_type("bigint", *_COUNT_COLUMNS)
    | columns_of_type("timestamp", "first_fetch", "last_fetch"),
    key=("feed", "file_name"),
    bucket_by="file_name",
)


def route_lines(txn: Transaction, lines: DataFrame) -> None:
    """Append valid lines, quarantine corrupt ones, and update the file ledger.

    A line is valid if it is a JSON object with an id and a fetch time. Other fields are not validated.
    """
    route = (
        when(is_blank("payload"), "blank")
        .when(col("fetched_at").isNull(), "corrupt")
        .otherwise("accepted")
    )
    with cached(with_fetch_time(lines).withColumn("route", route)) as routed_df:
        file_stats = routed_df.select(
            *FILE_LEDGER.key,
            lit(1).alias("line_count"),
            *(
                (routed_df.route == name).cast("int").alias(f"{name}_lines")
                for name in ROUTES
            ),
            routed_df.fetched_at.alias("first_fetch"),
            routed_df.fetched_at.alias("last_fetch"),
        )
        time_bounds = F.min("first_fetch").alias("first_fetch"), F.max(
            "last_fetch"
        ).alias("last_fetch")
        run_concurrently(
            txn.spark,
            lambda: txn.append(
                ACCEPTED_LINES, routed_df.filter(routed_df.route == "accepted")
            ),
            lambda: txn.append(
                QUARANTINE, routed_df.filter(routed_df.route == "corrupt")
            ),
            lambda: fold_into(
                txn,
                FILE_LEDGER,
                file_stats,
                [*sum_columns(*_COUNT_COLUMNS), *time_bounds],
            ),
        )


def start_routing(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start routing a stream of ``feed``, ``file_name`` and ``payload`` rows. A file may span several batches."""
    return start_changes(lines, warehouse, "routing", route_lines, every)


def stream_landed_files(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Replay the landed lines and return the file ledger."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_routing(
        replay(read_table(spark, data_dir, LANDED_LINES), batches), warehouse
    ).awaitTermination()
    return warehouse.read(FILE_LEDGER)

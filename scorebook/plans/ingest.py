"""Ingest landed JSON Lines files into the feed tables and quarantine corrupt lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_size, col, concat, when, zeroifnull

from scorebook.functions.parsing import is_blank, read_count, read_date
from scorebook.operators.execution import cached, run_concurrently
from scorebook.operators.joins import union_all
from scorebook.schemas import (
    BOXSCORE,
    DATED_SCHEDULE,
    FEEDS,
    LANDED_LINES,
    PROFILE,
    QUARANTINE,
    SCHEDULE,
    Feed,
)
from scorebook.sources.files import Folder
from scorebook.sources.landing import landed_lines, restore_landing, with_record
from scorebook.sources.scratch import create_scratch_folder
from scorebook.sources.tables import read_table, create_scratch_warehouse
from scorebook.sources.warehouse import Transaction, Warehouse
from scorebook.streaming.sinks import start_changes
from scorebook.transforms.lines import without_header
from scorebook.transforms.roles import BATTING, PITCHING, ROLES, Role


def store_records(txn: Transaction, records: DataFrame, feed: Feed) -> None:
    """Append records to a feed's table.

    Loads filter the schedule by game date, so the date is parsed once here and used for partitioning. Records with an
    unparseable date get their own partition. An existing unpartitioned schedule is rewritten with this layout.
    """
    if feed is not SCHEDULE:
        txn.append(feed.table, records)
    elif txn.stored(DATED_SCHEDULE).table.partition_by == DATED_SCHEDULE.partition_by:
        txn.append(
            DATED_SCHEDULE, records.withColumn("game_day", read_date("game_date"))
        )
    else:
        all_records = txn.read(feed.table).unionByName(records)
        txn.replace(
            DATED_SCHEDULE, all_records.withColumn("game_day", read_date("game_date"))
        )


def store_lines(txn: Transaction, lines: DataFrame, feed: Feed) -> None:
    """Append valid lines to the feed's table, quarantine corrupt lines and drop blank ones."""
    records = with_record(lines.filter(~is_blank("payload")), feed)
    with cached(
        records.withColumn("payload", when(records.record.isNull(), records.payload))
    ) as parsed:
        run_concurrently(
            txn.spark,
            lambda: store_records(
                txn, parsed.dropna(subset="record").select("record.*"), feed
            ),
            lambda: txn.append(QUARANTINE, parsed.dropna(subset="payload")),
        )


def ingest_files(warehouse: Warehouse, landing_dir: str, feed: Feed) -> None:
    """Ingest the feed's files that have landed since the last call. Files must not be modified after landing.

    Runs as a streaming query that stops once it has caught up, so that Spark tracks which files were processed.
    """
    lines = landed_lines(warehouse.spark, landing_dir, feed, warehouse.spark.readStream)
    start_changes(
        lines, warehouse, f"ingest_{feed.name}", partial(store_lines, feed=feed)
    ).awaitTermination()


def ingest_landing(warehouse: Warehouse, landing_dir: str) -> None:
    """Ingest every feed that has a subdirectory in the landing directory."""
    for feed in FEEDS:
        if Folder(warehouse.spark, landing_dir).exists(feed.name):
            ingest_files(warehouse, landing_dir, feed)


def _ingest_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Restore and ingest archived lines. Return the stored records, plus corrupt lines in ``corrupt_text``."""
    landing_dir = create_scratch_folder(spark, "landing")
    restore_landing(read_table(spark, data_dir, LANDED_LINES), landing_dir, feed)
    warehouse = create_scratch_warehouse(spark, data_dir)
    ingest_files(warehouse, landing_dir, feed)
    corrupt_lines = warehouse.read(QUARANTINE).select(
        col("payload").alias("corrupt_text")
    )
    return union_all(
        [warehouse.read(feed.table).select(*feed.table.columns), corrupt_lines]
    )


def ingest_schedule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest schedule files and return one row per line: the parsed record, or the raw text if corrupt."""
    return _ingest_archive(spark, data_dir, SCHEDULE)


def ingest_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest profile files and return one row per line: the parsed record, or the raw text if corrupt."""
    return _ingest_archive(spark, data_dir, PROFILE)


def ingest_boxscore_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest box scores and return one row for each: list sizes, hits and pitches, or the raw text if corrupt."""

    def sum_stat(role: Role, field: str) -> Column:
        raw_values = concat(
            *(
                without_header(col(name)[field])
                for name in (role.home_list, role.away_list)
            )
        )
        initial_value = when(col("corrupt_text").isNull(), 0).cast("bigint")
        return aggregate(
            raw_values, initial_value, lambda acc, x: acc + zeroifnull(read_count(x))
        )

    return _ingest_archive(spark, data_dir, BOXSCORE).select(
        "game_id",
        "fetched_at",
        *(
            array_size(name).alias(name)
            for role in ROLES
            for name in (role.home_list, role.away_list)
        ),
        sum_stat(BATTING, "h").alias("hits"),
        sum_stat(PITCHING, "p").alias("pitches"),
        "corrupt_text",
    )

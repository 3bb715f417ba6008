"""Rewrite stored tables for compaction or schema migration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from scorebook.functions.dates import season_of
from scorebook.functions.stats import outs, row_count, sum_columns
from scorebook.operators.execution import run_concurrently
from scorebook.operators.joins import union_all
from scorebook.plans.facts import mark_still_current
from scorebook.plans.setup import import_tables
from scorebook.schemas import DIM_GAMES, PITCHING_LOG, Table
from scorebook.sources.tables import create_scratch_warehouse
from scorebook.sources.warehouse import Transaction, Warehouse
from scorebook.transforms.roles import ROLES


def compact(txn: Transaction, table: Table | str) -> None:
    """Rewrite a table so that each file covers a distinct sort key range within its partition.

    Appends scatter each player across daily files. After compaction, a player's month is in one file and Parquet
    statistics let scans skip the others. Ranges are split by row count, so a skewed player can span several files.
    """
    table_def = txn.stored(table).table
    range_cols = [*txn.layout(table_def).values(), *table_def.sort_by]
    df = txn.read(table)
    if table_def.sort_by:
        txn.replace(table_def, df.repartitionByRange(*range_cols), arranged=True)
    else:
        txn.replace(table_def, df.hint("rebalance"))


def compact_tables(warehouse: Warehouse, tables: Sequence[Table | str]) -> None:
    with warehouse.change("compact") as txn:
        run_concurrently(
            warehouse.spark, *(partial(compact, txn, table) for table in tables)
        )
        for role in ROLES:
            mark_still_current(txn, role)


def replace_table(warehouse: Warehouse, table_name: str, df: DataFrame) -> None:
    """Create or overwrite a table, including its schema. ``df`` may read from the table being replaced.

    The existing layout is preserved as far as the new schema allows.
    """
    columns = dict(df.dtypes)
    with warehouse.change("replace") as txn:
        old_table = txn.stored(Table(table_name, columns)).table
        unchanged_cols = {
            column
            for column, dtype in old_table.columns.items()
            if columns.get(column) == dtype
        }
        new_table = replace(
            old_table,
            columns=columns,
            key=old_table.key if unchanged_cols.issuperset(old_table.key) else (),
            partition_by=(
                old_table.partition_by
                if old_table.partition_by in unchanged_cols
                else None
            ),
            months_of=(
                old_table.months_of
                if {old_table.partition_by, old_table.months_of} <= unchanged_cols
                else None
            ),
            bucket_by=(
                old_table.bucket_by if old_table.bucket_by in unchanged_cols else None
            ),
            sort_by=[
                column for column in old_table.sort_by if column in unchanged_cols
            ],
            found_by=(
                old_table.found_by if old_table.found_by in unchanged_cols else None
            ),
        )
        txn.replace(new_table, df)


def summarize_seasons(log: DataFrame) -> DataFrame:
    """Aggregate a log by season: line count, distinct players and games, first and last date, and hits."""
    by_game = log.groupBy(season_of(), "game_id").agg(
        row_count("line_count"),
        F.min("game_date").alias("first"),
        F.max("game_date").alias("last"),
        *sum_columns("hits"),
    )
    totals = by_game.groupBy("season").agg(
        row_count("games"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        *sum_columns("line_count", "hits"),
    )
    player_counts = log.groupBy(season_of()).agg(
        count_distinct("player_id").alias("players")
    )
    return totals.join(player_counts, "season").select(
        "season", "line_count", "players", "games", "first_date", "last_date", "hits"
    )


def compact_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both logs by season, sorted by player and date, and summarize each season from the new files."""
    logs = [role.log for role in ROLES]
    warehouse = create_scratch_warehouse(spark, data_dir, *logs)
    compact_tables(warehouse, logs)
    return union_all(
        summarize_seasons(warehouse.read(role.log)).select(
            lit(role.name).alias("log_name"), "*"
        )
        for role in ROLES
    )


def replace_table_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored pitching log: drop the reported ERA, and add season, game type and outs."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_GAMES)
    import_tables(warehouse, data_dir, [PITCHING_LOG])
    log = warehouse.read(PITCHING_LOG).drop("era")
    log_with_game_type = log.join(
        warehouse.read(DIM_GAMES).select("game_id", "game_type_id"), "game_id", "left"
    )
    migrated = log_with_game_type.select(
        *log.columns, season_of(), "game_type_id", outs().alias("outs")
    )
    replace_table(warehouse, PITCHING_LOG.name, migrated)
    return warehouse.read(PITCHING_LOG.name)

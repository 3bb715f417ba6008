"""Create a warehouse and import existing tables into it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorebook.functions.codes import GAME_TYPE_NAMES, game_type_name
from scorebook.functions.stats import row_count
from scorebook.operators.execution import run_concurrently
from scorebook.operators.joins import union_all
from scorebook.plans.facts import maintains_latest_totals
from scorebook.schemas import DIM_GAME_TYPES, LOADED_TABLES, WAREHOUSE_TABLES, Table
from scorebook.sources.tables import read_table, create_scratch_warehouse
from scorebook.sources.warehouse import Warehouse
from scorebook.transforms.roles import ROLES


def create_tables(warehouse: Warehouse, reset: bool = False) -> None:
    """Create the namespace (the warehouse directory) and any of its nine tables that do not exist.

    Also seeds the game type dimension. Existing tables are truncated only if ``reset`` is true.
    """
    with warehouse.change("create") as txn:
        for table in WAREHOUSE_TABLES:
            if reset or table.name not in txn.tables:
                txn.truncate(table)
        if reset:
            for role in ROLES:
                if maintains_latest_totals(txn, role):
                    txn.truncate(role.latest)
            # Clear backfill progress so an unfinished backfill does not skip dates that were just truncated.
            txn.marks = {
                name: marker
                for name, marker in txn.marks.items()
                if not name.startswith("backfill-")
            }
        if not txn.stored(DIM_GAME_TYPES).has_data:
            game_type_ids = warehouse.spark.sql(
                "SELECT explode(:ids) AS game_type_id", {"ids": list(GAME_TYPE_NAMES)}
            )
            txn.append(
                DIM_GAME_TYPES,
                game_type_ids.withColumn("game_type", game_type_name("game_type_id")),
            )


def import_tables(
    warehouse: Warehouse, data_dir: str, tables: Sequence[Table] = LOADED_TABLES
) -> None:
    """Import tables from ``data_dir`` unchanged, skipping any that already have data in the warehouse."""
    spark = warehouse.spark
    with warehouse.change("adopt") as txn:
        empty_tables = [table for table in tables if not txn.stored(table).has_data]
        run_concurrently(
            spark,
            *(
                partial(txn.append, table, read_table(spark, data_dir, table))
                for table in empty_tables
            ),
        )


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the name, column count and row count of every stored table."""
    snapshot = warehouse.snapshot()

    def summarize_table(name: str) -> DataFrame:
        df = snapshot.read(name)
        return df.agg(row_count("row_count")).select(
            lit(name).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            "row_count",
        )

    return union_all(map(summarize_table, snapshot.tables))


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, import the tables, rerun table creation as every startup does, and return a table summary."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    create_tables(warehouse)
    import_tables(warehouse, data_dir)
    create_tables(warehouse)
    return summarize_tables(warehouse)

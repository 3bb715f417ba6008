"""Read tables from a data folder: either a warehouse or one ``<table>.parquet`` file or folder per table.

A feed may also be stored in its raw landed form, as JSON Lines files in a ``<feed>`` subfolder.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from scorebook.schemas import BATTING_FACT, FEEDS, PITCHING_FACT, Feed, Table
from scorebook.sources.files import Folder
from scorebook.sources.landing import read_landed_records
from scorebook.sources.scratch import create_scratch_folder
from scorebook.sources.warehouse import Warehouse

BYTES_PER_BUCKET = 16 * 2**30
MAX_BUCKETS = 4096


def file_name(table: Table) -> str:
    """Return a table's base file name outside a warehouse. Facts from earlier refreshes use ``stored_<fact>``."""
    return (
        f"stored_{table.name}" if table in (BATTING_FACT, PITCHING_FACT) else table.name
    )


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{file_name(table)}.parquet"


def _find_landed_feed(spark: SparkSession, data_dir: str, table: Table) -> Feed | None:
    return next(
        (
            feed
            for feed in FEEDS
            if feed.table is table and Folder(spark, data_dir).exists(feed.name)
        ),
        None,
    )


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    return bool(
        table.name in Warehouse(spark, data_dir).snapshot().tables
        or Folder(spark, table_path(data_dir, table)).exists()
        or _find_landed_feed(spark, data_dir, table)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas, which also avoids a schema inference job."""
    snapshot = Warehouse(spark, data_dir).snapshot()

    def read(table: Table) -> DataFrame:
        if snapshot.version:
            return snapshot.read(table).select(*table.columns)
        if feed := _find_landed_feed(spark, data_dir, table):
            return read_landed_records(spark, data_dir, feed)
        return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))

    return [read(table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def create_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a file stream reader limited to about ``batch_bytes`` per micro-batch, or unlimited if unset."""
    return (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if batch_bytes
        else spark.readStream
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the files that land in a table's folder."""
    reader = create_stream_reader(spark, batch_bytes)
    if feed := _find_landed_feed(spark, data_dir, table):
        return read_landed_records(spark, data_dir, feed, reader)
    return reader.schema(table.ddl).parquet(table_path(data_dir, table))


def choose_bucket_count(spark: SparkSession, data_dir: str) -> int:
    """Choose a warehouse bucket count based on the size of the data folder."""
    return max(
        1, min(MAX_BUCKETS, ceil(Folder(spark, data_dir).size() / BYTES_PER_BUCKET))
    )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from a data folder.

    The tables are attached by reference, not copied, and the data folder is never modified. This allows
    a dry run of a job at no more than the cost of the job itself.
    """
    warehouse = Warehouse(
        spark,
        create_scratch_folder(spark, "warehouse"),
        choose_bucket_count(spark, data_dir),
    )
    source = Warehouse(spark, data_dir).snapshot()
    with warehouse.change("attach") as transaction:
        for table in tables:
            transaction.attach(
                table,
                *(
                    source.paths(table)
                    if source.version
                    else [table_path(data_dir, table)]
                ),
            )
    return warehouse

"""Shared helpers for reading corpus tables, cleaning rows and checkpointing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from scorebook.sources.files import Folder
from scorebook.sources.scratch import create_scratch_folder, temporary_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

CheckpointFn = Callable[[DataFrame], DataFrame]

_ROW_GROUP_BYTES = 16 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning it if it is too small for the scan to use all cores."""
    path = f"{data_dir}/{table}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    rows = spark.read.parquet(path)
    size_mb = Folder(spark, path).size() // 2**20
    return (
        rows.repartition(min(size_mb, parallelism))
        if 1 < size_mb < 4 * parallelism
        else rows
    )


def sanitize_utf8(column: str = "text") -> Column:
    """Make a text column safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def long_id(column: str = "doc_id") -> Column:
    return col(column).cast("long").alias(column)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content_col`` for each key.

    The duplicate check shuffles only the keys, so full rows are not shuffled when the keys are already unique.
    """
    rows = rows.filter(col(key).isNotNull())
    if not rows.groupBy(key).count().filter("count > 1").count():
        return rows
    max_row = max_by(struct("*"), struct(content_col, to_json(struct("*"))))
    return rows.groupBy(key).agg(max_row.alias("row")).select("row.*")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends, instead of waiting for garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def _write(rows: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read it back, truncating lineage so upstream shuffle files are no longer needed."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_result(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` in the shared checkpoint directory, which lasts for the application's lifetime."""
    return _write(rows, f"{create_scratch_folder(rows.sparkSession, 'result')}/table")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function like ``save_result`` for intermediate tables, which are deleted on exit."""
    table_ids = count()
    with temporary_folder(spark, "steps") as folder:
        yield lambda rows: _write(rows, f"{folder}/{next(table_ids)}")

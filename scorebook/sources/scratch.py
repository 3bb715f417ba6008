"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession

from scorebook.operators.execution import observe_aggregates
from scorebook.sources.files import Folder


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="scorebook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that is deleted when the application exits."""
    return Folder(spark, _get_shared_folder(spark)).make_temporary_child(prefix)


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Create a shared folder that is deleted when the ``with`` block exits."""
    return Folder(spark, _get_shared_folder(spark)).short_lived_child(prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate a DataFrame and truncate its lineage with a reliable checkpoint."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a shared Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics, so Spark
    broadcasts it in later joins exactly when it is small enough.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/table"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(
    rows: DataFrame, *aggregates: Column, partition_by: str | None = None
) -> Iterator[tuple]:
    """Materialize a DataFrame temporarily and yield it, followed by the aggregates observed during the write.

    A cache built on other caches retains all their plans, which Spark traverses again after every stage.
    A staging table has no lineage, so multi-step jobs stay cheap to plan. It is deleted when the block exits.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, "stage") as folder:
        path = f"{folder}/table"
        metrics = observe_aggregates(
            rows,
            *aggregates,
            write=lambda df: df.write.parquet(path, partitionBy=partition_by),
        )
        yield spark.read.schema(rows.schema).parquet(path), *metrics


def make_loop_checkpointer() -> Callable[[DataFrame], DataFrame]:
    """Return a checkpoint function for a single iterative self-join loop.

    A checkpoint inherits Spark's size estimate, which each self-join squares until it overflows.
    Every fifth call therefore materializes the DataFrame as a table to reset its size statistics.
    """
    strategies = cycle([checkpoint] * 4 + [materialize])
    return lambda rows: next(strategies)(rows)

"""Helpers for caching a result across several writes and running independent writes concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

# Without this setting a cached DataFrame keeps every shuffle partition regardless of its size,
# and each write from it produces that many files. Spark reads the setting when persist() is called.
_COALESCE_CACHES_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_CACHE_LOCK = Lock()
_MAX_CONCURRENT_STEPS = 1024


def _write_noop(rows: DataFrame) -> None:
    rows.select().write.format("noop").mode("append").save()


def observe_aggregates(
    rows: DataFrame,
    *aggregates: Column,
    write: Callable[[DataFrame], None] = _write_noop,
) -> list:
    """Evaluate ``rows`` once and return bounded-size aggregates, collected as observed metrics without a shuffle."""
    if not aggregates:
        write(rows)
        return []
    observation = Observation()
    write(
        rows.observe(
            observation,
            *(expr.alias(f"value_{index}") for index, expr in enumerate(aggregates)),
        )
    )
    return list(observation.get.values())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    with measured(rows, count("*")) as (cached_rows, _):
        yield cached_rows


@contextmanager
def measured(rows: DataFrame, *aggregates: Column) -> Iterator[tuple]:
    """Like ``cached``, but also yield the values of ``aggregates``, observed while materializing the cache.

    The cache is materialized before it is yielded, because a partially built cache can briefly report zero rows
    to another thread's optimizer. This also gives it accurate size statistics, so Spark broadcasts it if it is small.
    """
    # A unique, always-true predicate stops Spark from sharing the cache with an identical plan.
    rows = rows.filter(f"'{uuid4()}' <> ''")
    conf = rows.sparkSession.conf
    with _CACHE_LOCK:
        previous = conf.get(_COALESCE_CACHES_CONF)
        conf.set(_COALESCE_CACHES_CONF, "true")
        try:
            rows.persist()
        finally:
            conf.set(_COALESCE_CACHES_CONF, previous)
    try:
        yield rows, *observe_aggregates(rows, *aggregates)
    finally:
        rows.unpersist()


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that runs a step in its own thread, in the caller's job group. Steps may wait for each other.

    On exit, waits for all steps and raises the first error in submission order.
    """
    futures = []
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:

        def submit(step: Callable, *args) -> Future:
            futures.append(
                future := pool.submit(inheritable_thread_target(spark)(step), *args)
            )
            return future

        yield submit
        for future in futures:
            future.result()


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run steps concurrently and return their results in order."""
    with in_background(spark) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]

"""Capture a job's query plans and its scan, shuffle and write metrics."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass, field
from io import StringIO
from pathlib import Path
from tempfile import TemporaryDirectory

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from scorebook.sources.warehouse import Warehouse
from tests.settings import overridden


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def eager_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the plans of written, checkpointed or cached DataFrames, which the final query plan does not show."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(method: Callable) -> Callable:
        def wrapper(df: DataFrame, *args):
            plans.append(get_query_plan(df))
            return method(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        patch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
        patch.setattr(df_class, "persist", with_plan_capture(df_class.persist))
        yield plans


@contextmanager
def rows_written(warehouse: Warehouse) -> Iterator[dict[str, int]]:
    """Yield a dict that is populated on exit with the row count of each table's new directories, if nonzero."""
    before, row_counts = warehouse.snapshot(), {}
    yield row_counts
    after = warehouse.snapshot()
    for name, stored_table in after.tables.items():
        new_dirs = set(after.paths(name)) - set(before.paths(stored_table.table))
        files = [
            file
            for directory in new_dirs
            for file in Path(directory.removeprefix("file:")).glob("*.parquet")
        ]
        if count := sum(pq.read_metadata(file).num_rows for file in files):
            row_counts[name] = count


@dataclass
class QueryMetrics:
    """Decoded row counts and scan input paths per table, plus the total number of shuffled rows."""

    scanned: Counter = field(default_factory=Counter)
    opened: dict[str, set[str]] = field(default_factory=lambda: defaultdict(set))
    shuffled: int = 0


@contextmanager
def logged_events(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the Spark events logged during the block."""
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir, overridden(
        spark, {"spark.sql.maxMetadataStringLength": "100000"}
    ):
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir),
            conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield events
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        events += map(json.loads, Path(log_dir, "events").read_bytes().splitlines())


def _iter_table_scans(plan: dict) -> Iterator[tuple[str, list[str], int]]:
    """Yield the table name, input paths and row count accumulator id for each scan of a named table."""
    paths = re.findall(r"file:[^,\]]+", plan["metadata"].get("Location", ""))
    if table_match := paths and re.search(r"(\w+)(/written_by=|\.parquet)", paths[0]):
        accumulator_ids = {
            metric["name"]: metric["accumulatorId"] for metric in plan["metrics"]
        }
        yield table_match[1], paths, accumulator_ids["number of output rows"]
    for child in plan["children"]:
        yield from _iter_table_scans(child)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[QueryMetrics]:
    """Yield the block's task metrics, populated on exit. Rows skipped by the Parquet reader do not count as scanned."""
    metrics, table_by_accumulator = QueryMetrics(), {}
    with logged_events(spark) as events:
        yield metrics
    for plan in (
        event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event
    ):
        for table, paths, accumulator_id in _iter_table_scans(plan):
            table_by_accumulator[accumulator_id] = table
            metrics.opened[table].update(paths)
    for task in (event for event in events if "Task Metrics" in event):
        metrics.shuffled += task["Task Metrics"]["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        for update in task["Task Info"]["Accumulables"]:
            if update["ID"] in table_by_accumulator:
                metrics.scanned[table_by_accumulator[update["ID"]]] += int(
                    update["Update"]
                )

"""Sessionization with state stored in a table, so that late-arriving events are never dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_micros, unix_micros

from scorebook.functions.dates import MICROS, time_bucket
from scorebook.operators.execution import cached, measured
from scorebook.operators.joins import lookup, union_all
from scorebook.operators.running import before
from scorebook.schemas import Table
from scorebook.sources.warehouse import Transaction


def merge_sessions(
    txn: Transaction,
    table: Table,
    events: DataFrame,
    gap_seconds: int,
    aggregates: Sequence[Column],
) -> None:
    """Merge events into sessions separated by gaps of more than ``gap_seconds``. One event may bridge two sessions.

    The table is keyed by the grouping columns plus ``first_at``, and must also have ``last_at``. Each event is a
    zero-length session. ``aggregates`` compute the other columns, and must support re-aggregating partial results.

    Events in the same ``gap_seconds`` time bucket always share a session and are pre-aggregated, so they add at most
    one row per bucket to a key's window, even for hot keys. Sessions with no new events are not replaced.
    """
    group_keys = [name for name in table.key if name != "first_at"]
    time_bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    first_micros = unix_micros("first_at")
    last_micros = unix_micros("last_at")
    gap_micros = gap_seconds * MICROS

    def aggregate_intervals(intervals: DataFrame) -> DataFrame:
        return (
            intervals.groupBy(*group_keys, "group")
            .agg(*time_bounds, *aggregates)
            .drop("group")
        )

    preaggregated_df = aggregate_intervals(
        events.withColumn("group", time_bucket("first_at", gap_seconds))
    )
    with measured(
        preaggregated_df,
        F.count("*"),
        F.min(first_micros) - gap_micros,
        F.max(last_micros) + gap_micros,
    ) as (new_intervals, count, *scan_bounds):
        if not count:
            return
        scan_start, scan_end = (timestamp_micros(lit(micros)) for micros in scan_bounds)
        stored_sessions = txn.read(table).filter(
            (col("last_at") >= scan_start) & (col("first_at") <= scan_end)
        )
        candidate_sessions = lookup(
            stored_sessions,
            new_intervals.select(*group_keys).distinct(),
            group_keys,
            "left_semi",
            count,
        )
        window = Window.partitionBy(*group_keys).orderBy("first_at")
        intervals = (
            union_all(
                [candidate_sessions, new_intervals.withColumn("is_new", lit(True))]
            )
            .withColumn(
                "opens",
                first_micros - F.max(last_micros).over(before(window)) > gap_micros,
            )
            .withColumn("group", count_if("opens").over(window))
            .withColumn(
                "grows", F.max("is_new").over(Window.partitionBy(*group_keys, "group"))
            )
        )
        with cached(intervals.filter("grows")) as affected_df:
            txn.replace_scope(
                table,
                affected_df.filter("is_new IS NULL").select(*table.key),
                aggregate_intervals(affected_df),
            )

"""Build a Spark session with the settings the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables are partitioned by month; listing a few hundred folders on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Let Spark clean up checkpoints that a long-running stream no longer references.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96, this type has the statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load runs a few hundred small stages, and every micro-batch runs them again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Starting a stream clones the session; with isolation, each clone would recompile the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM won't JIT-compile longer methods, making them several times slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # AQE regenerates the plan description after every stage, and the default explain mode is slow to render.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``SETTINGS`` affects only performance, not results."""
    builder = SparkSession.builder.appName("scorebook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()

"""Approximate distinct counts and quantiles using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
)

from scorebook.functions.stats import row_count, sum_columns
from scorebook.models.networks import union_logs
from scorebook.schemas import BATTING_LOG, DIM_GAMES, PITCHING_LOG, Table
from scorebook.sources.tables import read_tables, create_scratch_warehouse
from scorebook.transforms.facts import filter_to_stored_games, pitching_fact

# 2**14 HyperLogLog registers: at most 16 KB for each sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

PLAYER_SKETCHES = Table(
    "player_sketches",
    {"team_id": "bigint", "season": "int", "line_count": "bigint", "sketch": "binary"},
    key=("team_id", "season"),
    partition_by="season",
)


def build_player_sketches(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Build a line count and a mergeable HyperLogLog sketch of player ids per team and season."""
    sketch = hll_sketch_agg("player_id", SKETCH_PRECISION).alias("sketch")
    return (
        union_logs(batting, pitching)
        .groupBy("team_id", "season")
        .agg(row_count("line_count"), sketch)
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct players per team-season, per team, per season and overall."""
    player_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("players")
    return sketches.cube("team_id", "season").agg(
        *sum_columns("line_count"), player_count
    )


def estimate_era_quantiles(
    log: DataFrame, games: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of season-to-date ERA per calendar month from the pitching fact table."""
    eras = pitching_fact(filter_to_stored_games(log, games)).dropna(subset="era")
    quantiles = percentile_approx(
        "era", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        eras.groupBy(trunc("game_date", "month").alias("month_start"))
        .agg(row_count("observations"), quantiles.alias("era"))
        .select(
            "month_start",
            "observations",
            inline(arrays_zip(lit(list(percentiles)).alias("percent"), "era")),
        )
        .select("month_start", "percent", "observations", "era")
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a player sketch per team and season, then estimate distinct players at every aggregation level."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    with warehouse.change("sketch") as transaction:
        transaction.replace(
            PLAYER_SKETCHES,
            build_player_sketches(
                *read_tables(spark, data_dir, BATTING_LOG, PITCHING_LOG)
            ),
        )
    return estimate_distinct_players(warehouse.read(PLAYER_SKETCHES))


def approx_era_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly earned run average percentiles for use as benchmarks."""
    return estimate_era_quantiles(
        *read_tables(spark, data_dir, PITCHING_LOG, DIM_GAMES)
    )

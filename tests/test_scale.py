"""Tests for query plan properties that matter at cluster scale but are not visible in small results."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, sequence, when

from scorebook.catalog import JOBS, QUERIES
from scorebook.definitions import has_sql_definition, sql_definition
from scorebook.operators.joins import lookup
from scorebook.reports.splits import batter_pitcher_history, compute_head_to_head
from scorebook.schemas import BATTING_LOG, DIM_GAMES, PITCHING_LOG
from scorebook.sources.scratch import create_scratch_folder
from scorebook.sources.tables import read_tables
from scorebook.sources.warehouse import Transaction
from scorebook.transforms.facts import batting_fact, filter_to_stored_games, filter_log
from tests.builders import (
    boxscore,
    make_df,
    make_game,
    make_log_line,
    schedule,
    make_side,
    values,
    write_tables,
)
from tests.comparison import (
    assert_matches_definition,
    assert_tables_equal,
    connect_duckdb,
)
from tests.costs import eager_plans, get_query_plan
from tests.settings import NO_BROADCAST, TINY_PARTITIONS, overridden


def test_player_season_scan_pushes_down_filters_and_prunes_columns(spark, small_dir):
    log_df, games_df = read_tables(spark, small_dir, BATTING_LOG, DIM_GAMES)
    plan = get_query_plan(
        batting_fact(filter_to_stored_games(filter_log(log_df, 7, 2024), games_df))
    )
    assert (
        "EqualTo(player_id,7)" in plan
        and "GreaterThanOrEqual(game_date,2024-01-01)" in plan
    )
    assert "ReadSchema: struct<game_id:bigint>" in plan and "field_position" not in plan


@pytest.mark.parametrize("job", [job for job in QUERIES if has_sql_definition(job)])
def test_queries_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    spark, small_dir, job
):
    with overridden(spark, NO_BROADCAST), eager_plans(spark) as intermediate_plans:
        final_plan = get_query_plan(job(spark, small_dir))
    plan = "".join([*intermediate_plans, final_plan])
    assert small_dir in plan
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


def test_lookup_uses_skew_join_against_table_grouped_by_join_key(spark):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(4000).groupBy(floor(col("id") / 2).alias("key")).count()
    with overridden(spark, TINY_PARTITIONS):
        result_df = lookup(skewed_df, lookup_df, "key").agg(
            count("*"), F.max("id"), F.max("count")
        )
        assert tuple(result_df.collect()[0]) == (300_000, 299_999, 2)
        assert "skew=true" in get_query_plan(result_df)


@pytest.mark.parametrize(
    "name",
    [
        "hitting_streaks",
        "player_team_stints",
        "player_profile_history",
        "schedule_change_history",
        "requested_game_logs",
        "team_standings",
        "batting_percentile_ranks",
        "stream_match_boxscores",
    ],
)
def test_ordered_scans_are_correct_when_keys_span_multiple_partitions(
    spark, awkward_dir, name
):
    with overridden(
        spark,
        TINY_PARTITIONS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        assert_matches_definition(spark, JOBS[name], awkward_dir)


@pytest.mark.parametrize("crowded_side", [0, 2])
def test_deferring_oversized_games_preserves_all_matchups(
    spark, awkward_dir, crowded_side
):
    tables = read_tables(spark, awkward_dir, BATTING_LOG, PITCHING_LOG, DIM_GAMES)
    expected = (
        connect_duckdb(awkward_dir)
        .sql(sql_definition(batter_pitcher_history))
        .to_arrow_table()
    )
    assert_tables_equal(
        compute_head_to_head(*tables, crowded_side=crowded_side).toArrow(), expected
    )


def test_oversized_game_does_not_cause_join_explosion(spark):
    def make_skewed_log_df(table, player_id: int, is_home: int) -> DataFrame:
        """Build a log with one player in games 1 to 3 and 100,000 additional players in game 3."""
        log_df = make_df(
            table,
            [
                make_log_line(player_id, game_id, is_home=is_home, hits=1)
                for game_id in (1, 2, 3)
            ],
        )
        player_ids = sequence(
            lit(player_id),
            when(log_df.game_id == 3, player_id + 100_000).otherwise(player_id),
        )
        return log_df.withColumn("player_id", explode(player_ids))

    games_df = make_df(DIM_GAMES, [make_game(game_id) for game_id in (1, 2, 3)])
    matchups_df = compute_head_to_head(
        make_skewed_log_df(BATTING_LOG, 0, is_home=1),
        make_skewed_log_df(PITCHING_LOG, 500_000, is_home=0),
        games_df,
    )
    assert values(matchups_df, "batter_id", "pitcher_id", "games", "hits") == [
        (0, 500_000, 3, 3)
    ]


@pytest.mark.parametrize("name", ["append_batting_log", "stream_live_batting_totals"])
def test_boxscore_with_large_arrays_is_fully_processed(spark, tmp_path, name):
    batter_lists = {
        "home_batters": make_side(*range(40_000)),
        "away_batters": make_side(*[-1] * 40_000),
    }
    data_dir = write_tables(
        tmp_path,
        schedule_feed=[schedule(1)],
        boxscore_feed=[boxscore(1, **batter_lists)],
    )
    assert_matches_definition(spark, JOBS[name], data_dir)


@pytest.mark.parametrize(
    "name", ["player_profile_history", "stream_live_batting_totals"]
)
def test_jobs_recover_from_cache_and_shuffle_file_loss_before_every_write(
    spark, awkward_dir, monkeypatch, name
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = Transaction._write

    def write_after_executor_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_write(*args)

    monkeypatch.setattr(Transaction, "_write", write_after_executor_loss)
    assert_matches_definition(spark, JOBS[name], awkward_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )

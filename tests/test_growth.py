"""Large tables scale out to more tasks rather than larger ones, and rows that a job does not modify are not shuffled."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from scorebook.audits.constraints import Constraints, find_constraint_violations
from scorebook.catalog import JOBS
from scorebook.operators import joins, partitions
from scorebook.operators.running import compute_season_to_date
from scorebook.schemas import BATTING_LOG, BOXSCORE_FEED
from scorebook.transforms.conflicts import validate_few_fetches
from scorebook.transforms.roles import BATTING
from tests.builders import (
    timestamp_at,
    boxscore,
    make_df,
    games,
    july_date,
    make_log_line,
    schedule,
    make_side,
    values,
    write_tables,
)
from tests.comparison import assert_matches_definition
from tests.costs import logged_events, get_query_plan, work_done
from tests.settings import NO_BROADCAST, overridden

PLAYERS, GAMES = 400, 30


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(partitions, "LITTLE_BYTES", 0)
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 50)


@pytest.fixture(scope="module")
def league_dir(spark, tmp_path_factory) -> str:
    """Write a month of daily games where every batter faces the same six pitchers, plus 80 pending games in the feeds."""
    days = range(1, GAMES + 1)
    pending_game_ids = range(100, 180)
    return write_tables(
        tmp_path_factory.mktemp("league"),
        dim_games=games(GAMES),
        batting_log=[
            make_log_line(player, day, july_date(day), ab=4, hits=day % 3)
            for day in days
            for player in range(PLAYERS)
        ],
        pitching_log=[
            make_log_line(-player, day, july_date(day), is_home=0)
            for day in days
            for player in range(1, 7)
        ],
        refresh_requests=[
            {
                "request_id": 1,
                "player_id": 7,
                "season": 2025,
                "requested_at": schedule(1)["fetched_at"],
            }
        ],
        schedule_feed=[*map(schedule, pending_game_ids)],
        boxscore_feed=[*map(boxscore, pending_game_ids)],
    )


def get_task_metrics(
    events: list[dict], metric_group: str, metric_name: str
) -> list[int]:
    return [
        event["Task Metrics"][metric_group][metric_name]
        for event in events
        if "Task Metrics" in event
    ]


def assert_no_shuffle_skew(spark, job_name: str, data_dir: str) -> None:
    with logged_events(spark) as events:
        assert_matches_definition(spark, JOBS[job_name], data_dir)
    assert (
        max(get_task_metrics(events, "Shuffle Read Metrics", "Total Records Read"))
        < PLAYERS * GAMES / 2
    )


def make_numbered_lines(column: str, count: int) -> DataFrame:
    return make_df(BATTING_LOG, [make_log_line(1, 1, hits=1)]).withColumn(
        column, explode(expr(f"sequence(1L, {count})"))
    )


def test_duplicate_keys_are_reported_without_broadcasting_the_table(spark):
    other_df = make_df(
        BATTING_LOG,
        [make_log_line(None, 1), make_log_line(None, 1), make_log_line(2, 1)],
    )
    df = make_numbered_lines("copy", 20_001).drop("copy").union(other_df)
    violations_df = find_constraint_violations(df, Constraints(BATTING_LOG, (), {}))
    assert "Broadcast" not in get_query_plan(violations_df)
    assert values(violations_df.groupBy("rows_with_key").count()) == [
        (2, 2),
        (20_001, 20_001),
    ]


def test_constraint_audit_has_no_shuffle_skew(spark, league_dir, as_if_large):
    assert_no_shuffle_skew(spark, "stored_constraint_audit", league_dir)


def test_matchups_are_aggregated_without_being_shuffled(spark, tmp_path):
    batting_rows = [
        make_log_line(100 * game_id + player, game_id)
        for game_id in range(1, 11)
        for player in range(100)
    ]
    pitching_rows = [
        make_log_line(-player, game_id, is_home=0)
        for game_id in range(1, 11)
        for player in range(1, 21)
    ]
    data_dir = write_tables(
        tmp_path,
        dim_games=games(10),
        batting_log=batting_rows,
        pitching_log=pitching_rows,
    )
    with work_done(spark) as metrics:
        assert values(JOBS["batter_pitcher_history"](spark, data_dir)) == []
    assert metrics.shuffled < 4 * len(batting_rows)


def test_salting_a_batter_preserves_all_matchups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 3)
    batting_rows = [make_log_line(1, game_id, hits=1) for game_id in range(1, 11)]
    pitching_rows = [
        make_log_line(player, game_id, is_home=0)
        for game_id in range(1, 11)
        for player in range(game_id)
    ]
    data_dir = write_tables(
        tmp_path,
        dim_games=games(10),
        batting_log=batting_rows,
        pitching_log=pitching_rows,
    )
    assert_matches_definition(spark, JOBS["batter_pitcher_history"], data_dir)


def test_teammate_separation_has_no_shuffle_skew(spark, league_dir, as_if_large):
    assert_no_shuffle_skew(spark, "teammate_separation", league_dir)


def test_skewed_player_season_is_preaggregated_by_day(spark, as_if_large):
    lines_df = make_numbered_lines("game_id", 6000).withColumn(
        "game_date", expr("make_date(2025, 7, 1 + game_id % 30)")
    )
    with logged_events(spark) as events:
        assert values(
            compute_season_to_date(lines_df, ["player_id"], ["hits"]), "hits"
        ) == [*range(200, 6001, 200)]
    assert (
        max(get_task_metrics(events, "Shuffle Read Metrics", "Total Records Read"))
        < 3000
    )


def test_standard_rates_have_no_shuffle_skew(spark, league_dir, as_if_large):
    assert_no_shuffle_skew(spark, "batting_standard_rates", league_dir)


def test_rolling_batting_form_has_no_shuffle_skew(spark, league_dir, as_if_large):
    assert_no_shuffle_skew(spark, "rolling_batting_form", league_dir)


def test_as_of_requests_have_no_shuffle_skew(spark, league_dir, as_if_large):
    assert_no_shuffle_skew(spark, "batting_as_of_requests", league_dir)


def test_prefilter_keeps_all_matches_with_few_false_positives_across_integer_key_types(
    spark, as_if_large
):
    df = spark.range(-5000, 5000)
    keys_df = spark.range(-5000, 5000, 50).selectExpr("int(id) AS id")
    candidate_ids, excluded_ids = (
        values(joins.prefilter_by_keys(df, keys_df, how), "id")
        for how in ("left_semi", "left_anti")
    )
    assert (
        set(candidate_ids) >= set(range(-5000, 5000, 50)) and len(candidate_ids) < 500
    )
    assert sorted(candidate_ids + excluded_ids) == [*range(-5000, 5000)]


def test_stale_fact_audit_has_no_shuffle_skew(spark, league_dir, as_if_large):
    assert_no_shuffle_skew(spark, "stale_fact_audit", league_dir)


def assert_boxscores_cached_in_small_partitions(
    spark, job_name: str, data_dir: str
) -> None:
    with logged_events(spark) as events:
        assert_matches_definition(spark, JOBS[job_name], data_dir)
    rdd_infos = [
        rdd
        for event in events
        if "Stage Info" in event
        for rdd in event["Stage Info"]["RDD Info"]
    ]
    assert (
        min(
            rdd["Number of Partitions"]
            for rdd in rdd_infos
            if rdd["Storage Level"]["Use Memory"]
        )
        >= 8
    )


def test_append_batting_log_caches_the_feed_in_small_partitions(
    spark, league_dir, as_if_large
):
    assert_boxscores_cached_in_small_partitions(spark, "append_batting_log", league_dir)


def test_append_missing_batters_caches_the_feed_in_small_partitions(
    spark, league_dir, as_if_large
):
    assert_boxscores_cached_in_small_partitions(
        spark, "append_missing_batters", league_dir
    )


def test_append_missing_batters_joins_the_log_in_small_tasks(
    spark, tmp_path, as_if_large
):
    game_ids, batters = range(1, 81), range(1, 51)
    data_dir = write_tables(
        tmp_path,
        batting_log=[make_log_line(1, game_id) for game_id in game_ids],
        schedule_feed=[*map(schedule, game_ids)],
        boxscore_feed=[
            boxscore(
                game_id, home_batters=make_side(*batters), away_batters=make_side(2, 99)
            )
            for game_id in game_ids
        ],
    )
    with logged_events(spark) as events:
        assert_matches_definition(spark, JOBS["append_missing_batters"], data_dir)
    records_read = get_task_metrics(
        events, "Shuffle Read Metrics", "Total Records Read"
    )
    records_written = get_task_metrics(events, "Output Metrics", "Records Written")
    # Exclude write tasks: Spark sizes them by bytes, so these few rows end up in a single task.
    assert (
        max(read for read, written in zip(records_read, records_written) if not written)
        < len(game_ids) * len(batters) / 4
    )


def test_filtering_by_a_large_key_set_shuffles_few_unmatched_rows(spark, as_if_large):
    ids = joins.KeySet.of(spark.range(0, 100_000, 90), "id")
    with overridden(spark, NO_BROADCAST), work_done(spark) as metrics:
        assert values(ids.narrow(spark.range(100_000)), "id") == [
            *range(0, 100_000, 90)
        ]
    assert metrics.shuffled < 50_000


def test_corrections_to_a_large_log_match_the_definition(
    spark, awkward_dir, as_if_large
):
    assert_matches_definition(spark, JOBS["correct_batting_lines"], awkward_dir)


def test_replacing_a_row_in_an_attached_log_shuffles_other_rows_only_to_partition_them(
    spark, warehouse, league_dir, as_if_large
):
    with overridden(spark, NO_BROADCAST), work_done(spark) as metrics, warehouse.change(
        "test"
    ) as change:
        change.attach(BATTING_LOG, f"{league_dir}/batting_log.parquet")
        updates_df = make_df(BATTING_LOG, [make_log_line(7, 1, july_date(1), ab=9)])
        change.replace_scope(
            BATTING_LOG,
            updates_df.select(*BATTING_LOG.key),
            updates_df,
            may_match="game_id = 1",
        )
    assert values(warehouse.read(BATTING_LOG).groupBy("ab").count()) == [
        (4, PLAYERS * GAMES - 1),
        (9, 1),
    ]
    assert metrics.shuffled < 1.1 * PLAYERS * GAMES


def test_unchanged_rows_in_a_rewritten_partition_are_not_shuffled(
    spark, warehouse, as_if_large
):
    with warehouse.change("test") as change:
        change.append(BATTING_LOG, make_numbered_lines("player_id", 5000))
    with work_done(spark) as metrics, warehouse.change("test") as change:
        change.merge(BATTING_LOG, make_df(BATTING_LOG, [make_log_line(7, 1, hits=3)]))
    assert values(warehouse.read(BATTING_LOG).groupBy("hits").count()) == [
        (1, 4999),
        (3, 1),
    ]
    assert metrics.shuffled < 50


def test_many_boxscores_are_validated_in_order_without_shuffling_their_lines(
    spark, as_if_large
):
    game_columns = {
        "game_date": lit(july_date(1)),
        "home_team_id": lit(1),
        "away_team_id": lit(2),
    }
    fetches_df = make_df(
        BOXSCORE_FEED, [boxscore(1), boxscore(1, fetched_at=timestamp_at(9))]
    ).withColumns(game_columns)
    with overridden(spark, NO_BROADCAST):
        validated_df = validate_few_fetches(
            fetches_df, BATTING, make_df(BATTING_LOG, [make_log_line(10, 1)])
        )
        assert " Exchange" not in get_query_plan(validated_df)
    assert values(validated_df.filter("reason IS NULL"), "player_id", "fetched_at") == [
        (20, timestamp_at(1)),
        (21, timestamp_at(1)),
    ]
    assert (
        values(validated_df.dropna(subset="reason"), "reason") == ["already_stored"] * 6
    )

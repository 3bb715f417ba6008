"""Audits of how far the stored tables lag behind their sources."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    col,
    count_if,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from scorebook.functions.dates import explode_date_range, season_of
from scorebook.functions.stats import row_count, sum_columns
from scorebook.operators.joins import union_all
from scorebook.operators.latest import get_latest_fetch
from scorebook.operators.partitions import choose_task_count
from scorebook.schemas import (
    BATTING_LOG,
    BATTING_TOTALS,
    BOXSCORE_FEED,
    DIM_GAMES,
    SCHEDULE_FEED,
)
from scorebook.sources.scratch import materialize
from scorebook.sources.tables import read_tables
from scorebook.transforms.conflicts import LINE_KEY
from scorebook.transforms.facts import (
    PLAYER_SEASON_KEY,
    filter_to_stored_games,
    build_fact_rows,
)
from scorebook.transforms.games import (
    get_games_with_boxscores,
    get_latest_games,
    filter_by_games,
    filter_valid,
)
from scorebook.transforms.lines import (
    GAME_CONTEXT_COLUMNS,
    deduplicate_player_lines,
    get_latest_boxscores,
    select_role_columns,
    build_log_lines,
    parse_lines,
)
from scorebook.transforms.roles import BATTING, ROLES, Role

# Floating-point sums vary slightly with summation order.
FLOAT_TOLERANCE = 1e-9


def get_load_status_ranges(games: DataFrame, schedule: DataFrame) -> DataFrame:
    """Group consecutive days into date ranges by load status: loaded, waiting, mixed or empty."""
    pending_games = (
        get_latest_games(schedule)
        .dropna(subset="game_date")
        .join(games, "game_id", "left_anti")
    )
    status_flags = union_all(
        [
            games.selectExpr("game_date", "1 AS stored_games", "0 AS waiting_games"),
            pending_games.selectExpr(
                "game_date", "0 AS stored_games", "1 AS waiting_games"
            ),
        ]
    )
    counts = sum_columns("stored_games", "waiting_games")
    daily_counts = status_flags.groupBy("game_date").agg(*counts)

    # From here on there is one row per calendar day.
    date_bounds = daily_counts.agg(
        F.min("game_date").alias("first"), F.max("game_date").alias("last")
    )
    calendar = date_bounds.select(
        explode_date_range(date_bounds["first"], date_bounds["last"]).alias("game_date")
    )
    has_stored = col("stored_games") > 0
    has_pending = col("waiting_games") > 0
    state = (
        when(has_stored & has_pending, "mixed")
        .when(has_stored, "loaded")
        .when(has_pending, "waiting")
    )
    days = (
        calendar.join(daily_counts, "game_date", "left")
        .fillna(0)
        .withColumn("state", state.otherwise("empty"))
    )
    range_id = unix_date("game_date") - row_number().over(
        Window.partitionBy("state").orderBy("game_date")
    )
    range_bounds = F.min("game_date").alias("first_day"), F.max("game_date").alias(
        "last_day"
    )
    return (
        days.withColumn("run", range_id)
        .groupBy("state", "run")
        .agg(*range_bounds, row_count("day_count"), *counts)
        .select(
            "first_day",
            "last_day",
            "state",
            "day_count",
            "stored_games",
            "waiting_games",
        )
    )


def find_stale_stats(log: DataFrame, boxscores: DataFrame) -> DataFrame:
    """Return one row per stored batting stat that differs from the player's line in the latest box score."""
    stats = [*BATTING_TOTALS, "lob"]
    fetched = deduplicate_player_lines(
        parse_lines(
            get_latest_fetch(select_role_columns(boxscores, BATTING), "game_id"),
            BATTING,
        )
    )
    pairs = log.select(*LINE_KEY, array(*stats).alias("stored_value")).join(
        fetched.select(*LINE_KEY, array(*stats).alias("feed_value")), LINE_KEY
    )
    is_mismatch = ~col("stored_value").eqNullSafe(col("feed_value"))
    by_stat = inline(arrays_zip(lit(stats).alias("stat"), "stored_value", "feed_value"))
    return (
        pairs.filter(is_mismatch)
        .select("player_id", "game_id", by_stat)
        .filter(is_mismatch)
    )


def find_restated_seasons(
    boxscores: DataFrame, schedule: DataFrame, log: DataFrame, games: DataFrame
) -> DataFrame:
    """Count the new appearances and the fact rows that loading the feeds would restate or add, per player-season."""
    incoming = materialize(
        filter_valid(get_games_with_boxscores(schedule, boxscores)).select(
            "game_id", *GAME_CONTEXT_COLUMNS
        )
    )
    fetched = filter_valid(
        build_log_lines(
            get_latest_boxscores(select_role_columns(boxscores, BATTING), incoming),
            BATTING,
        )
    )
    existing_lines = filter_by_games(log, incoming).select(*LINE_KEY, "game_date")
    new_lines = (
        fetched.select(*existing_lines.columns)
        .distinct()
        .join(existing_lines, LINE_KEY, "left_anti")
    )
    orphaned_lines = filter_by_games(log, incoming.join(games, "game_id", "left_anti"))
    new_appearances = new_lines.union(orphaned_lines.select(*new_lines.columns))

    all_appearances = union_all(
        [
            new_appearances.select("player_id", "game_date", lit(True).alias("is_new")),
            filter_to_stored_games(log, games).select(
                "player_id", "game_date", lit(False).alias("is_new")
            ),
        ]
    )
    days = all_appearances.groupBy("player_id", season_of(), "game_date").agg(
        count_if("is_new").alias("new_games"), (~bool_and("is_new")).alias("published")
    )
    first_date = F.min(when(days.new_games > 0, days.game_date)).over(
        Window.partitionBy(*PLAYER_SEASON_KEY)
    )
    return (
        days.withColumn("first_date", first_date)
        .filter("game_date >= first_date")
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            *sum_columns("new_games"),
            F.min("game_date").alias("first_date"),
            count_if("published").alias("rows_restated"),
            count_if(~col("published")).alias("rows_added"),
        )
    )


def find_stale_seasons(
    stored_fact: DataFrame, log: DataFrame, games: DataFrame, role: Role
) -> DataFrame:
    """Find player-seasons whose stored fact rows differ from those recomputed from the log, for ``refresh_fact``.

    A date counts as missing if it has no stored row, and wrong if none of its rows match the expected values. Rows
    beyond a date's expected count are surplus. Innings and rates are compared with a floating-point tolerance.
    """
    key = [*PLAYER_SEASON_KEY, "game_date"]
    measures = [name for name in role.fact.columns if name not in key]

    def matches_expected(name: str) -> Column:
        stored = col("stored")[name]
        expected = col("due")[name]
        if role.fact.columns[name] != "double":
            return stored.eqNullSafe(expected)
        return stored.eqNullSafe(expected) | (
            F.abs(stored - expected) <= FLOAT_TOLERANCE * (1 + F.abs(expected))
        )

    num_partitions = choose_task_count(
        log.sparkSession, log.count() + stored_fact.count()
    )
    expected_fact = build_fact_rows(filter_to_stored_games(log, games), role).select(
        *key, struct(*measures).alias("due")
    )
    by_version = stored_fact.repartition(num_partitions, *key).groupBy(
        *key, struct(*measures).alias("stored")
    )
    is_expected = col("due").isNotNull().cast("int")
    is_match = reduce(and_, map(matches_expected, measures))
    days = (
        by_version.agg(row_count("copies"))
        .join(expected_fact.repartition(num_partitions, *key), key, "full")
        .select(*key, "copies", is_expected.alias("is_due"), is_match.alias("is_right"))
        .repartition(num_partitions, *PLAYER_SEASON_KEY)
        .groupBy(*key)
        .agg(
            zeroifnull(F.sum("copies")).alias("held"),
            F.max("is_due").alias("owed"),
            count_if("is_right").alias("correct"),
        )
    )
    return (
        days.filter("held != owed OR correct = 0")
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.min("game_date").alias("stale_from"),
            count_if(days.held == 0).alias("rows_missing"),
            F.sum(greatest(days.held - days.owed, lit(0))).alias("rows_surplus"),
            count_if((days.held > 0) & (days.owed > days.correct)).alias("rows_wrong"),
        )
    )


def stale_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the player-seasons that need a refresh in either fact table, including those never refreshed."""

    def audit_role(role: Role) -> DataFrame:
        tables = read_tables(spark, data_dir, role.fact, role.log, DIM_GAMES)
        return find_stale_seasons(*tables, role).select(
            lit(role.name).alias("fact"), "*"
        )

    return union_all(map(audit_role, ROLES))


def load_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates that were never loaded or still have pending games, for backfill planning."""
    return get_load_status_ranges(
        *read_tables(spark, data_dir, DIM_GAMES, SCHEDULE_FEED)
    )


def frozen_batting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stale stats in batting lines that were loaded mid-game or later corrected in the feed."""
    return find_stale_stats(*read_tables(spark, data_dir, BATTING_LOG, BOXSCORE_FEED))


def late_game_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published batting rows would be restated by loading pending games, and from what date."""
    return find_restated_seasons(
        *read_tables(
            spark, data_dir, BOXSCORE_FEED, SCHEDULE_FEED, BATTING_LOG, DIM_GAMES
        )
    )

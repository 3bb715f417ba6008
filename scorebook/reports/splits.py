"""Batting splits by pitcher handedness, opposing pitcher, position and lineup slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    grouping_id,
    lit,
    max_by,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from scorebook.functions.stats import batting_average, row_count, sum_columns
from scorebook.operators import partitions
from scorebook.operators.joins import lookup
from scorebook.operators.ranking import top_n_per_group
from scorebook.schemas import BATTING_LOG, DIM_GAMES, DIM_PLAYERS, PITCHING_LOG
from scorebook.sources.scratch import checkpoint, materialize
from scorebook.sources.tables import read_tables
from scorebook.transforms.facts import PLAYER_SEASON_KEY, filter_to_stored_games

SIDE_KEY = ["game_id", "is_home"]

# No real team uses more pitchers than this in one game, so a higher count indicates a skewed join key.
SKEWED_SIDE_THRESHOLD = 40


def _key_by_batting_side(pitching: DataFrame) -> DataFrame:
    """Key pitching lines by the opposing batting side."""
    return pitching.selectExpr(
        "game_id", "1 - is_home AS is_home", "player_id AS pitcher_id", "ip"
    )


def compute_splits_by_hand(
    batting: DataFrame, pitching: DataFrame, games: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute season totals by home or away and by the handedness of the opposing pitcher with the most innings."""
    most_innings_then_lowest_id = struct("ip", bitwise_not("pitcher_id"))
    primary_pitchers = (
        _key_by_batting_side(pitching)
        .groupBy(*SIDE_KEY)
        .agg(max_by("pitcher_id", most_innings_then_lowest_id).alias("player_id"))
    )
    pitcher_hands = primary_pitchers.join(players, "player_id").select(
        *SIDE_KEY, "throw_hand"
    )
    return (
        lookup(filter_to_stored_games(batting, games), pitcher_hands, SIDE_KEY)
        .groupBy(
            *PLAYER_SEASON_KEY,
            "is_home",
            coalesce("throw_hand", lit("unknown")).alias("pitcher_hand"),
        )
        .agg(row_count("games"), *sum_columns("ab", "hits", "hr", "bb", "k"))
        .withColumn("bat_avg", batting_average())
    )


def _group_opposing_pitchers(
    pitchers: DataFrame, skewed_sides: DataFrame, skewed_side_count: int
) -> DataFrame:
    """Collect each side's opposing pitchers into a ``staff`` array, salting skewed sides into several smaller arrays."""
    salt = pmod(
        xxhash64("pitcher_id"), ceil(col("crowd") / SKEWED_SIDE_THRESHOLD)
    ).alias("part")
    by_side = lookup(
        pitchers, skewed_sides, SIDE_KEY, at_most=skewed_side_count
    ).groupBy(*SIDE_KEY, salt)
    return by_side.agg(collect_list("pitcher_id").alias("staff")).drop("part")


def _explode_matchups(lines: DataFrame, batting: DataFrame) -> DataFrame:
    """Explode each line's ``staff`` into one row per pitcher, partitioned by batter and the salt column ``lane``.

    Repartitioning before the explode avoids shuffling the exploded rows. A batter with too many lines in the
    ``batting`` log for one task is salted by a hash of the pitcher id.
    """
    salt_count = ceil(count("*") / partitions.ROWS_PER_TASK).alias("lanes")
    skewed_batters = (
        batting.groupBy(col("player_id").alias("batter_id"))
        .agg(salt_count)
        .filter("lanes > 1")
    )

    def compute_salt(pitcher_id: Column) -> Column:
        return pmod(xxhash64(pitcher_id), coalesce("lanes", lit(1)))

    salts = explode(array_distinct(transform("staff", compute_salt)))
    salted = lines.join(broadcast(skewed_batters), "batter_id", "left").withColumn(
        "lane", salts
    )
    salted = salted.repartition(
        partitions.choose_task_count(lines.sparkSession, batting.count()),
        "batter_id",
        "lane",
    )
    return salted.withColumn("pitcher_id", explode("staff")).filter(
        compute_salt(col("pitcher_id")) == col("lane")
    )


def compute_head_to_head(
    batting: DataFrame,
    pitching: DataFrame,
    games: DataFrame,
    min_games: int = 3,
    crowded_side: int = SKEWED_SIDE_THRESHOLD,
) -> DataFrame:
    """Aggregate each batter's full-game stats over the games in which a given opposing pitcher appeared.

    A line normally joins to only a few pitchers, but a catch-all game id would produce a Cartesian product. To avoid
    this, each batter's ``min_games - 1`` most skewed games are deferred. Any pair with at least ``min_games`` games
    also shares a non-deferred game, so checking the deferred games for only those pairs still gives an exact result.
    """
    measures = ["ab", "bb", "hits", "hr", "k"]
    pair_key = ["batter_id", "pitcher_id"]
    pitchers = _key_by_batting_side(pitching).drop("ip")
    lines = filter_to_stored_games(batting, games).selectExpr(
        *SIDE_KEY, "player_id AS batter_id", "game_date", *measures
    )
    single_game_columns = {
        "games": lit(1),
        "first_date": col("game_date"),
        "last_date": col("game_date"),
    }
    skewed_sides = checkpoint(
        pitchers.groupBy(*SIDE_KEY)
        .agg(row_count("crowd"))
        .filter(col("crowd") > crowded_side)
    )
    skewed_side_count = skewed_sides.count()

    def aggregate_by_pair(matchups: DataFrame, *extra_keys: str) -> DataFrame:
        date_bounds = F.min("first_date").alias("first_date"), F.max("last_date").alias(
            "last_date"
        )
        return (
            matchups.groupBy(*pair_key, *extra_keys)
            .agg(*sum_columns("games"), *date_bounds, *sum_columns(*measures))
            .drop(*extra_keys)
        )

    def compute_pair_totals(batter_lines: DataFrame) -> DataFrame:
        joined = batter_lines.join(
            _group_opposing_pitchers(pitchers, skewed_sides, skewed_side_count).hint(
                "merge"
            ),
            SIDE_KEY,
        )
        return aggregate_by_pair(
            _explode_matchups(joined, batting)
            .filter("batter_id <> pitcher_id")
            .withColumns(single_game_columns),
            "lane",
        )

    if not skewed_side_count:
        pair_totals = compute_pair_totals(lines)
    else:
        skewed_lines = lookup(lines, skewed_sides, SIDE_KEY, "inner")
        most_skewed = top_n_per_group(
            skewed_lines, ["batter_id"], [desc("crowd"), "game_id"], min_games - 1
        )
        deferred_lines = materialize(most_skewed.select(*lines.columns))
        partial_totals = materialize(
            compute_pair_totals(
                lines.join(deferred_lines, ["batter_id", "game_id"], "left_anti")
            )
        )
        deferred_matchups = (
            partial_totals.select(*pair_key)
            .join(deferred_lines, "batter_id")
            .join(pitchers, pitchers.columns, "left_semi")
        )
        pair_totals = aggregate_by_pair(
            partial_totals.unionByName(
                deferred_matchups.withColumns(single_game_columns).drop(
                    *SIDE_KEY, "game_date"
                )
            )
        )
    return pair_totals.filter(col("games") >= min_games).withColumn(
        "bat_avg", batting_average()
    )


def build_splits_cube(log: DataFrame, games: DataFrame) -> DataFrame:
    """Build a cube of batting totals over season, team, position and lineup slot.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1), which distinguishes a subtotal from a
    real null. Lines are pre-aggregated at the finest grain, so the cube's 16x expansion applies to fewer rows.
    """
    dimensions = ["season", "team_id", "field_position", "lineup_slot"]
    measures = ["ab", "hits", "hr", "bb"]
    lineup_slot = when(
        col("batting_order").between(100, 999), (col("batting_order") / 100).cast("int")
    )
    lines = filter_to_stored_games(log, games).withColumn("lineup_slot", lineup_slot)
    pre_aggregated = lines.groupBy(*dimensions).agg(
        row_count("line_count"), *sum_columns(*measures)
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            *sum_columns("line_count", *measures),
        )
        .select(
            "rollup_level",
            *dimensions,
            "line_count",
            *measures,
            batting_average().alias("bat_avg"),
        )
    )


def platoon_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's splits against left- and right-handed pitchers, at home and away."""
    return compute_splits_by_hand(
        *read_tables(spark, data_dir, BATTING_LOG, PITCHING_LOG, DIM_GAMES, DIM_PLAYERS)
    )


def batter_pitcher_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head totals for every batter and pitcher who were opponents in at least three games."""
    return compute_head_to_head(
        *read_tables(spark, data_dir, BATTING_LOG, PITCHING_LOG, DIM_GAMES)
    )


def batting_splits_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute batting totals with all subtotals, for slicing in a reporting tool."""
    return build_splits_cube(*read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES))

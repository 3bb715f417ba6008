"""Graph analysis of teams and players linked by shared rosters. Includes lines with no matching stored game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, desc, struct

from scorebook.functions.dates import season_of
from scorebook.functions.stats import row_count, sum_columns
from scorebook.operators.graphs import connected_components, compute_hop_distances
from scorebook.operators.joins import lookup
from scorebook.operators.partitions import choose_task_count
from scorebook.schemas import BATTING_LOG, PITCHING_LOG
from scorebook.sources.scratch import checkpoint
from scorebook.sources.tables import read_tables


def union_logs(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    columns = ["player_id", "team_id", "game_id", season_of()]
    return batting.select(*columns).union(pitching.select(*columns))


def find_team_networks(
    batting: DataFrame, pitching: DataFrame, min_games: int = 10
) -> DataFrame:
    """Find connected components of teams, linked by players with at least ``min_games`` games for each team."""
    by_player_team = union_logs(batting, pitching).groupBy("player_id", "team_id")
    game_counts = checkpoint(
        by_player_team.agg(count_distinct("game_id").alias("games"))
    )
    members = game_counts.filter(col("games") >= min_games)

    # Linking a player's teams to their minimum team id gives the same components as linking every pair.
    anchors = members.groupBy("player_id").agg(F.min("team_id").alias("anchor"))
    components = connected_components(
        lookup(members, anchors, "player_id", "inner").select("team_id", "anchor")
    )
    player_counts = anchors.groupBy(anchors.anchor.alias("team_id")).agg(
        row_count("network_players")
    )
    teams = checkpoint(
        game_counts.select("team_id")
        .distinct()
        .join(components.withColumnRenamed("node", "team_id"), "team_id", "left")
        .join(player_counts, "team_id", "left")
        .select(
            "team_id",
            coalesce("root", "team_id").alias("network_id"),
            "network_players",
        )
        .fillna({"network_players": 0})
    )
    network_sizes = teams.groupBy("network_id").agg(
        row_count("network_teams"), *sum_columns("network_players")
    )
    return lookup(teams.drop("network_players"), network_sizes, "network_id").select(
        "team_id", *network_sizes.columns
    )


def compute_degrees_of_separation(
    batting: DataFrame, pitching: DataFrame, min_games: int = 5
) -> DataFrame:
    """Compute each player's teammate hop distance from the player with the most games, or null if unreachable.

    Players are teammates if each has at least ``min_games`` games for the same team in the same season.
    """
    lines = union_logs(batting, pitching)
    # Count each game once per player, even if the two logs assign it to different rosters.
    appearances = lines.repartition(
        choose_task_count(lines.sparkSession, lines.count()), "player_id", "game_id"
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("player_id", "game_id").orderBy("team_id", "season")
    )
    rosters = checkpoint(
        appearances.withColumn("is_first", row_number == 1)
        .groupBy(col("player_id").alias("member"), "team_id", "season")
        .agg(row_count("games"), count_if("is_first").alias("distinct_games"))
    )
    players = rosters.groupBy("member").agg(*sum_columns("distinct_games"))
    source_player = checkpoint(
        players.orderBy(desc("distinct_games"), "member").limit(1).select("member")
    )
    qualified = rosters.filter(rosters.games >= min_games)
    memberships = qualified.select("member", struct("team_id", "season").alias("group"))
    distances = players.join(
        compute_hop_distances(memberships, source_player), "member", "left"
    )
    return distances.selectExpr("member AS player_id", "hops AS separation")


def transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected groups of teams within which player stats are comparable."""
    return find_team_networks(*read_tables(spark, data_dir, BATTING_LOG, PITCHING_LOG))


def teammate_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every player's degrees of separation from the player with the most games."""
    return compute_degrees_of_separation(
        *read_tables(spark, data_dir, BATTING_LOG, PITCHING_LOG)
    )

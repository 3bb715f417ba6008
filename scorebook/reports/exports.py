"""Export one denormalized row per game, partitioned by season, for reporting tools."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, max_by, struct, when

from scorebook.functions.codes import game_type_name
from scorebook.functions.dates import season_of
from scorebook.schemas import (
    BATTING_LOG,
    DIM_GAMES,
    DIM_PLAYERS,
    DIM_TEAMS,
    DIM_VENUES,
    Table,
    columns_of_type,
)
from scorebook.sources.files import Folder
from scorebook.sources.scratch import create_scratch_folder
from scorebook.sources.tables import read_tables

GAME_SUMMARIES = Table(
    "game_summaries",
    {
        "game_id": "bigint",
        "season": "int",
        "game_date": "date",
        **columns_of_type(
            "string", "game_type", "home_name", "away_name", "venue_name"
        ),
        **columns_of_type("int", "home_score", "away_score"),
        **columns_of_type("bigint", "home_hits", "away_hits", "top_batter_id"),
        "top_batter_name": "string",
    },
    key=("game_id",),
    partition_by="season",
    sort_by=("game_date", "game_id"),
)


def game_summaries(
    games: DataFrame,
    teams: DataFrame,
    venues: DataFrame,
    players: DataFrame,
    log: DataFrame,
) -> DataFrame:
    """Enrich each game with display names, home and away hits, and the batter with the most hits (lowest id on ties)."""
    most_hits_then_lowest_id = when(
        log.hits.isNotNull(), struct("hits", bitwise_not("player_id"))
    )
    batting_totals = log.groupBy("game_id").agg(
        F.sum(when(log.is_home == 1, log.hits)).alias("home_hits"),
        F.sum(when(log.is_home == 0, log.hits)).alias("away_hits"),
        max_by("player_id", most_hits_then_lowest_id).alias("top_batter_id"),
    )
    batter_names = players.selectExpr(
        "player_id AS top_batter_id", "player_name AS top_batter_name"
    )
    return (
        games.join(batting_totals, "game_id", "left")
        .join(batter_names, "top_batter_id", "left")
        .join(
            teams.selectExpr("team_id AS home_team_id", "team_name AS home_name"),
            "home_team_id",
            "left",
        )
        .join(
            teams.selectExpr("team_id AS away_team_id", "team_name AS away_name"),
            "away_team_id",
            "left",
        )
        .join(venues, "venue_id", "left")
        .select("*", season_of(), game_type_name("game_type_id").alias("game_type"))
        .select(*GAME_SUMMARIES.columns)
    )


def export_table(df: DataFrame, table: Table, location: str) -> DataFrame:
    """Replace ``<location>/<table>`` with ``df`` as a plain Parquet dataset, and read it back.

    Data is written to a staging directory first, so a failed write leaves the previous export in place. On success,
    the previous export is renamed to ``_before_<id>``, which Parquet readers ignore, and the staging directory is
    renamed to the target path. A crash between the two renames leaves the target path missing until the next run.
    """
    spark, export_id = df.sparkSession, uuid4().hex
    folder = Folder(spark, location)
    staging_dir = f"_draft_{export_id}"
    sorted_df = df.hint("rebalance", table.partition_by).sortWithinPartitions(
        table.partition_by, *table.sort_by
    )
    sorted_df.write.partitionBy(table.partition_by).parquet(folder / staging_dir)
    if folder.exists(table.name):
        folder.move(table.name, f"_before_{export_id}")
    folder.move(staging_dir, table.name)
    return (
        spark.read.schema(table.ddl).parquet(folder / table.name).select(*table.columns)
    )


def game_summary_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export game summaries to ``<location>/game_summaries/season=YYYY``, replacing any previous export."""
    tables = read_tables(
        spark, data_dir, DIM_GAMES, DIM_TEAMS, DIM_VENUES, DIM_PLAYERS, BATTING_LOG
    )
    return export_table(
        game_summaries(*tables),
        GAME_SUMMARIES,
        location or create_scratch_folder(spark, "export"),
    )

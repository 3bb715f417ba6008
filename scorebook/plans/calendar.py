"""List the games that a load of a given date range would read."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans.ingest import store_records
from scorebook.plans.loads import Feeds
from scorebook.schemas import BOXSCORE_FEED, SCHEDULE, SCHEDULE_FEED
from scorebook.sources.tables import read_table, create_scratch_warehouse


def build_game_calendar(feeds: Feeds, first_day: date, last_day: date) -> DataFrame:
    """Return a typed row for each game whose latest record is in the date range, with any load rejection ``reason``."""
    return feeds.games_between(first_day, last_day).select(
        "game_date",
        "game_id",
        "game_type_id",
        *(
            f"{side}_{field}"
            for side in ("home", "away")
            for field in ("team_id", "name")
        ),
        "venue_id",
        "venue_name",
        "home_score",
        "away_score",
        "innings",
        "fetched_at",
        "has_boxscore",
        "reason",
    )


def scheduled_games(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Write the full schedule to a scratch warehouse by game date, then list the games in the range's partitions."""
    warehouse = create_scratch_warehouse(spark, data_dir, BOXSCORE_FEED)
    with warehouse.change("schedule") as transaction:
        store_records(transaction, read_table(spark, data_dir, SCHEDULE_FEED), SCHEDULE)
    return build_game_calendar(
        Feeds.read(spark, warehouse.root.location), first_day, last_day
    )

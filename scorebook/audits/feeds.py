"""Feed audits: unparseable values, records to refetch, and changes between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from scorebook.functions.parsing import is_blank, parse_as
from scorebook.functions.stats import row_count
from scorebook.operators.joins import union_all
from scorebook.operators.latest import get_latest_fetch
from scorebook.operators.sequences import with_previous
from scorebook.schemas import BOXSCORE_FEED, DIM_TEAMS, PROFILE_FEED, SCHEDULE_FEED
from scorebook.sources.tables import read_tables
from scorebook.transforms.lines import (
    deduplicate_fetches,
    select_role_columns,
    explode_lines,
)
from scorebook.transforms.players import (
    appearances,
    player_lists,
    read_profiles,
    with_team_ids,
)
from scorebook.transforms.roles import ROLES, Role

TRACKED_SCHEDULE_FIELDS = (
    "game_date",
    "game_type",
    "home_score",
    "away_score",
    "current_inning",
    "venue_id",
)


def _count_raw_values(boxscores: DataFrame, role: Role) -> DataFrame:
    """Count occurrences of each raw value per stat field. Zero-count placeholders ensure every field has a row."""
    stats = [field for field in role.fields if field.is_stat]
    lines = explode_lines(
        deduplicate_fetches(select_role_columns(boxscores, role)), role
    )
    raw_values = lines.select(
        posexplode(array(*(f"line.{field.feed}" for field in stats))).alias(
            "field", "text"
        )
    )
    placeholders = boxscores.sparkSession.range(0, len(stats), 1, 1).selectExpr(
        "int(id) AS field", "0L AS times"
    )
    return union_all(
        [raw_values.groupBy("field", "text").agg(row_count("times")), placeholders]
    ).select(
        lit(role.name).alias("log_name"),
        get(lit([field.feed for field in stats]), "field").alias("field_name"),
        get(lit([field.kind for field in stats]), "field").alias("kind"),
        "text",
        "times",
    )


def summarize_coercions(boxscores: DataFrame) -> DataFrame:
    """Count null, blank, parseable and unparseable values per stat field, and find the most common unparseable one."""
    parsed = when(col("kind") == "int", parse_as("text", "int")).otherwise(
        parse_as("text", "double")
    )
    is_unparseable = ~is_blank("text") & parsed.isNull()
    categories = {
        "null_values": col("text").isNull(),
        "blank_values": is_blank("text"),
        "readable_values": parsed.isNotNull(),
        "unreadable_values": is_unparseable,
    }
    most_common_unparseable = F.min(
        when(is_unparseable, struct(-col("times"), "text"))
    )["text"]
    return (
        union_all(_count_raw_values(boxscores, role) for role in ROLES)
        .groupBy("log_name", "field_name")
        .agg(
            *(
                F.sum(when(condition, col("times")).otherwise(0)).alias(name)
                for name, condition in categories.items()
            ),
            most_common_unparseable.alias("commonest_unreadable"),
        )
    )


def find_profiles_to_fetch(boxscores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find players in any box score whose latest profile is missing, rejected, or older than their last stat line."""
    player_activity = (
        appearances(player_lists(boxscores))
        .groupBy("player_id")
        .agg(
            count_distinct("game_id").alias("games"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    latest = read_profiles(get_latest_fetch(profiles, "player_id")).withColumnRenamed(
        "fetched_at", "profile_at"
    )
    reason = when(latest.profile_at.isNull(), "missing").otherwise(
        coalesce("reason", when(latest.profile_at < player_activity.last_seen, "stale"))
    )
    return (
        player_activity.join(latest, "player_id", "left")
        .select("player_id", "games", "last_seen", "profile_at", reason.alias("reason"))
        .dropna(subset="reason")
    )


def match_team_names(profiles: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team name in the latest profiles with its player count, exact matches and resolved team id."""
    latest = get_latest_fetch(
        profiles.select("player_id", "fetched_at", "current_team"), "player_id"
    )
    team_names = latest.groupBy("current_team").agg(row_count("players"))
    return with_team_ids(team_names, teams).withColumnRenamed(
        "current_team_id", "team_id"
    )


def find_schedule_changes(schedule: DataFrame) -> DataFrame:
    """Return one row per tracked field whose raw value changed between consecutive fetches of a game."""
    fields = TRACKED_SCHEDULE_FIELDS
    fetches = schedule.select(
        "game_id", "fetched_at", *(col(name).cast("string") for name in fields)
    ).distinct()
    pairs = with_previous(fetches, ["game_id"], ["fetched_at"], fields).dropna(
        subset="previous"
    )
    comparisons = (
        struct(
            lit(name).alias("field_name"),
            col("previous.fetched_at").alias("previous_at"),
            col(f"previous.{name}").alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in fields
    )
    return pairs.select("game_id", "fetched_at", inline(array(*comparisons))).filter(
        "NOT old_value <=> new_value"
    )


def stat_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values of each box score field parse as numbers, and how many do not."""
    return summarize_coercions(*read_tables(spark, data_dir, BOXSCORE_FEED))


def profile_fetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the players whose profile needs to be refetched, with the reason."""
    return find_profiles_to_fetch(
        *read_tables(spark, data_dir, BOXSCORE_FEED, PROFILE_FEED)
    )


def resolve_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which team names in profiles are unknown or ambiguous."""
    return match_team_names(*read_tables(spark, data_dir, PROFILE_FEED, DIM_TEAMS))


def schedule_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the change history of date, type, score, inning and venue, which the game dimension overwrites."""
    return find_schedule_changes(*read_tables(spark, data_dir, SCHEDULE_FEED))

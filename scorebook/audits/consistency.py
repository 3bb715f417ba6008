"""Cross-table consistency checks and baseball rule validation for the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    get,
    least,
    lit,
    pmod,
    posexplode,
    size,
    when,
)

from scorebook.functions.codes import NO_TEAM
from scorebook.functions.rules import all_violations, first_violation
from scorebook.functions.stats import extra_base_hits, row_count, sum_columns
from scorebook.operators.joins import union_all
from scorebook.schemas import (
    BATTING_LOG,
    BATTING_TOTALS,
    DIM_GAMES,
    DIM_PLAYERS,
    DIM_TEAMS,
    DIM_VENUES,
    LOADED_TABLES,
    PITCHING_LOG,
    PITCHING_TOTALS,
)
from scorebook.sources.tables import read_tables
from scorebook.transforms.roles import BATTING, PITCHING, Role

_LOG_FOREIGN_KEYS = {
    "game_id": DIM_GAMES,
    "player_id": DIM_PLAYERS,
    "team_id": DIM_TEAMS,
    "opposing_team_id": DIM_TEAMS,
}

# Table name -> foreign key column -> referenced dimension.
FOREIGN_KEYS = {
    BATTING_LOG.name: _LOG_FOREIGN_KEYS,
    PITCHING_LOG.name: _LOG_FOREIGN_KEYS,
    DIM_GAMES.name: {
        "home_team_id": DIM_TEAMS,
        "away_team_id": DIM_TEAMS,
        "venue_id": DIM_VENUES,
    },
    DIM_PLAYERS.name: {"current_team_id": DIM_TEAMS},
}


def find_orphaned_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign keys with no dimension row. Each table is scanned once and aggregated before the join."""

    def count_references(name: str) -> DataFrame:
        foreign_keys = FOREIGN_KEYS[name]
        ids = tables[name].select(
            posexplode(array(*foreign_keys)).alias("link", "missing_id")
        )
        id_counts = ids.groupBy("link", "missing_id").agg(row_count("row_count"))
        return id_counts.select(
            lit(name).alias("table_name"),
            get(lit(list(foreign_keys)), "link").alias("column_name"),
            get(
                lit([dimension.name for dimension in foreign_keys.values()]), "link"
            ).alias("dimension"),
            "missing_id",
            "row_count",
        )

    dim_keys = union_all(
        tables[dimension.name]
        .select(lit(dimension.name), *dimension.key)
        .toDF("dimension", "missing_id")
        for dimension in (DIM_GAMES, DIM_TEAMS, DIM_VENUES, DIM_PLAYERS)
    )
    has_no_team = (col("column_name") == "current_team_id") & (
        col("missing_id") == NO_TEAM
    )
    refs = union_all(map(count_references, FOREIGN_KEYS)).filter(
        col("missing_id").isNotNull() & ~has_no_team
    )
    return refs.join(dim_keys, dim_keys.columns, "left_anti").select(
        "table_name", "column_name", "missing_id", "row_count"
    )


def reconcile_scores(
    games: DataFrame, batting: DataFrame, pitching: DataFrame
) -> DataFrame:
    """Compare each team's stored score with its batters' runs and the runs allowed by the opposing pitchers."""
    scored = batting.selectExpr("game_id", "is_home", "runs AS batting_runs")
    allowed = pitching.selectExpr(
        "game_id", "1 - is_home AS is_home", "runs AS allowed_runs"
    )
    runs = (
        union_all([scored, allowed])
        .groupBy("game_id", "is_home")
        .agg(*sum_columns("batting_runs", "allowed_runs"))
    )
    scores = games.selectExpr(
        "game_id", "stack(2, 1, home_score, 0, away_score) AS (is_home, score)"
    )
    status = (
        when(runs.batting_runs.isNull() | runs.allowed_runs.isNull(), "missing")
        .when(
            (runs.batting_runs != runs.allowed_runs)
            | (runs.batting_runs > scores.score),
            "mismatch",
        )
        .when(runs.batting_runs < scores.score, "behind")
        .otherwise("ok")
    )
    return scores.join(runs, ["game_id", "is_home"], "left").withColumn(
        "status", status
    )


def line_violation_rules(role: Role) -> dict[str, Column]:
    """Return the predicates that flag an impossible stat line in a role's log, keyed by rule name."""
    if role is BATTING:
        return {
            "negative": least(*BATTING_TOTALS, "lob") < 0,
            "hits_over_ab": col("hits") > col("ab"),
            "extra_bases_over_hits": extra_base_hits() > col("hits"),
            "k_over_ab": col("k") > col("ab"),
        }
    ip_fraction = pmod("ip", lit(1.0))
    return {
        "negative": least("ip", *PITCHING_TOTALS) < 0,
        "earned_over_runs": col("earned_runs") > col("runs"),
        "hr_over_hits": col("hr") > col("hits"),
        "strikes_over_pitches": col("strikes") > col("pitches"),
        "bad_ip": least(
            *(F.abs(ip_fraction - valid_fraction) for valid_fraction in (0.0, 0.1, 0.2))
        )
        > 0.001,
    }


def find_invalid_lines(log: DataFrame, role: Role) -> DataFrame:
    """Return one row per stat line and violated rule."""
    rules = line_violation_rules(role)
    rule_name = explode(all_violations(rules)).alias("rule_name")
    invalid_lines = log.filter(first_violation(rules).isNotNull())
    return invalid_lines.select(
        lit(role.name).alias("log_name"), "player_id", "game_id", rule_name, "game_date"
    )


def find_invalid_lineups(log: DataFrame) -> DataFrame:
    """Find lineups that do not have exactly one starter in each of the nine slots (batting orders 100 to 900)."""
    starter_counts = array(
        *(count_if(log.batting_order == order) for order in range(100, 1000, 100))
    )
    lineups = log.groupBy("game_id", "is_home").agg(
        row_count("line_count"), starter_counts.alias("starters")
    )
    slot_counts = {
        "empty_slots": size(F.filter("starters", lambda count: count == 0)),
        "crowded_slots": size(F.filter("starters", lambda count: count > 1)),
    }
    return (
        lineups.withColumns(slot_counts)
        .drop("starters")
        .filter("empty_slots + crowded_slots > 0")
    )


def find_multi_team_players(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Find players with stat lines for multiple teams on the same date, and count the affected dates."""
    lines = union_all(
        log.select("player_id", "game_date", "team_id") for log in (batting, pitching)
    )
    player_days = lines.groupBy("player_id", "game_date").agg(
        (F.min("team_id") < F.max("team_id")).alias("doubled")
    )
    multi_team_date = when(player_days.doubled, player_days.game_date)
    players = player_days.groupBy("player_id").agg(
        row_count("days_played"),
        F.count(multi_team_date).alias("days_doubled"),
        F.min(multi_team_date).alias("first_date"),
        F.max(multi_team_date).alias("last_date"),
    )
    return players.filter("days_doubled > 0")


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, including missing games whose stat lines are excluded from the fact tables."""
    dfs = read_tables(spark, data_dir, *LOADED_TABLES)
    return find_orphaned_keys({table.name: df for table, df in zip(LOADED_TABLES, dfs)})


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every stored score against both logs. A 'behind' status indicates stat lines loaded mid-game."""
    return reconcile_scores(
        *read_tables(spark, data_dir, DIM_GAMES, BATTING_LOG, PITCHING_LOG)
    )


def impossible_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag impossible stat lines in the logs, since the fact tables aggregate them without validation."""
    batting, pitching = read_tables(spark, data_dir, BATTING_LOG, PITCHING_LOG)
    return find_invalid_lines(batting, BATTING).union(
        find_invalid_lines(pitching, PITCHING)
    )


def lineup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lineups with a starter dropped during ingestion, e.g. when a player list arrives without its header."""
    return find_invalid_lineups(*read_tables(spark, data_dir, BATTING_LOG))


def double_booked_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player ids shared by multiple people, whose fact rows therefore mix different players' stats."""
    return find_multi_team_players(
        *read_tables(spark, data_dir, BATTING_LOG, PITCHING_LOG)
    )

"""Apply the final data for already loaded games to the game dimension, both logs and both fact tables.

A regular load never updates a stored line, so a game loaded while in progress, or later corrected by its scorer,
stays incorrect. A restatement uses only data fetched after the service marked the game final.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, isnull, lit, max_by, struct, when

from scorebook.functions.stats import row_count
from scorebook.operators.execution import cached, run_concurrently
from scorebook.operators.joins import KeySet, lookup, union_all
from scorebook.plans.facts import refresh_fact, mark_still_current
from scorebook.plans.logs import reconcile_lines
from scorebook.plans.quarantine import record_rejects
from scorebook.schemas import (
    BOXSCORE_FEED,
    DIM_GAMES,
    SCHEDULE_FEED,
    SCHEDULE_STATUS,
    Table,
)
from scorebook.sources.scratch import materialize, staged
from scorebook.sources.tables import read_tables, create_scratch_warehouse
from scorebook.sources.warehouse import Transaction, Snapshot, Warehouse
from scorebook.transforms.facts import PLAYER_SEASON_KEY, filter_to_stored_games_by_ids
from scorebook.transforms.games import get_latest_games
from scorebook.transforms.lines import get_latest_boxscores, build_log_lines
from scorebook.transforms.rejects import extract_rejects
from scorebook.transforms.roles import ROLES, Role

_LINE_COUNT_COLUMNS = ("lines_added", "lines_removed", "lines_changed")
_LATEST_STAT_COLUMNS = ("game_date", "games_played", "hits", "ops", "era")


def history_table(role: Role) -> Table:
    """Define the audit table holding the full old and new row of each restated line. ``version`` orders restatements."""
    line_type = f"struct<{role.log.ddl}>"
    columns = {
        "version": "bigint",
        "player_id": "bigint",
        "game_id": "bigint",
        "action": "string",
    }
    return Table(
        f"{role.log.name}_history",
        columns | {"old": line_type, "new": line_type},
        sort_by=("game_id", "player_id"),
    )


def get_final_games(
    schedule: DataFrame, statuses: DataFrame, boxscores: DataFrame
) -> DataFrame:
    """Return each game's latest record, if both it and the latest box score were fetched once the game was final."""
    final_times = (
        statuses.filter("status = 'final'")
        .groupBy("game_id")
        .agg(F.min("fetched_at").alias("final_at"))
    )
    boxscore_times = boxscores.groupBy("game_id").agg(
        F.max("fetched_at").alias("boxscore_at")
    )
    games = (
        get_latest_games(schedule)
        .join(final_times, "game_id")
        .join(boxscore_times, "game_id")
    )
    return games.filter("final_at <= least(fetched_at, boxscore_at)").drop(
        "final_at", "boxscore_at"
    )


def _filter_loaded_games(
    snapshot: Snapshot, games: DataFrame, ids: KeySet
) -> DataFrame:
    """Keep games found in the dimension or either log. ``is_news`` flags valid games that need a dimension upsert."""
    game_struct = struct(*DIM_GAMES.columns)
    logged_ids = (snapshot.read(role.log).select("game_id") for role in ROLES)
    existing = ids.narrow(
        union_all(
            [
                snapshot.read(DIM_GAMES).select("game_id", game_struct.alias("stored")),
                *logged_ids,
            ]
        )
    )
    loaded = games.join(
        existing.distinct().groupBy("game_id").agg(F.max("stored").alias("stored")),
        "game_id",
    )
    return loaded.withColumn(
        "is_news", isnull("reason") & ~game_struct.eqNullSafe(loaded.stored)
    ).drop("stored")


def _correct_log(
    txn: Transaction, role: Role, boxscores: DataFrame, games: KeySet
) -> None:
    changes = reconcile_lines(txn, role, boxscores, games)
    if txn.stored(role.log) != txn.base.stored(role.log):
        new_line = when(changes.action != "delete", struct(*role.log.columns))
        txn.append(
            history_table(role),
            changes.withColumns({"new": new_line, "version": lit(txn.version)}),
        )


def find_changed_seasons(
    before: Snapshot, after: Snapshot, role: Role, games: KeySet
) -> DataFrame:
    """Count lines added, removed and changed per affected player-season, for the given games that are in the dimension."""

    def read_eligible_lines(snapshot: Snapshot, alias: str) -> DataFrame:
        lines = filter_to_stored_games_by_ids(
            games.sift(snapshot.read(role.log)), snapshot.read(DIM_GAMES), games
        )
        return lines.select(
            *PLAYER_SEASON_KEY, "game_id", struct(*role.log.columns).alias(alias)
        )

    joined = read_eligible_lines(before, "old").join(
        read_eligible_lines(after, "new"), [*PLAYER_SEASON_KEY, "game_id"], "full"
    )
    conditions = dict(
        zip(_LINE_COUNT_COLUMNS, ("old IS NULL", "new IS NULL", "old <> new"))
    )
    counts = (
        count_if(expr(condition)).alias(name) for name, condition in conditions.items()
    )
    return (
        joined.filter("old IS DISTINCT FROM new")
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(*counts)
    )


def _restate_fact(txn: Transaction, role: Role, games: KeySet) -> DataFrame:
    """Recompute the changed player-seasons and return their before and after row counts and latest stats."""
    changed_seasons = materialize(find_changed_seasons(txn.base, txn, role, games))
    refresh_fact(txn, role, changed_seasons)
    mark_still_current(txn, role)
    before, after = (
        lookup(
            snapshot.read(role.fact), changed_seasons, PLAYER_SEASON_KEY, "left_semi"
        ).groupBy(*PLAYER_SEASON_KEY)
        for snapshot in (txn.base, txn)
    )
    latest_stats = [
        max_by(name, "game_date").alias(name)
        for name in _LATEST_STAT_COLUMNS
        if name in role.fact.columns
    ]
    return (
        changed_seasons.join(
            before.agg(row_count("rows_before")), PLAYER_SEASON_KEY, "left"
        )
        .join(
            after.agg(row_count("rows_after"), *latest_stats), PLAYER_SEASON_KEY, "left"
        )
        .fillna({"rows_before": 0, "rows_after": 0})
        .withColumn("fact", lit(role.name))
    )


def restate_games(
    warehouse: Warehouse, schedule: DataFrame, statuses: DataFrame, boxscores: DataFrame
) -> DataFrame:
    """Update loaded games with their final data and return one row per restated player-season.

    Valid games are upserted. Their lines are updated, inserted and deleted, and each change is recorded in the log's
    history table. Only player-seasons whose fact-eligible lines changed are recomputed, each in full. All others are
    left unchanged, even if stale. The restatement is atomic and idempotent: an interrupted run leaves the tables
    unchanged, and a repeated run writes nothing.
    """
    spark = warehouse.spark
    key_metrics = KeySet.measures("game_id")
    with warehouse.change("restate") as txn, staged(
        get_final_games(schedule, statuses, boxscores), *key_metrics
    ) as staged_final:
        loaded = _filter_loaded_games(
            txn,
            staged_final[0],
            KeySet(staged_final[0].select("game_id"), *staged_final[1:]),
        )
        with staged(loaded, count_if("is_news"), *key_metrics) as (
            games,
            upsert_count,
            *key_stats,
        ):
            ids = KeySet(games.select("game_id"), *key_stats)
            with cached(
                get_latest_boxscores(ids.narrow(boxscores), games)
            ) as latest_boxscores:
                rejected_lines = [
                    extract_rejects(build_log_lines(latest_boxscores, role), role.log)
                    for role in ROLES
                ]
                run_concurrently(
                    spark,
                    *(
                        partial(_correct_log, txn, role, latest_boxscores, ids)
                        for role in ROLES
                    ),
                    *(
                        [partial(txn.merge, DIM_GAMES, games.filter("is_news"), ids)]
                        if upsert_count
                        else []
                    ),
                    partial(
                        record_rejects,
                        txn,
                        extract_rejects(games, DIM_GAMES),
                        *rejected_lines,
                    ),
                )
            restated = run_concurrently(
                spark, *(partial(_restate_fact, txn, role, ids) for role in ROLES)
            )
    count_columns = *_LINE_COUNT_COLUMNS, "rows_before", "rows_after"
    return union_all(restated).select(
        "fact", *PLAYER_SEASON_KEY, *count_columns, *_LATEST_STAT_COLUMNS
    )


def restate_stored_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate final games in a scratch copy of the games, logs and facts, and return the restated player-seasons."""
    tables = (table for role in ROLES for table in (role.log, role.fact))
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_GAMES, *tables)
    return restate_games(
        warehouse,
        *read_tables(spark, data_dir, SCHEDULE_FEED, SCHEDULE_STATUS, BOXSCORE_FEED),
    )

"""Backfill games, teams, venues and players from feed history to resolve orphaned foreign keys.

A load uses only the latest record and requires a box score, so a game whose last fetch was malformed is never loaded
and its lines are excluded from the facts. A repair instead uses the best valid record across all fetches. It only
inserts dimension rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, when, zeroifnull

from scorebook.audits.consistency import FOREIGN_KEYS, find_orphaned_keys
from scorebook.operators.execution import in_background
from scorebook.operators.joins import KeySet, join_stored, lookup, union_all
from scorebook.operators.latest import greatest_per_key
from scorebook.plans.facts import refresh_fact, mark_still_current
from scorebook.schemas import (
    DIM_GAMES,
    DIM_PLAYERS,
    DIM_TEAMS,
    DIM_VENUES,
    LOADED_TABLES,
    PROFILE_FEED,
    SCHEDULE_FEED,
    Table,
)
from scorebook.sources.scratch import materialize, staged
from scorebook.sources.tables import read_tables, create_scratch_warehouse
from scorebook.sources.warehouse import Transaction, Warehouse
from scorebook.transforms.facts import get_player_seasons
from scorebook.transforms.games import (
    parse_schedule,
    filter_valid,
    extract_team_candidates,
    extract_venue_candidates,
)
from scorebook.transforms.players import read_profiles, with_team_ids
from scorebook.transforms.roles import ROLES, Role

NOT_FETCHED = "not_fetched"

# IDs that the latest repair could not recover, to be requested in the next fetch.
MISSING_IDS = Table(
    "missing_ids",
    {"table_name": "string", "missing_id": "bigint", "reason": "string"},
    key=("table_name", "missing_id"),
    partition_by="table_name",
)

# Report columns for the rows inserted into each dimension.
_REPORTED_DIMENSIONS = (
    (DIM_GAMES, ["game_date", "uses AS lines_recovered"]),
    (DIM_TEAMS, ["team_name AS stored_name"]),
    (DIM_VENUES, ["venue_name AS stored_name"]),
    (DIM_PLAYERS, ["player_name AS stored_name", "current_team_id"]),
)


def _find_missing_ids(
    orphaned_keys: DataFrame, dimension: Table, *extra_ids: DataFrame
) -> DataFrame:
    """Return each ID missing from a dimension, with its reference count in ``uses``."""
    fk_cols = [
        column
        for foreign_keys in FOREIGN_KEYS.values()
        for column, target in foreign_keys.items()
        if target is dimension
    ]
    referenced_ids = orphaned_keys.filter(
        orphaned_keys.column_name.isin(fk_cols)
    ).withColumnRenamed("missing_id", *dimension.key)
    return (
        union_all([referenced_ids, *extra_ids])
        .groupBy(*dimension.key)
        .agg(F.sum("row_count").alias("uses"))
    )


def select_best_records(
    ids: DataFrame, records: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Select the highest-ranked valid record for each ID.

    If none is valid, ``reason`` comes from the highest-ranked record, or is ``NOT_FETCHED`` if the ID has no records.
    """
    best_records = greatest_per_key(
        lookup(records, ids, key, "left_semi"), [key], [isnull("reason"), *order_by]
    )
    reason = when(isnull("fetched_at"), NOT_FETCHED).otherwise(col("reason"))
    return ids.join(best_records, key, "left").withColumn("reason", reason)


def _build_report(
    txn: Transaction, candidates_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    def get_inserted_rows(table: Table, report_exprs: list[str]) -> DataFrame:
        (key,) = table.key
        sources = candidates_by_table[table.name].select(key, "fetched_at", "uses")
        inserted_rows = txn.added_to(table).select(*table.columns).join(sources, key)
        return inserted_rows.selectExpr(
            f"'{table.name}' AS table_name",
            f"{key} AS missing_id",
            "fetched_at",
            *report_exprs,
        )

    outcome = (
        when(isnull("reason"), "added")
        .when(col("reason") == NOT_FETCHED, NOT_FETCHED)
        .otherwise("refused")
    )
    return union_all(
        [
            txn.read(MISSING_IDS),
            *(get_inserted_rows(*entry) for entry in _REPORTED_DIMENSIONS),
        ]
    ).select(
        *MISSING_IDS.key,
        outcome.alias("outcome"),
        "fetched_at",
        "stored_name",
        "game_date",
        "current_team_id",
        zeroifnull("lines_recovered").alias("lines_recovered"),
    )


def repair_dimensions(
    warehouse: Warehouse, schedule: DataFrame, profiles: DataFrame, load_date: date
) -> DataFrame:
    """Backfill missing dimension rows from the feeds and report each ID as ``added``, ``refused`` or ``not_fetched``.

    Games are inserted first because they may reference more teams and venues, and players last because they need a
    team lookup. Only player-seasons with a line in an inserted game are recomputed, each in full. ``missing_ids`` is
    overwritten with the IDs that are still missing. The repair is a single transaction, so reruns are idempotent, even
    after an interruption.
    """
    schedule_records = parse_schedule(schedule)
    candidates_by_table = {}

    def insert_valid_rows(table: Table, candidates: DataFrame) -> KeySet:
        (key,) = table.key
        flagged_candidates = candidates.withColumn(
            "added", when(isnull("reason"), col(key))
        )
        candidates_by_table[table.name], *metrics = stack.enter_context(
            staged(flagged_candidates, *KeySet.measures("added"))
        )
        valid_ids = KeySet(
            filter_valid(candidates_by_table[table.name]).select(key), *metrics
        )
        if valid_ids.size:
            txn.append(table, filter_valid(candidates_by_table[table.name]))
        return valid_ids

    def find_missing_ids_after_game_backfill(table: Table, *fk_cols: str) -> DataFrame:
        referenced_ids = (
            filter_valid(candidates_by_table[DIM_GAMES.name])
            .select(explode(array(*fk_cols)).alias(*table.key))
            .distinct()
        )
        return _find_missing_ids(
            orphaned_keys,
            table,
            join_stored(referenced_ids, txn.read(table), table.key, "left_anti"),
        )

    def backfill_teams_and_players() -> None:
        missing_team_ids = find_missing_ids_after_game_backfill(
            DIM_TEAMS, "home_team_id", "away_team_id"
        )
        teams = select_best_records(
            missing_team_ids,
            extract_team_candidates(schedule_records),
            "team_id",
            ["precedence", -col("is_home")],
        )
        insert_valid_rows(DIM_TEAMS, teams.withColumn("modified", lit(load_date)))
        players = select_best_records(
            _find_missing_ids(orphaned_keys, DIM_PLAYERS),
            read_profiles(profiles),
            "player_id",
            ["fetched_at"],
        )
        insert_valid_rows(DIM_PLAYERS, with_team_ids(players, txn.read(DIM_TEAMS)))

    def refresh_affected_seasons(role: Role, game_ids: KeySet) -> None:
        refresh_fact(txn, role, get_player_seasons(game_ids.narrow(txn.read(role.log))))
        mark_still_current(txn, role)

    with warehouse.change("repair") as txn, ExitStack() as stack:
        stored_tables = {table.name: txn.read(table) for table in LOADED_TABLES}
        (orphaned_keys,) = stack.enter_context(
            staged(find_orphaned_keys(stored_tables))
        )
        inserted_game_ids = insert_valid_rows(
            DIM_GAMES,
            select_best_records(
                _find_missing_ids(orphaned_keys, DIM_GAMES),
                schedule_records,
                "game_id",
                ["fetched_at"],
            ),
        )
        with in_background(txn.spark) as submit:
            submit(backfill_teams_and_players)
            for role in ROLES:
                submit(refresh_affected_seasons, role, inserted_game_ids)
            missing_venue_ids = find_missing_ids_after_game_backfill(
                DIM_VENUES, "venue_id"
            )
            insert_valid_rows(
                DIM_VENUES,
                select_best_records(
                    missing_venue_ids,
                    extract_venue_candidates(schedule_records),
                    "venue_id",
                    ["precedence"],
                ),
            )
        repair_results = (
            candidates_by_table[table.name].select(
                lit(table.name), *table.key, "reason"
            )
            for table, _ in _REPORTED_DIMENSIONS
        )
        txn.replace(
            MISSING_IDS,
            union_all(
                df.toDF(*MISSING_IDS.columns).dropna(subset="reason")
                for df in repair_results
            ),
        )
        return materialize(_build_report(txn, candidates_by_table))


def repair_missing_dimensions(
    spark: SparkSession, data_dir: str, load_date: date | None = None
) -> DataFrame:
    """Repair a scratch copy of the stored dimensions and facts, and report the outcome for every missing ID."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, *LOADED_TABLES, *(role.fact for role in ROLES)
    )
    schedule, profiles = read_tables(spark, data_dir, SCHEDULE_FEED, PROFILE_FEED)
    return repair_dimensions(warehouse, schedule, profiles, load_date or date.today())

"""Flatten box scores and load their lines into the batting and pitching logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from scorebook.operators.execution import cached, measured, run_concurrently
from scorebook.operators.joins import KeySet
from scorebook.plans.quarantine import record_rejects
from scorebook.schemas import BOXSCORE_FEED, SCHEDULE_FEED
from scorebook.sources.scratch import materialize, staged
from scorebook.sources.tables import read_tables, create_scratch_warehouse
from scorebook.sources.warehouse import Transaction
from scorebook.transforms.conflicts import (
    diff_log_lines,
    find_missing_lines,
    validate_sides,
)
from scorebook.transforms.games import get_latest_games, filter_valid
from scorebook.transforms.lines import (
    deduplicate_fetches,
    get_latest_boxscores,
    select_role_columns,
    build_log_lines,
    with_game_context,
)
from scorebook.transforms.rejects import extract_rejects
from scorebook.transforms.roles import BATTING, PITCHING, Role


def get_rejected_lines(
    txn: Transaction, role: Role, validated_lines: DataFrame
) -> DataFrame:
    """Return rejected lines, excluding exact matches of lines written by an earlier run of the same load."""
    line_struct = struct(*role.log.columns).alias("line")
    already_written = txn.base.written_by(role.log, txn.label).select(line_struct)
    return extract_rejects(
        validated_lines.select("*", line_struct).join(
            already_written, "line", "left_anti"
        ),
        role.log,
    )


def append_sides(txn: Transaction, role: Role, boxscores: DataFrame) -> None:
    """Append each home or away side whose lines all pass validation and record rejects. No-op on empty input."""
    with measured(boxscores, *KeySet.measures("game_id")) as (fetches, *metrics):
        game_ids = KeySet(fetches.select("game_id"), *metrics)
        if not game_ids.size:
            return
        with staged(
            validate_sides(fetches, role, game_ids.narrow(txn.read(role.log)))
        ) as (validated_lines,):
            run_concurrently(
                txn.spark,
                lambda: txn.append(role.log, filter_valid(validated_lines)),
                lambda: record_rejects(
                    txn, get_rejected_lines(txn, role, validated_lines)
                ),
            )


def append_missing_lines(
    txn: Transaction, role: Role, boxscores: DataFrame
) -> DataFrame:
    """Append and return the lines of players who entered a game after it was loaded mid-game."""
    with cached(boxscores) as fetches:
        txn.append(role.log, find_missing_lines(fetches, role, txn.read(role.log)))
    return txn.added_to(role.log)


def reconcile_lines(
    txn: Transaction, role: Role, boxscores: DataFrame, game_ids: KeySet
) -> DataFrame:
    """Reconcile the log with the games' box scores and return the ``diff_log_lines`` result.

    ``boxscores`` is read twice.
    """
    changes = materialize(
        diff_log_lines(boxscores, role, game_ids.narrow(txn.read(role.log)))
    )
    if not changes.isEmpty():
        upserts = changes.filter("action <> 'delete'")
        txn.replace_scope(
            role.log,
            changes.select(*role.log.key),
            upserts,
            may_match=game_ids.may_hold,
        )
    return changes


def correct_lines(txn: Transaction, role: Role, boxscores: DataFrame) -> DataFrame:
    """Reconcile the log with the box scores and return each changed line with its ``action``."""
    with measured(boxscores, *KeySet.measures("game_id")) as (fetches, *metrics):
        return reconcile_lines(
            txn, role, fetches, KeySet(fetches.select("game_id"), *metrics)
        ).drop("old")


def _flatten(spark: SparkSession, data_dir: str, role: Role) -> DataFrame:
    schedule, boxscores = read_tables(spark, data_dir, SCHEDULE_FEED, BOXSCORE_FEED)
    fetches = with_game_context(
        deduplicate_fetches(select_role_columns(boxscores, role)),
        get_latest_games(schedule),
    )
    return build_log_lines(fetches, role).select(
        *role.log.columns, "fetched_at", "line_no"
    )


def flatten_batting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed batting lines from every fetch of a scheduled game, without validating or merging them."""
    return _flatten(spark, data_dir, BATTING)


def flatten_pitching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed pitching lines from every fetch of a scheduled game, without validating or merging them."""
    return _flatten(spark, data_dir, PITCHING)


def _read_latest_boxscores(spark: SparkSession, data_dir: str, role: Role) -> DataFrame:
    schedule, boxscores = read_tables(spark, data_dir, SCHEDULE_FEED, BOXSCORE_FEED)
    return get_latest_boxscores(
        select_role_columns(boxscores, role), get_latest_games(schedule)
    )


def _append(spark: SparkSession, data_dir: str, role: Role) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, role.log)
    with warehouse.change("append") as txn:
        append_sides(txn, role, _read_latest_boxscores(spark, data_dir, role))
    return warehouse.read(role.log)


def append_batting_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest box score of every scheduled game and return the batting log."""
    return _append(spark, data_dir, BATTING)


def append_pitching_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest box score of every scheduled game and return the pitching log."""
    return _append(spark, data_dir, PITCHING)


def _complete(spark: SparkSession, data_dir: str, role: Role) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, role.log)
    with warehouse.change("complete") as txn:
        return append_missing_lines(
            txn, role, _read_latest_boxscores(spark, data_dir, role)
        )


def append_missing_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append individual batting lines missing from the log and return the inserted rows."""
    return _complete(spark, data_dir, BATTING)


def append_missing_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append individual pitching lines missing from the log (mostly relievers) and return the inserted rows."""
    return _complete(spark, data_dir, PITCHING)


def _correct(spark: SparkSession, data_dir: str, role: Role) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, role.log)
    with warehouse.change("correct") as txn:
        return correct_lines(txn, role, _read_latest_boxscores(spark, data_dir, role))


def correct_batting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest box scores into the batting log and return the changed lines."""
    return _correct(spark, data_dir, BATTING)


def correct_pitching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest box scores into the pitching log and return the changed lines."""
    return _correct(spark, data_dir, PITCHING)

"""Build and refresh the season-to-date fact tables, in full or for selected player-seasons.

A fact table is *current* while it is known to match a full rebuild from its log and the game dimension. New and
changed lines can then be processed incrementally: each running total resumes from the last stored row before them, and
no earlier lines are read. A fact table that was built externally, or whose log or games changed without a refresh, may
contain incorrect rows, so its totals are recomputed from January.

Finding those last rows scans the season's fact rows. A frequently loaded warehouse can materialize them in a *latest
totals* table, which is updated in the same transaction as the fact table. After that, only late-arriving lines require
reading existing fact rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import blake2b
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, every, lit

from scorebook.functions.dates import season_of
from scorebook.operators.joins import KeySet, is_auto_broadcast, lookup
from scorebook.operators.partitions import has_small_input
from scorebook.schemas import DIM_GAMES
from scorebook.sources.scratch import staged
from scorebook.sources.tables import create_scratch_warehouse
from scorebook.sources.warehouse import Transaction, Snapshot
from scorebook.transforms.facts import (
    PLAYER_SEASON_KEY,
    filter_to_stored_games,
    build_fact_rows,
    filter_to_stored_games_by_ids,
    get_latest_computed_rows,
    get_latest_fact_rows,
    filter_log,
    get_requested_seasons,
    get_player_seasons,
)
from scorebook.transforms.roles import BATTING, PITCHING, Role
from scorebook.transforms.scopes import PlayerSeasonScope


def _freshness_marker(snapshot: Snapshot, role: Role) -> dict[str, int]:
    """Hash the folders of the fact, log and game tables. Folders are immutable, so every write changes the hash."""
    contents = [
        (table.folders, table.attached)
        for table in map(snapshot.stored, (role.fact, role.log, DIM_GAMES))
    ]
    return {
        f"{role.fact.name}:current": int.from_bytes(
            blake2b(repr(contents).encode(), digest_size=7).digest()
        )
    }


def is_current(snapshot: Snapshot, role: Role) -> bool:
    return _freshness_marker(snapshot, role).items() <= snapshot.marks.items()


def mark_still_current(txn: Transaction, role: Role) -> None:
    """Keep a current fact table marked as current. The transaction must have refreshed all affected player-seasons."""
    if is_current(txn.base, role):
        txn.marks.update(_freshness_marker(txn, role))


@contextmanager
def _preserve_freshness(txn: Transaction, role: Role) -> Iterator[None]:
    """Keep a current fact table marked as current after the block, since recomputing rows cannot make it stale."""
    was_current = is_current(txn, role)
    yield
    if was_current:
        txn.marks.update(_freshness_marker(txn, role))


def _single_row_df(txn: Transaction, **values: int) -> DataFrame:
    return txn.spark.range(1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def maintains_latest_totals(snapshot: Snapshot, role: Role) -> bool:
    """Return whether the latest totals table exists.

    The check counts as a read of that table, so a fact update conflicts with a concurrent job that creates it.
    """
    return snapshot.stored(role.latest).table.name in snapshot.tables


def materialize_latest_totals(txn: Transaction, role: Role) -> None:
    """Write the latest fact row per player-season to a table that subsequent refreshes keep up to date."""
    fact = txn.read(role.fact)
    txn.replace(
        role.latest,
        (
            get_latest_computed_rows(fact, role)
            if is_current(txn, role)
            else get_latest_fact_rows(fact)
        ),
    )


def _sums_are_range_partitioned(txn: Transaction, role: Role, lines: DataFrame) -> bool:
    """Return whether the input is large and the fact table is unbucketed.

    Large inputs are range-partitioned by season and player for summing, so each task writes only a few months.
    """
    return not has_small_input(lines) and not txn.is_bucketed(role.fact)


def build_fact(
    txn: Transaction,
    role: Role,
    player_id: int | None = None,
    season: int | None = None,
) -> None:
    """Rebuild a fact table and mark it current, or overwrite only the rows of one player, season or player-season."""
    match player_id, season:
        case None, None:
            lines = filter_to_stored_games(txn.read(role.log), txn.read(DIM_GAMES))
            txn.replace(
                role.fact,
                build_fact_rows(lines, role),
                _sums_are_range_partitioned(txn, role, lines),
            )
            txn.marks.update(_freshness_marker(txn, role))
            if maintains_latest_totals(txn, role):
                materialize_latest_totals(txn, role)
        case None, _:
            lines = filter_to_stored_games(
                filter_log(txn.read(role.log, [season]), season=season),
                txn.read(DIM_GAMES),
            )
            scope = _single_row_df(txn, season=season)
            with _preserve_freshness(txn, role):
                txn.replace_scope(
                    role.fact, scope, build_fact_rows(lines, role), None, [season]
                )
            if maintains_latest_totals(txn, role):
                txn.replace_scope(
                    role.latest,
                    scope,
                    get_latest_fact_rows(txn.read(role.fact, [season])),
                    None,
                    [season],
                )
        case _, None:
            log_seasons = get_player_seasons(filter_log(txn.read(role.log), player_id))
            fact_seasons = filter_log(txn.read(role.fact), player_id).select(
                *PLAYER_SEASON_KEY
            )
            refresh_fact(txn, role, log_seasons.union(fact_seasons))
        case _:
            refresh_fact(
                txn, role, _single_row_df(txn, player_id=player_id, season=season)
            )


@contextmanager
def _filter_counted_lines(lines: DataFrame, games: DataFrame) -> Iterator[DataFrame]:
    """Yield the lines of stored games. If ``games`` is too large to broadcast, stage the lines first to prune it."""
    if is_auto_broadcast(games):
        yield filter_to_stored_games(lines, games)
    else:
        with staged(lines, *KeySet.measures("game_id")) as (lines, *metrics):
            yield filter_to_stored_games_by_ids(
                lines, games, KeySet(lines.select("game_id"), *metrics)
            )


class _FactSlice(NamedTuple):
    """Selected player-seasons of a fact table and its latest totals. Reads are pruned to the players' ``buckets``."""

    change: Transaction
    role: Role
    scope: PlayerSeasonScope
    buckets: dict[str, list[int]]

    @property
    def _seasons(self) -> dict[str, list[int]]:
        return self.scope.whole_seasons().partitions | self.buckets

    def fact(self) -> DataFrame:
        """Read the slice's fact rows from January onward, plus any other rows that the scan cannot prune."""
        return self.change.read(self.role.fact, self._seasons).filter(
            self.scope.whole_seasons().may_hold
        )

    def latest(self) -> DataFrame:
        return self.scope.players.prune(
            self.change.read(self.role.latest, self._seasons)
        )

    def replace(self, fact_rows: DataFrame, may_match: Column) -> None:
        txn, role, scope, buckets = self
        partitions = scope.partitions | buckets
        txn.replace_scope(
            role.fact,
            scope.rows,
            fact_rows,
            scope.onward,
            partitions,
            may_match,
            scope.players.size,
        )

    def go_on(
        self, lines: DataFrame, seed_rows: DataFrame, late: _FactSlice | None
    ) -> DataFrame:
        """Resume the running totals from ``seed_rows``, write the new rows and read them back.

        Only the ``late`` slice has existing rows to overwrite.
        """
        txn, role, scope, _ = self
        fact_rows = build_fact_rows(lines, role, seed_rows)
        if _sums_are_range_partitioned(txn, role, lines):
            if late:
                late.replace(fact_rows.limit(0), late.scope.may_hold)
            return txn.append_arranged(role.fact, fact_rows)
        if late:
            late.replace(fact_rows, late.scope.may_hold)
        else:
            txn.append(role.fact, fact_rows)
        return scope.rows_from(txn.added_to(role.fact))

    def replace_latest(self, latest_rows: DataFrame) -> None:
        """Overwrite the slice's latest totals, deleting player-seasons that are absent from ``latest_rows``."""
        keys = self.scope.whole_seasons().rows
        key_count = self.scope.players.size
        self.change.replace_scope(
            self.role.latest,
            keys,
            latest_rows,
            partitions=self._seasons,
            at_most=key_count,
        )


@contextmanager
def _stage_fact_slice(
    txn: Transaction, role: Role, player_seasons: DataFrame
) -> Iterator[_FactSlice | None]:
    """Stage distinct player-seasons, collect their metrics and yield their slice, or None if there are none."""
    bucket = txn.layout(txn.stored(role.fact).table).get("bucket", lit(0))
    with staged(
        player_seasons, collect_set(bucket), *PlayerSeasonScope.measures(player_seasons)
    ) as (player_seasons, buckets, *metrics):
        scope = PlayerSeasonScope.from_measures(player_seasons, *metrics)
        yield (
            _FactSlice(txn, role, scope, {"bucket": buckets})
            if scope.players.size
            else None
        )


def _refresh_from_latest_totals(fact_slice: _FactSlice, lines: DataFrame) -> None:
    """Refresh a slice, seeding its running totals from the latest totals table.

    That table also identifies the player-seasons with late-arriving lines, the only ones with fact rows to overwrite.
    """
    txn, role, scope, _ = fact_slice
    latest_totals = fact_slice.latest()
    seed_rows = scope.rows_before(latest_totals)
    with _stage_fact_slice(txn, role, scope.overtaken_by(latest_totals)) as late:
        if late:
            seed_rows = seed_rows.unionByName(late.scope.rows_before(late.fact()))
        new_rows = fact_slice.go_on(lines, seed_rows, late)
        fact_slice.replace_latest(
            get_latest_computed_rows(seed_rows.unionByName(new_rows), role)
        )


def _restate(
    txn: Transaction, role: Role, player_seasons: DataFrame, seeded: bool = False
) -> None:
    """Recompute distinct player-seasons from their ``game_date`` onward if they have one, otherwise in full.

    If ``seeded``, running totals resume from earlier fact rows instead of rereading their lines. Otherwise no existing
    fact row is trusted, not even to have a date within its season.
    """
    with _stage_fact_slice(txn, role, player_seasons) as fact_slice:
        if not fact_slice:
            return
        scope = fact_slice.scope
        full_scope = fact_slice.scope.whole_seasons()
        has_latest_totals = maintains_latest_totals(txn, role)
        log_scope = scope if seeded else full_scope
        log = txn.read(role.log, log_scope.partitions).select(
            *role.log.key, "game_date", *role.totals
        )
        with _filter_counted_lines(
            log_scope.lines(log), txn.read(DIM_GAMES).select("game_id")
        ) as lines:
            if seeded and has_latest_totals:
                _refresh_from_latest_totals(fact_slice, lines)
            elif seeded:
                fact_slice.go_on(
                    lines, scope.rows_before(fact_slice.fact()), late=fact_slice
                )
            else:
                fact_rows = build_fact_rows(lines, role)
                fact_slice.replace(
                    scope.rows_from(fact_rows) if scope.onward else fact_rows,
                    scope.players.may_hold,
                )
                if has_latest_totals:
                    fact_slice.replace_latest(
                        get_latest_fact_rows(full_scope.rows_from(fact_slice.fact()))
                    )


def refresh_fact(txn: Transaction, role: Role, requests: DataFrame) -> None:
    """Recompute the requested player-seasons and leave all others unchanged.

    A request with no matching lines still deletes its existing fact rows. Only the requested seasons of the log are
    read.
    """
    with _preserve_freshness(txn, role):
        _restate(txn, role, get_requested_seasons(requests))


def _refresh_fact_incrementally(
    txn: Transaction, role: Role, changed_lines: DataFrame
) -> None:
    """Recompute each player-season from its earliest changed line, or run a full build if the fact has no data.

    ``changed_lines`` must include every line the transaction affects. Lines for the newest day come after all stored
    rows, so their fact rows are simply appended.
    """
    if txn.stored(role.fact).has_data:
        start_dates = changed_lines.groupBy("player_id", season_of()).agg(
            F.min("game_date").alias("game_date")
        )
        _restate(txn, role, start_dates.dropna(), seeded=is_current(txn.base, role))
        mark_still_current(txn, role)
    else:
        build_fact(txn, role)


def refresh_fact_after_load(txn: Transaction, role: Role, games: KeySet) -> None:
    """Refresh the fact table for lines this transaction added and for existing lines of games it inserted."""

    def union_with_flag(
        flag_col: str, old_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        return old_df.withColumn(flag_col, lit(False)).unionByName(
            new_df.withColumn(flag_col, lit(True)), True
        )

    game_versions = games.narrow(
        union_with_flag("new_game", txn.base.read(DIM_GAMES), txn.read(DIM_GAMES))
    )
    stored_games = game_versions.groupBy("game_id").agg(
        every("new_game").alias("new_game")
    )
    lines = union_with_flag(
        "new_line", games.sift(txn.base.read(role.log)), txn.added_to(role.log)
    )
    _refresh_fact_incrementally(
        txn,
        role,
        lookup(lines, stored_games, "game_id", "inner", games.size).filter(
            "new_line OR new_game"
        ),
    )


def refresh_fact_after_corrections(
    txn: Transaction, role: Role, corrected_lines: DataFrame
) -> None:
    """Refresh the player-seasons that corrected lines belong to, both before and after the correction."""
    previous_lines = KeySet.of(corrected_lines, "game_id").narrow(
        txn.base.read(role.log)
    )
    previous_lines = previous_lines.join(
        corrected_lines, list(role.log.key), "left_semi"
    )
    _refresh_fact_incrementally(
        txn, role, previous_lines.union(corrected_lines.select(*previous_lines.columns))
    )


def _build_season_to_date(
    spark: SparkSession,
    data_dir: str,
    role: Role,
    player_id: int | None,
    season: int | None,
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, role.log, DIM_GAMES)
    with warehouse.change("facts") as txn:
        build_fact(txn, role, player_id, season)
    return warehouse.read(role.fact)


def batting_season_to_date(
    spark: SparkSession,
    data_dir: str,
    player_id: int | None = None,
    season: int | None = None,
) -> DataFrame:
    """Build, write and return the batting fact table: cumulative totals and rates per batter and game date."""
    return _build_season_to_date(spark, data_dir, BATTING, player_id, season)


def pitching_season_to_date(
    spark: SparkSession,
    data_dir: str,
    player_id: int | None = None,
    season: int | None = None,
) -> DataFrame:
    """Build, write and return the pitching fact table: cumulative totals and rates per pitcher and game date."""
    return _build_season_to_date(spark, data_dir, PITCHING, player_id, season)

"""Pruning tests: a job scoped to one day, game or player scans little extra data, regardless of table size."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence

from scorebook.functions.dates import months_spanned
from scorebook.operators import joins
from scorebook.operators.joins import KeySet
from scorebook.plans.calendar import build_game_calendar
from scorebook.plans.facts import build_fact
from scorebook.schemas import DIM_GAMES
from scorebook.sources.warehouse import Warehouse
from scorebook.transforms.roles import BATTING
from scorebook.transforms.scopes import PlayerSeasonScope
from tests.builders import (
    DEFAULT_GAME_DATE,
    NEW_YEAR,
    NEW_YEARS_EVE,
    timestamp_at,
    make_df,
    make_game,
    make_log_line,
    values,
)
from tests.costs import get_query_plan, rows_written, work_done
from tests.settings import NO_BROADCAST, overridden

GAME_COUNT = 120_000
PAGE_ROWS = 20_000


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory) -> Warehouse:
    """Build two seasons with interleaved game ids, so their id ranges overlap. Players have five games per season."""
    id_columns = {"game_id": explode(sequence(lit(0), lit(GAME_COUNT - 1)))}
    derived_columns = {
        "game_date": expr("make_date(2024 + game_id % 2, 5, 1 + game_id % 10)"),
        "player_id": expr("game_id div 10"),
    }
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("league")), buckets=4)
    with warehouse.change("test") as txn:
        for table, row in (
            (DIM_GAMES, make_game(0)),
            (BATTING.log, make_log_line(0, 0, hits=1)),
        ):
            txn.append(
                table,
                make_df(table, [row])
                .withColumns(id_columns)
                .withColumns(derived_columns),
            )
        # Player 7 also appears in the game with the highest id.
        txn.append(
            BATTING.log,
            make_df(BATTING.log, [make_log_line(7, GAME_COUNT - 1, hits=1)]),
        )
        build_fact(txn, BATTING)
    return warehouse


def refresh_one_season(spark, warehouse):
    with overridden(spark, NO_BROADCAST), work_done(spark) as metrics, warehouse.change(
        "test"
    ) as txn:
        build_fact(txn, BATTING, player_id=7, season=2025)
    assert values(
        warehouse.read(BATTING.fact, [2025]).filter("player_id = 7"), "hits"
    ) == [1, 2, 3, 4, 5, 6]
    return metrics


@pytest.mark.parametrize(
    "listed", [joins.LISTED_IDS, 0], ids=["ids_in_the_filter", "ids_broadcast"]
)
def test_small_refresh_does_not_shuffle_games_with_broadcast_disabled(
    spark, league, monkeypatch, listed
):
    monkeypatch.setattr(joins, "LISTED_IDS", listed)
    with rows_written(league) as written:
        metrics = refresh_one_season(spark, league)
    assert metrics.shuffled - written["batting_fact"] < 50


def test_single_player_refresh_reads_one_fact_bucket_and_one_log_page(spark, league):
    metrics = refresh_one_season(spark, league)
    assert (
        len(
            {
                re.search(r"season=(\d+)/.*bucket=(\d+)", path).groups()
                for path in metrics.opened["batting_fact"]
            }
        )
        == 1
    )
    assert all("season=2025" in path for path in metrics.opened["batting_log"])
    assert metrics.scanned["batting_log"] <= PAGE_ROWS + 1 < GAME_COUNT / 2


def test_small_scope_filters_are_pushed_down_to_log_scan(league):
    scope_rows = [
        {"player_id": player_id, "season": 2025, "game_date": date(2025, 5, 7)}
        for player_id in (3, 900, 4000)
    ]
    log_df = PlayerSeasonScope.of(
        make_df("player_id long, season int, game_date date", scope_rows)
    ).lines(league.read(BATTING.log))
    pushed_filters = re.search(r"PushedFilters: .*", get_query_plan(log_df))[0]
    assert (
        "In(player_id, [3,4000,900])" in pushed_filters
        and "GreaterThanOrEqual(game_date,2025-05-01)" in pushed_filters
    )
    assert values(log_df, "game_id") == [37, 39, 9007, 9009, 40007, 40009]


def test_late_game_in_large_scope_rescans_past_months_only_for_affected_players(
    spark, league
):
    start_dates = {player_id: DEFAULT_GAME_DATE for player_id in range(5000)} | {
        11_000: date(2025, 5, 9)
    }
    scope_rows = [
        {"player_id": player_id, "season": 2025, "game_date": day}
        for player_id, day in start_dates.items()
    ]
    scope = PlayerSeasonScope.of(
        make_df("player_id long, season int, game_date date", scope_rows)
    )
    with work_done(spark) as metrics:
        assert values(
            scope.lines(league.read(BATTING.log, scope.partitions)), "game_id"
        ) == [110_009, GAME_COUNT - 1]
    assert metrics.scanned["batting_log"] == PAGE_ROWS + 1


def test_outlier_id_does_not_widen_scanned_range(spark, league):
    key_set = KeySet.of(
        spark.range(GAME_COUNT + 9, GAME_COUNT + 5009)
        .union(spark.range(4, 5))
        .toDF("game_id"),
        "game_id",
    )
    with work_done(spark) as metrics:
        assert values(key_set.narrow(league.read(DIM_GAMES)), "game_id") == [4]
    assert metrics.scanned["dim_games"] <= 2 * PAGE_ROWS


@pytest.mark.parametrize(
    "game_id, scanned",
    [(60_001, PAGE_ROWS + GAME_COUNT / 2), (GAME_COUNT, 0)],
    ids=["stored", "new"],
)
def test_single_game_merge_skips_row_groups_of_other_seasons(
    spark, league, game_id, scanned
):
    with work_done(spark) as metrics, league.change("test") as txn:
        txn.merge(
            DIM_GAMES,
            make_df(DIM_GAMES, [make_game(game_id, date(2025, 5, 2), innings=5)]),
        )
    # For an existing game, the merge scans one page to find it, then rewrites its month partition.
    assert metrics.scanned["dim_games"] == scanned
    assert values(
        league.read(DIM_GAMES).filter(col("game_id") == game_id), "innings"
    ) == [5]


@pytest.mark.parametrize(
    "listed, broadcast", [(1000, 1000), (2, 1000), (0, 0)], ids=["few", "many", "most"]
)
@pytest.mark.parametrize(
    "ids", [[], [None], [-(2**63), 2**63 - 1], [5, None, 5, -(2**63), 77]]
)
def test_key_set_keeps_only_matching_rows_with_every_filter_strategy(
    spark, monkeypatch, listed, broadcast, ids
):
    monkeypatch.setattr(joins, "LISTED_IDS", listed)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast)
    stored_ids = [None, -(2**63), 0, 5, 5, 2**63 - 1]
    keys_df, table_df = (
        make_df("id long", [{"id": value} for value in id_values])
        for id_values in (ids, stored_ids)
    )
    assert values(KeySet.of(keys_df, "id").narrow(table_df), "id") == [
        value for value in stored_ids[1:] if value in ids
    ]


def test_months_spanned_handles_year_boundary():
    assert months_spanned(NEW_YEARS_EVE, NEW_YEAR) == {
        "season": [2024, 2025],
        "month": [1, 12],
    }
    assert months_spanned(date(2023, 7, 30), DEFAULT_GAME_DATE) == {
        "season": [2023, 2024, 2025],
        "month": [*range(1, 13)],
    }

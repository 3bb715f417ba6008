"""Test that facts updated incrementally from stored totals match a full rebuild without reading earlier log rows."""

from __future__ import annotations

from datetime import date

import pytest

from scorebook.plans.facts import build_fact, is_current, refresh_fact_after_corrections
from scorebook.plans.logs import correct_lines
from scorebook.plans.maintenance import compact_tables
from scorebook.schemas import DIM_GAMES, SCHEDULE_FEED
from scorebook.sources.tables import stream_table
from scorebook.sources.warehouse import Warehouse
from scorebook.streaming.live_dimensions import start_live_scores
from scorebook.transforms.facts import filter_to_stored_games, build_fact_rows
from scorebook.transforms.roles import BATTING, PITCHING, ROLES
from tests.builders import (
    make_df,
    make_game,
    make_log_line,
    schedule,
    values,
    write_file,
)

# Twenty games in each of April, May and June. Game 505 was rejected, so only its log rows are stored.
GAME_DATES = {
    100 * month + day: date(2025, month, day)
    for month in (4, 5, 6)
    for day in range(1, 21)
}
REJECTED_GAME_ID = 505


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse with both fact tables fully built. Batter 11 last played in April; batter 10's walks are all null."""
    batting_rows = [
        make_log_line(10, game_id, game_date, ab=4, hits=game_id % 3)
        for game_id, game_date in GAME_DATES.items()
    ]
    pitching_rows = [
        make_log_line(
            12, game_id, game_date, ip=game_id % 7 + game_id % 3 / 10, earned_runs=1
        )
        for game_id, game_date in GAME_DATES.items()
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), buckets=2)
    with warehouse.change("test") as txn:
        txn.append(
            DIM_GAMES,
            make_df(
                DIM_GAMES,
                [
                    make_game(*id_and_date)
                    for id_and_date in GAME_DATES.items()
                    if REJECTED_GAME_ID not in id_and_date
                ],
            ),
        )
        txn.append(
            BATTING.log,
            make_df(
                BATTING.log,
                [
                    *batting_rows,
                    make_log_line(11, 401, GAME_DATES[401], ab=3, hits=3, bb=1),
                ],
            ),
        )
        txn.append(PITCHING.log, make_df(PITCHING.log, pitching_rows))
        for role in ROLES:
            build_fact(txn, role)
    return warehouse


def assert_matches_full_rebuild(warehouse: Warehouse) -> None:
    """Assert that both fact tables are current and match a full rebuild, with no floating-point tolerance."""
    snapshot = warehouse.snapshot()
    for role in ROLES:
        rebuilt_df = build_fact_rows(
            filter_to_stored_games(snapshot.read(role.log), snapshot.read(DIM_GAMES)),
            role,
        )
        assert is_current(snapshot, role) and values(
            snapshot.read(role.fact)
        ) == values(rebuilt_df)


def test_facts_stay_current_after_compaction_refresh_and_live_scores(
    spark, warehouse, tmp_path
):
    compact_tables(warehouse, [BATTING.log, PITCHING.fact, DIM_GAMES])
    with warehouse.change("test") as txn:
        build_fact(txn, BATTING, player_id=10)
        build_fact(txn, PITCHING, season=2025)
    valid_schedule_row = schedule(
        REJECTED_GAME_ID, game_date=str(GAME_DATES[REJECTED_GAME_ID])
    )
    write_file(
        tmp_path / "schedule_feed.parquet" / "new.parquet",
        SCHEDULE_FEED,
        [valid_schedule_row],
    )
    start_live_scores(
        stream_table(spark, str(tmp_path), SCHEDULE_FEED), warehouse
    ).awaitTermination()
    assert max(values(warehouse.read(PITCHING.fact), "games_played")) == 60
    assert_matches_full_rebuild(warehouse)

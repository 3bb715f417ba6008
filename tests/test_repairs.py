"""Tests for repairs and restatements, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from scorebook.plans import restatements
from scorebook.plans.repairs import repair_dimensions
from scorebook.plans.restatements import get_final_games, history_table, restate_games
from scorebook.schemas import (
    BOXSCORE_FEED,
    DIM_GAMES,
    DIM_PLAYERS,
    DIM_TEAMS,
    REJECTS,
    SCHEDULE_FEED,
    SCHEDULE_STATUS,
    WAREHOUSE_TABLES,
)
from scorebook.transforms.roles import BATTING
from tests.builders import (
    DEFAULT_GAME_DATE,
    NEW_YEARS_EVE,
    timestamp_at,
    boxscore,
    make_df,
    make_game,
    july_date,
    make_log_line,
    schedule,
    make_side,
    values,
)

LOAD_DATE = date(2025, 7, 31)


def make_stale_fact_rows(*player_ids: int) -> list[dict]:
    return [
        {"player_id": player_id, "season": 2025, "game_date": july_date(1), "hits": 99}
        for player_id in player_ids
    ]


def seed_warehouse(warehouse, **rows_by_table: list[dict]) -> None:
    with warehouse.change("test") as txn:
        for table in WAREHOUSE_TABLES:
            if table.name in rows_by_table:
                txn.append(table, make_df(table, rows_by_table[table.name]))


def make_statuses_df(*rows: tuple):
    return make_df(
        SCHEDULE_STATUS, [dict(zip(SCHEDULE_STATUS.columns, row)) for row in rows]
    )


def stop(*_):
    raise InterruptedError


def test_final_games_require_schedule_and_boxscore_fetched_at_or_after_final_status(
    spark,
):
    statuses_df = make_statuses_df(
        *[
            (1, timestamp_at(), "final"),
            (1, timestamp_at(90), "final"),
            (2, timestamp_at(micros=1), "final"),
            (3, timestamp_at(), "Final"),
        ],
        *[
            (4, timestamp_at(), "final"),
            (5, timestamp_at(), "final"),
            (6, timestamp_at(-60), "final"),
            (6, timestamp_at(), "in_progress"),
        ],
    )
    boxscores = [
        *map(boxscore, (1, 2, 3, 6, 7)),
        boxscore(4, fetched_at=timestamp_at(micros=-1)),
    ]
    games_df = get_final_games(
        make_df(SCHEDULE_FEED, [*map(schedule, range(1, 8))]),
        statuses_df,
        make_df(BOXSCORE_FEED, boxscores),
    )
    assert values(games_df, "game_id") == [1, 6]


def test_restatement_updates_games_logs_history_and_only_changed_player_seasons(
    warehouse, monkeypatch
):
    default_stats = {"ab": 4, "hits": 1, "bb": 0, "doubles": 0, "triples": 0, "hr": 0}
    existing_lines = [
        make_log_line(10, 1, **default_stats | {"hits": 0}),
        make_log_line(11, 1, **default_stats),
        make_log_line(14, 1, NEW_YEARS_EVE, **default_stats),
    ]
    seed_warehouse(
        warehouse,
        dim_games=[make_game(1, innings=5)],
        batting_log=[
            *existing_lines,
            make_log_line(13, 1),
            make_log_line(30, 2, **default_stats),
            make_log_line(40, 3),
        ],
        batting_fact=make_stale_fact_rows(10, 10, 11, 13, 40),
    )
    null_player_lists = dict.fromkeys(
        ("away_batters", "home_pitchers", "away_pitchers")
    )
    boxscores = [
        boxscore(
            1,
            **null_player_lists
            | {
                "home_batters": make_side(10, 11, 14, None),
                "home_pitchers": make_side(12, er="7"),
            },
        ),
        *(
            boxscore(
                game_id, home_batters=make_side(10 * game_id + 10), **null_player_lists
            )
            for game_id in (2, 3, 4)
        ),
    ]
    feeds = (
        make_df(
            SCHEDULE_FEED,
            [schedule(1), schedule(2), schedule(3, game_type="E"), schedule(4)],
        ),
        make_statuses_df(
            *((game_id, timestamp_at(), "final") for game_id in range(1, 5))
        ),
        make_df(BOXSCORE_FEED, boxscores),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(restatements, "refresh_fact", stop)
        restate_games(warehouse, *feeds)
    assert warehouse.version == 1

    single_game_stats = (1, DEFAULT_GAME_DATE, 1, 1, 0.5, None)
    empty_stats = (0, None, None, None, None, None)
    assert values(restate_games(warehouse, *feeds)) == [
        ("batting", 10, 2025, 0, 0, 1, 2, *single_game_stats),
        ("batting", 13, 2025, 0, 1, 0, 1, *empty_stats),
        ("batting", 14, 2024, 0, 1, 0, 0, *empty_stats),
        ("batting", 14, 2025, 1, 0, 0, 0, *single_game_stats),
        ("batting", 30, 2025, 1, 0, 0, 0, *single_game_stats),
        ("pitching", 12, 2025, 1, 0, 0, 0, 1, DEFAULT_GAME_DATE, 1, 1, None, 15.0),
    ]
    assert values(warehouse.read(DIM_GAMES), "game_id", "innings") == [(1, 9), (2, 9)]
    assert values(warehouse.read(BATTING.fact), "player_id", "hits") == [
        (10, 1),
        (11, 99),
        (14, 1),
        (30, 1),
        (40, 99),
    ]
    history_df = warehouse.read(history_table(BATTING)).selectExpr(
        "player_id", "action", "old.hits AS was", "new.hits"
    )
    assert values(history_df) == [
        (10, "update", 0, 1),
        (13, "delete", None, None),
        (14, "update", 1, 1),
        (40, "update", None, 1),
    ]
    rejected_rows = values(warehouse.read(REJECTS), "table_name", "game_id", "reason")
    assert rejected_rows == [
        ("batting_log", 1, "null_player"),
        ("dim_games", 3, "game_type"),
    ]

    assert restate_games(warehouse, *feeds).isEmpty() and warehouse.version == 2

from __future__ import annotations

import json
from datetime import date

import pytest
from scorebook.plans.facts import refresh_fact_after_corrections
from scorebook.plans.landed import load_landing
from scorebook.plans.logs import append_missing_lines, correct_lines
from scorebook.plans.setup import create_tables
from scorebook.schemas import (
    DIM_GAMES,
    DIM_PLAYERS,
    DIM_TEAMS,
    DIM_VENUES,
    LOADED_TABLES,
    QUARANTINE,
    REJECTS,
)
from scorebook.transforms.roles import BATTING
from tests.builders import (
    DEFAULT_GAME_DATE,
    timestamp_at,
    boxscore,
    make_df,
    make_game,
    make_log_line,
    make_profile,
    schedule,
    values,
)

LOAD_DATE = date(2025, 7, 31)


def collect_tables(warehouse, tables=(*LOADED_TABLES, REJECTS)) -> dict[str, list]:
    return {table.name: values(warehouse.read(table)) for table in tables}


def collect_rejects(warehouse, table, *columns: str) -> list:
    return values(warehouse.read(REJECTS, [table.name]), *columns, "reason")


def stop(*_):
    raise InterruptedError


def test_load_landing_updates_facts_and_is_idempotent(warehouse, tmp_path):
    fetch_metadata = {"fetched_at": "2025-07-18T12:00:00Z"}
    batters = [
        {},
        {
            "personId": 10,
            "ab": 4,
            "h": "2",
            "bb": 0,
            "doubles": 0,
            "triples": 0,
            "hr": 0,
        },
        {},
    ]
    records = {
        "schedule": schedule(2) | fetch_metadata,
        "boxscore": {"game_id": 2, "homeBatters": batters} | fetch_metadata,
        "profile": make_profile(10) | fetch_metadata,
    }
    for feed, record in records.items():
        (tmp_path / "landing" / feed).mkdir(parents=True)
        # The last line is deliberately truncated.
        (tmp_path / "landing" / feed / "a.jsonl").write_text(
            f"{json.dumps(record)}\n" * 2 + '{"game_id'
        )
    stale_rows = [
        {"player_id": player, "season": 2025, "game_date": date(2025, 1, 1), "hits": 99}
        for player in (10, 11)
    ]
    with warehouse.change("adopt") as change:
        change.append(DIM_GAMES, make_df(DIM_GAMES, [make_game(1)]))
        change.append(
            BATTING.log,
            make_df(
                BATTING.log, [make_log_line(10, 1, date(2025, 4, 1), ab=4, hits=0)]
            ),
        )
        change.append(BATTING.fact, make_df(BATTING.fact, stale_rows))

    snapshots = []
    for _ in range(2):
        report_df = load_landing(warehouse, str(tmp_path / "landing"), LOAD_DATE)
        assert values(report_df) == [
            ("batting", 10, 2025, DEFAULT_GAME_DATE, 2, 2, 0.5, None, 2)
        ]
        snapshots.append(
            collect_tables(
                warehouse, (*LOADED_TABLES, REJECTS, QUARANTINE, BATTING.fact)
            )
        )
    assert snapshots[0] == snapshots[1]
    assert [
        len(snapshots[0][name]) for name in ("dim_players", "rejects", "quarantine")
    ] == [1, 1, 3]
    assert values(warehouse.read(BATTING.fact), "player_id", "hits") == [
        (10, 0),
        (10, 2),
        (11, 99),
    ]

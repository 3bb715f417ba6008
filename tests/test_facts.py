"""Test the batting and pitching fact tables against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from scorebook.audits.freshness import find_stale_seasons
from scorebook.plans.facts import build_fact, refresh_fact
from scorebook.reports import batting, pitching
from scorebook.schemas import (
    BATTING_TOTALS,
    DIM_GAMES,
    PITCHING_TOTALS,
    REFRESH_REQUESTS,
)
from scorebook.sources.warehouse import Warehouse
from scorebook.transforms.facts import (
    batting_fact,
    filter_to_stored_games,
    pitching_fact,
)
from scorebook.transforms.roles import BATTING, PITCHING
from tests.builders import make_df, make_game, make_log_line, values

pytestmark = pytest.mark.usefixtures("spark")

# Games 4 and 5 are a doubleheader. Game 6 was rejected, so only its log rows are stored.
DATES = dict(
    enumerate(
        map(
            date.fromisoformat,
            [
                "2024-09-29",
                "2025-03-01",
                "2025-04-01",
                "2025-04-02",
                "2025-04-02",
                "2025-04-03",
                "2025-10-05",
            ],
        ),
        start=1,
    )
)
GAMES = [
    make_game(game_id, game_date)
    for game_id, game_date in DATES.items()
    if game_id != 6
]
BATTING_LINES = [
    make_log_line(
        player_id, game_id, DATES[game_id], **dict(zip(BATTING_TOTALS, stats))
    )
    for player_id, game_id, *stats in [
        (10, 1, 4, 1, 1, 0, 0, 1, 1, 0, 0, 2),
        (10, 2, 3, 0, 1, 0, 0, 0, 0, 1, 1, 1),
        (10, 3, 4, 2, 2, 1, 0, 1, 3, 0, 0, 0),
        (10, 4, 4, 0, 0, 0, 0, 0, 0, 0, 1, 3),
        (10, 5, 5, 1, 3, 0, 1, 0, 2, 0, 2, 0),
        (10, 6, 4, 4, 4, 0, 0, 4, 4, 0, 0, 0),
        (10, 7, 4, 0, 2, 1, 0, 0, None, 0, 1, 1),
        (11, 3, 0, 1, 0, 0, 0, 0, None, 1, 0, 0),
        (11, 4, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0),
    ]
]
PITCHING_LINES = [
    make_log_line(
        player_id, game_id, DATES[game_id], ip=ip, **dict(zip(PITCHING_TOTALS, stats))
    )
    for player_id, game_id, ip, *stats in [
        (20, 3, 5.2, 6, 3, 2, 2, 7, 1, 95, 60),
        (20, 6, 9.0, 0, 0, 0, 0, 9, 0, 99, 70),
        (20, 7, 4.2, 4, 1, 1, 1, 6, 0, 80, 52),
        (21, 3, 0.0, 2, 2, 2, 1, 0, 1, 12, 4),
        (21, 4, 0.1, 0, 0, 0, 0, 1, 0, 4, 3),
        (21, 5, 0.2, 1, 0, 0, 0, 1, 0, 9, 6),
    ]
]


def assert_fact_rows(fact_df, expected: list[tuple]) -> None:
    actual = values(fact_df)
    assert [row[:3] for row in actual] == [
        (player_id, DATES[game_id].year, DATES[game_id])
        for player_id, game_id, *_ in expected
    ]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[2:], abs=1e-6) for row in expected
    ]


def test_batting_fact():
    assert_fact_rows(
        batting_fact(
            filter_to_stored_games(
                make_df(BATTING.log, BATTING_LINES), make_df(DIM_GAMES, GAMES)
            )
        ),
        [
            (10, 1, 1, 4, 1, 1, 0, 0, 1, 1, 0, 0, 2, 0.25, 0.25, 1.0, 1.25),
            (10, 2, 1, 3, 0, 1, 0, 0, 0, 0, 1, 1, 1, 0.25, 0.25, 0.25, 0.5),
            (10, 3, 2, 7, 2, 3, 1, 0, 1, 3, 1, 1, 1, 0.375, 0.375, 0.875, 1.25),
            (10, 5, 4, 16, 3, 6, 1, 1, 1, 5, 1, 4, 4, 0.3, 0.3, 0.6, 0.9),
            (10, 7, 5, 20, 3, 8, 2, 1, 1, 5, 1, 5, 5, 0.32, 0.32, 0.6, 0.92),
            (11, 3, 1, 0, 1, 0, 0, 0, 0, None, 1, 0, 0, None, None, None, None),
            (11, 4, 2, 0, 1, 0, 0, 0, 0, 0, 1, 1, 0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_pitching_fact():
    fact_df = pitching_fact(
        filter_to_stored_games(
            make_df(PITCHING.log, PITCHING_LINES), make_df(DIM_GAMES, GAMES)
        )
    )
    assert values(fact_df, "ip") == [0.0, 0.3, 5.2, 9.4]
    assert_fact_rows(
        fact_df,
        [
            (
                20,
                3,
                1,
                5.2,
                6,
                3,
                2,
                2,
                7,
                1,
                95,
                60,
                3.461538,
                1.538462,
                0.384615,
                1.346154,
            ),
            (
                20,
                7,
                2,
                9.4,
                10,
                4,
                3,
                3,
                13,
                1,
                175,
                112,
                2.872340,
                1.382979,
                0.319149,
                1.382979,
            ),
            (21, 3, 1, 0.0, 2, 2, 2, 1, 0, 1, 12, 4, None, None, None, None),
            (
                21,
                5,
                3,
                0.3,
                3,
                2,
                2,
                1,
                2,
                1,
                25,
                13,
                60.0,
                13.333333,
                3.333333,
                6.666667,
            ),
        ],
    )


def test_standard_rates():
    games_df = make_df(DIM_GAMES, GAMES)
    last_day_filter = "game_date = '2025-10-05'"
    batting_rates_df = batting.compute_standard_rates(
        make_df(BATTING.log, BATTING_LINES), games_df
    ).filter(last_day_filter)
    assert values(batting_rates_df, "bat_avg", "obp", "slg", "ops") == [
        pytest.approx((0.4, 0.52, 0.75, 1.27))
    ]
    pitching_rates_df = pitching.standard_rates(
        make_df(PITCHING.log, PITCHING_LINES), games_df
    ).filter(last_day_filter)
    assert values(pitching_rates_df, "outs", "era") == [pytest.approx((31, 2.612903))]


@pytest.fixture(params=[1, 3], ids=["unbucketed", "bucketed"])
def outdated(request, spark, tmp_path) -> Warehouse:
    """Return a warehouse with a stale batting fact table, built before games 1 and 4 were deleted."""
    warehouse = Warehouse(spark, str(tmp_path), buckets=request.param)
    with warehouse.change("test") as txn:
        txn.append(BATTING.log, make_df(BATTING.log, BATTING_LINES))
        txn.append(DIM_GAMES, make_df(DIM_GAMES, GAMES))
        build_fact(txn, BATTING)
        txn.replace(DIM_GAMES, txn.read(DIM_GAMES).filter("game_id NOT IN (1, 4)"))
    return warehouse


def games_played(warehouse) -> list[tuple]:
    return values(
        warehouse.read(BATTING.fact).groupBy("player_id", "season").max("games_played")
    )


def test_build_fact_recomputes_only_requested_player_season(outdated):
    with outdated.change("test") as txn:
        build_fact(txn, BATTING, player_id=10, season=2025)
    assert games_played(outdated) == [(10, 2024, 1), (10, 2025, 4), (11, 2025, 2)]


def test_stale_seasons_are_detected_and_resolved_by_refresh(outdated):
    def get_stale_seasons():
        return find_stale_seasons(
            *map(outdated.read, (BATTING.fact, BATTING.log, DIM_GAMES)), BATTING
        )

    expected = [
        (10, 2024, DATES[1], 0, 1, 0),
        (10, 2025, DATES[4], 0, 0, 2),
        (11, 2025, DATES[4], 0, 1, 0),
    ]
    assert values(get_stale_seasons()) == expected
    with outdated.change("test") as txn:
        refresh_fact(txn, BATTING, get_stale_seasons())
    assert get_stale_seasons().isEmpty()


def test_pitching_refresh_replaces_only_requested_player_season(warehouse):
    stale_rows = [
        {
            "player_id": player_id,
            "season": 2025,
            "game_date": date(2025, 1, 1),
            "ip": 99.0,
        }
        for player_id in (20, 21)
    ]
    with warehouse.change("test") as txn:
        txn.append(PITCHING.log, make_df(PITCHING.log, PITCHING_LINES))
        txn.append(DIM_GAMES, make_df(DIM_GAMES, GAMES))
        txn.append(PITCHING.fact, make_df(PITCHING.fact, stale_rows))
        refresh_fact(
            txn,
            PITCHING,
            make_df(REFRESH_REQUESTS, [{"player_id": 20, "season": 2025}]),
        )
    refreshed_rows = values(warehouse.read(PITCHING.fact), "player_id", "ip", "k")
    assert refreshed_rows == [(20, 5.2, 7), (20, 9.4, 13), (21, 99.0, None)]


def test_find_stale_seasons_flags_duplicates_and_wrong_rates_but_ignores_rounding_error():
    log_df = make_df(PITCHING.log, PITCHING_LINES)
    games_df = make_df(DIM_GAMES, GAMES)
    rebuilt_df = pitching_fact(filter_to_stored_games(log_df, games_df)).orderBy(
        "player_id", "game_date"
    )
    first, second, third, fourth = (row.asDict() for row in rebuilt_df.collect())
    stored_rows = [
        first | {"ip": 5.200000000000001},
        second,
        second | {"k": 0},
        third | {"era": 0.0},
        fourth,
    ]
    stale_df = find_stale_seasons(
        make_df(PITCHING.fact, stored_rows), log_df, games_df, PITCHING
    )
    assert values(stale_df) == [
        (20, 2025, second["game_date"], 0, 1, 0),
        (21, 2025, third["game_date"], 0, 0, 1),
    ]


def test_refresh_deletes_seasons_without_source_rows_and_is_idempotent(outdated):
    requested_keys = [
        (10, 2024),
        (10, 2024),
        (11, 2025),
        (10, None),
        (None, 2025),
        (10, 20244),
        (404, 2025),
    ]
    requests_df = make_df(
        REFRESH_REQUESTS,
        [
            {"player_id": player_id, "season": season}
            for player_id, season in requested_keys
        ],
    )
    for _ in range(2):
        with outdated.change("test") as txn:
            refresh_fact(txn, BATTING, requests_df)
        assert games_played(outdated) == [(10, 2025, 5), (11, 2025, 1)]
        assert outdated.read(BATTING.fact).count() == 5

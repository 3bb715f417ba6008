"""Generate a small league dataset with a high rate of edge cases and invalid records.

All data is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from random import Random

from scorebook.schemas import BATTER_FIELDS, PITCHER_FIELDS, LineField
from tests.builders import (
    DEFAULT_GAME_DATE,
    HEADER,
    timestamp_at,
    make_game,
    make_log_line,
)

TEAM_IDS = [1, 2, 3, 4, -5, 2**62]
PLAYER_IDS = [*range(10), -(2**63), 2**63 - 1]
INT32_MAX = 2**31 - 1
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        "  ",
        " 3 ",
        "+2",
        "-1",
        "007",
        "2.0",
        ".5",
        "5.",
        ".",
        "-.--",
        "NaN",
        "inf",
        "1e3",
        "0x1F",
        "1d",
    ),
    *("3\t", "3\n", "\N{NO-BREAK SPACE}3", "٣", "999999999", "1234567890"),
    *("1.23456789012345678", "1.234567890123456789"),
]
EDGE_CASE_DATES = [
    None,
    "",
    "2025-7-18",
    "07/18/2025",
    "2025-02-30",
    "2025-07-18T00",
    " 2025-07-18 ",
    "0000-01-01",
]
HANDS = ["Right", "Switch", "Both", "right", None]
NAMES = [
    "Otters",
    "otters",
    "Otters ",
    "King's Men",
    "",
    "é" * 50,
    "⚾" * 51,
    "😀" * 50,
    "x" * 101,
    None,
]
MALFORMED_PAYLOADS = [
    *("", "   ", "\t", "null", "7", "[]", "{}", "<html>busy</html>", '{"game_id":1'),
    '{"game_id":1,"player_id":1,"fetched_at":"2025-08-01T00:00:00Z"} trailing',
    '{"game_id":1,"player_id":1,"fetched_at":"2025-08-01T00:00:00Z"}{"game_id":2}',
    '{"game_id":1,"player_id":1,"fetched_at":"2025-08-01T00:00:00Z"},{"game_id":2}',
    '[{"game_id":1,"player_id":1,"fetched_at":"2025-08-01T00:00:00Z"}]',
    '{"meta":{"game_id":1,"player_id":1},"fetched_at":"2025-08-01T00:00:00Z"}',
    "{'game_id':1,'player_id':1,'fetched_at':'2025-08-01T00:00:00Z'}",
]
EDGE_CASE_JSON_VALUES = {
    "id": [None, "7", 1.5, 2**63, True],
    "fetched_at": [
        None,
        17,
        "unknown",
        "2025-08-01",
        "2025-08-01T01:02:03",
        "2025-13-01T00:00:00Z",
    ],
    "side": [
        None,
        [],
        "unavailable",
        {"personId": 1},
        [7],
        [{"personId": "x"}],
        [None, {"personId": None, "h": 2}],
    ],
}


class RandomDataGenerator(Random):
    def mostly(self, default, edge_cases: list, probability: float = 0.08):
        return self.choice(edge_cases) if self.random() < probability else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return self.sample(
            with_duplicates := rows + self.choices(rows, k=len(rows) // 4),
            len(with_duplicates),
        )

    def times(self, max_count: int) -> list[datetime]:
        """Sample distinct timestamps at and around minute, hour and month boundaries."""
        minutes = [0, 5, 10, 20, 30, 60, 90, 719, 720, 19435, 19440, 19445]
        return self.sample(
            [timestamp_at(m, micros) for m in minutes for micros in (-1, 0, 1)],
            self.randint(0, max_count),
        )


def _generate_history(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    start_dates = [
        date(2022, 6, 20),
        date(2022, 12, 22),
        date(2023, 6, 20),
        date(2023, 12, 22),
        date(2025, 7, 5),
    ]
    games, batting, pitching = [], [], []

    def generate_stat(max_value: int) -> int | None:
        return rng.mostly(
            rng.randint(0, max_value), [None, None, None, -1, 44, INT32_MAX], 0.02
        )

    for game_id in rng.sample(range(400), 400):
        game_date = rng.choice(start_dates) + timedelta(rng.randrange(20))
        home, away = rng.choices(TEAM_IDS, k=2)
        result = {"home_score": rng.randint(0, 6), "away_score": rng.randint(0, 5)}
        result["innings"] = rng.mostly(9, [5, 12])
        game_fields = {
            "game_type_id": rng.mostly(1, [2, 3, 4], 0.2),
            "venue_id": rng.mostly(7, [8, 9], 0.3),
        }
        if rng.random() < 0.9:
            games.append(
                make_game(
                    game_id,
                    game_date,
                    home_team_id=home,
                    away_team_id=away,
                    **result,
                    **game_fields,
                )
            )

        def generate_log_line(player_id: int, **stats) -> dict:
            is_home = rng.randint(0, 1)
            teams = {
                "team_id": (away, home)[is_home],
                "opposing_team_id": (home, away)[is_home],
            }
            return make_log_line(
                player_id,
                game_id,
                rng.mostly(game_date, [game_date + timedelta(1)]),
                is_home=is_home,
                **teams,
                **stats,
            )

        for player_id in rng.sample(
            PLAYER_IDS, rng.randint(0, 3 if game_id > 340 else 9)
        ):
            rare_stats = {
                name: generate_stat(rng.choice([0, 0, 0, 1]))
                for name in ("doubles", "triples", "hr", "sb", "bb")
            }
            common_stats = {
                name: generate_stat(3) for name in ("runs", "hits", "rbi", "k", "lob")
            }
            lineup_fields = {
                "field_position": rng.choice(["C", "c", "C ", "", None]),
                "ab": rng.mostly(4, [0, 1, None]),
            }
            batting_order = rng.choice([99, 100, 301, 999, 1000, None])
            batting.append(
                generate_log_line(
                    player_id,
                    batting_order=batting_order,
                    **lineup_fields,
                    **rare_stats,
                    **common_stats,
                )
            )
        for player_id in rng.sample(PLAYER_IDS, rng.randint(0, 4)):
            stats = {
                name: generate_stat(4)
                for name in ("hits", "runs", "earned_runs", "bb", "k", "hr")
            }
            innings = rng.choice(
                [0.0, 0.1, 0.2, -0.3, 1.0, 4.2, 5.2, 5.5, 2.25, 7.0, None]
            )
            pitching.append(
                generate_log_line(
                    player_id,
                    ip=innings,
                    pitches=generate_stat(110),
                    strikes=generate_stat(70),
                    **stats,
                )
            )
    return {"dim_games": games, "batting_log": batting, "pitching_log": pitching}


def _generate_side(
    rng: RandomDataGenerator, fields: tuple[LineField, ...]
) -> list | None:
    def generate_line() -> dict | None:
        stats = {
            field.feed: rng.mostly(str(rng.randint(0, 4)), EDGE_CASE_NUMBERS)
            for field in fields
        }
        player_key = {
            "person_id": rng.mostly(rng.choice([*PLAYER_IDS, *range(50, 60)]), [None])
        }
        return rng.mostly(
            stats
            | player_key
            | {"field_position": rng.mostly("SS", [None, "😀" * 5, "Pinch hitter"])},
            [None],
        )

    lines = [generate_line() for _ in range(rng.randint(1, 4))]
    return rng.mostly(
        [HEADER, *lines],
        [None, [], [HEADER], lines, [None, *lines], [HEADER, *lines * 3]],
        0.2,
    )


def _generate_feeds(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    game_dates = [
        str(day)
        for day in (
            DEFAULT_GAME_DATE,
            DEFAULT_GAME_DATE,
            DEFAULT_GAME_DATE,
            date(2024, 12, 31),
            date(2025, 1, 1),
            date(2025, 6, 30),
        )
    ]
    schedule = [
        {
            "game_id": game_id,
            "fetched_at": fetched_at,
            "game_date": rng.mostly(rng.choice(game_dates), EDGE_CASE_DATES),
            "game_type": rng.mostly(rng.choice("RFDLWPS"), ["E", "r", "R ", "", None]),
            "venue_id": rng.mostly(rng.randint(6, 12), [None]),
            **{
                name: rng.mostly(rng.choice([*TEAM_IDS, 77]), [None], 0.04)
                for name in ("home_id", "away_id")
            },
            **{
                name: rng.choice(NAMES)
                for name in ("home_name", "away_name", "venue_name")
            },
            **{
                name: rng.mostly("9", EDGE_CASE_NUMBERS)
                for name in ("home_score", "away_score", "current_inning")
            },
        }
        for game_id in range(330, 460)
        for fetched_at in rng.times(5)
    ]
    boxscores = [
        {
            "game_id": game_id,
            "fetched_at": fetched_at,
            **{
                name: _generate_side(rng, BATTER_FIELDS)
                for name in ("home_batters", "away_batters")
            },
            **{
                name: _generate_side(rng, PITCHER_FIELDS)
                for name in ("home_pitchers", "away_pitchers")
            },
        }
        for game_id in range(330, 460)
        for fetched_at in rng.times(5)
    ]
    profiles = [
        {
            "player_id": player_id,
            "fetched_at": fetched_at,
            "active": rng.mostly(True, [False, None], 0.3),
            "current_team": rng.mostly("Otters", NAMES, 0.4),
            "field_position": rng.mostly("P", [None, "", "Catcher"]),
            **{
                name: rng.mostly("D'Ar’cy", [*NAMES, "'" * 9 + "y" * 49], 0.3)
                for name in ("first_name", "last_name")
            },
            **{
                name: rng.mostly("Left", HANDS, 0.2)
                for name in ("bat_side", "pitch_hand")
            },
        }
        for player_id in [*PLAYER_IDS, *range(50, 70)]
        for fetched_at in rng.times(8)
    ]
    feeds = {
        "schedule_feed": schedule,
        "boxscore_feed": boxscores,
        "profile_feed": profiles,
    }
    return {name: rng.with_copies(rows) for name, rows in feeds.items()}


def _generate_landed_lines(rng: RandomDataGenerator) -> list[dict]:
    def generate_record(feed: str) -> dict:
        lines = [
            {"h": "H"},
            {
                "personId": 5,
                "h": rng.choice([2, "2", " 1", "x", None]),
                "p": 31,
                "extra": {"h": 9},
            },
        ]
        fields = {
            "schedule": {
                "home_id": rng.mostly(1, EDGE_CASE_JSON_VALUES["id"]),
                "home_score": rng.choice([4, " 4", None]),
            },
            "profile": {
                "active": rng.mostly(True, [None, "maybe", 1], 0.2),
                "position": "1B",
            },
            "boxscore": {
                key: rng.mostly(lines, EDGE_CASE_JSON_VALUES["side"], 0.2)
                for key in ("homeBatters", "awayPitchers")
            },
        }[feed]
        fetched_at = f"2025-08-0{rng.randint(1, 9)}T07:52:43{rng.choice(['.095098Z', 'Z', '.5+00:00'])}"
        return fields | {
            "player_id" if feed == "profile" else "game_id": rng.mostly(
                rng.choice(PLAYER_IDS), EDGE_CASE_JSON_VALUES["id"]
            ),
            "fetched_at": rng.mostly(fetched_at, EDGE_CASE_JSON_VALUES["fetched_at"]),
            **{
                name: rng.choice([*NAMES, 'say "hi"\\'])
                for name in ("home_name", "last_name")
            },
        }

    payloads = [
        (feed, payload)
        for feed in ("schedule", "boxscore", "profile")
        for payload in MALFORMED_PAYLOADS
        + [
            json.dumps(generate_record(feed), ensure_ascii=rng.random() < 0.5)
            for _ in range(80)
        ]
    ]
    return [
        {
            "line_id": line_id,
            "feed": feed,
            "file_name": f"drop-{rng.randint(0, 20)}.jsonl",
            "payload": payload,
        }
        for line_id, (feed, payload) in enumerate(rng.with_copies(payloads))
    ]


def _generate_stale_fact(rng: RandomDataGenerator, lines: list[dict]) -> list[dict]:
    """Generate stale fact rows that use individual log lines as season totals, with some duplicates."""
    return rng.with_copies(
        [
            row | {"season": row["game_date"].year, "games_played": 1}
            for row in lines[::3]
        ]
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    midseason = datetime(2023, 7, 1, tzinfo=UTC)
    requests = [
        {
            "request_id": request_id,
            "player_id": rng.choice([*PLAYER_IDS[5:], 99, None]),
            "season": rng.choice(
                [2022, 2023, 2025, 2025, 2026, 25, -1, 20244, INT32_MAX, None]
            ),
            "requested_at": rng.mostly(
                timestamp_at(30 * rng.randint(0, 9), rng.randint(0, 1)), [midseason]
            ),
        }
        for request_id in range(400)
    ]
    players = [
        {
            "player_id": player_id,
            **dict.fromkeys(
                ("player_name", "player_name_first", "player_name_last"),
                rng.choice(["Ansel", ""]),
            ),
            "current_team_id": rng.choice([0, 1, 404, None]),
            "throw_hand": rng.choice(["L", "R", None]),
        }
        for player_id in PLAYER_IDS[2:]
    ]
    history = _generate_history(rng)
    feeds = _generate_feeds(rng)
    return {
        **history,
        **feeds,
        "landed_lines": _generate_landed_lines(rng),
        "refresh_requests": requests,
        "dim_players": players,
        "dim_teams": [
            {"team_id": team_id, "team_name": name}
            for team_id, name in zip(TEAM_IDS[1:], ["Otters", *NAMES])
        ],
        "dim_venues": [
            {"venue_id": 7, "venue_name": ""},
            {"venue_id": 8},
            {"venue_id": 99, "venue_name": "Unused"},
        ],
        "schedule_status": [
            row | {"status": rng.choice(["final", "Final", None])}
            for row in feeds["schedule_feed"]
        ],
        "batting_fact": _generate_stale_fact(rng, history["batting_log"]),
        "pitching_fact": _generate_stale_fact(rng, history["pitching_log"]),
    }

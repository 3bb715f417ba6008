"""Test each audit on a small input against hand-calculated results."""

from __future__ import annotations

from scorebook.audits.constraints import CONSTRAINT_VIOLATIONS, stored_constraint_audit
from tests.builders import (
    DEFAULT_GAME_DATE,
    NEW_YEAR,
    NEW_YEARS_EVE,
    timestamp_at,
    boxscore,
    make_game,
    games,
    july_date,
    make_log_line,
    make_profile,
    schedule,
    make_side,
    values,
    write_tables,
)

HOME_BATTERS_ONLY = {"away_batters": None, "home_pitchers": None, "away_pitchers": None}


def test_stored_constraint_audit(spark, warehouse, tmp_path):
    name_fields = {
        "player_name": "a b",
        "player_name_first": "a",
        "player_name_last": None,
    }
    data_dir = write_tables(
        tmp_path / "data",
        dim_games=[
            make_game(1),
            make_game(1),
            make_game(1, innings=None),
            make_game(2),
        ],
        dim_teams=[
            {"team_id": 1, "team_name": "😀" * 50},
            {"team_id": 2, "team_name": "x" * 50 + " "},
        ],
        dim_venues=[{"venue_id": None}, {"venue_id": None}],
        dim_players=[{"player_id": 1, "bat_hand": "LR", **name_fields}],
        batting_log=[
            make_log_line(1, 1),
            make_log_line(1, 1, hits=2),
            make_log_line(1, 2, field_position="Catcher"),
        ],
        pitching_log=[make_log_line(1, 1, team_id=None)],
        batting_fact=[
            {"player_id": 1, "game_date": DEFAULT_GAME_DATE, "hits": hits}
            for hits in (1, 2)
        ],
    )
    audit_df = stored_constraint_audit(spark, data_dir, warehouse.root.location)
    checks = {row[:3]: row[3:] for row in values(audit_df)}
    assert len(checks) == 28 + 9 + 8
    assert checks["stored_pitching_fact", "unique_key", "player_id,game_date"] == (
        0,
        0,
        None,
    )
    assert checks["dim_venues", "max_length", "venue_name"] == (2, 0, None)
    assert checks["dim_teams", "unique_key", "team_id"] == (2, 0, 1)
    assert {check: counts for check, counts in checks.items() if counts[1]} == {
        ("batting_log", "max_length", "field_position"): (3, 1, 7),
        ("batting_log", "unique_key", "player_id,game_id"): (3, 2, 2),
        ("dim_games", "not_null", "innings"): (4, 1, None),
        ("dim_games", "unique_key", "game_id"): (4, 3, 3),
        ("dim_players", "max_length", "bat_hand"): (1, 1, 2),
        ("dim_players", "not_null", "player_name_last"): (1, 1, None),
        ("dim_teams", "max_length", "team_name"): (2, 1, 51),
        ("dim_venues", "not_null", "venue_id"): (2, 2, None),
        ("dim_venues", "unique_key", "venue_id"): (2, 2, 2),
        ("pitching_log", "not_null", "team_id"): (1, 1, None),
        ("stored_batting_fact", "unique_key", "player_id,game_date"): (2, 2, 2),
    }
    assert warehouse.read(CONSTRAINT_VIOLATIONS).count() == 17
    assert values(
        warehouse.read(CONSTRAINT_VIOLATIONS, ["pitching_log"]), "row_key"
    ) == ['{"player_id":1,"game_id":1}']


def test_lineup_audit(run_on):
    def make_lineup(game_id: int, *batting_orders: int | None) -> list[dict]:
        return [
            make_log_line(player_id, game_id, batting_order=order)
            for player_id, order in enumerate(batting_orders)
        ]

    starter_orders = range(100, 1000, 100)
    batting_rows = [
        *make_lineup(1, *starter_orders, 301, None),
        *make_lineup(2, *starter_orders[1:], 101),
        *make_lineup(3, *starter_orders, 500),
    ]
    actual = values(
        run_on("lineup_audit", batting_log=batting_rows),
        "game_id",
        "line_count",
        "empty_slots",
        "crowded_slots",
    )
    assert actual == [(2, 9, 1, 0), (3, 10, 0, 1)]


def test_double_booked_players(run_on):
    doubleheader = [make_log_line(1, 1), make_log_line(1, 2)]
    traded = [make_log_line(2, 1), make_log_line(2, 3, july_date(19), team_id=5)]
    batting_rows = [
        *doubleheader,
        *traded,
        make_log_line(3, 1),
        make_log_line(3, 3, july_date(19)),
    ]
    result_df = run_on(
        "double_booked_players",
        batting_log=batting_rows,
        pitching_log=[make_log_line(3, 4, team_id=5)],
    )
    assert values(result_df, "player_id", "days_played", "days_doubled") == [(3, 2, 1)]


def test_impossible_lines_audit(run_on):
    batting_rows = [
        make_log_line(1, 1, ab=2, hits=3, k=3),
        make_log_line(2, 1, lob=-1),
        make_log_line(3, 1, hits=1, doubles=1, triples=0, hr=1),
    ]
    batting_rows += [make_log_line(4, 1, hits=1, doubles=5, k=9)]
    pitching_rows = [
        make_log_line(5, 1, ip=5.5, runs=1, earned_runs=2),
        make_log_line(6, 1, ip=5.2, hits=0, hr=1, pitches=3, strikes=4),
    ]
    result_df = run_on(
        "impossible_lines_audit", batting_log=batting_rows, pitching_log=pitching_rows
    )
    assert values(result_df, "player_id", "rule_name") == [
        *[
            (1, "hits_over_ab"),
            (1, "k_over_ab"),
            (2, "negative"),
            (3, "extra_bases_over_hits"),
        ],
        *[
            (5, "bad_ip"),
            (5, "earned_over_runs"),
            (6, "hr_over_hits"),
            (6, "strikes_over_pitches"),
        ],
    ]


def test_referential_integrity_audit(run_on):
    result_df = run_on(
        "referential_integrity_audit",
        dim_games=[make_game(1)],
        dim_teams=[{"team_id": 1}],
        dim_players=[
            {"player_id": player_id, "current_team_id": team_id}
            for player_id, team_id in [(1, 0), (2, None), (3, 9)]
        ],
        batting_log=[make_log_line(1, 1), make_log_line(4, 8)],
    )
    assert values(result_df) == [
        ("batting_log", "game_id", 8, 1),
        ("batting_log", "opposing_team_id", 2, 2),
        ("batting_log", "player_id", 4, 1),
        ("dim_games", "away_team_id", 2, 1),
        ("dim_games", "venue_id", 7, 1),
        ("dim_players", "current_team_id", 9, 1),
    ]


def test_score_reconciliation(run_on):
    batting_rows = [
        make_log_line(1, 1, runs=4),
        make_log_line(2, 1),
        make_log_line(3, 1, is_home=0, runs=2),
        make_log_line(1, 2, runs=5),
        make_log_line(1, 9, runs=1),
    ]
    pitching_rows = [
        make_log_line(5, 1, is_home=0, runs=4),
        make_log_line(6, 1, runs=2),
        make_log_line(5, 2, is_home=0, runs=5),
        make_log_line(6, 2, runs=3),
    ]
    assert values(
        run_on(
            "score_reconciliation",
            dim_games=games(2),
            batting_log=batting_rows,
            pitching_log=pitching_rows,
        )
    ) == [
        (1, 0, 3, 2, 2, "behind"),
        (1, 1, 4, 4, 4, "ok"),
        (2, 0, 3, None, 3, "missing"),
        (2, 1, 4, 5, 5, "mismatch"),
    ]


def test_frozen_batting_audit(run_on):
    latest_boxscore = boxscore(
        1,
        fetched_at=timestamp_at(90),
        home_batters=make_side({"person_id": 10, "h": " 2", "ab": "x", "k": "1"}),
    )
    feed_rows = [
        boxscore(1),
        latest_boxscore | {"away_batters": make_side(10, 20, h="9")},
    ]
    batting_rows = [
        make_log_line(10, 1, hits=1, ab=4, k=1),
        make_log_line(11, 1, hits=7),
    ]
    result_df = run_on(
        "frozen_batting_audit", boxscore_feed=feed_rows * 2, batting_log=batting_rows
    )
    assert values(result_df) == [(10, 1, "ab", 4, None), (10, 1, "hits", 1, 2)]


def test_late_game_impact(run_on):
    published_rows = [
        make_log_line(10, 1, july_date(1)),
        make_log_line(10, 2, DEFAULT_GAME_DATE),
        make_log_line(10, 3, july_date(20)),
        make_log_line(10, 4, july_date(20)),
    ]
    result_df = run_on(
        "late_game_impact",
        dim_games=games(4),
        batting_log=[*published_rows, make_log_line(11, 8, NEW_YEARS_EVE)],
        schedule_feed=[schedule(2), schedule(8), schedule(9, game_type="E")],
        boxscore_feed=[
            boxscore(2, home_batters=make_side(10), **HOME_BATTERS_ONLY),
            boxscore(9),
        ]
        + [boxscore(8, home_batters=make_side(10, 10, 11), **HOME_BATTERS_ONLY)],
    )
    assert values(result_df) == [
        (10, 2025, 1, DEFAULT_GAME_DATE, 2, 0),
        (11, 2024, 1, NEW_YEARS_EVE, 0, 1),
    ]


def test_load_calendar_gaps(run_on):
    stored_games = [
        make_game(1, july_date(1)),
        make_game(2, july_date(2)),
        make_game(3, july_date(2)),
        make_game(4, july_date(6)),
    ]
    game_dates = {1: "2025-07-04", 5: "2025-07-06", 6: "2025-07-07", 7: "soon"}
    feed_rows = [
        schedule(game_id, game_date=game_date)
        for game_id, game_date in game_dates.items()
    ] + [schedule(6, fetched_at=timestamp_at(-5))]
    assert values(
        run_on("load_calendar_gaps", dim_games=stored_games, schedule_feed=feed_rows)
    ) == [
        (july_date(1), july_date(2), "loaded", 2, 3, 0),
        (july_date(3), july_date(5), "empty", 3, 0, 0),
        (july_date(6), july_date(6), "mixed", 1, 1, 1),
        (july_date(7), july_date(7), "waiting", 1, 0, 1),
    ]


def test_stat_coercion_report(run_on):
    raw_values = [" 4", "", "  ", None, "2.0", "-", "2.0", "-"]
    batters = make_side(None, *({"ab": value, "obp": value} for value in raw_values))
    report_df = run_on(
        "stat_coercion_report",
        boxscore_feed=[boxscore(1, home_batters=batters, **HOME_BATTERS_ONLY)] * 2,
    )
    field_stats = {row[:2]: row[2:] for row in values(report_df)}
    assert len(field_stats) == 26 and field_stats["pitching", "ip"] == (
        0,
        0,
        0,
        0,
        None,
    )
    assert (field_stats["batting", "ab"], field_stats["batting", "obp"]) == (
        (2, 2, 1, 4, "-"),
        (2, 2, 3, 2, "-"),
    )


def test_profile_fetch_worklist(run_on):
    recent_fetch = {"fetched_at": timestamp_at(60)}
    profiles = [
        make_profile(2, first_name=None, bat_side="Both"),
        make_profile(3, pitch_hand="right"),
        make_profile(5),
    ]
    profiles += [
        make_profile(4, field_position="Catcher", **recent_fetch),
        make_profile(6, last_name="'" + "x" * 50, **recent_fetch),
    ]
    feed_rows = [
        boxscore(1, home_batters=make_side(1, 2, 3, 4, 5, 6), **HOME_BATTERS_ONLY)
    ]
    feed_rows += [
        boxscore(
            2, home_batters=make_side(1, 1, 6), **recent_fetch, **HOME_BATTERS_ONLY
        )
    ]
    assert values(
        run_on("profile_fetch_worklist", boxscore_feed=feed_rows, profile_feed=profiles)
    ) == [
        (1, 2, timestamp_at(60), None, "missing"),
        (2, 1, timestamp_at(1), timestamp_at(), "null_name"),
        (3, 1, timestamp_at(1), timestamp_at(), "bad_hand"),
        (4, 1, timestamp_at(1), timestamp_at(60), "too_long"),
        (5, 1, timestamp_at(1), timestamp_at(), "stale"),
    ]


def test_resolve_team_names(run_on):
    profiles = [
        make_profile(1),
        make_profile(1),
        make_profile(2),
        make_profile(3, current_team="otters"),
        make_profile(4),
    ]
    profiles += [make_profile(4, current_team=None, fetched_at=timestamp_at(1))]
    teams = [{"team_id": team_id, "team_name": "Otters"} for team_id in (8, 3)]
    result_df = run_on("resolve_team_names", profile_feed=profiles, dim_teams=teams)
    assert values(result_df) == [
        (None, 1, 0, 0),
        ("Otters", 2, 2, 3),
        ("otters", 1, 0, 0),
    ]


def test_schedule_change_history(run_on):
    second_fetch = schedule(
        1,
        fetched_at=timestamp_at(5),
        home_score=" 4",
        venue_id=None,
        home_name="Renamed",
    )
    feed_rows = [
        second_fetch | {"fetched_at": timestamp_at(9), "game_date": str(NEW_YEAR)},
        second_fetch,
        second_fetch,
        schedule(1),
        schedule(2),
    ]
    assert values(run_on("schedule_change_history", schedule_feed=feed_rows)) == [
        (1, timestamp_at(5), "home_score", timestamp_at(), "4", " 4"),
        (1, timestamp_at(5), "venue_id", timestamp_at(), "7", None),
        (
            1,
            timestamp_at(9),
            "game_date",
            timestamp_at(5),
            str(DEFAULT_GAME_DATE),
            str(NEW_YEAR),
        ),
    ]

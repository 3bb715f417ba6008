"""Tests for streaming jobs under interruptions, restarts, batch replays and out-of-order input."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from scorebook.plans.dimensions import load_players, merge_players
from scorebook.plans.setup import create_tables
from scorebook.schemas import (
    BOXSCORE_FEED,
    DIM_GAMES,
    DIM_PLAYERS,
    DIM_TEAMS,
    FEEDS,
    PROFILE_FEED,
    QUARANTINE,
    REFRESH_REQUESTS,
    REJECTS,
    SCHEDULE_FEED,
    SCHEDULE_STATUS,
    Table,
)
from scorebook.sources.files import Folder
from scorebook.sources.landing import landed_lines
from scorebook.sources.tables import stream_table
from scorebook.sources.warehouse import Warehouse
from scorebook.streaming import (
    alerts,
    bursts,
    landing,
    live_dimensions,
    live_totals,
    monitoring,
)
from tests.builders import (
    timestamp_at,
    boxscore,
    make_df,
    make_profile,
    schedule,
    make_side,
    values,
    write_file,
)
from tests.costs import rows_written


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes rows to a new file, then runs a job from its checkpoint until it has caught up."""

    def run(start_query, table: Table, rows: list[dict], *inputs) -> None:
        source_dir = tmp_path / f"{table.name}.parquet"
        if rows:
            write_file(
                source_dir / f"{len(list(source_dir.glob('*')))}.parquet", table, rows
            )
        start_query(
            stream_table(spark, str(tmp_path), table), *inputs, warehouse
        ).awaitTermination()

    return run


def make_schedule_loader(*rows: dict):
    return lambda: make_df(SCHEDULE_FEED, list(rows))


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_batch_replayed_after_failure_is_counted_exactly_once(
    warehouse, deliver, monkeypatch, published
):
    original_publish_text = Folder.publish_text

    def interrupt_publish(*args):
        if published:
            original_publish_text(*args)
        raise InterruptedError

    duplicates = [{"feed": "profile", "id": 1, "fetched_at": timestamp_at(5)}] * 2
    deliver(monitoring.start_feed_health, monitoring.COUNTED_FETCHES, duplicates)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish_text", interrupt_publish)
        deliver(
            monitoring.start_feed_health,
            monitoring.COUNTED_FETCHES,
            [*duplicates, duplicates[0] | {"id": 2}],
        )
    deliver(monitoring.start_feed_health, monitoring.COUNTED_FETCHES, [])
    assert values(warehouse.read(monitoring.FEED_HEALTH)) == [
        ("profile", timestamp_at(), 5, 2, 3, timestamp_at(5))
    ]


def test_late_or_invalid_fetch_does_not_overwrite_score(warehouse, deliver):
    invalid_fetch = schedule(1, fetched_at=timestamp_at(90), home_score="PPD")
    deliver(
        live_dimensions.start_live_scores,
        SCHEDULE_FEED,
        [schedule(1, fetched_at=timestamp_at(60), home_score="8"), invalid_fetch],
    )
    deliver(
        live_dimensions.start_live_scores,
        SCHEDULE_FEED,
        [schedule(1), invalid_fetch, invalid_fetch],
    )
    assert values(warehouse.read(DIM_GAMES), "home_score", "fetched_at") == [
        (8, timestamp_at(60))
    ]
    assert values(warehouse.read(REJECTS), "game_id", "fetched_at", "reason") == [
        (1, timestamp_at(90), "home_score")
    ]


def test_rejected_profile_does_not_supersede_valid_profile(warehouse, deliver):
    deliver(
        live_dimensions.start_player_upserts,
        PROFILE_FEED,
        [make_profile(1, fetched_at=timestamp_at(9), pitch_hand=None)],
    )
    deliver(live_dimensions.start_player_upserts, PROFILE_FEED, [make_profile(1)])
    assert values(warehouse.read(DIM_PLAYERS), "player_id", "throw_hand") == [(1, "R")]
    assert values(warehouse.read(REJECTS), "player_id", "reason") == [(1, "bad_hand")]


def test_newer_boxscore_retracts_previous_stats(warehouse, deliver):
    def ingest_and_get_totals(**overrides) -> list:
        deliver(
            live_totals.start_live_totals,
            BOXSCORE_FEED,
            [boxscore(1, **overrides)],
            make_schedule_loader(schedule(1)),
        )
        return values(
            live_totals.live_totals(warehouse.snapshot()), "player_id", "hits"
        )

    assert ingest_and_get_totals(away_batters=make_side(10, h="9")) == [
        (10, 1),
        (11, 1),
    ]
    assert ingest_and_get_totals(
        fetched_at=timestamp_at(60),
        home_batters=make_side(10, h="3"),
        away_batters=None,
    ) == [(10, 3)]
    assert ingest_and_get_totals(fetched_at=timestamp_at(30)) == [(10, 3)]
    assert (
        ingest_and_get_totals(
            fetched_at=timestamp_at(60_000), home_batters=[], away_batters=None
        )
        == []
    )


def test_late_fetches_update_matches_across_month_boundary(warehouse, deliver):
    base_time = datetime(2025, 7, 31, 23, 55, tzinfo=UTC)

    def ingest_and_get_waits(feed: str, **offset) -> list:
        fetch = {"feed": feed, "id": 1, "fetched_at": base_time + timedelta(**offset)}
        deliver(monitoring.start_matching, monitoring.PAIRED_FETCHES, [fetch, fetch])
        return [
            wait
            for _, wait in values(
                warehouse.read(monitoring.BOXSCORE_WAITS), "scheduled_at", "wait_micros"
            )
        ]

    assert ingest_and_get_waits("boxscore", minutes=10, microseconds=1) == []
    assert ingest_and_get_waits("schedule") == [None]
    assert ingest_and_get_waits("boxscore", minutes=10) == [600_000_000]
    assert ingest_and_get_waits("schedule", minutes=4) == [600_000_000, 360_000_000]
    assert ingest_and_get_waits("boxscore") == [0, 360_000_000]


def test_late_request_merges_adjacent_bursts(warehouse, deliver):
    def ingest_and_get_queue(*requests: tuple) -> list:
        rows = [
            {
                "request_id": request_id,
                "player_id": 1,
                "season": 2025,
                "requested_at": requested_at,
            }
            for request_id, requested_at in requests
        ]
        deliver(bursts.start_refresh_queue, REFRESH_REQUESTS, rows)
        return values(
            warehouse.read(bursts.REFRESH_QUEUE),
            "first_at",
            "last_at",
            "requests",
            "first_request_id",
        )

    assert (
        len(
            ingest_and_get_queue(
                (5, timestamp_at()),
                (6, timestamp_at(60)),
                (7, timestamp_at(90, micros=1)),
            )
        )
        == 3
    )
    assert ingest_and_get_queue((4, timestamp_at(30))) == [
        (timestamp_at(), timestamp_at(60), 3, 4),
        (timestamp_at(90, micros=1), timestamp_at(90, micros=1), 1, 7),
    ]


@pytest.fixture
def alerts_after(warehouse, deliver):
    """Return a helper that ingests (game_id, minute, inning) fetches and returns the stalled-game alerts."""

    def run(*fetches: tuple, statuses=None) -> list:
        rows = [
            schedule(game_id, fetched_at=timestamp_at(minute), current_inning=inning)
            for game_id, minute, inning in fetches
        ]
        deliver(alerts.start_stall_alerts, SCHEDULE_FEED, rows)
        return values(
            alerts.find_stalled_games(warehouse.read(alerts.FETCH_RUNS), statuses)
        )

    return run


def test_stalled_game_is_reported_after_inactivity_timeout(alerts_after):
    assert alerts_after((1, 0, "2"), (1, 60, "5"), (2, 60, "5"), (3, 60, "")) == []
    assert alerts_after((2, 420, "9")) == []
    assert (
        alerts_after((4, 450, "1"))
        == alerts_after()
        == [(1, timestamp_at(), timestamp_at(60), 5)]
    )


def test_fetches_arriving_days_late_raise_and_retract_alerts(alerts_after):
    assert alerts_after((1, 0, "2"), (1, 700, "9"), (9, 3000, "9")) == [
        (1, timestamp_at(), timestamp_at(), 2)
    ]
    assert alerts_after((1, 350, "5"), (2, 100, "4"), (3, 100, "7")) == [
        (2, timestamp_at(100), timestamp_at(100), 4),
        (3, timestamp_at(100), timestamp_at(100), 7),
    ]
    status_rows = [
        {"game_id": 2, "status": "in_progress"},
        {"game_id": 3, "status": "final"},
    ]
    statuses_df = make_df(
        SCHEDULE_STATUS,
        [row | {"fetched_at": timestamp_at(100)} for row in status_rows],
    )
    assert alerts_after(statuses=statuses_df) == [
        (2, timestamp_at(100), timestamp_at(100), 4)
    ]


def test_score_update_rewrites_only_its_month_partition(warehouse, deliver):
    schedule_rows = [
        schedule(game_id, game_date=f"2025-0{4 + game_id % 4}-01")
        for game_id in range(40)
    ]
    deliver(live_dimensions.start_live_scores, SCHEDULE_FEED, schedule_rows)
    with rows_written(warehouse) as written:
        deliver(
            live_dimensions.start_live_scores,
            SCHEDULE_FEED,
            [schedule_rows[3] | {"fetched_at": timestamp_at(5)}],
        )
    assert written == {"dim_games": 10}


def test_players_are_unique_for_any_reader_after_streaming_and_batch_upserts(
    spark, warehouse, deliver
):
    def read_raw_parquet() -> list:
        return values(
            spark.read.parquet(*warehouse.snapshot().paths(DIM_PLAYERS)), *columns
        )

    columns = "player_id", "player_name_last", "field_position"
    expected = [(player_id, "Brook", "SS") for player_id in range(40)]
    deliver(
        live_dimensions.start_player_upserts,
        PROFILE_FEED,
        [make_profile(player_id) for player_id in range(40)],
    )
    for minute in (1, 2):
        updated_profile = make_profile(
            10,
            fetched_at=timestamp_at(minute),
            last_name=f"No. {minute}",
            field_position=None,
        )
        deliver(live_dimensions.start_player_upserts, PROFILE_FEED, [updated_profile])
        expected[10] = (10, f"No. {minute}", None)
        assert (
            read_raw_parquet()
            == values(warehouse.read(DIM_PLAYERS), *columns)
            == expected
        )

    feed_records = (
        schedule(1),
        boxscore(1),
        make_profile(11, fetched_at=timestamp_at(9), last_name="Loaded"),
    )
    with warehouse.change("test") as txn:
        for feed, record in zip(FEEDS, feed_records):
            txn.append(feed.table, make_df(feed.table, [record]))
    expected[11] = (11, "Loaded", "SS")
    assert values(load_players(spark, warehouse.root.location), *columns) == expected
    merge_players(warehouse, *(warehouse.read(feed.table) for feed in FEEDS))
    deliver(
        live_dimensions.start_player_upserts,
        PROFILE_FEED,
        [make_profile(11, fetched_at=timestamp_at(8), last_name="Late")],
    )
    assert read_raw_parquet() == expected


def test_profile_update_rewrites_only_its_player_bucket(spark, warehouse, deliver):
    create_tables(Warehouse(spark, warehouse.root.location, buckets=8))
    deliver(
        live_dimensions.start_player_upserts,
        PROFILE_FEED,
        [make_profile(player_id) for player_id in range(400)],
    )
    with rows_written(warehouse) as written:
        deliver(
            live_dimensions.start_player_upserts,
            PROFILE_FEED,
            [make_profile(7, fetched_at=timestamp_at(1))],
        )
    assert written["dim_players"] < 80 and values(
        warehouse.read(DIM_PLAYERS), "player_id"
    ) == [*range(400)]


def test_new_boxscore_writes_only_live_total_deltas_until_compaction(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(live_totals, "BATCHES_BETWEEN_SUMS", 3)
    schedule_loader = make_schedule_loader(*map(schedule, (1, 2, 3)))
    deliver(
        live_totals.start_live_totals,
        BOXSCORE_FEED,
        [boxscore(1, home_batters=make_side(*range(40)))],
        schedule_loader,
    )
    for game_id, expected in [(2, 4), (3, 40)]:
        with rows_written(warehouse) as written:
            deliver(
                live_totals.start_live_totals,
                BOXSCORE_FEED,
                [boxscore(game_id)],
                schedule_loader,
            )
        assert written == {"live_batting_changes": expected, "live_batting_lines": 5}
        assert (
            values(live_totals.live_totals(warehouse.snapshot()), "games_played")
            == [1] * 36 + [game_id] * 4
        )


def test_new_request_rewrites_only_partition_of_extended_burst(warehouse, deliver):
    def make_request(player_id: int, minute: int) -> dict:
        return {
            "request_id": player_id + minute,
            "player_id": player_id,
            "season": 2025,
            "requested_at": timestamp_at(minute),
        }

    deliver(
        bursts.start_refresh_queue,
        REFRESH_REQUESTS,
        [make_request(player_id, 0) for player_id in range(40)],
    )
    for minute in (100, 110):
        with rows_written(warehouse) as written:
            deliver(
                bursts.start_refresh_queue, REFRESH_REQUESTS, [make_request(7, minute)]
            )
        assert written == {"refresh_queue": 1}
    assert warehouse.read(bursts.REFRESH_QUEUE).count() == 41


def test_landed_files_are_routed_by_directory(spark, warehouse, tmp_path):
    root = tmp_path / "the landing"
    # The truncated line is deliberately malformed JSON.
    valid_line = '{"player_id":1,"fetched_at":"2025-07-18T12:00:00Z"}'
    truncated_line = '{"player_id":2,"fet'
    for name, lines in {
        "profile/day 1/a+b%.jsonl": [valid_line, "", truncated_line],
        "schedule/b.jsonl": [valid_line],
    }.items():
        (root / name).parent.mkdir(parents=True)
        (root / name).write_text("\n".join(lines))
        landing.start_routing(
            landed_lines(spark, str(root), reader=spark.readStream), warehouse
        ).awaitTermination()
    assert values(warehouse.read(landing.FILE_LEDGER)) == [
        (
            "profile",
            "profile/day 1/a+b%.jsonl",
            3,
            1,
            1,
            1,
            timestamp_at(),
            timestamp_at(),
        ),
        ("schedule", "schedule/b.jsonl", 1, 0, 1, 0, None, None),
    ]
    assert values(warehouse.read(landing.ACCEPTED_LINES, ["profile"]), "payload") == [
        valid_line
    ]
    assert values(warehouse.read(QUARANTINE), "feed", "payload") == [
        ("profile", truncated_line),
        ("schedule", valid_line),
    ]

"""End-to-end tests of routine warehouse operations through the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from scorebook.cli import STREAMS, main
from scorebook.schemas import BOXSCORE_FEED, PROFILE_FEED, QUARANTINE, REFRESH_REQUESTS
from scorebook.transforms.roles import BATTING
from tests.builders import (
    timestamp_at,
    boxscore,
    make_log_line,
    make_profile,
    schedule,
    values,
    write_file,
    write_tables,
)


def write_landing_files(
    landing_dir: Path, hour: int, game_date: str, hits: int, player: int = 10
) -> None:
    fetch_metadata = {"game_id": 1, "fetched_at": f"2025-01-01T{hour}:00:00Z"}
    batters = [
        {"personId": 0},
        {
            "personId": player,
            "position": "SS",
            "battingOrder": 100,
            "h": hits,
            "avg": ".250",
        },
    ]
    records = {
        "schedule": schedule(1, game_date=game_date) | fetch_metadata,
        "boxscore": fetch_metadata | {"homeBatters": batters},
    }
    for feed, record in records.items():
        (landing_dir / feed).mkdir(parents=True, exist_ok=True)
        # The synthetic HTML error page simulates a corrupt record.
        (landing_dir / feed / f"{hour}.jsonl").write_text(
            f"{json.dumps(record)}\n\n<html>busy</html>\n"
        )


def test_pipeline_from_ingestion_to_corrected_facts(spark, warehouse, tmp_path, capsys):
    location = warehouse.root.location
    landing_dir = tmp_path / "landing"
    main(["create", location, "--buckets", "2"])
    write_landing_files(landing_dir, 10, "2024-12-31", hits=1)
    main(["ingest", location, str(landing_dir)])
    main(["load-day", location, "2024-12-31", "--refresh-facts"])
    assert "loaded" in capsys.readouterr().out
    assert values(
        warehouse.read(BATTING.log), "field_position", "batting_order", "bat_avg"
    ) == [("SS", 100, 0.25)]
    assert values(warehouse.read(BATTING.fact), "season", "hits") == [(2024, 1)]

    write_landing_files(landing_dir, 20, "2025-01-01", hits=3)
    main(["ingest", location, str(landing_dir)])
    assert (
        warehouse.read(BOXSCORE_FEED).count() == 2
        and warehouse.read(QUARANTINE).count() == 4
    )
    main(["backfill", location, "2025-01-01", "2025-01-02"])
    main(["correct", location, "2025-01-01", "2025-01-01"])
    main(["compact", location])
    assert values(warehouse.read(BATTING.fact), "season", "hits") == [(2025, 3)]

    main(
        ["run", location, "batting_season_to_date", "--output", str(tmp_path / "trial")]
    )
    main(
        [
            "sql",
            location,
            "SELECT * FROM {batting_fact}",
            "--output",
            str(tmp_path / "stored"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "trial"))) == values(
        spark.read.parquet(str(tmp_path / "stored"))
    )


def test_rebuild_insert_missing_rows_and_refresh_facts(warehouse, tmp_path):
    location = warehouse.root.location
    landing_dir = tmp_path / "landing"
    write_landing_files(landing_dir, 10, "2025-01-01", hits=1)
    main(["rebuild", location, "--feeds", str(landing_dir)])
    write_landing_files(landing_dir, 20, "2025-01-01", hits=2, player=11)
    main(
        [
            "correct",
            location,
            "2025-01-01",
            "2025-01-01",
            "--only-missing",
            "--feeds",
            str(landing_dir),
        ]
    )
    write_file(
        tmp_path / "requests.parquet",
        REFRESH_REQUESTS,
        [{"player_id": 11, "season": 2025}],
    )
    main(["refresh", location, str(tmp_path / "requests.parquet")])
    main(["facts", location, "--player", "10"])
    assert values(warehouse.read(BATTING.fact), "player_id", "hits") == [
        (10, 1),
        (11, 2),
    ]


def test_schedule_repair_and_restate_commands(spark, warehouse, tmp_path, capsys):
    location = warehouse.root.location
    feeds = {
        "schedule_feed": [schedule(1)],
        "boxscore_feed": [boxscore(1)],
        "profile_feed": [make_profile(20)],
    }
    final_status = {"game_id": 1, "fetched_at": timestamp_at(), "status": "final"}
    data_dir = write_tables(
        tmp_path / "data",
        batting_log=[make_log_line(10, 1)],
        schedule_status=[final_status],
        **feeds,
    )
    main(["create", location, "--adopt", data_dir])
    main(["schedule", location, "2025-07-01", "2025-07-31", "--feeds", data_dir])
    assert "Mill Field" in capsys.readouterr().out
    for command in ("repair", "restate", "load-players"):
        main([command, location, "--feeds", data_dir])
    main(["totals", location])
    assert values(warehouse.read(BATTING.fact), "player_id", "hits") == [
        (10, 1),
        (11, 1),
        (20, 1),
        (21, 1),
    ]
    assert values(warehouse.read("dim_players"), "player_id") == [20]


@pytest.mark.parametrize("job", STREAMS)
def test_stream_stops_after_processing_backlog_and_rerun_is_noop(
    warehouse, tmp_path, job
):
    landing_dir = tmp_path / "landing"
    write_landing_files(landing_dir, 10, "2025-01-01", hits=1)
    if job != "route":
        request = {
            "request_id": 1,
            "player_id": 10,
            "season": 2025,
            "requested_at": timestamp_at(),
        }
        write_file(
            landing_dir / "refresh_requests.parquet" / "first.parquet",
            REFRESH_REQUESTS,
            [request],
        )
        write_file(
            landing_dir / "profile_feed.parquet" / "first.parquet",
            PROFILE_FEED,
            [make_profile(10)],
        )
    versions = []
    for _ in range(2):
        main(["stream", warehouse.root.location, job, str(landing_dir)])
        versions.append(warehouse.version)
    assert 0 < versions[0] == versions[1]

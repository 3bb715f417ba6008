"""Test data builders. All names and numbers in the tests are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorebook.schemas import (
    FEEDS,
    LANDED_LINES,
    LOADED_TABLES,
    REFRESH_REQUESTS,
    SCHEDULE_STATUS,
    Table,
)
from scorebook.sources.tables import file_name
from scorebook.transforms.roles import ROLES

INPUT_TABLES = (
    *(feed.table for feed in FEEDS),
    *(role.fact for role in ROLES),
    *LOADED_TABLES,
    LANDED_LINES,
    REFRESH_REQUESTS,
    SCHEDULE_STATUS,
)

DEFAULT_GAME_DATE = date(2025, 7, 18)
NEW_YEARS_EVE = date(2024, 12, 31)
NEW_YEAR = date(2025, 1, 1)
BASE_TIMESTAMP = datetime(2025, 7, 18, 12, tzinfo=UTC)
HEADER = {"person_id": 0, "ab": "AB", "ip": "IP"}


def timestamp_at(minutes: float = 0, micros: int = 0) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=minutes, microseconds=micros)


def july_date(day: int) -> date:
    return date(2025, 7, day)


def schedule(game_id: int, **changes) -> dict:
    return {
        "game_id": game_id,
        "game_date": str(DEFAULT_GAME_DATE),
        "game_type": "R",
        "away_name": "Herons",
        "home_name": "Otters",
        "away_id": 2,
        "home_id": 1,
        "away_score": "3",
        "home_score": "4",
        "current_inning": "9",
        "venue_id": 7,
        "venue_name": "Mill Field",
        "fetched_at": BASE_TIMESTAMP,
    } | changes


def make_side(*players: int | dict | None, **stats: str) -> list:
    """Build a header plus one stat line per player, each given as an id, a complete line or None."""
    defaults = {
        "ab": "4",
        "h": "1",
        "bb": "0",
        "doubles": "0",
        "triples": "0",
        "hr": "0",
        "ip": "4.2",
        "p": "70",
    }
    return [
        HEADER,
        *(
            {"person_id": p, **defaults, **stats} if isinstance(p, int) else p
            for p in players
        ),
    ]


def boxscore(game_id: int, **changes) -> dict:
    return {
        "game_id": game_id,
        "fetched_at": timestamp_at(1),
        "home_batters": make_side(10, 11),
        "away_batters": make_side(20, 21),
        "home_pitchers": make_side(12),
        "away_pitchers": make_side(22),
    } | changes


def make_profile(player_id: int, **changes) -> dict:
    return {
        "player_id": player_id,
        "active": True,
        "first_name": "Ansel",
        "last_name": "Brook",
        "current_team": "Otters",
        "field_position": "SS",
        "bat_side": "Left",
        "pitch_hand": "Right",
        "fetched_at": BASE_TIMESTAMP,
    } | changes


def make_game(game_id: int, game_date: date = DEFAULT_GAME_DATE, **changes) -> dict:
    return {
        "game_id": game_id,
        "home_team_id": 1,
        "away_team_id": 2,
        "home_score": 4,
        "away_score": 3,
        "game_type_id": 1,
        "game_date": game_date,
        "innings": 9,
        "venue_id": 7,
    } | changes


def games(count: int) -> list[dict]:
    """Build stored regular-season game rows with ids 1 to ``count``."""
    return [make_game(game_id) for game_id in range(1, count + 1)]


def make_log_line(
    player_id: int, game_id: int, game_date: date = DEFAULT_GAME_DATE, **changes
) -> dict:
    """Build a batting or pitching game log row. Unspecified stats are null."""
    context = {"team_id": 1, "opposing_team_id": 2, "is_home": 1}
    return {
        "player_id": player_id,
        "game_id": game_id,
        "game_date": game_date,
        **context,
    } | changes


def _to_arrow_table(ddl: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))


def make_df(table: Table | str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame whose schema comes from a table definition or a DDL string."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(table if isinstance(table, str) else table.ddl, rows)
    )


def write_file(path: Path, table: Table, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.ddl, rows), path)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    for table in INPUT_TABLES:
        write_file(
            data_dir / f"{file_name(table)}.parquet",
            table,
            rows_by_table.get(table.name, []),
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) of a small DataFrame as sorted tuples, or scalars if one is given."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    ordered = sorted(
        (tuple(row.values()) for row in records),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [value for (value,) in ordered] if len(columns) == 1 else ordered

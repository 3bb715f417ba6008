"""Schema definitions for every feed and stored table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

# Maximum lengths of stored string columns, in characters. The loads enforce them because Parquet does not.
TEAM_NAME_WIDTH = 50
VENUE_NAME_WIDTH = 100
NAME_PART_WIDTH = 50
PLAYER_NAME_WIDTH = 100
POSITION_WIDTH = 5


@dataclass(frozen=True)
class Table:
    """A table's schema (column name to Spark SQL type) and file layout.

    ``partition_by`` is the partition column: dates are partitioned by season, timestamps by month and other
    types by value. ``months_of`` is a date column that subpartitions each season by month, and ``bucket_by``
    is a key for further hash bucketing. ``sort_by`` orders the rows within each file. ``found_by`` is an ID
    column with Parquet Bloom filters, so point lookups can skip row groups even when their min/max range matches.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    partition_by: str | None = None
    months_of: str | None = None
    bucket_by: str | None = None
    sort_by: Sequence[str] = ()
    found_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def with_columns(self, **added: str) -> Table:
        return replace(self, columns={**self.columns, **added})


class LineField(NamedTuple):
    """A box score line field: its names in the landed JSON, feed and log, and its data type in the log."""

    json: str
    feed: str
    log: str
    kind: str

    @property
    def is_stat(self) -> bool:
        """Whether the field arrives as a string and is stored as a number."""
        return self.kind in ("int", "double")

    @property
    def feed_kind(self) -> str:
        return "string" if self.is_stat else self.kind


# Batting and pitching line fields, in log column order.
BATTER_FIELDS = (
    LineField("personId", "person_id", "player_id", "bigint"),
    LineField("position", "field_position", "field_position", "string"),
    LineField("battingOrder", "batting_order", "batting_order", "int"),
    LineField("ab", "ab", "ab", "int"),
    LineField("r", "r", "runs", "int"),
    LineField("h", "h", "hits", "int"),
    LineField("doubles", "doubles", "doubles", "int"),
    LineField("triples", "triples", "triples", "int"),
    LineField("hr", "hr", "hr", "int"),
    LineField("rbi", "rbi", "rbi", "int"),
    LineField("sb", "sb", "sb", "int"),
    LineField("bb", "bb", "bb", "int"),
    LineField("k", "k", "k", "int"),
    LineField("lob", "lob", "lob", "int"),
    LineField("avg", "bat_avg", "bat_avg", "double"),
    LineField("obp", "obp", "obp", "double"),
    LineField("slg", "slg", "slg", "double"),
    LineField("ops", "ops", "ops", "double"),
)

PITCHER_FIELDS = (
    LineField("personId", "person_id", "player_id", "bigint"),
    LineField("ip", "ip", "ip", "double"),
    LineField("h", "h", "hits", "int"),
    LineField("r", "r", "runs", "int"),
    LineField("er", "er", "earned_runs", "int"),
    LineField("bb", "bb", "bb", "int"),
    LineField("k", "k", "k", "int"),
    LineField("hr", "hr", "hr", "int"),
    LineField("era", "era", "era", "double"),
    LineField("p", "p", "pitches", "int"),
    LineField("s", "s", "strikes", "int"),
)


def columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    """Declare several columns with the same data type."""
    return dict.fromkeys(names, data_type)


def _side_array_type(fields: Sequence[LineField]) -> str:
    return (
        "array<struct<"
        + ", ".join(f"{field.feed}: {field.feed_kind}" for field in fields)
        + ">>"
    )


SCHEDULE_FEED = Table(
    "schedule_feed",
    {
        "game_id": "bigint",
        **columns_of_type("string", "game_date", "game_type", "away_name", "home_name"),
        **columns_of_type("bigint", "away_id", "home_id"),
        **columns_of_type("string", "away_score", "home_score", "current_inning"),
        "venue_id": "bigint",
        "venue_name": "string",
        "fetched_at": "timestamp",
    },
    partition_by="fetched_at",
    sort_by=("game_id",),
    found_by="game_id",
)

# The schedule as stored by ingestion: partitioned and sorted by ``game_day``, the parsed ``game_date``.
DATED_SCHEDULE = replace(
    SCHEDULE_FEED.with_columns(game_day="date"),
    partition_by="game_day",
    months_of="game_day",
    sort_by=("game_day", "game_id"),
)

BOXSCORE_FEED = Table(
    "boxscore_feed",
    {
        "game_id": "bigint",
        "fetched_at": "timestamp",
        **columns_of_type(
            _side_array_type(BATTER_FIELDS), "home_batters", "away_batters"
        ),
        **columns_of_type(
            _side_array_type(PITCHER_FIELDS), "home_pitchers", "away_pitchers"
        ),
    },
    partition_by="fetched_at",
    sort_by=("game_id",),
    found_by="game_id",
)

PROFILE_FEED = Table(
    "profile_feed",
    {
        "player_id": "bigint",
        "active": "boolean",
        **columns_of_type(
            "string", "first_name", "last_name", "current_team", "field_position"
        ),
        **columns_of_type("string", "bat_side", "pitch_hand"),
        "fetched_at": "timestamp",
    },
    partition_by="fetched_at",
    sort_by=("player_id",),
)


class Feed(NamedTuple):
    """A feed's name in the landing folder, its table, and the ID column of the fetched entity."""

    name: str
    table: Table
    id_column: str


SCHEDULE = Feed("schedule", SCHEDULE_FEED, "game_id")
BOXSCORE = Feed("boxscore", BOXSCORE_FEED, "game_id")
PROFILE = Feed("profile", PROFILE_FEED, "player_id")
FEEDS = (SCHEDULE, BOXSCORE, PROFILE)

LANDED_LINES = Table(
    "landed_lines",
    {"line_id": "bigint", **columns_of_type("string", "feed", "file_name", "payload")},
)

SCHEDULE_STATUS = Table(
    "schedule_status",
    {"game_id": "bigint", "fetched_at": "timestamp", "status": "string"},
)

REFRESH_REQUESTS = Table(
    "refresh_requests",
    {
        "request_id": "bigint",
        "player_id": "bigint",
        "season": "int",
        "requested_at": "timestamp",
    },
)

DIM_GAME_TYPES = Table(
    "dim_game_types",
    {"game_type_id": "int", "game_type": "string"},
    key=("game_type_id",),
)

DIM_GAMES = Table(
    "dim_games",
    {
        **columns_of_type("bigint", "game_id", "home_team_id", "away_team_id"),
        **columns_of_type("int", "home_score", "away_score", "game_type_id"),
        "game_date": "date",
        "innings": "int",
        "venue_id": "bigint",
    },
    key=("game_id",),
    partition_by="game_date",
    months_of="game_date",
    sort_by=("game_id",),
    found_by="game_id",
)

DIM_TEAMS = Table(
    "dim_teams",
    {"team_id": "bigint", "team_name": "string", "modified": "date"},
    key=("team_id",),
    bucket_by="team_id",
)

DIM_VENUES = Table(
    "dim_venues",
    {"venue_id": "bigint", "venue_name": "string"},
    key=("venue_id",),
    bucket_by="venue_id",
)

DIM_PLAYERS = Table(
    "dim_players",
    {
        "player_id": "bigint",
        **columns_of_type(
            "string", "player_name", "player_name_first", "player_name_last"
        ),
        "current_team_id": "bigint",
        **columns_of_type("string", "field_position", "bat_hand", "throw_hand"),
        "is_active": "int",
    },
    key=("player_id",),
    bucket_by="player_id",
)


def _log_table(name: str, fields: Sequence[LineField]) -> Table:
    common_cols = {
        "player_id": "bigint",
        "game_date": "date",
        **columns_of_type("bigint", "game_id", "team_id", "opposing_team_id"),
        "is_home": "int",
    }
    return Table(
        name,
        common_cols | {field.log: field.kind for field in fields},
        key=("player_id", "game_id"),
        partition_by="game_date",
        months_of="game_date",
        sort_by=("player_id", "game_date", "game_id"),
    )


BATTING_LOG = _log_table("batting_log", BATTER_FIELDS)
PITCHING_LOG = _log_table("pitching_log", PITCHER_FIELDS)

# Counting stats that each fact table stores as season-to-date totals.
BATTING_TOTALS = (
    "ab",
    "runs",
    "hits",
    "doubles",
    "triples",
    "hr",
    "rbi",
    "sb",
    "bb",
    "k",
)
PITCHING_TOTALS = ("hits", "runs", "earned_runs", "bb", "k", "hr", "pitches", "strikes")


def _fact_table(name: str, measures: Mapping[str, str]) -> Table:
    return Table(
        name,
        {
            "player_id": "bigint",
            "season": "int",
            "game_date": "date",
            "games_played": "bigint",
            **measures,
        },
        key=("player_id", "game_date"),
        partition_by="season",
        months_of="game_date",
        bucket_by="player_id",
        sort_by=("player_id", "game_date"),
    )


BATTING_FACT = _fact_table(
    "batting_fact",
    columns_of_type("bigint", *BATTING_TOTALS)
    | columns_of_type("double", "bat_avg", "obp", "slg", "ops"),
)

PITCHING_FACT = _fact_table(
    "pitching_fact",
    {
        "ip": "double",
        **columns_of_type("bigint", *PITCHING_TOTALS),
        **columns_of_type("double", "era", "whip", "bb_percent", "k_percent"),
    },
)

# The latest fact row per player and season. A warehouse maintains these tables only on request.
BATTING_LATEST = replace(
    BATTING_FACT, name="batting_latest", key=("player_id", "season"), months_of=None
)
PITCHING_LATEST = replace(
    PITCHING_FACT, name="pitching_latest", key=("player_id", "season"), months_of=None
)

# Tables populated by the loads. The full warehouse also includes the game types and fact tables.
LOADED_TABLES = (
    DIM_GAMES,
    DIM_TEAMS,
    DIM_VENUES,
    DIM_PLAYERS,
    BATTING_LOG,
    PITCHING_LOG,
)
WAREHOUSE_TABLES = (DIM_GAME_TYPES, *LOADED_TABLES, BATTING_FACT, PITCHING_FACT)

# Records rejected by a load. Key columns that do not apply to the target table are null.
REJECTS = Table(
    "rejects",
    {
        "table_name": "string",
        **columns_of_type("bigint", "game_id", "player_id"),
        **columns_of_type("int", "is_home", "line_no"),
        "fetched_at": "timestamp",
        "reason": "string",
    },
    partition_by="table_name",
    sort_by=("game_id", "player_id"),
)

# Landed lines that could not be parsed as records of their feed.
QUARANTINE = Table(
    "quarantine",
    columns_of_type("string", "feed", "file_name", "payload"),
    partition_by="feed",
)

"""Define the box score arrays, fields and tables that batting and pitching each use in their shared transforms."""

from __future__ import annotations

from typing import NamedTuple

from scorebook import schemas
from scorebook.schemas import LineField, Table


class Role(NamedTuple):
    name: str
    home_list: str
    away_list: str
    fields: tuple[LineField, ...]
    log: Table
    fact: Table
    latest: Table
    totals: tuple[str, ...]


BATTING = Role(
    "batting",
    "home_batters",
    "away_batters",
    schemas.BATTER_FIELDS,
    schemas.BATTING_LOG,
    schemas.BATTING_FACT,
    schemas.BATTING_LATEST,
    schemas.BATTING_TOTALS,
)
PITCHING = Role(
    "pitching",
    "home_pitchers",
    "away_pitchers",
    schemas.PITCHER_FIELDS,
    schemas.PITCHING_LOG,
    schemas.PITCHING_FACT,
    schemas.PITCHING_LATEST,
    ("ip", *schemas.PITCHING_TOTALS),
)
ROLES = (BATTING, PITCHING)

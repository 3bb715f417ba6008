"""Map feed codes to warehouse codes. Matching is exact, and unknown codes map to null."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, replace, try_element_at

# Game type ids stored in the warehouse.
REGULAR_SEASON = 1
POSTSEASON = 2
SPRING_TRAINING = 4
GAME_TYPE_NAMES = {
    REGULAR_SEASON: "Regular Season",
    POSTSEASON: "Postseason",
    SPRING_TRAINING: "Spring Training",
}

# Maps the schedule feed's game type codes to ids.
GAME_TYPE_IDS = {
    "R": REGULAR_SEASON,
    "F": POSTSEASON,
    "D": POSTSEASON,
    "L": POSTSEASON,
    "W": POSTSEASON,
    "P": POSTSEASON,
    "S": SPRING_TRAINING,
}

# Maps the profile feed's batting or throwing handedness to a code.
HAND_CODES = {"Right": "R", "Left": "L", "Switch": "S"}

# Sentinel team id for a player whose team is unknown.
NO_TEAM = 0


def _map_values(column: Column | str, mapping: Mapping) -> Column:
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), column
    )


def game_type_id(type_code: Column | str) -> Column:
    return _map_values(type_code, GAME_TYPE_IDS)


def game_type_name(type_id: Column | str) -> Column:
    return _map_values(type_id, GAME_TYPE_NAMES)


def hand_code(handedness: Column | str) -> Column:
    return _map_values(handedness, HAND_CODES)


def clean_name(name: Column | str) -> Column:
    """Remove ASCII apostrophes from a player name, leaving it otherwise unchanged."""
    return replace(name, lit("'"))

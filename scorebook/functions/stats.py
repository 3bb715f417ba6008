"""Batting and pitching formulas that apply to both individual stat lines and aggregates.

The fact tables use custom formulas, which divide by plate appearances (at-bats plus walks) and sum innings
as plain decimals. The standard formulas follow baseball convention. A rate is null if any operand is
null or its denominator is 0.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    try_add,
    try_divide,
    try_multiply,
)

FULL_GAME_INNINGS = 9


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. Nulls are ignored, and the sum is null if there are no non-null values."""
    return [F.sum(column).alias(column) for column in columns]


def row_count(alias: str) -> Column:
    return count("*").alias(alias)


def all_not_null(*columns: str) -> Column:
    return reduce(and_, (col(column).isNotNull() for column in columns))


def as_long(column: str) -> Column:
    """Cast a count to a 64-bit integer so that arithmetic on extreme values cannot overflow."""
    return col(column).cast("bigint")


def plate_appearances() -> Column:
    return as_long("ab") + col("bb")


def extra_base_hits() -> Column:
    return as_long("doubles") + col("triples") + col("hr")


def total_bases() -> Column:
    return as_long("hits") + col("doubles") + 2 * as_long("triples") + 3 * as_long("hr")


def batting_average(hits: str = "hits", ab: str = "ab", bb: str = "bb") -> Column:
    return try_divide(hits, as_long(ab) + col(bb))


def custom_batting_rates() -> dict[str, Column]:
    """Return the rates for the batting fact table, where on-base percentage equals batting average."""
    average = batting_average()
    slugging = try_divide(total_bases(), plate_appearances())
    return {
        "bat_avg": average,
        "obp": average,
        "slg": slugging,
        "ops": average + slugging,
    }


def standard_batting_rates() -> dict[str, Column]:
    """Return the conventional rates. ``obp`` omits hit-by-pitches and sacrifice flies, which the logs do not record."""
    on_base = try_divide(as_long("hits") + col("bb"), plate_appearances())
    slugging = try_divide(total_bases(), "ab")
    return {
        "bat_avg": try_divide("hits", "ab"),
        "obp": on_base,
        "slg": slugging,
        "ops": on_base + slugging,
    }


def ip_tenths() -> Column:
    """Convert innings pitched to whole tenths so that sums are exact regardless of row order."""
    return col("ip") * 10


def ip_from_tenths() -> Column:
    return col("ip_tenths") / 10


def outs() -> Column:
    """Convert innings pitched to outs. In box score notation, 5.2 means five innings and two outs, or 17 outs."""
    innings = floor("ip")
    return try_add(
        try_multiply(innings, lit(3)), floor((col("ip") - innings) * 10 + 0.5)
    )


def earned_run_average() -> Column:
    return try_divide(9 * as_long("earned_runs"), "ip")


def pitching_rates() -> dict[str, Column]:
    """Return pitching rates based on ``ip``. Despite their names, ``bb_percent`` and ``k_percent`` are per inning."""
    return {
        "era": earned_run_average(),
        "whip": try_divide(as_long("bb") + col("hits"), "ip"),
        "bb_percent": try_divide("bb", "ip"),
        "k_percent": try_divide("k", "ip"),
    }

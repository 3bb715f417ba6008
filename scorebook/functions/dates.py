"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    unix_seconds,
    weekday,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000


def season_of(day: Column | str = "game_date") -> Column:
    """Return a date's season: its calendar year, which includes spring training and the postseason."""
    return year(day).alias("season")


def in_season(season: int, day: str = "game_date") -> Column:
    """Build a date range filter for a season. Unlike ``year(day)``, it supports Parquet predicate pushdown."""
    if not MINYEAR <= season <= MAXYEAR:
        return lit(False)
    return col(day).between(date(season, 1, 1), date(season, 12, 31))


def months_spanned(start_date: date, end_date: date) -> dict[str, list[int]]:
    """Return the ``season`` and ``month`` (1-12) values covered by an inclusive date range."""
    start_month, end_month = (
        12 * day.year + day.month - 1 for day in (start_date, end_date)
    )
    months = sorted(month % 12 + 1 for month in range(start_month, end_month + 1)[:12])
    return {"season": [*range(start_date.year, end_date.year + 1)], "month": months}


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole intervals of ``seconds`` between the epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC month as a YYYYMM integer, such as 202507."""
    day = utc_date(timestamp)
    return year(day) * 100 + F.month(day)


def week_end(day: Column | str) -> Column:
    """Return the first Sunday on or after a date."""
    return date_add(day, 6 - weekday(day))


def explode_date_range(start_date: Column, end_date: Column, step: int = 1) -> Column:
    """Generate one row every ``step`` days from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(start_date, end_date, make_dt_interval(lit(step))))

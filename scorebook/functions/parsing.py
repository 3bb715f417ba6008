"""Parse feed strings into numbers and dates. Malformed values become null, never 0 or an error.

A plain cast is too permissive: it accepts ``NaN``, ``1e3``, tabs, and ``2025-7`` as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

COUNT_PATTERN = r"^[+-]?[0-9]{1,9}\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]{1,18}|(?=.{2,19}\z)[0-9]*\.[0-9]*)\z"
DATE_FRAGMENT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_PATTERN = rf"^{DATE_FRAGMENT}\z"
UTC_TIME_PATTERN = rf"^{DATE_FRAGMENT}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]+)?(?:Z|\+00(?::?00)?)\z"

_PATTERNS = {"int": COUNT_PATTERN, "double": DECIMAL_PATTERN, "date": DATE_PATTERN}


def parse_as(text: Column | str, data_type: str) -> Column:
    """Trim surrounding spaces and parse the string as an ``int``, ``double`` or ``date``."""
    trimmed = trim(text)
    return when(trimmed.rlike(_PATTERNS[data_type]), trimmed.try_cast(data_type))


def read_count(text: Column | str) -> Column:
    """Parse an integer with an optional sign and one to nine digits."""
    return parse_as(text, "int")


def read_date(text: Column | str) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return parse_as(text, "date")


def read_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp that is explicitly marked as UTC."""
    return when(text.rlike(UTC_TIME_PATTERN), text.try_cast("timestamp"))


def is_blank(text: Column | str) -> Column:
    return trim(text) == ""

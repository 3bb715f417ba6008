"""Derive a row's rejection reasons from named violation conditions. A null condition is treated as false."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, length, when


def first_violation(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first violated rule, or null if the row is valid."""
    return coalesce(*(when(is_violated, name) for name, is_violated in rules.items()))


def all_violations(rules: Mapping[str, Column]) -> Column:
    """Return the names of all violated rules as an array."""
    return array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )


def longer_than(text: Column | str, max_length: int) -> Column:
    return length(text) > max_length

"""Keep one row per key. These are aggregations, so a hot key shrinks to a row in every map task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, struct


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep each key's row with the greatest ``order`` values, nulls ranking lowest."""
    others = [name for name in rows.columns if name not in keys]
    winners = rows.groupBy(*keys).agg(
        max_by(struct(*others), struct(*order)).alias("winner")
    )
    return winners.select(*keys, "winner.*")


def get_latest_fetch(feed: DataFrame, id_column: str) -> DataFrame:
    """Keep the most recently fetched record of each game or player.

    Records of one fetch are copies, so each column can be picked alone, and unused ones are never read.
    """
    latest = (
        f"max_by(`{name}`, fetched_at) AS `{name}`"
        for name in feed.columns
        if name != id_column
    )
    return feed.groupBy(id_column).agg(*map(expr, latest))

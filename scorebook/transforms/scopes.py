"""Track the player-seasons a job processes, with statistics computed once for partition pruning and data skipping."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, expr, lit

from scorebook.functions.dates import season_of
from scorebook.operators.joins import (
    KeySet,
    isin_ids,
    collect_lowest_rows,
    lookup,
    prefilter_if_large,
)
from scorebook.transforms.facts import PLAYER_SEASON_KEY


def _start_month(df: DataFrame) -> Column:
    return array(
        "season", F.month("game_date") if "game_date" in df.columns else lit(1)
    )


def _make_date_sql(season: int, month: int, day: int = 1) -> str:
    return f"make_date({season:d}, {month:d}, {day:d})"


@dataclass(frozen=True, eq=False)
class PlayerSeasonScope:
    """A set of distinct player-seasons. An optional ``game_date`` column in ``rows`` gives each one's start date.

    ``starts`` holds the sorted, distinct (season, month) pairs in which they start.
    """

    rows: DataFrame
    players: KeySet
    starts: list[tuple[int, int]]

    @staticmethod
    def measures(df: DataFrame) -> tuple[Column, ...]:
        """Return the aggregates required by ``from_measures``. Their size is bounded by the number of months."""
        return collect_set(_start_month(df)), *KeySet.measures("player_id")

    @classmethod
    def from_measures(
        cls, df: DataFrame, starts: list[list[int]], *player_id_stats: int | None
    ) -> PlayerSeasonScope:
        return cls(
            df,
            KeySet(df.select("player_id"), *player_id_stats),
            sorted(map(tuple, starts)),
        )

    @classmethod
    def of(cls, df: DataFrame) -> PlayerSeasonScope:
        return cls.from_measures(df, *df.agg(*cls.measures(df)).first())

    @property
    def onward(self) -> str | None:
        """The name of the start date column, or None if the scope covers whole seasons."""
        return "game_date" if "game_date" in self.rows.columns else None

    @property
    def partitions(self) -> dict[str, list[int]]:
        """The season and month partitions that may contain rows in scope."""
        first_month = min((month for _, month in self.starts), default=1)
        month_partitions = (
            {"month": [*range(first_month, 13)]} if first_month > 1 else {}
        )
        return {
            "season": sorted({season for season, _ in self.starts})
        } | month_partitions

    def whole_seasons(self) -> PlayerSeasonScope:
        starts = [(season, 1) for season in self.partitions["season"]]
        return (
            PlayerSeasonScope(
                self.rows.select(*PLAYER_SEASON_KEY), self.players, starts
            )
            if self.onward
            else self
        )

    @cached_property
    def may_hold(self) -> Column:
        """A pushdown predicate on ``player_id`` and ``game_date`` that matches a superset of the rows in scope.

        Logs and facts are sorted by player, so a short ID list enables Parquet page skipping. Large scopes list only
        players who start before the rest, so a late-arriving game causes a rescan of past months for its players only.
        """
        if self.players.are_few:
            return self.players.may_hold
        if len(self.starts) == 1:
            return lit(True)
        *earliest_rows, (cutoff, _) = collect_lowest_rows(
            self.rows.select(_start_month(self.rows).alias("start"), "player_id")
        )
        early_player_ids = (
            player_id for start, player_id in earliest_rows if start < cutoff
        )
        return expr(f"game_date >= {_make_date_sql(*cutoff)}") | isin_ids(
            "player_id", early_player_ids
        )

    def _narrow(self, df: DataFrame, date_predicate: str) -> DataFrame:
        scope_keys = self.rows.withColumnRenamed("game_date", "first_date")
        df = prefilter_if_large(
            df, self.rows.select(*PLAYER_SEASON_KEY), self.players.size
        )
        matched = lookup(df, scope_keys, PLAYER_SEASON_KEY, "inner", self.players.size)
        return (
            matched.filter(date_predicate).drop("first_date")
            if self.onward
            else matched
        )

    def lines(self, log: DataFrame) -> DataFrame:
        """Return the log lines in scope."""
        first_months = dict(reversed(self.starts))
        date_predicates = (
            f"game_date BETWEEN {_make_date_sql(*start)} AND {_make_date_sql(start[0], 12, 31)}"
            for start in first_months.items()
        )
        pruned = log.filter(" OR ".join(date_predicates) or "false").filter(
            self.may_hold
        )
        return self.rows_from(pruned.select("*", season_of())).drop("season")

    def rows_from(self, fact: DataFrame) -> DataFrame:
        """Return the fact rows in scope."""
        return self._narrow(fact, "game_date >= first_date")

    def rows_before(self, fact: DataFrame) -> DataFrame:
        """Return the fact rows for these player-seasons that precede their start dates."""
        return (
            self._narrow(fact, "game_date < first_date")
            if self.onward
            else fact.limit(0)
        )

    def overtaken_by(self, latest: DataFrame) -> DataFrame:
        """Return the scope rows whose player-season has a ``latest`` fact row on or after its start date."""
        last_dates = latest.selectExpr(*PLAYER_SEASON_KEY, "game_date AS last_date")
        joined = lookup(
            last_dates, self.rows, PLAYER_SEASON_KEY, "inner", self.players.size
        )
        return joined.filter("game_date <= last_date").drop("last_date")

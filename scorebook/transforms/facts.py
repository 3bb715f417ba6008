"""Build season-to-date facts from log lines, and provide the line filters shared with reports."""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from scorebook.functions.codes import REGULAR_SEASON
from scorebook.functions.dates import in_season, season_of
from scorebook.functions.stats import (
    custom_batting_rates,
    ip_from_tenths,
    ip_tenths,
    pitching_rates,
)
from scorebook.operators.joins import BROADCAST_ROWS, KeySet, lookup
from scorebook.operators.running import compute_season_to_date
from scorebook.schemas import (
    BATTING_FACT,
    BATTING_TOTALS,
    PITCHING_FACT,
    PITCHING_TOTALS,
)
from scorebook.transforms.roles import BATTING, Role

PLAYER_SEASON_KEY = ["player_id", "season"]


def filter_to_stored_games(log: DataFrame, games: DataFrame) -> DataFrame:
    """Keep the lines whose game is stored, and derive ``season`` from each line's own date.

    Loads store lines even when their game is rejected; those lines are excluded until the game is accepted.
    """
    return log.join(games.select("game_id"), "game_id", "left_semi").select(
        "*", season_of()
    )


def filter_to_stored_games_by_ids(
    lines: DataFrame, games: DataFrame, game_ids: KeySet
) -> DataFrame:
    """Like ``filter_to_stored_games`` for a small subset of a log, with precomputed statistics in ``game_ids``.

    The IDs act as a runtime filter on the games scan, and only matching games are broadcast, so neither side is
    shuffled regardless of table size. If there are too many IDs to broadcast, their range still prunes the scan.
    """
    if game_ids.size > BROADCAST_ROWS:
        return filter_to_stored_games(lines, game_ids.prune(games))
    stored_ids = game_ids.narrow(games.select("game_id"))
    return lookup(lines, stored_ids, "game_id", "left_semi", game_ids.size).select(
        "*", season_of()
    )


def with_game_type(log: DataFrame, games: DataFrame) -> DataFrame:
    """Keep the lines whose game is stored, adding ``game_type_id`` and ``season``."""
    return log.join(games.select("game_id", "game_type_id"), "game_id").select(
        "*", season_of()
    )


def filter_regular_season(games: DataFrame) -> DataFrame:
    return games.filter(col("game_type_id") == REGULAR_SEASON)


def filter_log(
    log: DataFrame, player_id: int | None = None, season: int | None = None
) -> DataFrame:
    """Filter a log by player, season or both, using predicates that can be pushed down."""
    if player_id is not None:
        log = log.filter(col("player_id") == player_id)
    return log if season is None else log.filter(in_season(season))


def get_player_seasons(log: DataFrame) -> DataFrame:
    """Return the player-season key of every line."""
    return log.select("player_id", season_of())


def get_requested_seasons(requests: DataFrame) -> DataFrame:
    """Return the distinct requested player-seasons, dropping null keys and years outside the valid date range."""
    return (
        requests.select(*PLAYER_SEASON_KEY)
        .dropna()
        .filter(col("season").between(MINYEAR, MAXYEAR))
        .distinct()
    )


def batting_fact(lines: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Compute season-to-date totals and custom rates per batter and date, continuing from ``earlier`` fact rows."""
    totals = compute_season_to_date(lines, ["player_id"], BATTING_TOTALS, earlier)
    return totals.withColumns(custom_batting_rates()).select(*BATTING_FACT.columns)


def pitching_fact(lines: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Like ``batting_fact`` for pitchers. Innings are summed as decimals, so 5.2 + 4.2 = 9.4."""
    lines, earlier = (
        None if df is None else df.withColumn("ip_tenths", ip_tenths())
        for df in (lines, earlier)
    )
    totals = compute_season_to_date(
        lines, ["player_id"], ["ip_tenths", *PITCHING_TOTALS], earlier
    )
    return (
        totals.withColumn("ip", ip_from_tenths())
        .withColumns(pitching_rates())
        .select(*PITCHING_FACT.columns)
    )


def build_fact_rows(
    lines: DataFrame, role: Role, earlier: DataFrame | None = None
) -> DataFrame:
    return (batting_fact if role is BATTING else pitching_fact)(lines, earlier)


def get_latest_fact_rows(fact: DataFrame) -> DataFrame:
    """Return the latest row per player-season. Dates are unique per key, so per-column ``max_by`` avoids a sort."""
    latest_exprs = (
        f"max_by({name}, game_date) AS {name}"
        for name in fact.columns
        if name not in PLAYER_SEASON_KEY
    )
    return fact.groupBy(*PLAYER_SEASON_KEY).agg(*map(expr, latest_exprs))


def get_latest_computed_rows(fact: DataFrame, role: Role) -> DataFrame:
    """Like ``get_latest_fact_rows`` for ``build_fact_rows`` output. Shuffles only totals, then recomputes rates."""
    rates = custom_batting_rates() if role is BATTING else pitching_rates()
    latest_first_window = Window.partitionBy(*PLAYER_SEASON_KEY).orderBy(
        desc("game_date")
    )
    totals = (
        fact.drop(*rates)
        .withColumn("place", row_number().over(latest_first_window))
        .filter("place = 1")
    )
    return totals.withColumns(rates).select(*role.fact.columns)

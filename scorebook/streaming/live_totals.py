"""Maintain live season batting totals. Each newer box score supersedes the earlier stats for its game."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from scorebook.functions.dates import season_of
from scorebook.functions.stats import sum_columns
from scorebook.operators.execution import cached, measured, run_concurrently
from scorebook.operators.joins import KeySet, lookup, union_all
from scorebook.schemas import BOXSCORE_FEED, SCHEDULE_FEED, Table, columns_of_type
from scorebook.sources.tables import read_tables, create_scratch_warehouse
from scorebook.sources.warehouse import Transaction, Snapshot, Warehouse
from scorebook.streaming.replay import BATCHES, replay
from scorebook.streaming.sinks import start_changes
from scorebook.transforms.facts import PLAYER_SEASON_KEY
from scorebook.transforms.games import get_latest_games, filter_valid
from scorebook.transforms.lines import (
    FETCH_KEY,
    deduplicate_player_lines,
    get_latest_boxscores,
    select_role_columns,
    parse_lines,
)
from scorebook.transforms.roles import BATTING

STATS = ("ab", "hits", "hr", "bb", "k")

BATCHES_BETWEEN_SUMS = 100

# A batch touches players in every folder, so it appends signed deltas instead of rewriting their totals.
LIVE_CHANGES = Table(
    "live_batting_changes",
    {
        "player_id": "bigint",
        "season": "int",
        **columns_of_type("bigint", "games_played", *STATS),
    },
    partition_by="season",
)

# The stat lines currently included in the totals, stored so that they can be retracted. Each game also has a
# sentinel row with a null player_id, which records the fetch time even if the box score has no lines.
LIVE_LINES = Table(
    "live_batting_lines",
    {
        "game_id": "bigint",
        "fetched_at": "timestamp",
        "player_id": "bigint",
        **columns_of_type("int", "season", *STATS),
    },
    partition_by="fetched_at",
    sort_by=("game_id",),
)


def live_totals(snapshot: Snapshot) -> DataFrame:
    """Sum the deltas into season totals per batter, excluding player-seasons with no games played."""
    totals = (
        snapshot.read(LIVE_CHANGES)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(*sum_columns("games_played", *STATS))
    )
    return totals.filter("games_played > 0")


def _append_deltas(txn: Transaction, deltas: DataFrame) -> None:
    """Append a batch's deltas, compacting the table into totals every ``BATCHES_BETWEEN_SUMS`` batches."""
    txn.append(LIVE_CHANGES, deltas)
    batch_count = txn.marks[f"{LIVE_CHANGES.name}:batches"] = (
        txn.marks.get(f"{LIVE_CHANGES.name}:batches", 0) + 1
    )
    if batch_count % BATCHES_BETWEEN_SUMS == 0:
        txn.replace(LIVE_CHANGES, live_totals(txn))


def _to_signed_deltas(lines: DataFrame, sign: int) -> DataFrame:
    """Convert stat lines to deltas that add (1) or retract (-1) them. Unparseable counts are treated as 0."""
    signed_stats = ((sign * zeroifnull(name)).alias(name) for name in STATS)
    return lines.dropna(subset="player_id").select(
        *PLAYER_SEASON_KEY, lit(sign).alias("games_played"), *signed_stats
    )


def _replace_games(
    txn: Transaction, boxscores: DataFrame, stored_lines: DataFrame
) -> None:
    """Retract the games' stored lines from the totals, and add the lines from their new box scores."""
    game_ids = boxscores.select("game_id")
    retractions = _to_signed_deltas(
        lookup(stored_lines, game_ids, "game_id", "left_semi"), -1
    )
    batting_lines = deduplicate_player_lines(
        parse_lines(boxscores.select("*", season_of()), BATTING)
    )
    with cached(
        union_all(
            [batting_lines.select(*LIVE_LINES.columns), boxscores.select(*FETCH_KEY)]
        )
    ) as new_lines:
        deltas = (
            _to_signed_deltas(new_lines, 1)
            .union(retractions)
            .groupBy(*PLAYER_SEASON_KEY)
            .agg(*sum_columns("games_played", *STATS))
        )
        run_concurrently(
            txn.spark,
            lambda: txn.replace_scope(LIVE_LINES, game_ids, new_lines),
            lambda: _append_deltas(txn, deltas),
        )


def apply_boxscores(
    txn: Transaction, boxscores: DataFrame, schedule: DataFrame
) -> None:
    """Apply the latest box score for each valid game in a batch, unless it or a newer one was already applied."""
    game_ids = KeySet.of(boxscores, "game_id")
    latest_df = get_latest_boxscores(
        select_role_columns(boxscores, BATTING),
        filter_valid(get_latest_games(game_ids.narrow(schedule))),
    )
    stored_lines = game_ids.narrow(txn.read(LIVE_LINES))
    stored_times = stored_lines.filter("player_id IS NULL").selectExpr(
        "game_id", "fetched_at AS stored_at"
    )
    is_newer = "stored_at IS NULL OR stored_at < fetched_at"
    with measured(
        latest_df.join(stored_times, "game_id", "left").filter(is_newer), F.count("*")
    ) as (updates, count):
        if count:
            _replace_games(txn, updates, stored_lines)


def start_live_totals(
    boxscores: DataFrame,
    schedule: Callable[[], DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start updating the totals from a stream of box scores. ``schedule`` is called once per batch."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        apply_boxscores(txn, batch_df, schedule())

    return start_changes(boxscores, warehouse, "live_totals", process_batch, every)


def stream_live_batting_totals(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Replay the box score feed and return the resulting batting totals."""
    schedule, boxscores = read_tables(spark, data_dir, SCHEDULE_FEED, BOXSCORE_FEED)
    warehouse = create_scratch_warehouse(spark, data_dir)
    batting_boxscores = boxscores.drop("home_pitchers", "away_pitchers")
    start_live_totals(
        replay(batting_boxscores, batches), lambda: schedule, warehouse
    ).awaitTermination()
    return live_totals(warehouse.snapshot())

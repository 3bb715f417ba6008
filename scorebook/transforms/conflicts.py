"""Resolve conflicts between incoming lines and a log that is unique on game and player.

There are three policies. ``validate_sides`` is used by the loads: each side is accepted or rejected as a unit, and
stored lines are never modified. ``find_missing_lines`` returns individual lines missing from the log.
``diff_log_lines`` treats the box score as the source of truth. All take box scores with game context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    lit,
    size,
    struct,
    when,
)

from scorebook.functions.rules import first_violation
from scorebook.operators.joins import broadcast_if_small, lookup, union_all
from scorebook.operators.partitions import has_small_input
from scorebook.operators.running import before
from scorebook.sources.scratch import checkpoint, make_loop_checkpointer
from scorebook.transforms.games import filter_by_games, filter_valid
from scorebook.transforms.lines import (
    FETCH_KEY,
    deduplicate_player_lines,
    line_reject_reason,
    build_log_lines,
    explode_sides,
    estimate_boxscore_partitions,
    without_header,
)
from scorebook.transforms.roles import Role

LINE_KEY = ["game_id", "player_id"]

# Maximum number of fetches per game in a batch that are replayed sequentially in a single task.
MAX_SEQUENTIAL_FETCHES = 32


def _valid_player_ids(side_col: str, role: Role) -> Column:
    """Return the player IDs of a side's valid lines."""
    return F.filter(
        without_header(col(side_col)),
        lambda line: line_reject_reason(line, role).isNull(),
    )["person_id"]


def _has_duplicate_player(roster_col: str) -> Column:
    return size(array_distinct(roster_col)) < size(roster_col)


def _get_candidate_keys(boxscores: DataFrame, role: Role) -> DataFrame:
    """Return the log keys each side would insert, excluding sides with a duplicate player."""
    rosters = explode_sides(boxscores, role).withColumn(
        "roster", _valid_player_ids("side", role)
    )
    return rosters.select(
        *FETCH_KEY,
        "is_home",
        size("roster").alias("roster_size"),
        explode(when(~_has_duplicate_player("roster"), col("roster"))).alias(
            "player_id"
        ),
    )


def _get_conflicting_fetches(conflicting_keys: DataFrame) -> DataFrame:
    """Return one row per fetch with a key conflict, flagging which sides are blocked."""
    return conflicting_keys.groupBy(*FETCH_KEY).agg(
        (F.max("is_home") == 1).alias("home_blocked"),
        (F.min("is_home") == 0).alias("away_blocked"),
    )


def _with_conflict_flags(
    boxscores: DataFrame, role: Role, conflicts: DataFrame
) -> DataFrame:
    """Add each side's roster and blocked flag. For large inputs, count conflicts so a broadcast can avoid a shuffle."""
    if not has_small_input(boxscores):
        conflicts = checkpoint(conflicts)
        conflicts = broadcast_if_small(conflicts, conflicts.count())
    return (
        boxscores.join(conflicts, list(FETCH_KEY), "left")
        .fillna(False, ["home_blocked", "away_blocked"])
        .withColumns(
            {
                "home_roster": _valid_player_ids(role.home_list, role),
                "away_roster": _valid_player_ids(role.away_list, role),
            }
        )
    )


def _with_reject_reasons(boxscores: DataFrame, role: Role) -> DataFrame:
    """Return each line with its reject reason. Sides are validated before exploding to avoid shuffling lines."""
    home_rules = {
        "repeated_player": _has_duplicate_player("home_roster"),
        "already_stored": col("home_blocked"),
    }
    away_rules = {
        "repeated_player": _has_duplicate_player("away_roster"),
        "already_stored": col("away_blocked"),
        "on_both_sides": col("home_reason").isNull()
        & arrays_overlap("home_roster", "away_roster"),
    }
    validated = boxscores.withColumn("home_reason", first_violation(home_rules))
    validated = validated.withColumn("away_reason", first_violation(away_rules))
    side_reason = when(col("is_home") == 1, col("home_reason")).otherwise(
        col("away_reason")
    )
    return build_log_lines(validated, role).select(
        *role.log.columns,
        "fetched_at",
        "line_no",
        coalesce("reason", side_reason).alias("reason"),
    )


def _flag_log_conflicts(boxscores: DataFrame, role: Role, log: DataFrame) -> DataFrame:
    return _with_conflict_flags(
        boxscores,
        role,
        _get_conflicting_fetches(
            _get_candidate_keys(boxscores, role).join(log.select(*LINE_KEY), LINE_KEY)
        ),
    )


def validate_sides(boxscores: DataFrame, role: Role, log: DataFrame) -> DataFrame:
    """Return every line with its reject ``reason``, or null if it can be appended. Expects one box score per game.

    Invalid lines are rejected individually. The rest of a side is rejected as a unit if a player is duplicated or
    already logged for the game. Home is validated first, so an away side cannot overlap an accepted home side.
    ``log`` only needs to contain the lines for these games.
    """
    return _with_reject_reasons(_flag_log_conflicts(boxscores, role, log), role)


def validate_few_fetches(boxscores: DataFrame, role: Role, log: DataFrame) -> DataFrame:
    """Like ``validate_sides`` for up to ``MAX_SEQUENTIAL_FETCHES`` distinct fetches per game, as if loaded in order."""
    empty_roster = array().cast("array<bigint>")

    def get_candidate_ids(side: str) -> Column:
        roster_col = f"{side}_roster"
        return when(
            col(f"{side}_blocked") | _has_duplicate_player(roster_col), empty_roster
        ).otherwise(col(roster_col))

    def append_if_disjoint(acc: Column, roster: Column) -> Column:
        return when(arrays_overlap(acc, roster), acc).otherwise(concat(acc, roster))

    preceding_window = before(Window.partitionBy("game_id").orderBy("fetched_at"))
    fetches = _flag_log_conflicts(boxscores, role, log)
    fetches = fetches.withColumn(
        "earlier",
        collect_list(array(get_candidate_ids("home"), get_candidate_ids("away"))).over(
            preceding_window
        ),
    )
    fetches = fetches.withColumn(
        "taken", aggregate(flatten("earlier"), empty_roster, append_if_disjoint)
    )
    conflict_flags = {
        f"{side}_blocked": col(f"{side}_blocked")
        | arrays_overlap("taken", f"{side}_roster")
        for side in ("home", "away")
    }
    fetches = fetches.withColumns(conflict_flags)
    if not has_small_input(boxscores):
        # Join the flags back so that the window shuffles only the rosters, not the full lines.
        conflicts = fetches.filter("home_blocked OR away_blocked").select(
            *FETCH_KEY, *conflict_flags
        )
        fetches = _with_conflict_flags(boxscores, role, conflicts)
    return _with_reject_reasons(fetches, role)


def validate_many_fetches(
    boxscores: DataFrame, role: Role, log: DataFrame
) -> DataFrame:
    """Like ``validate_few_fetches`` for any number of fetches, as in a retry storm.

    Each iteration accepts the sides that are the earliest candidate for all their players and rejects any side
    that shares a player with them. This converges to the sequential result, usually in two iterations,
    without collecting all of a game's fetches in one task.
    """
    side_window = Window.partitionBy(*FETCH_KEY, "is_home")
    checkpoint_iteration = make_loop_checkpointer()

    def resolve_conflicts(candidates: DataFrame, accepted_keys: DataFrame) -> DataFrame:
        """Set ``lost`` per side: true if the log or an earlier fetch owns a key, else false; null if none match."""
        accepted_earlier = col("taken_at").isNull() | (
            col("taken_at") < col("fetched_at")
        )
        joined = lookup(
            candidates, accepted_keys.withColumn("taken", lit(True)), LINE_KEY
        )
        return checkpoint_iteration(
            joined.select(
                *candidates.columns,
                F.max(when(joined.taken, accepted_earlier))
                .over(side_window)
                .alias("lost"),
            )
        )

    existing_keys = log.select(*LINE_KEY, lit(None).cast("timestamp").alias("taken_at"))
    iterations = [
        resolve_conflicts(_get_candidate_keys(boxscores, role), existing_keys)
    ]
    while not (
        unresolved := iterations[-1].filter(col("lost").isNull()).drop("lost")
    ).isEmpty():
        earliest = F.min(
            struct("fetched_at", -col("is_home"), "is_home", "roster_size")
        )
        earliest_per_key = (
            unresolved.groupBy(*LINE_KEY)
            .agg(earliest.alias("first"))
            .select(*LINE_KEY, "first.*")
        )
        accepted = earliest_per_key.withColumn(
            "firsts", count("*").over(side_window)
        ).filter("firsts = roster_size")
        iterations.append(
            resolve_conflicts(
                unresolved,
                accepted.select(*LINE_KEY, col("fetched_at").alias("taken_at")),
            )
        )
    return _with_reject_reasons(
        _with_conflict_flags(
            boxscores,
            role,
            _get_conflicting_fetches(union_all(iterations).filter("lost")),
        ),
        role,
    )


def _get_incoming_lines(boxscores: DataFrame, role: Role) -> DataFrame:
    return deduplicate_player_lines(
        filter_valid(build_log_lines(boxscores, role))
    ).select(*role.log.columns)


def find_missing_lines(boxscores: DataFrame, role: Role, log: DataFrame) -> DataFrame:
    """Return the first valid line for each game and player missing from the log.

    Large inputs are repartitioned based on the box score count, so partition size stays bounded as the feed grows.
    """
    lines, existing_keys = filter_valid(
        build_log_lines(boxscores, role)
    ), filter_by_games(log.select(*LINE_KEY), boxscores)
    if not has_small_input(boxscores):
        num_partitions = estimate_boxscore_partitions(boxscores)
        lines, existing_keys = (
            df.repartition(num_partitions, *LINE_KEY) for df in (lines, existing_keys)
        )
    return (
        deduplicate_player_lines(lines)
        .join(existing_keys, LINE_KEY, "left_anti")
        .select(*role.log.columns)
    )


def diff_log_lines(boxscores: DataFrame, role: Role, log: DataFrame) -> DataFrame:
    """Diff the log against one box score per game, returning rows with an ``action``: 'insert', 'update' or 'delete'.

    A stored line is deleted only if its side still has incoming lines, so an empty list deletes nothing. ``old``
    holds the stored line, if any. ``log`` only needs to contain the lines for these games.
    """
    line_struct = struct(*role.log.columns)
    incoming = _get_incoming_lines(boxscores, role)
    incoming_sides = incoming.select("game_id", "is_home").distinct()
    joined = incoming.select(*LINE_KEY, line_struct.alias("new")).join(
        log.select(*LINE_KEY, line_struct.alias("old")), LINE_KEY, "full"
    )
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    changes = (
        joined.filter(~col("new").eqNullSafe(col("old")))
        .select(coalesce("new", "old").alias("line"), action.alias("action"), "old")
        .select("line.*", "action", "old")
    )
    return lookup(changes, incoming_sides, ["game_id", "is_home"], "left_semi").select(
        *changes.columns
    )

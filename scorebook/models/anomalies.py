"""Detect valid but statistically unlikely stat lines, such as typos and lines attributed to the wrong player."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    greatest,
    lit,
    posexplode,
    sqrt,
    try_divide,
    zeroifnull,
)

from scorebook.audits.consistency import line_violation_rules
from scorebook.functions.rules import first_violation
from scorebook.operators.joins import lookup, union_all
from scorebook.operators.latest import greatest_per_key
from scorebook.operators.ranking import with_rank
from scorebook.schemas import BATTING_LOG, DIM_GAMES, PITCHING_LOG
from scorebook.sources.scratch import checkpoint, materialize
from scorebook.sources.tables import read_tables
from scorebook.transforms.roles import BATTING, PITCHING, Role

# Number of league-average lines added to each player's history as a prior, so new players can be scored too.
PRIOR_LINES = 1

# Variance floor on the square-root scale, equal to the variance of pure Poisson noise.
NOISE_VARIANCE = 0.25

# Offset for the Anscombe transform, sqrt(count + offset), which stabilizes variance across small and large counts.
ANSCOMBE_OFFSET = 0.375


def get_monitored_stats(role: Role) -> list[str]:
    """Return counting stats and innings. Batting order and upstream season rates do not measure game performance."""
    counts = [
        field.log for field in role.fields if field.kind == "int" or field.log == "ip"
    ]
    return [name for name in counts if name != "batting_order"]


def _compute_player_baselines(lines: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Compute each player's count, sum and sum of squares of the transformed values, as arrays indexed by stat."""
    transformed = [sqrt(col(stat) + ANSCOMBE_OFFSET) for stat in stats]
    return lines.groupBy("player_id").agg(
        array(*map(count, transformed)).alias("count"),
        array(*map(F.sum, transformed)).alias("total"),
        array(*(F.sum(value * value) for value in transformed)).alias("squares"),
    )


def _compute_league_means(baselines: DataFrame, stat_count: int) -> Row:
    """Compute the league-wide per-line means of ``total`` and ``squares``, as lists indexed by stat."""

    def mean_per_stat(name: str) -> Column:
        ratios = (
            try_divide(F.sum(baselines[name][i]), F.sum(baselines["count"][i]))
            for i in range(stat_count)
        )
        return array(*map(zeroifnull, ratios)).alias(name)

    return baselines.agg(mean_per_stat("total"), mean_per_stat("squares")).first()


def compute_line_z_scores(log: DataFrame, role: Role) -> DataFrame:
    """Compute an absolute z-score per valid line and monitored stat, relative to the player's other lines.

    Stats are exploded after the join with player baselines, so the shuffle moves only one row per line.
    """
    stats = get_monitored_stats(role)
    valid_lines = log.filter(first_violation(line_violation_rules(role)).isNull())
    baselines = materialize(_compute_player_baselines(valid_lines, stats))
    league_means = _compute_league_means(baselines, len(stats))

    def leave_one_out_mean(name: str, current_value: Column) -> Column:
        adjusted_sum = (
            get(name, "stat_no")
            - current_value
            + PRIOR_LINES * get(lit(league_means[name]), "stat_no")
        )
        return try_divide(adjusted_sum, get("count", "stat_no") - 1 + PRIOR_LINES)

    exploded_stats = posexplode(array(*stats)).alias("stat_no", "stat_value")
    stat_rows = lookup(valid_lines, baselines, "player_id").select("*", exploded_stats)
    transformed = sqrt(stat_rows.stat_value + ANSCOMBE_OFFSET)
    mean = leave_one_out_mean("total", transformed)
    stddev = sqrt(
        greatest(
            leave_one_out_mean("squares", transformed * transformed) - mean * mean,
            lit(NOISE_VARIANCE),
        )
    )
    return stat_rows.select(
        lit(role.name).alias("log_name"),
        "player_id",
        "game_id",
        "game_date",
        get(lit(stats), "stat_no").alias("stat"),
        stat_rows.stat_value.cast("double"),
        greatest(mean * mean - ANSCOMBE_OFFSET, lit(0.0)).alias("usual_value"),
        (F.abs(transformed - mean) / stddev).alias("surprise"),
    )


def rank_anomalies(
    batting: DataFrame, pitching: DataFrame, games: DataFrame, min_z_score: float = 3.5
) -> DataFrame:
    """Rank each log's outlier lines by their highest z-score. ``in_facts`` flags lines included in the fact tables."""
    z_scores = union_all(
        [
            compute_line_z_scores(batting, BATTING),
            compute_line_z_scores(pitching, PITCHING),
        ]
    )
    outliers = checkpoint(z_scores.filter(z_scores.surprise >= min_z_score))
    flagged = greatest_per_key(
        outliers, ["log_name", "player_id", "game_id"], ["surprise", "stat"]
    )
    return (
        with_rank(flagged, ["log_name"], "surprise")
        .join(games.select("game_id", lit(True).alias("in_facts")), "game_id", "left")
        .fillna({"in_facts": False})
        .select(*flagged.columns, "in_facts", "place")
    )


def suspicious_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List anomalous lines for a scorer to review, with the most extreme ranked first."""
    return rank_anomalies(
        *read_tables(spark, data_dir, BATTING_LOG, PITCHING_LOG, DIM_GAMES)
    )

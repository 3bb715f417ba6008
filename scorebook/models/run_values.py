"""Estimate the run value of each batting event type by least squares regression on team-game totals."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, bool_and, inline, least, lit

from scorebook.functions.stats import all_not_null, extra_base_hits, sum_columns
from scorebook.schemas import BATTING_LOG, DIM_GAMES
from scorebook.sources.tables import read_tables

TERMS = ("intercept", "singles", "doubles", "triples", "hr", "bb", "sb", "outs")


def compute_side_totals(log: DataFrame, games: DataFrame) -> DataFrame:
    """Sum runs and events for each side of a stored game, dropping sides with any incomplete or invalid line."""
    count_cols = ["ab", "runs", "hits", "doubles", "triples", "hr", "bb", "sb"]
    is_valid = (
        all_not_null(*count_cols)
        & (least(*count_cols) >= 0)
        & log.hits.between(extra_base_hits(), log.ab)
    )
    totals = log.groupBy("game_id", "is_home").agg(
        bool_and(is_valid).alias("sound"), *sum_columns(*count_cols)
    )
    return (
        totals.filter("sound")
        .join(games.select("game_id"), "game_id", "left_semi")
        .withColumns(
            {
                "intercept": lit(1),
                "singles": totals.hits - extra_base_hits(),
                "outs": totals.ab - totals.hits,
            }
        )
    )


def _solve_normal_equations(matrix: list[list[Fraction]]) -> list[float] | None:
    """Solve the normal equations exactly. They are positive semidefinite, so a zero pivot means no unique solution."""
    for i in range(len(matrix)):
        if not matrix[i][i]:
            return None
        pivot_row = [value / matrix[i][i] for value in matrix[i]]
        matrix = [
            [value - row[i] * pivot_value for value, pivot_value in zip(row, pivot_row)]
            for row in matrix
        ]
        matrix[i] = pivot_row
    return [float(row[-1]) for row in matrix]


def fit_run_values(log: DataFrame, games: DataFrame) -> DataFrame:
    """Fit one ``weight`` per regression term. All weights are null if the solution is not unique.

    A single pass sums the pairwise column products as exact integers. Only those 45 sums are collected,
    and because they are exact, the singularity check needs no numerical tolerance.
    """
    columns = [*TERMS, "runs"]
    pairs = list(combinations_with_replacement(columns, 2))
    totals = (
        compute_side_totals(log, games)
        .selectExpr(*(f"sum(CAST({a} AS decimal(19)) * {b})" for a, b in pairs))
        .first()
    )
    moments = {
        frozenset(pair): Fraction(total or 0) for pair, total in zip(pairs, totals)
    }
    weights = _solve_normal_equations(
        [[moments[frozenset((a, b))] for b in columns] for a in TERMS]
    ) or [None] * len(TERMS)
    term_weights = arrays_zip(
        lit(list(TERMS)).alias("term"),
        lit(weights).cast("array<double>").alias("weight"),
    )
    observations = (
        lit(int(moments[frozenset(["intercept"])])).cast("bigint").alias("observations")
    )
    return log.sparkSession.range(1, numPartitions=1).select(
        inline(term_weights), observations
    )


def run_value_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the run values of singles, extra-base hits, walks, steals and outs."""
    return fit_run_values(*read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES))

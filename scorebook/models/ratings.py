"""Team ratings: opponent-adjusted run margin, Elo, and Pythagorean expected wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    least,
    lit,
    ln,
    signum,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from scorebook.functions.stats import row_count, sum_columns
from scorebook.operators.joins import lookup, union_all
from scorebook.schemas import DIM_GAMES
from scorebook.sources.scratch import checkpoint, make_loop_checkpointer, materialize
from scorebook.sources.tables import read_tables
from scorebook.transforms.facts import filter_regular_season
from scorebook.transforms.results import TEAM_SEASON_KEY, build_team_results

AVERAGE_STRENGTH = 100.0
POINTS_PER_RUN = 10.0
PRIOR_GAMES = 10

ELO_START = 1500.0
ELO_SCALE = 400
ELO_STEP = 8
ELO_GAMES_PER_MONTH = 30


def _with_matrix_vector_product(
    state: DataFrame, matchups: DataFrame, team_count: int
) -> DataFrame:
    """Set ``effect`` to the system matrix times ``direction``, i.e. the decrease in each residual per unit step."""
    diagonal = state.withColumn("effect", state.weight * state.direction)
    opponents = state.selectExpr("season", "team_id AS opponent_id", "direction")
    off_diagonal = lookup(
        matchups, opponents, ["season", "opponent_id"], "inner", at_most=team_count
    )
    terms = union_all(
        [
            diagonal,
            off_diagonal.selectExpr(*TEAM_SEASON_KEY, "-games * direction AS effect"),
        ]
    )
    return terms.groupBy(*TEAM_SEASON_KEY).agg(
        *sum_columns(*diagonal.drop(*TEAM_SEASON_KEY).columns)
    )


def compute_strength_ratings(games: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Rate each team-season as its opponents' mean rating plus ten points per run of its mean margin.

    Each team gets a prior of ten tied games against an average opponent. The resulting linear system is
    symmetric and diagonally dominant, so preconditioned conjugate gradient solves it in a few joins,
    and each rating's error is bounded by a tenth of the largest residual. Iteration stops once that
    bound puts every rating within the relative ``tolerance``.
    """
    by_opponent = build_team_results(games).groupBy(*TEAM_SEASON_KEY, "opponent_id")
    matchups = checkpoint(by_opponent.agg(row_count("games"), *sum_columns("margin")))
    teams = matchups.groupBy(*TEAM_SEASON_KEY).agg(
        *sum_columns("games"), (POINTS_PER_RUN * F.sum("margin")).alias("residual")
    )
    team_count = teams.count()

    rating, weight, residual, direction, matvec = map(
        col, ("rating", "weight", "residual", "direction", "effect")
    )
    initial_state = teams.withColumns(
        {"rating": lit(AVERAGE_STRENGTH), "weight": teams.games + PRIOR_GAMES}
    )
    state = checkpoint(initial_state.withColumn("direction", residual / weight))
    while team_count:
        state = checkpoint(_with_matrix_vector_product(state, matchups, team_count))
        totals = state.agg(
            (F.max(F.abs(residual)) / PRIOR_GAMES).alias("error_bound"),
            F.min(F.abs(rating)).alias("smallest_rating"),
            F.sum(direction * matvec).alias("curvature"),
            F.sum(residual * residual / weight).alias("norm"),
            # These two sums give the next residual norm without another pass over the data.
            F.sum(residual * matvec / weight).alias("overlap"),
            F.sum(matvec * matvec / weight).alias("effect_norm"),
        ).first()
        if totals.error_bound <= max(tolerance * totals.smallest_rating, 1e-9):
            break
        step = totals.norm / totals.curvature
        next_norm = max(
            totals.norm - 2 * step * totals.overlap + step**2 * totals.effect_norm, 0
        )
        state = state.withColumns(
            {"rating": rating + step * direction, "residual": residual - step * matvec}
        )
        state = state.withColumn(
            "direction", residual / weight + next_norm / totals.norm * direction
        )
    return state.select(*TEAM_SEASON_KEY, "games", "rating")


def _update_elo_for_month(
    ratings: DataFrame, matchups: DataFrame, team_count: int
) -> DataFrame:
    """Update every team's ``rating`` from one month of matchups. ``games`` is null for teams that did not play."""
    rated = lookup(matchups, ratings, "team_id", at_most=team_count)
    rated = lookup(
        rated,
        ratings.toDF("opponent_id", "opponent_rating"),
        "opponent_id",
        at_most=team_count,
    )
    expected_points = col("games") / (
        1 + F.pow(10, (col("opponent_rating") - col("rating")) / ELO_SCALE)
    )
    residuals = rated.select(
        "team_id", "games", (col("points") - expected_points).alias("surprise")
    )
    rating_delta = (
        ELO_STEP
        * least(lit(1), ELO_GAMES_PER_MONTH / F.sum("games"))
        * F.sum("surprise")
    )
    by_team = union_all([ratings, residuals]).groupBy("team_id")
    return by_team.agg(
        *sum_columns("games"),
        (F.max("rating") + zeroifnull(rating_delta)).alias("rating"),
    )


def compute_elo_ratings(games: DataFrame) -> DataFrame:
    """Compute each team's Elo rating after every month it played. All games use start-of-month ratings.

    Each month depends on the previous one, so this runs one job per calendar month across all teams.
    """
    points = (signum("margin") + 1) / 2
    by_month = build_team_results(games).groupBy(
        trunc("game_date", "month").alias("month_start"), "team_id", "opponent_id"
    )
    matchups = materialize(
        by_month.agg(row_count("games"), F.sum(points).alias("points")),
        partition_by="month_start",
    )
    months = sorted(
        row.month_start for row in matchups.select("month_start").distinct().collect()
    )
    ratings = checkpoint(
        matchups.select("team_id").distinct().withColumn("rating", lit(ELO_START))
    )
    team_count = ratings.count()

    history = [
        matchups.select(
            "team_id", "month_start", "games", lit(ELO_START).alias("rating")
        ).limit(0)
    ]
    checkpoint_iteration = make_loop_checkpointer()
    for month in months:
        month_matchups = matchups.filter(matchups.month_start == month)
        ratings = checkpoint_iteration(
            _update_elo_for_month(
                ratings.select("team_id", "rating"), month_matchups, team_count
            )
        )
        history.append(
            ratings.filter("games > 0").withColumn("month_start", lit(month))
        )
    return union_all(history)


def compute_expected_wins(games: DataFrame) -> DataFrame:
    """Compute regular-season Pythagorean expected wins, using one exponent fitted across all team-seasons."""
    decided_games = build_team_results(filter_regular_season(games)).filter(
        "margin <> 0"
    )
    season_totals = checkpoint(
        decided_games.groupBy(*TEAM_SEASON_KEY).agg(
            count_if(decided_games.margin > 0).alias("wins"),
            count_if(decided_games.margin < 0).alias("losses"),
            *sum_columns("runs_scored", "runs_allowed"),
        )
    )
    log_run_ratio = ln(try_divide("runs_scored", "runs_allowed"))
    log_win_ratio = ln(try_divide("wins", "losses"))
    training = season_totals.filter(
        least("wins", "losses", "runs_scored", "runs_allowed") > 0
    )
    exponent = training.agg(
        try_divide(
            F.sum(log_run_ratio * log_win_ratio), F.sum(log_run_ratio * log_run_ratio)
        )
    ).first()[0]
    win_rate = 1 / (1 + F.pow(try_divide("runs_allowed", "runs_scored"), "exponent"))
    return season_totals.withColumn(
        "exponent", lit(exponent).cast("double")
    ).withColumn(
        "expected_wins",
        when(
            least("runs_scored", "runs_allowed") > 0,
            (season_totals.wins + season_totals.losses) * win_rate,
        ),
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams per season by run margin, adjusted for strength of schedule. 100 is average."""
    return compute_strength_ratings(*read_tables(spark, data_dir, DIM_GAMES))


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track every team's monthly Elo rating across all seasons."""
    return compute_elo_ratings(*read_tables(spark, data_dir, DIM_GAMES))


def pythagorean_expected_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's actual wins with the wins expected from its runs scored and allowed."""
    return compute_expected_wins(*read_tables(spark, data_dir, DIM_GAMES))

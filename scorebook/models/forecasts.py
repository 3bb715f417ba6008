"""Forecasts with a time-based train/test split. Features use strictly earlier dates to avoid data leakage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    struct,
    tanh,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from scorebook.functions.stats import plate_appearances, sum_columns, total_bases
from scorebook.models.skill import filter_plausible_lines
from scorebook.operators.joins import lookup, union_all
from scorebook.operators.running import compute_prior_totals
from scorebook.schemas import BATTING_LOG, DIM_GAMES, PITCHING_LOG
from scorebook.sources.scratch import checkpoint
from scorebook.sources.tables import read_tables
from scorebook.transforms.facts import PLAYER_SEASON_KEY

TRAINING_CUTOFF = date(2024, 1, 1)
TEAM_GAME_KEY = ["team_id", "game_id", "game_date"]

# Soft cap on run margins, since extra runs are less informative. At this margin a run counts under half as much as the first.
BLOWOUT_RUNS = 10

# All valid lines are used, but lines above these PA or IP limits are down-weighted to the limit.
FULL_WEIGHT_PA = 12
FULL_WEIGHT_IP = 15

# Prior means that small samples are shrunk toward.
TYPICAL_PRODUCTION_PER_PA = 0.7
TYPICAL_IP_PER_OUTING = 2.0
TYPICAL_K_PER_IP = 0.9
TYPICAL_K_PER_AB = 0.25
TYPICAL_NET_K_PER_IP = 0.5

# Prior strengths, expressed as equivalent sample sizes.
TEAM_PRIOR_GAMES = 20
TEAM_PRIOR_PA = 700
TEAM_PRIOR_IP = 180
PRIOR_OUTINGS = 0.3
PRIOR_IP = 30

# Search grid for the slugging prior: league-average plate appearances added to each player's history.
PRIOR_PA_CHOICES = (25, 50, 75, 100, 150, 200, 300, 500, 800)
DEFAULT_PRIOR_PA = 150
YEARLY_DECAY = 0.8


def _shrink_rate(
    total_col: str, exposure_col: str, prior_rate: Column | float, prior_exposure: float
) -> Column:
    """Shrink a rate toward ``prior_rate`` by adding ``prior_exposure`` pseudo-observations."""
    return (zeroifnull(total_col) + prior_rate * prior_exposure) / (
        zeroifnull(exposure_col) + prior_exposure
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _line_weight(exposure: Column, max_exposure: float) -> Column:
    """Return a weight that caps a line's exposure, so a mistyped PA or IP value cannot dominate the history."""
    return max_exposure / greatest(exposure, lit(max_exposure))


def _linear_score(intercept: float, coefficients: Sequence[float]) -> Column:
    return sum(
        (col("features")[i] * float(weight) for i, weight in enumerate(coefficients)),
        lit(intercept),
    )


def _build_training_set(examples: DataFrame, label_col: str, cutoff: date) -> DataFrame:
    labeled = examples.filter(col("game_date") < cutoff).dropna(subset=label_col)
    return labeled.select(
        array_to_vector("features").alias("features"),
        col(label_col).cast("double").alias("label"),
    )


def _sum_prior_games(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """For each team, game and date, sum the team's measures over other games on earlier dates.

    A resumed game's lines are dated before the game itself, so its own contribution is subtracted.
    """
    game_totals = checkpoint(df.groupBy(*TEAM_GAME_KEY).agg(*sum_columns(*measures)))
    same_game = compute_prior_totals(
        game_totals, ["team_id", "game_id"], measures
    ).select(*TEAM_GAME_KEY, struct(*measures).alias("own"))
    joined = lookup(
        same_game,
        compute_prior_totals(game_totals, ["team_id"], measures),
        ["team_id", "game_date"],
    )
    return joined.select(
        *TEAM_GAME_KEY,
        *((joined[name] - joined.own[name]).alias(name) for name in measures),
    )


def _compute_team_form(
    games: DataFrame, batting: DataFrame, pitching: DataFrame
) -> DataFrame:
    """Compute three features per team and game from prior games: run margin per game, batting production
    rate minus opponents' rate, and pitching strikeouts minus walks per inning."""
    margin = BLOWOUT_RUNS * tanh(
        (games.home_score.cast("bigint") - games.away_score) / BLOWOUT_RUNS
    )
    results = games.withColumn("margin", margin).selectExpr(
        "game_id",
        "game_date",
        "stack(2, home_team_id, 1, margin, away_team_id, 1, -margin) AS (team_id, games, margin)",
    )
    batting_stats = (
        batting.withColumns(
            {
                "pa": plate_appearances(),
                "made": total_bases() + batting.hits + batting.bb,
            }
        )
        .filter("hits BETWEEN 0 AND pa AND made BETWEEN 0 AND 5 * pa")
        .groupBy(*TEAM_GAME_KEY, "opposing_team_id")
        .agg(
            *(
                F.sum(col(name) * _line_weight(col("pa"), FULL_WEIGHT_PA)).alias(name)
                for name in ("pa", "made")
            )
        )
        .selectExpr(
            "game_id",
            "game_date",
            "stack(2, team_id, pa, made, 0D, 0D, opposing_team_id, 0D, 0D, pa, made)"
            " AS (team_id, pa, made, faced, allowed)",
        )
    )
    weight = _line_weight(pitching.ip, FULL_WEIGHT_IP)
    pitching_stats = pitching.filter("ip >= 0 AND k >= 0 AND bb >= 0").select(
        *TEAM_GAME_KEY,
        (pitching.ip * weight).alias("ip"),
        ((pitching.k - pitching.bb) * weight).alias("net_k"),
    )
    measures = ["games", "margin", "pa", "made", "faced", "allowed", "ip", "net_k"]
    features = array(
        _shrink_rate("margin", "games", 0, TEAM_PRIOR_GAMES),
        _shrink_rate("made", "pa", TYPICAL_PRODUCTION_PER_PA, TEAM_PRIOR_PA)
        - _shrink_rate("allowed", "faced", TYPICAL_PRODUCTION_PER_PA, TEAM_PRIOR_PA),
        _shrink_rate("net_k", "ip", TYPICAL_NET_K_PER_IP, TEAM_PRIOR_IP),
    )
    return _sum_prior_games(
        union_all([results, batting_stats, pitching_stats]), measures
    ).select(*TEAM_GAME_KEY, features)


def predict_home_wins(
    games: DataFrame,
    batting: DataFrame,
    pitching: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict home win probability from ``cutoff`` onward using logistic regression on home-minus-away features."""
    team_form = _compute_team_form(games, batting, pitching)
    game_features = games
    for side in ("home", "away"):
        join_keys = [f"{side}_team_id", "game_id", "game_date"]
        game_features = game_features.join(team_form.toDF(*join_keys, side), join_keys)
    examples = checkpoint(
        game_features.selectExpr(
            "game_id",
            "game_date",
            "if(home_score = away_score, NULL, int(home_score > away_score)) AS home_won",
            "zip_with(home, away, (own, other) -> own - other) AS features",
        )
    )
    training = _build_training_set(examples, "home_won", cutoff)
    game_count, win_count = training.agg(
        count("label"), count_if(training.label == 1)
    ).first()
    if 0 < win_count < game_count:
        model = LogisticRegression(regParam=0.1, tol=1e-4).fit(training)
        probability = 1 / (1 + exp(-_linear_score(model.intercept, model.coefficients)))
    else:
        probability = lit((win_count + 1) / (game_count + 2))
    return examples.filter(col("game_date") >= cutoff).select(
        "game_id",
        "game_date",
        "home_won",
        _clamp(probability, 0.01, 0.99).alias("win_probability"),
    )


def _build_strikeout_examples(pitching: DataFrame, batting: DataFrame) -> DataFrame:
    weight = when(pitching.ip >= 0, _line_weight(pitching.ip, FULL_WEIGHT_IP))
    measures = {
        "outings": lit(1),
        "past_k": pitching.k,
        "timed": weight,
        "timed_ip": weight * pitching.ip,
        "timed_k": weight * pitching.k,
    }
    pitcher_totals = compute_prior_totals(
        pitching.withColumns(measures), ["player_id"], list(measures)
    )

    # Include the keys of the games to forecast, so no feature depends on whether they have batting lines.
    opponent_keys = pitching.select("opposing_team_id", "game_id", "game_date").toDF(
        *TEAM_GAME_KEY
    )
    at_bats = batting.filter("k BETWEEN 0 AND ab").selectExpr(
        *TEAM_GAME_KEY, "ab", "k AS whiffs"
    )
    opponent_totals = _sum_prior_games(
        union_all([at_bats, opponent_keys]), ["ab", "whiffs"]
    )

    expected_ip = _shrink_rate(
        "timed_ip", "timed", TYPICAL_IP_PER_OUTING, PRIOR_OUTINGS
    )
    features = array(
        _shrink_rate(
            "past_k", "outings", TYPICAL_IP_PER_OUTING * TYPICAL_K_PER_IP, PRIOR_OUTINGS
        ),
        expected_ip,
        expected_ip * _shrink_rate("timed_k", "timed_ip", TYPICAL_K_PER_IP, PRIOR_IP),
        expected_ip * _shrink_rate("whiffs", "ab", TYPICAL_K_PER_AB, TEAM_PRIOR_PA),
    )
    outings = pitching.selectExpr(
        "player_id", "game_id", "game_date", "k", "opposing_team_id AS team_id"
    )
    enriched = lookup(
        lookup(outings, pitcher_totals, ["player_id", "game_date"]),
        opponent_totals,
        TEAM_GAME_KEY,
    )
    mean_k = try_divide("past_k", "outings").alias("mean_k")
    return enriched.select(
        "player_id", "game_id", "game_date", "k", mean_k, features.alias("features")
    )


def forecast_strikeouts(
    pitching: DataFrame, batting: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast strikeouts per line from ``cutoff`` onward, with the pitcher's historical mean as a baseline.

    A linear regression combines the pitcher's average outing length, their strikeouts per inning, and
    the opposing team's strikeout rate.
    """
    examples = checkpoint(_build_strikeout_examples(pitching.filter("k >= 0"), batting))
    training = _build_training_set(examples, "k", cutoff)
    overall_mean, variance = training.agg(avg("label"), var_pop("label")).first()
    if variance:
        model = LinearRegression(regParam=1e-4, solver="normal").fit(training)
        forecast = _linear_score(model.intercept, model.coefficients)
    else:
        forecast = col("features")[0]
    return examples.filter(col("game_date") >= cutoff).select(
        "player_id",
        "game_id",
        "game_date",
        "k",
        coalesce("mean_k", lit(overall_mean)).alias("baseline_k"),
        greatest(forecast, lit(0.0)).alias("expected_k"),
    )


def _aggregate_prior_seasons(totals: DataFrame, season: int) -> DataFrame:
    """Sum each player's PA and total bases before ``season`` with exponential decay, and add league slugging."""
    weight = F.pow(YEARLY_DECAY, season - 1 - totals.season)
    weighted_totals = (
        totals.filter(totals.season < season)
        .groupBy("player_id")
        .agg(
            F.sum(weight * totals.pa).alias("past_pa"),
            F.sum(weight * totals.bases).alias("past_bases"),
        )
    )
    league_slg = weighted_totals.agg(
        try_divide(F.sum("past_bases"), F.sum("past_pa"))
    ).scalar()
    return weighted_totals.withColumn("league_slg", league_slg)


def _projected_slg(prior_pa: float) -> Column:
    return greatest(
        _shrink_rate("past_bases", "past_pa", col("league_slg"), prior_pa), lit(0.0)
    )


def project_slugging(
    log: DataFrame,
    games: DataFrame,
    season: int = TRAINING_CUTOFF.year,
    min_pa: int = 50,
) -> DataFrame:
    """Project ``season`` slugging for the previous season's qualified batters, with actuals for both seasons.

    Each player's history is shrunk toward the league mean. The prior strength is tuned by backtesting
    on the previous season.
    """
    lines = (
        filter_plausible_lines(log, games)
        .withColumn("bases", total_bases())
        .dropna(subset="bases")
    )
    totals = checkpoint(
        lines.groupBy(*PLAYER_SEASON_KEY).agg(*sum_columns("pa", "bases"))
    )

    def get_actual_slg(year: int) -> DataFrame:
        qualified = totals.filter((totals.season == year) & (totals.pa >= min_pa))
        return qualified.select(
            "player_id", try_divide("bases", "pa").alias(f"slg_{year}")
        )

    prev_season = season - 1
    backtest = get_actual_slg(prev_season).join(
        _aggregate_prior_seasons(totals, prev_season), "player_id"
    )
    errors = backtest.agg(
        *(
            avg((_projected_slg(pa) - col(f"slg_{prev_season}")) ** 2)
            for pa in PRIOR_PA_CHOICES
        )
    ).first()
    prior_pa = (
        DEFAULT_PRIOR_PA if errors[0] is None else min(zip(errors, PRIOR_PA_CHOICES))[1]
    )
    return (
        get_actual_slg(prev_season)
        .join(_aggregate_prior_seasons(totals, season), "player_id")
        .join(get_actual_slg(season), "player_id", "left")
        .select(
            "player_id",
            f"slg_{prev_season}",
            f"slg_{season}",
            _projected_slg(prior_pa).alias("projected_slg"),
        )
    )


def predict_home_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a home win probability model on games before 2024 and score all later games."""
    return predict_home_wins(
        *read_tables(spark, data_dir, DIM_GAMES, BATTING_LOG, PITCHING_LOG)
    )


def forecast_pitcher_strikeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pitcher strikeout model on lines before 2024 and score all later lines."""
    return forecast_strikeouts(*read_tables(spark, data_dir, PITCHING_LOG, BATTING_LOG))


def project_next_season_slugging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project 2024 slugging for every batter who qualified in 2023."""
    return project_slugging(*read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES))

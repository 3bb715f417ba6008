"""Batting skill models: empirical Bayes shrinkage, opponent adjustment, bootstrap intervals and season similarity."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count_distinct,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    sort_array,
    sqrt,
    var_pop,
    xxhash64,
)

from scorebook.functions.stats import (
    all_not_null,
    plate_appearances,
    row_count,
    sum_columns,
)
from scorebook.operators.joins import lookup
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.operators.ranking import top_n_per_group
from scorebook.schemas import BATTING_LOG, DIM_GAMES
from scorebook.sources.scratch import checkpoint
from scorebook.sources.tables import read_tables
from scorebook.transforms.facts import PLAYER_SEASON_KEY, filter_to_stored_games

PRIOR_HITS = 25
MIN_SKILL_VARIANCE = 0.0001
PROFILE_STATS = ("hits", "doubles", "hr", "bb", "k", "sb")


def filter_plausible_lines(log: DataFrame, games: DataFrame) -> DataFrame:
    """Add plate appearances as ``pa`` and keep batting lines of stored games with pa > 0 and 0 <= hits <= pa."""
    return filter_to_stored_games(
        log.withColumn("pa", plate_appearances()).where(
            "pa > 0 AND hits BETWEEN 0 AND pa"
        ),
        games,
    )


def compute_shrunk_averages(
    log: DataFrame, games: DataFrame, min_pa: int = 20
) -> DataFrame:
    """Shrink each season batting average toward a beta prior.

    Each season's prior is fitted by the method of moments to batters with at least ``min_pa`` plate appearances.
    """
    totals = checkpoint(
        filter_plausible_lines(log, games)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(*sum_columns("pa", "hits"))
    )
    average = col("hits") / col("pa")
    trial_variance = avg(average) * (1 - avg(average))
    skill_variance = greatest(
        var_pop(average) - trial_variance * avg(1 / col("pa")), lit(MIN_SKILL_VARIANCE)
    )
    priors = (
        totals.where(col("pa") >= min_pa)
        .groupBy("season")
        .agg(
            avg(average).alias("prior_avg"),
            greatest(trial_variance / skill_variance - 1, lit(0)).alias("prior_pa"),
        )
    )
    # Safe to broadcast: there is one prior per calendar year.
    return totals.join(broadcast(priors), "season", "left").selectExpr(
        *totals.columns,
        "prior_avg",
        "prior_pa",
        "(hits + prior_pa * prior_avg) / (pa + prior_pa) AS shrunk_avg",
    )


def compute_adjusted_averages(
    log: DataFrame, games: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute opponent-adjusted batting averages.

    Models the hit rate as league rate * batter factor * opponent factor, and fits the two factors alternately.
    """
    opponent_key = ["opposing_team_id", "season"]
    matchups = checkpoint(
        filter_plausible_lines(log, games)
        .groupBy("player_id", *opponent_key)
        .agg(*sum_columns("pa", "hits"))
    )
    league_rates = matchups.groupBy("season").agg(
        (F.sum("hits") / F.sum("pa")).alias("league_avg")
    )
    # Safe to broadcast: there is one league rate per calendar year.
    matchups = checkpoint(matchups.join(broadcast(league_rates), "season"))
    batter_count, opponent_count = matchups.agg(
        count_distinct(*PLAYER_SEASON_KEY), count_distinct(*opponent_key)
    ).first()

    expected_hits = F.sum(col("league_avg") * col("pa") * col("factor"))
    factor = ((F.sum("hits") + PRIOR_HITS) / (expected_hits + PRIOR_HITS)).alias(
        "factor"
    )
    weighted = matchups.withColumn("factor", lit(1.0))
    for _ in range(iterations - 1):
        batter_factors = weighted.groupBy(*PLAYER_SEASON_KEY).agg(factor)
        opponent_factors = (
            lookup(matchups, batter_factors, PLAYER_SEASON_KEY, at_most=batter_count)
            .groupBy(*opponent_key)
            .agg(factor)
        )
        weighted = lookup(
            matchups, checkpoint(opponent_factors), opponent_key, at_most=opponent_count
        )
    return weighted.groupBy(*PLAYER_SEASON_KEY).agg(
        *sum_columns("pa", "hits"),
        (F.sum("hits") / F.sum("pa")).alias("raw_avg"),
        (F.max("league_avg") * factor).alias("adjusted_avg"),
    )


def bootstrap_average_intervals(
    log: DataFrame, games: DataFrame, min_games: int = 20, num_resamples: int = 600
) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each season average by resampling the batter's games.

    Resampling batting lines is equivalent to a multinomial draw over their distinct (pa, hits) outcomes, so the UDF
    receives a small histogram regardless of season length. The RNG is seeded by player and season for reproducibility.
    """
    outcomes = (
        filter_plausible_lines(log, games)
        .groupBy(*PLAYER_SEASON_KEY, "pa", "hits")
        .agg(row_count("games"))
    )
    seasons = outcomes.groupBy(*PLAYER_SEASON_KEY).agg(
        *sum_columns("games"),
        (
            F.sum(outcomes.hits * outcomes.games) / F.sum(outcomes.pa * outcomes.games)
        ).alias("bat_avg"),
        flatten(sort_array(collect_list(array("pa", "hits", "games")))).alias(
            "histogram"
        ),
    )

    @pandas_udf("avg_low double, avg_high double")
    def compute_interval(seeds: pd.Series, histograms: pd.Series) -> pd.DataFrame:
        averages = np.empty((len(seeds), num_resamples))
        for row, (seed, histogram) in enumerate(
            zip(seeds.to_numpy().view(np.uint64), histograms)
        ):
            pa, hits, counts = histogram.reshape(-1, 3).T
            resamples = np.random.default_rng(seed).multinomial(
                counts.sum(), counts / counts.sum(), num_resamples
            )
            averages[row] = (resamples @ hits) / (resamples @ pa)
        low, high = np.quantile(averages, [0.05, 0.95], axis=1, method="inverted_cdf")
        return pd.DataFrame({"avg_low": low, "avg_high": high})

    return (
        seasons.where(col("games") >= min_games)
        .withColumn(
            "interval", compute_interval(xxhash64(*PLAYER_SEASON_KEY), "histogram")
        )
        .select(*PLAYER_SEASON_KEY, "games", "bat_avg", "interval.*")
    )


def find_similar_seasons(
    log: DataFrame, games: DataFrame, num_neighbours: int = 5, min_pa: int = 50
) -> DataFrame:
    """Find the most similar seasons by other players, among seasons with at least ``min_pa`` plate appearances.

    Similarity is the Euclidean distance over the six ``PROFILE_STATS`` rates per plate appearance.
    """
    totals = (
        filter_to_stored_games(log.where(all_not_null("ab", *PROFILE_STATS)), games)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(F.sum(plate_appearances()).alias("pa"), *sum_columns(*PROFILE_STATS))
        .where(col("pa") >= min_pa)
    )
    features = array(*(col(stat) / col("pa") for stat in PROFILE_STATS)).alias(
        "position"
    )
    profiles = checkpoint(
        totals.select(
            *PLAYER_SEASON_KEY, features, monotonically_increasing_id().alias("id")
        )
    )
    pairs = nearest_neighbours(
        profiles.withColumn("owner", profiles.player_id), num_neighbours
    )

    neighbour_key = ["similar_player_id", "similar_season"]
    neighbours = profiles.toDF(*neighbour_key, "other_position", "neighbour_id")
    diffs = (
        col("position")[axis] - col("other_position")[axis]
        for axis in range(len(PROFILE_STATS))
    )
    distance = sqrt(sum(diff * diff for diff in diffs))
    scored_pairs = (
        pairs.join(neighbours, "neighbour_id")
        .join(profiles, "id")
        .withColumn("distance", distance)
    )
    ranked = top_n_per_group(
        scored_pairs, ["id"], ["distance", *neighbour_key], num_neighbours
    )
    return ranked.select(*PLAYER_SEASON_KEY, "place", *neighbour_key, "distance")


def shrunk_batting_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate true batting skill, shrinking smaller samples further toward the season prior."""
    return compute_shrunk_averages(
        *read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES)
    )


def opponent_adjusted_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each batter's average for the strength of the teams faced."""
    return compute_adjusted_averages(
        *read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES)
    )


def batting_average_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bootstrap confidence interval for each season batting average."""
    return bootstrap_average_intervals(
        *read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES)
    )


def similar_batting_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar seasons for each qualifying player-season."""
    return find_similar_seasons(*read_tables(spark, data_dir, BATTING_LOG, DIM_GAMES))

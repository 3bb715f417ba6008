"""Infer pitcher roles, which the logs do not record, by clustering pitcher-seasons on per-outing averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    struct,
    var_pop,
)

from scorebook.functions.dates import season_of
from scorebook.functions.stats import row_count
from scorebook.operators.sequences import with_preceding_sum
from scorebook.schemas import PITCHING_LOG
from scorebook.sources.scratch import checkpoint
from scorebook.sources.tables import read_tables

FEATURES = {"mean_pitches": "pitches", "mean_k": "k", "mean_bb": "bb"}

# Clustering has converged when at most this fraction of seasons would be reassigned.
CONVERGENCE_THRESHOLD = 0.005

# Variances and squared distances below this are treated as floating-point error.
EPSILON = 1e-18

Centroids = Sequence[Sequence[float]]


def _distances(centroids: Centroids, variances: Sequence[float]) -> Column:
    """Return a season's squared distance to each centroid, with non-constant features scaled to unit variance."""

    def squared_distance_sql(centroid: Sequence[float]) -> str:
        terms = zip(FEATURES, centroid, variances)
        return " + ".join(
            [
                "0D",
                *(
                    f"pow({name} - {coord!r}D, 2) / {var!r}D"
                    for name, coord, var in terms
                    if var > EPSILON
                ),
            ]
        )

    return expr(f"array({', '.join(map(squared_distance_sql, centroids))})")


def _nearest_centroid(centroids: Centroids, variances: Sequence[float]) -> Column:
    distances = _distances(centroids, variances)
    return array_position(distances, array_min(distances)).cast("int")


def _summarize_clusters(
    seasons: DataFrame, assignment: Column, prev_assignment: Column
) -> list[Row]:
    """Collect one row per cluster with its centroid, size and number of seasons reassigned to it."""
    assigned = seasons.withColumns({"cluster": assignment, "former": prev_assignment})
    centroid = array(*map(avg, FEATURES)).alias("centre")
    reassigned_count = count_if(assigned.cluster != assigned.former).alias("moved")
    return sorted(
        assigned.groupBy("cluster")
        .agg(centroid, row_count("size"), reassigned_count)
        .collect()
    )


def _reseed_empty_clusters(
    seasons: DataFrame,
    centroids: Centroids,
    variances: Sequence[float],
    cluster_count: int,
) -> Centroids:
    """Reseed each empty cluster at the point farthest from its nearest centroid, stopping if that distance is zero."""
    while len(centroids) < cluster_count:
        distance_and_point = struct(
            array_min(_distances(centroids, variances)), array(*FEATURES)
        )
        distance, point = seasons.agg(F.max(distance_and_point)).first()[0]
        if distance < EPSILON:
            break
        centroids = [*centroids, point]
    return centroids


def cluster_roles(log: DataFrame, role_count: int = 3, min_games: int = 5) -> DataFrame:
    """Assign each pitcher-season a ``role``, numbered from 1 in descending order of outing length.

    Runs k-means initialized with equal-sized buckets by outing length. No iteration increases within-cluster
    variance, so the result improves on that baseline and, unlike random initialization, is independent of partitioning.
    """
    valid_lines = log.filter("pitches BETWEEN 1 AND 200 AND k >= 0 AND bb >= 0")
    means = (avg(source).alias(name) for name, source in FEATURES.items())
    seasons = checkpoint(
        valid_lines.groupBy("player_id", season_of())
        .agg(row_count("games"), *means)
        .filter(col("games") >= min_games)
    )
    season_count, *variances = seasons.agg(count("*"), *map(var_pop, FEATURES)).first()
    if not season_count:
        return seasons.withColumn("role", lit(1))

    sort_keys = ["mean_pitches", "player_id", "season"]
    single_group = seasons.withColumn("pool", lit(0))
    seasons = checkpoint(
        with_preceding_sum(single_group, ["pool"], sort_keys, lit(1), "shorter").drop(
            "pool"
        )
    )
    assignment = floor(col("shorter") * role_count / season_count).cast("int") + 1
    clusters, max_reassigned = _summarize_clusters(seasons, assignment, assignment), 0
    while True:
        centroids = _reseed_empty_clusters(
            seasons, [cluster.centre for cluster in clusters], variances, role_count
        )
        next_assignment = _nearest_centroid(centroids, variances)
        next_clusters = _summarize_clusters(seasons, next_assignment, assignment)
        if (
            len(centroids) == len(clusters)
            and sum(cluster.moved for cluster in next_clusters) <= max_reassigned
        ):
            break
        assignment, clusters = next_assignment, next_clusters
        max_reassigned = CONVERGENCE_THRESHOLD * sum(
            cluster.size for cluster in next_clusters
        )

    ranked_cluster_ids = [
        cluster.cluster
        for cluster in sorted(
            clusters, key=lambda cluster: cluster.centre, reverse=True
        )
    ]
    return seasons.withColumn(
        "role", array_position(lit(ranked_cluster_ids), assignment).cast("int")
    ).drop("shorter")


def pitcher_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pitcher-seasons into three roles by pitches, strikeouts and walks per outing."""
    return cluster_roles(*read_tables(spark, data_dir, PITCHING_LOG))

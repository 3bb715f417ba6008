"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

A k-d tree built on a bounded sample partitions the space into equally populated cells, and Spark groups the
points by cell. Each point first searches its own cell, which gives an upper bound on the distance to its true
neighbours. It is then replicated only to the other cells within that radius, and the nearest candidates are kept.
"""

from __future__ import annotations

import sys
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    pandas_udf,
    transform,
    xxhash64,
)

from scorebook.operators.ranking import top_n_per_group
from scorebook.sources.scratch import checkpoint

SAMPLE_PER_CELL = 32
MAX_DEPTH = 16
BLOCK_ROWS = 256
QUERIES_PER_STEP = 2048

# Maximum noise added to each coordinate, so that the tree can split any number of identical points.
JITTER = 1e-13

# Pickle this module's helpers with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class KDTree(NamedTuple):
    """A complete k-d tree. Node n splits on ``axes[n]`` at ``cuts[n]`` into the nodes 2n and 2n + 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, depth: int) -> KDTree:
        tree = cls(np.zeros(2**depth, dtype=int), np.zeros(2**depth))
        pending = {1: points}
        for node in range(1, 2**depth):
            node_points = pending.pop(node)
            if len(node_points):
                tree.axes[node] = node_points.std(axis=0).argmax()
                tree.cuts[node] = np.median(node_points[:, tree.axes[node]])
            above_split = node_points[:, tree.axes[node]] > tree.cuts[node]
            pending[2 * node], pending[2 * node + 1] = (
                node_points[~above_split],
                node_points[above_split],
            )
        return tree

    def reach(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each point's index with its own leaf and all others closer than its radius."""
        index = np.arange(len(points))
        node = np.ones(len(points), dtype=int)
        # Per-axis offset of each point from its current node's bounding box.
        box_offsets = np.zeros_like(points)
        for _ in range(len(self.axes).bit_length() - 1):
            axis = self.axes[node]
            offset = points[index, axis] - self.cuts[node]
            near_child = 2 * node + (offset > 0)
            far_offsets = box_offsets.copy()
            far_offsets[np.arange(len(index)), axis] = offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) < radius[index]
            index = np.r_[index, index[crosses_split]]
            node = np.r_[near_child, near_child[crosses_split] ^ 1]
            box_offsets = np.r_[box_offsets, far_offsets[crosses_split]]
        return index, node - len(self.axes)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        return self.reach(points, np.zeros(len(points)))[1]


def _tree_depth(num_rows: int, leaf_size: int) -> int:
    return ceil(log2(max(num_rows / leaf_size, 1)))


def _shrink_radius(radius: np.ndarray) -> np.ndarray:
    """Reduce the search radius so that a point with enough identical neighbours searches no other leaves."""
    return radius - 100 * JITTER


def _search(
    queries: pd.DataFrame, targets: pd.DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and distances of each query's k nearest targets in one cell, padding distances with infinity.

    A local k-d tree splits the cell into small blocks, which are searched in the same two phases as the cells.
    """
    query_points = np.stack(queries.position)
    target_points = np.stack(targets.position)
    query_owners = queries.owner.to_numpy()
    target_owners = targets.owner.to_numpy()
    target_ids = targets.id.to_numpy()
    block_tree = KDTree.grow(target_points, _tree_depth(len(target_points), BLOCK_ROWS))
    targets_by_leaf = targets.groupby(block_tree.leaves(target_points)).indices
    neighbour_ids = np.zeros((len(query_points), k), dtype=target_ids.dtype)
    distances = np.full((len(query_points), k), np.inf)

    def search_blocks(index: np.ndarray, block: np.ndarray) -> None:
        """Compare each query with the targets in its paired block, and update its k nearest neighbours in place."""
        for leaf, pair_indices in pd.Series(index).groupby(block).indices.items():
            target_indices = targets_by_leaf.get(leaf, [])
            for batch in np.array_split(
                index[pair_indices], ceil(len(pair_indices) / QUERIES_PER_STEP)
            ):
                pairwise_distances = np.sqrt(
                    sum(
                        (a[:, None] - b) ** 2
                        for a, b in zip(
                            query_points[batch].T, target_points[target_indices].T
                        )
                    )
                )
                pairwise_distances[
                    query_owners[batch, None] == target_owners[target_indices]
                ] = np.inf
                candidate_ids = np.c_[
                    neighbour_ids[batch],
                    np.broadcast_to(
                        target_ids[target_indices], pairwise_distances.shape
                    ),
                ]
                candidate_distances = np.c_[distances[batch], pairwise_distances]
                top_k = np.argpartition(candidate_distances, k - 1, axis=1)[:, :k]
                neighbour_ids[batch], distances[batch] = (
                    np.take_along_axis(values, top_k, 1)
                    for values in (candidate_ids, candidate_distances)
                )

    own_block = block_tree.leaves(query_points)
    search_blocks(np.arange(len(query_points)), own_block)
    index, block = block_tree.reach(
        query_points,
        _shrink_radius(np.minimum(distances.max(axis=1), queries.radius.to_numpy())),
    )
    is_other_block = block != own_block[index]
    search_blocks(index[is_other_block], block[is_other_block])
    return neighbour_ids, distances


def nearest_neighbours(
    points: DataFrame, k: int, rows_per_cell: int = 4096
) -> DataFrame:
    """Pair each ``id`` with the ``neighbour_id`` of its k nearest points that have a different ``owner``.

    ``points`` has a unique 64-bit ``id``, a 64-bit ``owner`` and a ``position`` array, and is read twice.
    """
    num_points = points.count()
    depth = min(_tree_depth(num_points, rows_per_cell), MAX_DEPTH)
    jittered = transform(
        "position", lambda value, axis: value + xxhash64("id", axis) / 2.0**63 * JITTER
    )
    points = points.select("id", "owner", jittered.alias("position"))

    # The sample only determines the cell boundaries, and is capped at about two million rows.
    fraction = min(1.0, SAMPLE_PER_CELL * 2**depth / max(num_points, 1))
    sample = (
        points.select("position").sample(fraction, seed=0).toPandas().position
        if depth
        else []
    )
    cell_tree = (
        KDTree.grow(np.stack(sample), depth)
        if len(sample)
        else KDTree.grow(np.empty((0, 1)), 0)
    )

    @pandas_udf("int")
    def assign_cell(position: pd.Series) -> pd.Series:
        return pd.Series(cell_tree.leaves(np.stack(position)))

    def search_own_cell(cell_points: pd.DataFrame) -> pd.DataFrame:
        neighbour_ids, distances = _search(
            cell_points.assign(radius=np.inf), cell_points, k
        )
        radius = distances.max(axis=1)
        index, cell = cell_tree.reach(
            np.stack(cell_points.position), _shrink_radius(radius)
        )
        cells_in_radius = np.split(
            cell[np.argsort(index, kind="stable")], np.bincount(index).cumsum()[:-1]
        )
        return cell_points.assign(
            found=list(neighbour_ids),
            distances=list(distances),
            radius=radius,
            visits=cells_in_radius,
        )

    def search_other_cell(
        queries: pd.DataFrame, cell_points: pd.DataFrame
    ) -> pd.DataFrame:
        if queries.empty or cell_points.empty:
            return pd.DataFrame()
        neighbour_ids, distances = _search(queries, cell_points, k)
        return pd.DataFrame(
            {
                "id": queries.id,
                "found": list(neighbour_ids),
                "distances": list(distances),
            }
        )

    result_schema = "id bigint, found array<bigint>, distances array<double>"
    routing_schema = "owner bigint, position array<double>, cell int, radius double, visits array<int>"
    partitioned = points.withColumn("cell", assign_cell("position")).repartitionById(
        2**depth, "cell"
    )
    local_results = checkpoint(
        partitioned.groupBy("cell").applyInPandas(
            search_own_cell, f"{result_schema}, {routing_schema}"
        )
    )

    def group_by_cell(*columns: str):
        return (
            local_results.selectExpr("id", "owner", "position", *columns)
            .repartitionById(2**depth, "cell")
            .groupBy("cell")
        )

    remote_queries = group_by_cell(
        "radius", "explode(array_remove(visits, cell)) AS cell"
    )
    remote_results = remote_queries.cogroup(group_by_cell("cell")).applyInPandas(
        search_other_cell, result_schema
    )
    candidates = (
        local_results.select(*remote_results.columns)
        .union(remote_results)
        .select("id", inline(arrays_zip("found", "distances")))
    )
    nearest = top_n_per_group(
        candidates.where(col("distances") < float("inf")),
        ["id"],
        ["distances", "found"],
        k,
    )
    return nearest.select("id", col("found").alias("neighbour_id"))

"""Connected components and shortest paths, implemented as iterative joins over checkpointed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
)

from scorebook.operators.joins import lookup, union_all
from scorebook.sources.scratch import checkpoint, make_loop_checkpointer

_LAYERS_PER_UNION = 32


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from the higher node to the lower, dropping self-loops and duplicates."""
    node_cols = edges.columns
    return (
        edges.select(greatest(*node_cols).alias("high"), least(*node_cols).alias("low"))
        .filter("high > low")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node of its component as ``root``.

    Root nodes are omitted from the output. Uses the alternating large-star/small-star algorithm of Kiveris
    et al. (2014), which converges quickly even on long paths and never collects a node's neighbours in one task.
    """
    loop_checkpoint = make_loop_checkpointer()
    current_edges = loop_checkpoint(_canonicalize_edges(edges))
    while True:
        endpoints = current_edges.selectExpr(
            "stack(2, high, 1, low, 0) AS (node, parents)"
        )
        nodes = endpoints.groupBy("node").agg(
            F.sum("parents").alias("parents"), count("*").alias("degree")
        )
        node_count, unconverged_count = nodes.agg(
            count("*"), count_if((nodes.parents > 0) & (nodes.degree > 1))
        ).first()
        # Every component has converged to a star once no node has both a lower neighbour and another edge.
        if not unconverged_count:
            return current_edges.toDF("node", "root")
        # Large-star: reconnect each node's higher neighbours to its minimum neighbour.
        large_star = lookup(
            current_edges,
            _find_min_neighbours(current_edges, "low"),
            "low",
            at_most=node_count,
        )
        current_edges = loop_checkpoint(
            large_star.select("high", coalesce("lowest", "low").alias("low"))
        )
        # Small-star: connect each node and its lower neighbours to the minimum among them.
        small_star = lookup(
            current_edges,
            _find_min_neighbours(current_edges, "high"),
            "high",
            at_most=node_count,
        )
        current_edges = loop_checkpoint(
            _canonicalize_edges(
                small_star.select(explode(array("high", "low")), "lowest")
            )
        )


def compute_hop_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``member`` with ``hops``, its shortest distance from any source in shared groups.

    ``memberships`` has the columns ``member`` and ``group``, and ``sources`` has ``member``; both are read
    several times. The breadth-first search moves between groups through their shared members, so it never
    generates all member pairs within a group.
    """
    shared_members = (
        memberships.groupBy("member").count().filter("count > 1").select("member")
    )
    edges = checkpoint(lookup(memberships, shared_members, "member", "left_semi"))
    edge_count = edges.count()

    frontier = checkpoint(
        lookup(memberships, sources, "member", "left_semi").select("group").distinct()
    )
    previous, layers, hops = frontier.limit(0), [], 1
    while not frontier.isEmpty():
        layers.append(frontier.withColumn("hops", lit(hops)))
        if len(layers) == _LAYERS_PER_UNION:
            layers = [checkpoint(union_all(layers))]
        members = (
            lookup(edges, frontier, "group", "left_semi", edge_count)
            .select("member")
            .distinct()
        )
        adjacent = (
            lookup(edges, members, "member", "left_semi", edge_count)
            .select("group")
            .distinct()
        )
        # A BFS layer's neighbours are in the previous, current or next layer, so no full visited set is needed.
        unvisited = lookup(
            adjacent, previous.union(frontier), "group", "left_anti", edge_count
        )
        previous = frontier
        frontier = checkpoint(unvisited)
        hops = hops + 1

    reached = (
        [lookup(memberships, union_all(layers), "group", "inner")] if layers else []
    )
    distances = union_all([sources.withColumn("hops", lit(0)), *reached])
    return distances.groupBy("member").agg(F.min("hops").alias("hops"))

"""Exact connected components of similar sets, given candidate groups in which every similar pair co-occurs.

A group may contain a third of the corpus, so no task processes a whole large group and pairs are never materialized:

1. Split each large group into tiles and replicate its most central member (the hub) to all of them. Search each tile
   independently, emitting only edges that merge two components. This already connects large near-duplicate clusters.
2. Any missing edge has an endpoint outside its group's largest component. Compare only these unmatched members with
   the group's other tiles, and only if they share enough tokens with the group to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scorebook.llm.arrays import (
    mix64,
    run_offsets,
    segment_sums,
    unpack_binary,
    whole_groups,
)
from scorebook.llm.corpus import CheckpointFn
from scorebook.llm.tally import KeyCounts, map_with_key_counts
from scorebook.operators.graphs import connected_components
from scorebook.operators.joins import lookup

SETS_PER_TILE = 256

# A set occupies one slot in a tile per this many tokens, rounded up.
_TOKENS_PER_SLOT = 1024


class TileIndex(Protocol):
    """Overlap search index over the sets in one tile."""

    token_type: ClassVar[type]

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray): ...

    def partners(
        self, row: int, min_overlaps: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[int]:
        """Yield earlier candidates that meet their minimum overlap. Candidates may be masked out during iteration."""


def min_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return the minimum number of shared tokens two sets need for a Jaccard similarity of ``min_percent``."""
    return -(-min_percent * (sizes + other_sizes) // (100 + min_percent))


def prefix_lengths(sizes: np.ndarray, min_percent: int) -> np.ndarray:
    """Return prefix filter lengths: under a common token order, the prefixes of two similar sets must overlap."""
    return np.minimum(sizes * (100 - min_percent) // 100 + 1, sizes)


def _replicate_or_hash(num_buckets_col: str, replicate: Column) -> Column:
    """Explode a row to every bucket if ``replicate`` is true; otherwise pick one by hashing its id and group."""
    hash_bucket = array(pmod(xxhash64("id", "group"), num_buckets_col))
    return explode(
        when(replicate, sequence(lit(0), col(num_buckets_col) - 1)).otherwise(
            hash_bucket
        )
    )


def _count_tiles(condition: Column, sets_per_tile: int) -> Column:
    return ceil(
        F.sum(when(condition, ceil(col("size") / _TOKENS_PER_SLOT))) / sets_per_tile
    )


def _merge_component_labels(
    tile: pa.RecordBatch, index_type: type[TileIndex], min_percent: int
) -> np.ndarray:
    """Match each probe set against earlier indexed sets in other components, and return the merged labels."""
    tokens, offsets = unpack_binary(tile["tokens"], index_type.token_type)
    labels, sizes, is_probe, is_indexed = (
        np.array(tile[name]) for name in ("label", "size", "probes", "indexed")
    )
    index = index_type(tokens, offsets)
    lengths = np.diff(offsets)
    for row in np.flatnonzero(is_probe).tolist():
        min_overlaps = min_overlap(sizes[:row], sizes[row], min_percent)
        candidate_mask = (
            is_indexed[:row]
            & (labels[:row] != labels[row])
            & (np.minimum(lengths[:row], lengths[row]) >= min_overlaps)
        )
        for neighbor in (
            index.partners(row, min_overlaps, candidate_mask)
            if candidate_mask.any()
            else ()
        ):
            low, high = sorted((labels[row], labels[neighbor]))
            labels[labels == high] = low
            candidate_mask &= labels[:row] != low
    return labels


def _find_edges(
    tiled_sets: DataFrame, index_type: type[TileIndex], min_percent: int
) -> DataFrame:
    """Search each tile and return an edge from each merged label to the lowest label connected to it in that tile."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "tile"):
            tiles = (
                batch[start:end]
                for start, end in pairwise(
                    run_offsets(batch["tile"].to_numpy()).tolist()
                )
            )
            labels = batch["label"].to_numpy()
            merged = np.concatenate(
                [
                    _merge_component_labels(tile, index_type, min_percent)
                    for tile in tiles
                ]
            )
            yield pa.record_batch({"label": labels, "lowest": merged}).filter(
                labels != merged
            )

    sorted_sets = tiled_sets.repartition("tile").sortWithinPartitions(
        "tile", "probes", "id"
    )
    return sorted_sets.mapInArrow(search_tiles, "label long, lowest long")


def _assign_hub_tiles(members: DataFrame) -> DataFrame:
    is_hub = members.id == members.hub
    return members.withColumn("place", _replicate_or_hash("tiles", is_hub)).select(
        "id",
        xxhash64("group", "place").alias("tile"),
        members.id.alias("label"),
        (~is_hub).alias("probes"),
        lit(True).alias("indexed"),
    )


def _count_shared_tokens(members: DataFrame, token_type: type) -> DataFrame:
    """Count each member's ``tokens`` that also occur in another member of its group, as ``shared``."""

    def hash_group_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens, offsets = unpack_binary(batch["tokens"], token_type)
        return (
            mix64(mix64(batch["group"].to_numpy()).repeat(np.diff(offsets)) + tokens),
            offsets,
        )

    def count_shared(batch: pa.RecordBatch, key_counts: KeyCounts) -> pa.RecordBatch:
        keys, offsets = hash_group_tokens(batch)
        shared_counts = segment_sums(key_counts.count(keys) > 1, offsets)
        return batch.select(["id", "group", "size"]).append_column(
            "shared", pa.array(shared_counts)
        )

    schema = "id long, group long, size long, shared long"
    return map_with_key_counts(
        members,
        lambda batch: (hash_group_tokens(batch)[0], None),
        count_shared,
        schema,
        "id",
        "tokens",
    )


def _filter_link_candidates(members: DataFrame, min_percent: int) -> DataFrame:
    """Keep members with enough shared tokens to match. ``core`` ones meet the stricter bound for a pair's smaller set."""
    shared, size = col("shared"), col("size")
    is_core = (100 + min_percent) * shared >= 2 * min_percent * size
    return members.filter(100 * shared >= min_percent * size).select(
        "id", "group", "size", is_core.alias("core")
    )


def _assign_unmatched_tiles(
    members: DataFrame, sets_per_tile: int, max_lookup_rows: int
) -> DataFrame:
    """Build two tile grids per group: unmatched core members probe all members, other unmatched ones probe the core."""
    largest_components = (
        members.groupBy("group", "label")
        .count()
        .groupBy("group")
        .agg(F.max(struct("count", "label")))
    )
    unmatched = lookup(
        members,
        largest_components.toDF("group", "main"),
        "group",
        "inner",
        max_lookup_rows,
    ).filter("label != main.label")
    probe_side = unmatched.drop("main").withColumns(
        {"grid": col("core"), "probes": lit(True)}
    )
    index_side = members.withColumn(
        "grid", explode(array_distinct(array(lit(True), ~col("core"))))
    )
    both_sides = probe_side.unionByName(index_side.withColumn("probes", lit(False)))
    is_probe = col("probes")
    grids = both_sides.groupBy("group", "grid").agg(
        _count_tiles(is_probe, sets_per_tile).alias("rows"),
        _count_tiles(~is_probe, sets_per_tile).alias("columns"),
    )
    assignments = lookup(
        both_sides, grids.dropna(), ["group", "grid"], "inner", max_lookup_rows
    )
    assignments = assignments.withColumn(
        "row", _replicate_or_hash("rows", ~is_probe)
    ).withColumn("column", _replicate_or_hash("columns", is_probe))
    tile = xxhash64("group", "grid", "row", "column")
    return assignments.select(
        "id", tile.alias("tile"), "label", "probes", (~is_probe).alias("indexed")
    )


def cluster_similar_sets(
    members: DataFrame,
    sets: DataFrame,
    index_type: type[TileIndex],
    min_percent: int,
    sets_per_tile: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Cluster sets at a Jaccard threshold of ``min_percent``.

    Maps each ``id`` to the lowest id in its component, as ``root``. The roots themselves are omitted.

    ``sets`` has ``id``, ``size`` and packed ``tokens``, which may omit tokens that occur in no other set.
    ``members`` has ``id``, ``group``, ``size`` and ``centrality``, which affects only performance. It may also have
    ``shared``, the number of tokens that also occur in other sets; otherwise this is computed on demand.
    """
    groups = members.groupBy("group").agg(
        count("*").alias("count"),
        _count_tiles(lit(True), sets_per_tile).alias("tiles"),
        F.max(struct("centrality", "id"))["id"].alias("hub"),
    )
    sets = sets.select("id", "size", "tokens")
    num_members = members.count()
    members = checkpoint(
        lookup(members, groups.filter("count > 1"), "group", "inner", num_members // 2)
    )
    assignments = _assign_hub_tiles(members)
    edges = checkpoint(
        _find_edges(
            lookup(sets, assignments, "id", "inner", assignments.count()),
            index_type,
            min_percent,
        )
    )
    roots = connected_components(edges).toDF("id", "root")

    multi_tile_members = members.filter("tiles > 1")
    if not (num_members := multi_tile_members.count()):
        return roots
    sets = lookup(sets, multi_tile_members.select("id"), "id", "left_semi", num_members)
    if "shared" not in members.columns:
        member_tokens = checkpoint(
            lookup(multi_tile_members.select("id", "group"), sets, "id", "inner")
        )
        multi_tile_members = _count_shared_tokens(member_tokens, index_type.token_type)
    candidates = lookup(
        _filter_link_candidates(multi_tile_members, min_percent),
        roots,
        "id",
        at_most=roots.count(),
    )
    candidates = checkpoint(
        candidates.withColumn("label", coalesce("root", "id")).drop("root")
    )
    extra_edges = checkpoint(
        _find_edges(
            lookup(
                _assign_unmatched_tiles(candidates, sets_per_tile, num_members),
                sets,
                "id",
                "inner",
            ),
            index_type,
            min_percent,
        )
    )
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(roots.union(extra_edges)).toDF("id", "root")
    )

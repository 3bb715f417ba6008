from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from math import log2
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_distinct, expr, lit, when

from scorebook.llm.bins import BinTree, best_fit_decreasing, balanced_capacity
from scorebook.llm.corpus import read_corpus
from scorebook.llm.sharding import assign_shards, balanced_shards, write_shards
from tests.builders import values
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.settings import TINY_PARTITIONS, overridden

ITEM_SIZES = st.lists(st.integers(1, 30), max_size=60).map(
    lambda sizes: sorted(sizes, reverse=True)
)
ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_text(1 + doc_id % 170, doc_id % 340)) for doc_id in range(500)),
]


def assign_bins_naively(
    sizes: list[int], capacity: int, max_bins: int | None = None
) -> list[int]:
    """Return each item's bin index using a reference best-fit algorithm that scans every bin per item."""
    loads, assignments = [], []
    for size in sizes:
        candidate_loads = [load for load in loads if load + size <= capacity]
        if not candidate_loads and len(loads) != max_bins:
            loads.append(0)
        assignments.append(loads.index(max(candidate_loads, default=min(loads))))
        loads[assignments[-1]] += size
    return assignments


def assign_bins_in_batches(
    sizes: list[int], capacity: int, max_bins: int | None = None
) -> list[int]:
    steps = best_fit_decreasing(Counter(sizes).items(), capacity, max_bins)
    return [bin_id for bin_id, count in steps for _ in range(count)]


def get_shard_sizes(assignments_df) -> list[int]:
    return [size for _, size in values(assignments_df.groupBy("shard").sum("size"))]


@settings(deadline=None, max_examples=300)
@given(ITEM_SIZES, st.integers(1, 70), st.none() | st.integers(1, 9))
def test_batched_bin_packing_matches_naive_packing(sizes, capacity, max_bins):
    assert assign_bins_in_batches(sizes, capacity, max_bins) == assign_bins_naively(
        sizes, capacity, max_bins
    )


@settings(deadline=None, max_examples=300)
@given(ITEM_SIZES, st.integers(1, 9))
def test_balanced_bin_loads_differ_by_at_most_largest_item(sizes, num_bins):
    loads = [0] * num_bins
    for size, bin_id in zip(
        sizes,
        assign_bins_in_batches(
            sizes,
            balanced_capacity(Counter(sizes).items(), sum(sizes), num_bins),
            num_bins,
        ),
    ):
        loads[bin_id] += size
    assert max(loads) - min(loads) <= max(sizes, default=0)
    assert sum(map(bool, loads)) == min(num_bins, len(sizes))


def test_packing_a_trillion_items_takes_few_steps_per_bin():
    size_counts = [(size, 10**10) for size in range(116, 16, -1)]
    total_size = sum(size * count for size, count in size_counts)
    steps = list(
        best_fit_decreasing(
            size_counts, balanced_capacity(size_counts, total_size, 1000), 1000
        )
    )
    assert sum(count for _, count in steps) == 10**12 and len(steps) < 4000


def test_bin_tree_stays_balanced():
    tree, rng = BinTree(), random.Random(1)
    for bin_id in range(2000):
        tree.add(bin_id, bin_id)
    for _ in range(5000):
        free_capacity, bin_id = (
            tree.take_tightest(rng.randrange(2000)) or tree.take_emptiest()
        )
        tree.add(free_capacity // 2, bin_id)
        assert tree.height <= 1.45 * log2(2002)


@pytest.mark.parametrize(
    "limit", [{"capacity": 9000}, {"shards": 7}], ids=["fixed_capacity", "fixed_number"]
)
def test_assign_shards_matches_naive_group_packing(spark, limit):
    groups = defaultdict(list)
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is not None, row[0])):
        encoded = (text or "").encode()
        groups[sha256(encoded).digest()].append(
            (doc_id, len(encoded) + 16, crc32(encoded))
        )
    sizes = {
        group_key: sum(size for _, size, _ in members)
        for group_key, members in groups.items()
    }
    sizes = dict(sorted(sizes.items(), key=lambda item: (-item[1], item[0])))
    capacity = limit.get("capacity") or balanced_capacity(
        Counter(sizes.values()).items(), sum(sizes.values()), 7
    )
    shards = defaultdict(list)
    for group_key, shard in sorted(
        zip(
            sizes,
            assign_bins_naively(list(sizes.values()), capacity, limit.get("shards")),
        )
    ):
        shards[shard] += groups[group_key]

    actual = values(
        assign_shards(make_documents_df(ROWS), **limit),
        "shard",
        "slot",
        "doc_id",
        "size",
        "text_crc32",
    )
    assert actual == [
        (shard, slot, *row)
        for shard in sorted(shards)
        for slot, row in enumerate(shards[shard])
    ]


def test_skewed_group_stays_in_one_shard_across_tasks_and_other_shards_are_balanced(
    spark,
):
    text = when(col("id") % 3 == 0, "x" * 99).otherwise(
        expr("concat(id, repeat('y', int(id % 150)))")
    )
    with overridden(spark, TINY_PARTITIONS | {"spark.sql.shuffle.partitions": "12"}):
        assignments_df = assign_shards(
            spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text")),
            10,
        )
    skewed_size, *other_sizes = get_shard_sizes(assignments_df)
    assert (
        skewed_size == 10_000 * 115
        and len(other_sizes) == 9
        and max(other_sizes) - min(other_sizes) < 25
    )
    assert values(assignments_df.filter("shard = 0"), "slot", "doc_id") == list(
        enumerate(range(0, 30_000, 3))
    )


def test_assign_shards_groups_by_custom_column(spark):
    docs_df = make_documents_df(
        (doc_id, generate_text(20, doc_id)) for doc_id in range(90)
    ).withColumn("site", col("doc_id") % 9)
    assignments = values(assign_shards(docs_df, 3, group_by="site"), "doc_id", "shard")
    assert (
        len({(doc_id % 9, shard) for doc_id, shard in assignments}) == 9
        and len(assignments) == 90
    )


def test_write_shards_writes_rows_in_slot_order(spark, tmp_path):
    docs_df = make_documents_df(ROWS).withColumn("shard", lit("clashes"))
    write_shards(docs_df, str(tmp_path / "shards"), 5)
    written_rows = [
        (shard, row["doc_id"], crc32((row["text"] or "").encode()), row["a.b"])
        for shard in range(5)
        for file in sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assignments = values(
        assign_shards(docs_df, 5), "shard", "slot", "doc_id", "text_crc32"
    )
    assert written_rows == [
        (shard, doc_id, checksum, "extra") for shard, _, doc_id, checksum in assignments
    ]


def test_assign_shards_handles_empty_input_and_requires_exactly_one_positive_limit(
    spark,
):
    assert assign_shards(make_documents_df([]), 4).isEmpty()
    for invalid_limits in [(None, None), (4, 100), (0, None), (None, -1)]:
        with pytest.raises(ValueError):
            assign_shards(make_documents_df([]), *invalid_limits)


def test_corpus_is_split_into_forty_balanced_shards(spark, medium_dir):
    sharded_df = balanced_shards(spark, medium_dir).join(
        read_corpus(spark, medium_dir), "doc_id"
    )
    distinct_text_counts = dict(
        values(sharded_df.groupBy("shard").agg(count_distinct("text")))
    )
    multi_group_sizes = [
        size
        for shard, size in enumerate(get_shard_sizes(sharded_df))
        if distinct_text_counts[shard] > 1
    ]
    assert list(distinct_text_counts) == list(range(40)) and max(
        multi_group_sizes
    ) < 1.01 * min(multi_group_sizes)
    assert (
        sum(distinct_text_counts.values())
        == sharded_df.select("text").distinct().count()
    )

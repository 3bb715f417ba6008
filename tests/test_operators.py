"""Tests for the generic operators against plain Python reference implementations."""

from __future__ import annotations

from itertools import groupby, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, raise_error, when

from scorebook.operators import joins
from scorebook.operators.execution import observe_aggregates, cached, run_concurrently
from scorebook.operators.graphs import connected_components, compute_hop_distances
from scorebook.operators.latest import greatest_per_key
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.operators.ranking import filter_top_ranks, with_rank
from scorebook.operators.sequences import (
    with_preceding_min,
    with_previous,
    with_runs,
    with_preceding_sum,
)
from scorebook.sources.scratch import staged
from tests.builders import make_df, values
from tests.settings import overridden

pytestmark = pytest.mark.usefixtures("spark")
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def test_greatest_per_key_ranks_nulls_lowest_and_keeps_null_values():
    rows = [
        {"key": 1, "rank": None, "name": "a"},
        {"key": 1, "rank": -9},
        {"key": 2, "rank": None, "name": "c"},
    ]
    result_df = greatest_per_key(
        make_df("key int, rank int, name string", rows), ["key"], ["rank"]
    )
    assert values(result_df) == [(1, -9, None), (2, None, "c")]


def override_block_settings(spark, num_partitions: int):
    conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return overridden(spark, conf)


@few_examples
@example(sequence=[1] * 9, blocks=7)
@example(sequence=[0, 1, 1, 0, 0, 0, 1, 0], blocks=16)
@given(
    sequence=st.lists(st.integers(0, 2), min_size=1, max_size=30),
    blocks=st.integers(1, 12),
)
def test_sequence_operators_are_independent_of_partition_boundaries(
    spark, sequence, blocks
):
    df = make_df(
        "key int, turn int, value int",
        [
            {"key": key, "turn": index, "value": value}
            for index, value in enumerate(sequence)
            for key in (2, 1)
        ],
    )
    with override_block_settings(spark, blocks):
        runs_df = with_runs(df, ["key"], ["turn"], col("value")).filter("key = 2")
        lagged_df = with_previous(df, ["key"], ["turn"], ["value"]).filter("key = 2")
        preceding_sum_df = with_preceding_sum(
            df, ["key"], ["turn"], col("value"), "total"
        ).filter("key = 2")
        preceding_min_df = with_preceding_min(
            df, ["key"], ["turn"], col("value"), "low"
        ).filter("key = 2")

    run_numbers = [
        run_number
        for run_number, (_, run) in enumerate(groupby(sequence), 1)
        for _ in run
    ]
    indices = range(len(sequence))
    previous_values = [None, *sequence]
    expected = list(zip(indices, run_numbers, previous_values, [*indices[1:], None]))
    assert values(runs_df, "turn", "run_no", "previous_value", "next_order") == expected
    assert values(lagged_df, "turn", "previous.value") == list(
        zip(indices, previous_values)
    )
    assert values(preceding_sum_df, "turn", "total") == [
        (index, sum(sequence[:index])) for index in indices
    ]
    assert values(preceding_min_df, "turn", "low") == [
        (index, min(sequence[:index], default=None)) for index in indices
    ]


@few_examples
@example(scores=[0.0] * 20 + [1e300, -1e300], blocks=8)
@given(
    scores=st.lists(st.integers(-6, 6).map(lambda n: n / 4), max_size=30),
    blocks=st.integers(1, 12),
)
def test_rank_is_one_plus_the_number_of_higher_scores(spark, scores, blocks):
    df = make_df(
        "season int, score double", [{"season": 1, "score": score} for score in scores]
    )
    expected = sorted(
        (score, 1 + sum(other > score for other in scores)) for score in scores
    )
    with override_block_settings(spark, blocks):
        assert values(with_rank(df, ["season"], "score"), "score", "place") == expected
    assert values(filter_top_ranks(df, ["season"], "score", 3), "score", "place") == [
        e for e in expected if e[1] <= 3
    ]


def test_as_of_join_matches_the_latest_row_at_or_before_the_timestamp():
    history_df = make_df(
        "key int, since int", [{"key": 1, "since": 10}, {"key": 1, "since": 20}]
    )
    lookups = [
        (None, 15),
        (1, None),
        (1, 9),
        (1, 10),
        (1, 19),
        (1, 20),
        (1, 99),
        (2, 15),
    ]
    df = make_df(
        "key int, at int", [{"key": key, "at": timestamp} for key, timestamp in lookups]
    )
    actual = values(joins.as_of_join(df, history_df, ["key"], "at", "since"))
    assert [since for _, _, since in actual] == [None, None, None, 10, 10, 20, 20, None]


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, -1])
def test_connected_components_of_a_long_chain_a_star_and_a_self_loop(
    monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    chain = Random(0).sample(range(-5, 3000), 3005)
    edges = [
        *pairwise(chain),
        *((9999, leaf) for leaf in range(5000, 5100)),
        (7000, 7000),
        (5000, 9999),
    ]
    roots = dict(
        values(
            connected_components(
                make_df("a long, b long", [{"a": a, "b": b} for a, b in edges])
            )
        )
    )
    assert roots == dict.fromkeys(range(-4, 3000), -5) | dict.fromkeys(
        [*range(5001, 5100), 9999], 5000
    )


def test_connected_components_of_a_chain_requiring_many_iterations(spark):
    roots_df = connected_components(
        spark.range(70_000).selectExpr("id", "id + 1 AS next")
    )
    assert values(roots_df.groupBy("root").count()) == [(0, 70_000)]


def test_hop_distances_use_shortest_paths_of_any_length():
    chain = [(member, group) for group in range(40) for member in (group, group + 1)]
    memberships = [*chain, (0, 100), (3, 100), (77, 200), (78, 200)]
    df = make_df(
        "member long, group long",
        [{"member": member, "group": group} for member, group in memberships],
    )
    hops = dict(
        values(compute_hop_distances(df, make_df("member long", [{"member": 0}])))
    )
    assert hops == {0: 0, 1: 1, 2: 2} | {member: member - 2 for member in range(3, 41)}
    assert values(
        compute_hop_distances(df, make_df("member long", [{"member": -1}]))
    ) == [(-1, 0)]


@pytest.mark.parametrize(
    ("count", "cell_rows"), [(0, 64), (4, 64), (1500, 64), (1500, 4096)]
)
def test_nearest_neighbours_are_exact_with_many_duplicate_points(count, cell_rows):
    rng = np.random.default_rng(0)
    positions = rng.exponential(size=(count, 4)).round(1)
    positions[::3] = 0.5
    owners = np.arange(count) // 2
    rows = [
        {"id": i, "owner": int(owners[i]), "position": positions[i].tolist()}
        for i in range(count)
    ]
    pairs = values(
        nearest_neighbours(
            make_df("id long, owner long, position array<double>", rows), 5, cell_rows
        )
    )

    assert len(set(pairs)) == len(pairs)
    neighbours_by_point = {
        point: [neighbour for _, neighbour in group]
        for point, group in groupby(pairs, key=lambda pair: pair[0])
    }
    assert len(neighbours_by_point) == count
    for point, neighbours in neighbours_by_point.items():
        distances = np.linalg.norm(positions - positions[point], axis=1)
        assert owners[point] not in owners[neighbours]
        assert sorted(distances[neighbours]) == pytest.approx(
            sorted(distances[owners != owners[point]])[:5]
        )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_cache_is_eager_isolated_and_unpersisted_on_error(spark):
    with pytest.raises(Exception, match="computed"), cached(
        spark.range(3).select(raise_error("computed"))
    ):
        pass
    with pytest.raises(KeyError), cached(spark.range(3)) as cached_df:
        with cached(spark.range(3)):
            pass
        assert cached_df.storageLevel.useMemory
        raise KeyError
    assert not cached_df.storageLevel.useMemory


def test_aggregates_are_reported_when_the_plan_is_optimized_to_an_empty_relation(spark):
    df = spark.range(0, 100, numPartitions=7)
    aggregates = (F.count("*"), F.max("id"), collect_set(lit(1)))
    assert observe_aggregates(df, *aggregates) == [100, 99, [1]]
    empty_at_runtime_df = df.join(df.filter("id < 0").distinct(), "id")
    for empty_df in (df.filter("false"), spark.range(0), empty_at_runtime_df):
        assert observe_aggregates(empty_df, *aggregates) == [0, None, []]
        with staged(empty_df, *aggregates) as (staged_df, *observed):
            assert (staged_df.collect(), observed) == ([], [0, None, []])


def test_staged_table_exists_within_its_context_and_is_deleted_on_error(spark):
    failing_df = spark.range(3).select(
        when(col("id") < 2, 0).otherwise(raise_error("computed")).alias("id")
    )
    with pytest.raises(Exception, match="computed"), staged(failing_df, F.count("*")):
        pass
    with pytest.raises(KeyError), staged(spark.range(5), F.sum("id")) as (
        staged_df,
        total,
    ):
        files = [Path(file.removeprefix("file://")) for file in staged_df.inputFiles()]
        assert (staged_df.count(), total) == (5, 10)
        assert files and all(file.exists() for file in files)
        raise KeyError
    assert not any(file.exists() for file in files)

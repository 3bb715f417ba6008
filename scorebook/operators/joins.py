"""Join helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lead

# At this row count, a table with a few numeric columns broadcasts as a few tens of megabytes.
BROADCAST_ROWS = 500_000

# Maximum number of ids collected into an IN filter, which Parquet can use to skip row groups and pages.
LISTED_IDS = 1000

_PARTITION_COUNT_UPPER_BOUND = 2**24


def _force_shuffle(table: DataFrame) -> DataFrame:
    """Force a join to shuffle this table even if it is already partitioned by the join key.

    AQE splits a skewed partition only when both sides of a join come directly from a shuffle.
    Coalescing to more partitions than exist moves no data, but hides the existing partitioning from the planner.
    """
    return table.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def fits_broadcast(at_most: int | None) -> bool:
    """Return whether a narrow table's row count is known and within the broadcast limit."""
    return at_most is not None and at_most <= BROADCAST_ROWS


def broadcast_if_small(table: DataFrame, at_most: int | None) -> DataFrame:
    """Add a broadcast hint to a narrow table that is known to be small; otherwise force a shuffle."""
    return broadcast(table) if fits_broadcast(at_most) else _force_shuffle(table)


def is_auto_broadcast(table: DataFrame) -> bool:
    """Return whether the table's size, estimated from its files, is within Spark's auto-broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] | str,
    how: str = "left",
    at_most: int | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per key.

    AQE broadcasts the table if it is small at runtime, and otherwise splits the skewed partitions of ``rows``.
    Either way, both sides are shuffled first. Iterative callers that have counted a narrow table can pass
    ``at_most``, an upper bound on its row count, so that a small table is broadcast without that shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(broadcast_if_small(table, at_most), join_keys, how)


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows that may match ``keys`` on all its columns, without shuffling them. 'left_anti' returns the rest.

    There are false positives but no false negatives, so an exact join must follow. Any number of keys is
    broadcast as a Bloom filter of at most ``BROADCAST_ROWS`` words, with each key setting three bits in one word.
    """
    dtypes = dict(rows.dtypes)
    key_hash = (
        "xxhash64("
        + ", ".join(f"try_cast(`{name}` AS {dtypes[name]})" for name in keys.columns)
        + ")"
    )
    word_index = f"pmod(shiftright({key_hash}, 18), {max(BROADCAST_ROWS, 1)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        how,
    )


def prefilter_if_large(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Apply a Bloom filter if there are too many keys to broadcast, so a later join shuffles few unmatched rows."""
    return prefilter_by_keys(rows, keys) if count > BROADCAST_ROWS else rows


def isin_ids(column: str, ids: Iterable[int]) -> Column:
    """Build an IN predicate as a single SQL expression, avoiding the JVM call that ``isin`` makes for each id."""
    in_list = ", ".join(f"{value:d}L" for value in sorted(set(ids)))
    return expr(f"`{column}` IN ({in_list})" if in_list else "false")


def collect_lowest_rows(rows: DataFrame) -> list[Row]:
    """Collect the first ``LISTED_IDS + 1`` rows in ascending order, one more than the IN filter limit."""
    return rows.orderBy(*rows.columns).take(LISTED_IDS + 1)


@dataclass(frozen=True, eq=False)
class KeySet:
    """The ids in one column of a batch, with statistics computed once and reused to filter large tables."""

    keys: DataFrame
    size: int
    lowest: int | None
    highest: int | None

    @staticmethod
    def measures(column: str) -> tuple[Column, Column, Column]:
        return F.count(column), F.min(column), F.max(column)

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> KeySet:
        return cls(rows.select(column), *rows.agg(*cls.measures(column)).first())

    @classmethod
    def of_parts(
        cls, rows: DataFrame, column: str, part: Column
    ) -> tuple[KeySet, dict[object, KeySet]]:
        """Build an overall key set and one per value of the low-cardinality ``part``, in a single pass."""
        key_sets = {
            value: cls(rows.filter(part == value).select(column), *stats)
            for value, *stats in rows.dropna(subset=column)
            .groupBy(part)
            .agg(*cls.measures(column))
            .collect()
        }
        bounds = [
            bound
            for key_set in key_sets.values()
            for bound in (key_set.lowest, key_set.highest)
        ]
        size = sum(key_set.size for key_set in key_sets.values())
        return (
            cls(
                rows.select(column),
                size,
                min(bounds, default=None),
                max(bounds, default=None),
            ),
            key_sets,
        )

    @property
    def are_few(self) -> bool:
        return self.size <= LISTED_IDS

    @cached_property
    def may_hold(self) -> Column:
        """A pushdown predicate that matches every id: a range check, plus an IN list if the set is small.

        Parquet checks a range against its statistics, and an IN list also against dictionaries, Bloom filters and page
        indexes. Ids mostly increase over time, so a large set's low outliers are listed to keep the range tight.
        """
        (name,) = self.keys.columns
        column = col(name)
        if self.lowest == self.highest:
            return isin_ids(name, [self.lowest] if self.size else [])
        in_range = column.between(self.lowest, self.highest)
        if not self.are_few and self.highest - self.lowest < 2 * self.size:
            return in_range
        ids = [value for (value,) in collect_lowest_rows(self.keys.dropna())]
        if self.are_few:
            return in_range & isin_ids(name, ids)
        range_start = next(
            value for value in ids if ids[-1] - value <= self.highest - ids[-1]
        )
        return in_range & (
            (column >= range_start)
            | isin_ids(name, (value for value in ids if value < range_start))
        )

    def prune(self, table: DataFrame) -> DataFrame:
        """Filter a table with the pushdown predicate only. Some rows with other ids may remain."""
        return table.filter(self.may_hold)

    def sift(self, table: DataFrame) -> DataFrame:
        """Prune a table, adding a Bloom filter for large key sets, so a later join shuffles few unmatched rows."""
        return prefilter_if_large(self.prune(table), self.keys, self.size)

    def narrow(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows with these ids. All or nearly all other rows are dropped at scan time."""
        if self.are_few:
            return self.prune(table)
        keys = self.keys if self.size <= BROADCAST_ROWS else self.keys.distinct()
        return lookup(
            self.sift(table), keys, keys.columns, "left_semi", self.size
        ).select(*table.columns)


def join_stored(
    batch: DataFrame, stored: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left- or anti-join a batch to a stored table that may be far larger. The batch is read twice.

    Spark cannot broadcast the preserved side of such a join, and would shuffle the whole table. Semi-joining
    the table to the batch's keys first lets a small batch be broadcast instead.
    """
    join_keys = list(on)
    return batch.join(
        stored.join(batch.select(*join_keys).distinct(), join_keys, "left_semi"),
        join_keys,
        how,
    )


def as_of_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Join each row to its key's latest ``history`` row with ``since <= at``, or to nulls if there is none.

    Each key's history must be small, such as one row per day of a season; ``rows`` may be arbitrarily skewed.
    """
    until = lead(since).over(Window.partitionBy(*keys).orderBy(since))
    key_aliases = {key: f"history_{key}" for key in keys}
    periods = _force_shuffle(
        history.withColumn("until", until).withColumnsRenamed(key_aliases)
    )
    in_period = [
        col(since) <= col(at),
        col("until").isNull() | (col(at) < col("until")),
    ]
    same_key = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return rows.join(periods, same_key + in_period, "left").drop(
        "until", *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

"""Parquet tables with atomic, multi-table transactions.

Parquet cannot be updated in place, and overwriting a folder that a query plan still reads destroys its
input. Every write therefore goes to a new folder, and a small, versioned JSON manifest lists the folders
that make up each table::

    _versions/000000007.json
    batting_log/written_by=day-2025-07-18.3f9c2a1b/season=2025/month=7/part-...parquet

Committing the next manifest is the only step visible to readers. A job that fails before the commit has
no effect, and existing DataFrames stay valid after later writes. This module never deletes files:
``Warehouse.unused_folders`` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, fields, replace
from itertools import groupby
from threading import Lock
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, month, pmod, xxhash64, year

from scorebook.functions.dates import utc_month
from scorebook.operators.execution import observe_aggregates
from scorebook.operators.joins import (
    KeySet,
    broadcast_if_small,
    fits_broadcast,
    prefilter_by_keys,
)
from scorebook.operators.partitions import has_small_input, rows_per_file
from scorebook.schemas import Table
from scorebook.sources.files import Folder

# A partition filter: the values to read for each partition column, or just those of the first partition column.
Partitions = Mapping[str, Collection] | Collection | None

_PUBLISH_LOCK = Lock()


class ConcurrentChangeError(RuntimeError):
    """Another job modified a table this transaction depends on. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class StoredTable:
    """A table's definition, its warehouse folders, and any attached external Parquet data."""

    table: Table
    folders: tuple[str, ...] = ()
    attached: tuple[str, ...] = ()

    @property
    def has_data(self) -> bool:
        return bool(self.folders or self.attached)

    @classmethod
    def parse(cls, entry: dict) -> StoredTable:
        table = Table(
            **{field.name: entry["table"].get(field.name) for field in fields(Table)}
        )
        return cls(table, tuple(entry["folders"]), tuple(entry["attached"]))


def _version_file(version: int) -> str:
    return f"{version:09d}.json"


def _bloom_filter_options(column: str | None) -> dict[str, object]:
    """Return adaptive Bloom filter options. Parquet tries ten sizes (2 KB to 1 MB) and keeps the smallest that fits."""
    options = {
        f"enabled#{column}": True,
        "adaptive.enabled": True,
        f"candidates.number#{column}": 10,
    }
    return (
        {f"parquet.bloom.filter.{name}": value for name, value in options.items()}
        if column
        else {}
    )


class Snapshot:
    """A view of the tables at one version. ``marks`` are progress markers that jobs commit with their data."""

    def __init__(self, spark: SparkSession, root: Folder, version: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self.buckets: int = manifest["buckets"]
        self.marks: dict[str, int] = dict(manifest["marks"])
        self.tables = {
            name: StoredTable.parse(entry) for name, entry in manifest["tables"].items()
        }

    def stored(self, table: Table | str) -> StoredTable:
        """Return a table's storage metadata. A ``Table`` that was never written is empty; an unknown name raises."""
        return (
            self.tables[table]
            if isinstance(table, str)
            else self.tables.get(table.name, StoredTable(table))
        )

    def layout(self, table: Table) -> dict[str, Column]:
        """Return a table's partition columns, mapped to the expressions that compute them."""

        def make_unique_name(name: str) -> str:
            return make_unique_name(f"{name}_") if name in table.columns else name

        partition_cols = {}
        if source_col := table.partition_by:
            by_type = {
                "date": (make_unique_name("season"), year),
                "timestamp": (make_unique_name("month"), utc_month),
            }
            name, transform = by_type.get(table.columns[source_col], (source_col, col))
            partition_cols[name] = transform(source_col)
        if table.months_of:
            partition_cols[make_unique_name("month")] = month(table.months_of)
        if self.is_bucketed(table):
            bucket_key = col(table.bucket_by).cast(table.columns[table.bucket_by])
            partition_cols[make_unique_name("bucket")] = pmod(
                xxhash64(bucket_key), lit(self.buckets)
            )
        return partition_cols

    def is_bucketed(self, table: Table) -> bool:
        return table.bucket_by is not None and self.buckets > 1

    def read(self, table: Table | str, partitions: Partitions = None) -> DataFrame:
        """Read a table, optionally pruned to partitions such as ``{"season": [2025], "month": [7]}``.

        Keys that are not partition columns of the table are ignored.
        """
        return self._rows(self.stored(table), partitions)

    def paths(self, table: Table | str) -> list[str]:
        """Return a table's Parquet paths, for tools that read the files directly."""
        stored = self.stored(table)
        return [*stored.attached, *(self.root / folder for folder in stored.folders)]

    def written_by(self, table: Table, label: str) -> DataFrame:
        """Read the rows written by transactions with this label, without scanning the rest of the table."""
        stored = self.stored(table)
        folders = tuple(
            folder
            for folder in stored.folders
            if folder.startswith(f"{table.name}/written_by={label}.")
        )
        return self._rows(StoredTable(stored.table, folders))

    def _scan(self, table: Table, paths: Iterable[str], base_path: str) -> DataFrame:
        reader = self.spark.read.schema(table.ddl)
        return (reader.option("basePath", base_path) if base_path else reader).parquet(
            *paths
        )

    def _rows(
        self, stored: StoredTable, partitions: Partitions = None, *extra_exprs: str
    ) -> DataFrame:
        table, folders, dfs = stored.table, stored.folders, []
        partition_cols = {} if partitions is None else self.layout(table)
        partition_filter = (
            partitions
            if isinstance(partitions, Mapping)
            else dict(zip(partition_cols, [partitions]))
        )
        partition_cols = {
            name: expr
            for name, expr in partition_cols.items()
            if name in partition_filter
        }
        for name in partition_cols:
            # Prune the paths up front, because Spark lists every partition before pruning.
            dir_names = {f"{name}={value}" for value in partition_filter[name]}
            folders = [
                folder
                for folder in folders
                if not dir_names.isdisjoint(folder.split("/")[2:])
            ]
        # Folders attached from another warehouse also encode partition values in their paths.
        for base_path, paths in groupby(
            stored.attached, lambda path: path.rpartition("/written_by=")[0]
        ):
            dfs.append(self._scan(table, paths, base_path).withColumns(partition_cols))
        if folders:
            paths = [self.root / folder for folder in folders]
            dfs.append(self._scan(table, paths, self.root / table.name))
        if not dfs:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in table.columns.items()
            ]
            empty_df = self.spark.range(0).selectExpr(
                "named_struct('file_path', '') AS _metadata"
            )
            return empty_df.selectExpr(*null_exprs, *extra_exprs).filter("false")
        for name in partition_cols:
            dfs = [
                df.filter(col(name).isin(list(partition_filter[name]))) for df in dfs
            ]
        first_df, *other_dfs = (
            df.selectExpr(*(f"`{name}`" for name in table.columns), *extra_exprs)
            for df in dfs
        )
        return first_df.union(*other_dfs) if other_dfs else first_df


class Transaction(Snapshot):
    """A set of writes that commit atomically. Reads within a transaction see its own writes."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        version: int,
        manifest: dict,
        label: str,
    ):
        if not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-': {label!r}"
            )
        super().__init__(spark, root, version, manifest)
        self.label = label
        self.base = Snapshot(spark, root, version, manifest)
        self.consulted: set[str] = set()

    def stored(self, table: Table | str) -> StoredTable:
        stored = super().stored(table)
        self.consulted.add(stored.table.name)
        return stored

    def added_to(self, table: Table) -> DataFrame:
        """Read the rows that this transaction has written to a table so far."""
        stored = self.stored(table)
        new_folders = set(stored.folders) - set(self.base.stored(table).folders)
        return self._rows(StoredTable(stored.table, tuple(sorted(new_folders))))

    def declare(self, table: Table) -> None:
        """Create a table if it does not exist and add any missing columns, which are null in existing rows."""
        stored = self.stored(table)
        self.tables[table.name] = replace(
            stored, table=stored.table.with_columns(**table.columns)
        )

    def truncate(self, table: Table) -> None:
        self.tables[table.name] = StoredTable(table)

    def attach(self, table: Table, *paths: str) -> None:
        """Register existing Parquet data as an external table. The files are neither copied nor modified."""
        locations = tuple(Folder(self.spark, path).location for path in paths)
        self.tables[table.name] = StoredTable(table, attached=locations)

    def append(self, table: Table, df: DataFrame) -> None:
        stored = self.stored(table)
        self.tables[table.name] = replace(
            stored, folders=stored.folders + self._write(stored.table, df)
        )

    def append_arranged(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows without a shuffle and read only those rows back. Each task should cover few table partitions."""
        stored = self.stored(table)
        new_folders = self._write(stored.table, df, arranged=True)
        self.tables[table.name] = replace(stored, folders=stored.folders + new_folders)
        return self._rows(StoredTable(stored.table, new_folders))

    def replace(self, table: Table, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite a table's data and definition. ``df`` may read from the table it replaces.

        Set ``arranged`` to skip the shuffle when ``df`` is already partitioned to match the table's layout.
        """
        self.tables[table.name] = StoredTable(table, self._write(table, df, arranged))

    def replace_scope(
        self,
        table: Table,
        scope: DataFrame,
        df: DataFrame,
        range_col: str | None = None,
        partitions: Partitions = None,
        may_match: Column | str = "true",
        at_most: int | None = None,
    ) -> None:
        """Delete the rows that match a row of ``scope`` on all of its columns, and insert ``df``.

        ``range_col`` matches any value greater than or equal to the scope's. Only folders with deleted rows are
        rewritten, so this is an append when nothing matches. The scan for those folders is pruned to ``partitions``
        and filtered by the ``may_match`` predicate. ``scope`` is evaluated several times; ``at_most`` is an upper
        bound on its row count, if known.
        """
        scope = scope if at_most is None else broadcast_if_small(scope, at_most)

        def join_scope(stored_df: DataFrame, how: str) -> DataFrame:
            conditions = (
                f"stored.`{name}` {'>=' if name == range_col else '='} scope.`{name}`"
                for name in scope.columns
            )
            return stored_df.alias("stored").join(
                scope.alias("scope"), F.expr(" AND ".join(conditions)), how
            )

        def filter_matches(stored_df: DataFrame) -> DataFrame:
            return join_scope(stored_df.filter(may_match), "left_semi")

        stored = self.stored(table)
        touched, still_attached = self._touched(stored, partitions, filter_matches)
        existing_df = self._rows(touched)
        join_keys = scope.select(*(name for name in scope.columns if name != range_col))
        if has_small_input(existing_df):
            retained_df = join_scope(existing_df, "left_anti")
            copied_folders = ()
        else:
            managed_df, external_df = (
                self._rows(replace(touched, **{excluded: ()}))
                for excluded in ("attached", "folders")
            )
            if fits_broadcast(at_most):
                retained_df = join_scope(external_df, "left_anti")
                passthrough_df = join_scope(managed_df, "left_anti")
            else:
                # This join needs a shuffle, so prefilter to let rows that cannot match bypass it.
                retained_df = join_scope(
                    prefilter_by_keys(existing_df, join_keys), "left_anti"
                ).union(prefilter_by_keys(external_df, join_keys, "left_anti"))
                passthrough_df = prefilter_by_keys(managed_df, join_keys, "left_anti")
            # These rows are already partitioned by the table's layout, so copy them without a shuffle.
            copied_folders = (
                self._write(stored.table, passthrough_df, True)
                if touched.folders
                else ()
            )
        new_folders = copied_folders + self._write(
            stored.table, retained_df.unionByName(df.select(*stored.table.columns))
        )
        untouched_folders = tuple(sorted(set(stored.folders) - set(touched.folders)))
        self.tables[table.name] = StoredTable(
            stored.table, untouched_folders + new_folders, still_attached
        )

    def merge(self, table: Table, df: DataFrame, ids: KeySet | None = None) -> None:
        """Upsert rows by the table's key. Keys must be unique within ``df``.

        If the table has a ``found_by`` column, the scan is filtered by ``ids``, computed from ``df`` when omitted.
        """
        if not ids and table.found_by and self.stored(table).has_data:
            ids = KeySet.of(df, table.found_by)
        self.replace_scope(
            table, df.select(*table.key), df, may_match=ids.may_hold if ids else "true"
        )

    def _touched(
        self,
        stored: StoredTable,
        partitions: Partitions,
        filter_matches: Callable[[DataFrame], DataFrame],
    ) -> tuple[StoredTable, tuple[str, ...]]:
        """Return the folders and attached files that contain matching rows, and the attached paths that do not."""
        if not stored.has_data or not self.layout(stored.table):
            return stored, ()
        matched_df = filter_matches(
            self._rows(stored, partitions, "_metadata.file_path AS _file")
        ).select("_file")
        # The collected set is bounded by the number of stored files.
        (file_uris,) = observe_aggregates(matched_df, collect_set("_file"))
        matched_paths = {urlsplit(file).path for file in file_uris}
        depth = 2 + len(self.layout(stored.table))
        parent_folders = {
            "/".join(unquote(file).split("/")[-depth - 1 : -1])
            for file in matched_paths
        }
        touched_folders = tuple(
            folder for folder in stored.folders if folder in parent_folders
        )
        attached_files = (
            sorted(self._rows(replace(stored, folders=())).inputFiles())
            if stored.attached
            else []
        )
        touched_files = tuple(
            unquote(file)
            for file in attached_files
            if urlsplit(file).path in matched_paths
        )
        untouched_files = tuple(
            unquote(file)
            for file in attached_files
            if urlsplit(file).path not in matched_paths
        )
        return StoredTable(stored.table, touched_folders, touched_files), (
            untouched_files if touched_files else stored.attached
        )

    def _write(
        self, table: Table, df: DataFrame, arranged: bool = False
    ) -> tuple[str, ...]:
        partition_cols = self.layout(table)
        folder = f"{table.name}/written_by={self.label}.{uuid4().hex[:12]}"
        df = df.selectExpr(
            *(f"CAST(`{name}` AS {dtype})" for name, dtype in table.columns.items())
        )
        df = df.withColumns(partition_cols)
        if (table.months_of or self.is_bucketed(table)) and not arranged:
            # Rebalance so that tasks do not each write a small file to every month and bucket.
            df = df.hint("rebalance", *partition_cols)
        if partition_cols or table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        writer = df.write.options(
            compression="zstd", **_bloom_filter_options(table.found_by)
        )
        if arranged:
            # Cap the file size, or each rewrite of a folder would merge its files until a later sort spills.
            writer = writer.option("maxRecordsPerFile", rows_per_file())
        writer.partitionBy(*partition_cols).parquet(self.root / folder)
        return tuple(
            self.root.glob(folder + "".join(f"/{name}=*" for name in partition_cols))
        )


class Warehouse:
    """A collection of versioned tables stored under one location.

    ``buckets`` applies only to a new warehouse. Aim for a few gigabytes per bucket in each season of a fact table.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 1):
        self.spark = spark
        self.root = Folder(spark, location)
        self._versions = Folder(spark, self.root / "_versions")
        self._empty = {"buckets": buckets, "marks": {}, "tables": {}}
        self._seen = 0

    @property
    def version(self) -> int:
        """The number of commits so far, found by exponential search to avoid listing the manifests."""
        version, step = self._seen, 1
        while step:
            if self._versions.exists(_version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._seen = version
        return version

    def _contents(self, version: int) -> dict:
        return (
            json.loads(self._versions.read_text(_version_file(version)))
            if version
            else self._empty
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the tables at the given version, or the latest by default."""
        version = self.version if version is None else version
        return Snapshot(self.spark, self.root, version, self._contents(version))

    def read(self, table: Table | str, partitions: Partitions = None) -> DataFrame:
        return self.snapshot().read(table, partitions)

    def sql(self, query: str, args: dict | None = None) -> DataFrame:
        """Run a SQL query that references tables as ``{dim_games}`` and parameters as ``:name``."""
        snapshot = self.snapshot()
        referenced_tables = {
            name: snapshot.read(name)
            for name in snapshot.tables
            if f"{{{name}}}" in query
        }
        return self.spark.sql(query, args, **referenced_tables)

    @contextmanager
    def change(self, label: str) -> Iterator[Transaction]:
        """Open a transaction, and commit its writes atomically if the block exits without an error."""
        version = self.version
        txn = Transaction(
            self.spark, self.root, version, self._contents(version), label
        )
        yield txn
        if (txn.tables, txn.marks) != (txn.base.tables, txn.base.marks):
            with _PUBLISH_LOCK:
                self._publish(txn)

    def _publish(self, txn: Transaction) -> None:
        """Commit a transaction on top of the latest version, allowing concurrent commits to unrelated tables."""
        base, latest = txn.base, self.snapshot()
        modified_tables = {
            name: stored
            for name, stored in txn.tables.items()
            if stored != base.tables.get(name)
        }
        for name in txn.consulted | modified_tables.keys():
            if latest.tables.get(name) != base.tables.get(name):
                raise ConcurrentChangeError(
                    f"{name} changed while {txn.label} was running"
                )
        manifest = {
            "buckets": txn.buckets,
            "marks": txn.marks | dict(latest.marks.items() - base.marks.items()),
            "tables": {
                name: asdict(stored)
                for name, stored in (latest.tables | modified_tables).items()
            },
        }
        if not self._versions.publish_text(
            _version_file(latest.version + 1), json.dumps(manifest)
        ):
            raise ConcurrentChangeError(
                f"another job published just before {txn.label}"
            )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders unreferenced by the last ``keep_versions`` versions, including those of running jobs."""
        latest_version = self.version
        referenced_folders = {
            "/".join(folder.split("/")[:2])
            for version in range(max(latest_version - keep_versions, 0), latest_version)
            for stored in self.snapshot(version + 1).tables.values()
            for folder in stored.folders
        }
        return [
            self.root / folder
            for folder in self.root.glob("*/written_by=*")
            if folder not in referenced_folders
        ]

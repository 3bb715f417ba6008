"""Validate the stored tables against constraints that a database would enforce but Parquet does not.

Loads reject rows that violate them, but adopted and replaced tables bypass that validation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    to_json,
    when,
    zeroifnull,
)

from scorebook import schemas
from scorebook.functions.rules import longer_than
from scorebook.functions.stats import row_count
from scorebook.operators.joins import union_all
from scorebook.operators.partitions import choose_task_count
from scorebook.schemas import Table, columns_of_type
from scorebook.sources.tables import file_name, read_tables, create_scratch_warehouse
from scorebook.sources.warehouse import Warehouse

# One row per stored row and failed check. ``row_key`` holds the row's key columns as JSON.
CONSTRAINT_VIOLATIONS = Table(
    "constraint_faults",
    {
        **columns_of_type(
            "string", "table_name", "row_key", "rule_name", "column_name"
        ),
        "rows_with_key": "bigint",
    },
    partition_by="table_name",
)

_CHECK_COLUMNS = ["table_name", "rule_name", "column_name"]
_VIOLATIONS_PER_CHUNK = 10_000
_LINE_CONTEXT_COLUMNS = (
    "player_id",
    "game_date",
    "game_id",
    "team_id",
    "opposing_team_id",
    "is_home",
)


class Constraints(NamedTuple):
    """A table's constraints: unique key, non-nullable columns and maximum string lengths."""

    table: Table
    required: Sequence[str]
    widths: Mapping[str, int]


CONSTRAINTS = (
    Constraints(schemas.DIM_GAMES, tuple(schemas.DIM_GAMES.columns), {}),
    Constraints(
        schemas.DIM_TEAMS,
        ("team_id", "team_name"),
        {"team_name": schemas.TEAM_NAME_WIDTH},
    ),
    Constraints(
        schemas.DIM_VENUES, ("venue_id",), {"venue_name": schemas.VENUE_NAME_WIDTH}
    ),
    Constraints(
        schemas.DIM_PLAYERS,
        ("player_id", "player_name", "player_name_first", "player_name_last"),
        {
            "player_name": schemas.PLAYER_NAME_WIDTH,
            "player_name_first": schemas.NAME_PART_WIDTH,
            "player_name_last": schemas.NAME_PART_WIDTH,
            "field_position": schemas.POSITION_WIDTH,
            "bat_hand": 1,
            "throw_hand": 1,
        },
    ),
    Constraints(
        schemas.BATTING_LOG,
        _LINE_CONTEXT_COLUMNS,
        {"field_position": schemas.POSITION_WIDTH},
    ),
    Constraints(schemas.PITCHING_LOG, _LINE_CONTEXT_COLUMNS, {}),
    Constraints(schemas.BATTING_FACT, (), {}),
    Constraints(schemas.PITCHING_FACT, (), {}),
)


def _check_struct(table: Table, rule: str, column: str, *extra: Column) -> Column:
    return struct(
        *(
            lit(value).alias(name)
            for name, value in zip(_CHECK_COLUMNS, (file_name(table), rule, column))
        ),
        *extra,
    )


def _find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per occurrence of each duplicate key, with the key's row count in ``rows_with_key``.

    The counts are exploded back into rows in chunks. Joining back to the table instead could make Spark broadcast
    all of its keys, because their Parquet size understates their size in memory.
    """
    keys = df.select(*key).repartition(
        choose_task_count(df.sparkSession, df.count()), *key
    )
    count = col("rows_with_key")
    chunk_size = lit(_VIOLATIONS_PER_CHUNK)
    duplicates = keys.groupBy(*key).agg(row_count("rows_with_key")).filter(count > 1)
    chunks = duplicates.withColumn(
        "left", explode(sequence(count, lit(1), -chunk_size))
    ).repartition(*key, "left")
    return chunks.withColumn(
        "copy", explode(sequence(lit(1), least("left", chunk_size)))
    ).drop("left", "copy")


def find_constraint_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return a table's violations with the ``CONSTRAINT_VIOLATIONS`` columns. Key comparison is null-safe."""
    table, required, max_lengths = constraints
    key = struct(*table.key).alias("key")
    duplicates = _find_duplicate_keys(df, table.key).select(key, "rows_with_key")
    violations = [
        duplicates.withColumn(
            "check", _check_struct(table, "unique_key", ",".join(table.key))
        )
    ]
    checks = [
        when(df[name].isNull(), _check_struct(table, "not_null", name))
        for name in required
    ]
    checks += [
        when(longer_than(name, limit), _check_struct(table, "max_length", name))
        for name, limit in max_lengths.items()
    ]
    if checks:
        violations.append(
            df.select(key, explode(array_compact(array(*checks))).alias("check"))
        )
    row_key = to_json("key", {"ignoreNullFields": "false"}).alias("row_key")
    return union_all(violations).select("check.*", row_key, "rows_with_key")


def _summarize_checks(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return one row per check, with ``rows_checked`` and the ``worst`` value assuming no duplicate keys."""
    table, required, max_lengths = constraints
    worst = {
        **{("not_null", name): lit(None) for name in required},
        **{("max_length", name): F.max(length(name)) for name in max_lengths},
        ("unique_key", ",".join(table.key)): F.max(lit(1)),
    }
    checks = array(
        *(
            _check_struct(table, *check, value.cast("bigint").alias("worst"))
            for check, value in worst.items()
        )
    )
    return df.agg(row_count("rows_checked"), checks.alias("checks")).select(
        inline("checks"), "rows_checked"
    )


def stored_constraint_audit(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count unique-key, not-null and max-length violations in all eight stored tables.

    Returns one row per check, even if it passes. ``worst`` is the maximum string length or row count per key.
    The violations overwrite ``constraint_faults`` in the warehouse at ``location`` (default: a scratch warehouse).
    """
    audit_inputs = list(
        zip(
            read_tables(spark, data_dir, *(entry.table for entry in CONSTRAINTS)),
            CONSTRAINTS,
        )
    )
    warehouse = (
        Warehouse(spark, location)
        if location
        else create_scratch_warehouse(spark, data_dir)
    )
    with warehouse.change("audit") as change:
        change.replace(
            CONSTRAINT_VIOLATIONS,
            union_all(find_constraint_violations(*pair) for pair in audit_inputs),
        )
    by_check = warehouse.read(CONSTRAINT_VIOLATIONS).groupBy(*_CHECK_COLUMNS)
    violation_counts = by_check.agg(
        row_count("bad_rows"), F.max("rows_with_key").alias("most_rows")
    )
    checks = union_all(_summarize_checks(*pair) for pair in audit_inputs).join(
        violation_counts, _CHECK_COLUMNS, "left"
    )
    return checks.select(
        *_CHECK_COLUMNS,
        "rows_checked",
        zeroifnull("bad_rows").alias("bad_rows"),
        coalesce("most_rows", "worst").alias("worst"),
    )

"""Read the JSON Lines files that the fetcher writes to ``<landing folder>/<feed>/``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    replace,
    size,
    split,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from scorebook.functions.parsing import is_blank, read_utc_time
from scorebook.schemas import PROFILE, SCHEDULE, Feed
from scorebook.sources.files import Folder
from scorebook.transforms.roles import ROLES

# Feed column names mapped to top-level JSON keys, where the two differ.
JSON_KEYS = {
    "home_batters": "homeBatters",
    "away_batters": "awayBatters",
    "home_pitchers": "homePitchers",
    "away_pitchers": "awayPitchers",
    "field_position": "position",
}

_JSON_TYPES = {"fetched_at": "string"} | {
    name: "array<struct<"
    + ", ".join(f"{field.json}: {field.feed_kind}" for field in role.fields)
    + ">>"
    for role in ROLES
    for name in (role.home_list, role.away_list)
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def landed_lines(
    spark: SparkSession,
    landing: str,
    feed: Feed | None = None,
    reader: DataStreamReader | None = None,
) -> DataFrame:
    """Read each landed line's ``feed``, relative ``file_name`` and ``payload``, as a stream if ``reader`` is given."""
    folder = Folder(spark, landing)
    reader = (reader or spark.read).option("recursiveFileLookup", "true")
    lines = reader.text(folder / feed.name if feed else folder.location)
    # Strip the prefix by depth because file paths are URL-encoded and have a varying number of leading slashes.
    depth = len([part for part in folder.location.split("/") if part])
    relative_path = split("_metadata.file_path", "/+", depth + 1)[depth]
    file_name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return lines.select(
        substring_index(file_name, "/", 1).alias("feed"),
        file_name.alias("file_name"),
        col("value").alias("payload"),
    )


def restore_landing(archive: DataFrame, landing: str, feed: Feed) -> None:
    """Write one feed's archived lines back into a landing folder as JSON Lines files."""
    archive.filter(col("feed") == feed.name).select("payload").write.text(
        f"{landing}/{feed.name}"
    )


def _with_parsed_json(
    lines: DataFrame, fields_ddl: str, output_col: str, condition: Column
) -> DataFrame:
    """Parse payloads matching ``condition`` into ``output_col``; null unless a payload is exactly one well-typed object.

    Spark's parser stops after the first JSON value and ignores trailing content. Wrapping the payload in an
    envelope that ends with the payload's checksum forces the parser to consume all of it.
    """
    checksum = xxhash64("payload")
    envelope = concat(
        lit('{"items":['),
        "payload",
        lit('],"seal":'),
        checksum.cast("string"),
        lit("}"),
    )
    schema = f"items array<struct<{fields_ddl}>>, seal bigint, malformed string"
    parsed = from_json(when(condition, envelope), schema, _STRICT_JSON)
    is_valid = (
        col("malformed").isNull() & (col("seal") == checksum) & (size("items") == 1)
    )
    # A generator is evaluated once, whereas a plain column would be reparsed by every downstream filter.
    flattened = lines.select("*", inline(array(parsed)))
    return flattened.select(
        *lines.columns, when(is_valid, col("items")[0]).alias(output_col)
    )


def _with_record(
    lines: DataFrame,
    feed: Feed,
    columns: Iterable[str],
    output_col: str,
    condition: Column,
) -> DataFrame:
    column_types = {column: feed.table.columns[column] for column in columns}
    fields_ddl = ", ".join(
        f"{JSON_KEYS.get(column, column)}: {_JSON_TYPES.get(column, data_type)}"
        for column, data_type in column_types.items()
    )
    values = {
        column: col(output_col)[JSON_KEYS.get(column, column)]
        for column in column_types
    }
    values["fetched_at"] = read_utc_time(values["fetched_at"])
    record = struct(
        *(
            values[column].cast(data_type).alias(column)
            for column, data_type in column_types.items()
        )
    )
    has_required_fields = (
        values[feed.id_column].isNotNull() & values["fetched_at"].isNotNull()
    )
    return _with_parsed_json(lines, fields_ddl, output_col, condition).withColumn(
        output_col, when(has_required_fields, record)
    )


def with_record(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add ``record``, a struct with the feed table's schema. JSON keys outside the schema are ignored.

    It is null if a line is not one complete JSON object, has a value of the wrong type, or is missing its
    ID or a UTC fetch timestamp.
    """
    return _with_record(lines, feed, feed.table.columns, "record", ~is_blank("payload"))


def read_landed_records(
    spark: SparkSession,
    landing: str,
    feed: Feed,
    reader: DataStreamReader | None = None,
) -> DataFrame:
    """Read a feed's valid landed records. Corrupt records are dropped; only ingestion quarantines them."""
    return (
        with_record(landed_lines(spark, landing, feed, reader), feed)
        .dropna(subset="record")
        .select("record.*")
    )


def with_fetch_time(lines: DataFrame) -> DataFrame:
    """Add ``fetched_at`` to lines of any feed; null unless the line is a JSON object with an ID and fetch timestamp."""
    is_profile = col("feed") == PROFILE.name
    parsed = _with_record(
        lines, PROFILE, ["player_id", "fetched_at"], "of_player", is_profile
    )
    parsed = _with_record(
        parsed, SCHEDULE, ["game_id", "fetched_at"], "of_game", ~is_profile
    )
    return parsed.select(
        *lines.columns,
        coalesce("of_player.fetched_at", "of_game.fetched_at").alias("fetched_at"),
    )

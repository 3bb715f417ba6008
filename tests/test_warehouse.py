from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from scorebook.plans.maintenance import compact_tables, replace_table
from scorebook.plans.setup import import_tables, create_tables, summarize_tables
from scorebook.reports.exports import GAME_SUMMARIES, export_table, game_summary_export
from scorebook.schemas import (
    BATTING_FACT,
    BATTING_LOG,
    DIM_GAME_TYPES,
    DIM_GAMES,
    DIM_TEAMS,
    DIM_VENUES,
)
from scorebook.sources.files import Folder
from scorebook.sources.tables import create_scratch_warehouse
from scorebook.sources.warehouse import ConcurrentChangeError, Warehouse
from tests.builders import (
    make_df,
    make_game,
    make_log_line,
    values,
    write_file,
    write_tables,
)
from tests.costs import rows_written


def make_venues_df(**names: int):
    return make_df(
        DIM_VENUES,
        [
            {"venue_id": venue_id, "venue_name": name}
            for name, venue_id in names.items()
        ],
    )


def merge(warehouse, table, df) -> None:
    with warehouse.change("test") as txn:
        txn.merge(table, df)


def list_parquet_files(warehouse, table) -> list[Path]:
    folders = (
        Path(path.removeprefix("file:")) for path in warehouse.snapshot().paths(table)
    )
    return [file for folder in folders for file in folder.glob("*.parquet")]


def test_setup_is_idempotent_and_only_reset_truncates_tables(warehouse, tmp_path):
    data_dir = write_tables(tmp_path / "data", dim_games=[make_game(1)])
    create_tables(warehouse)
    import_tables(warehouse, data_dir)
    version = warehouse.version
    create_tables(warehouse)
    import_tables(warehouse, data_dir)
    assert warehouse.version == version
    assert values(warehouse.read(DIM_GAMES), "game_id") == [1]
    assert warehouse.read("batting_fact").dtypes == list(BATTING_FACT.columns.items())

    create_tables(warehouse, reset=True)
    assert values(summarize_tables(warehouse), "row_count") == [0] * 8 + [3]
    assert values(warehouse.read(DIM_GAME_TYPES)) == [
        (1, "Regular Season"),
        (2, "Postseason"),
        (4, "Spring Training"),
    ]


def test_failed_transaction_leaves_all_tables_unchanged(warehouse):
    merge(warehouse, DIM_VENUES, make_venues_df(old=1))
    with pytest.raises(Exception, match="lost the disk"), warehouse.change(
        "test"
    ) as txn:
        txn.merge(DIM_GAMES, make_df(DIM_GAMES, [make_game(1)]))
        txn.merge(
            DIM_VENUES,
            txn.read(DIM_VENUES).withColumn("venue_name", raise_error("lost the disk")),
        )
    assert values(warehouse.read(DIM_VENUES)) == [(1, "old")]
    assert warehouse.read(DIM_GAMES).isEmpty()


def test_readers_keep_their_snapshot_and_reopened_warehouse_reads_latest(
    spark, warehouse
):
    merge(warehouse, DIM_VENUES, make_venues_df(old=1, kept=2))
    snapshot_df = warehouse.read(DIM_VENUES)
    for _ in range(4):
        merge(warehouse, DIM_VENUES, make_venues_df(new=1, added=3))
    reopened = Warehouse(spark, warehouse.root.location)
    assert reopened.version == 5
    assert values(reopened.read("dim_venues")) == [
        (1, "new"),
        (2, "kept"),
        (3, "added"),
    ]
    assert (
        values(snapshot_df)
        == values(reopened.snapshot(1).read(DIM_VENUES))
        == [(1, "old"), (2, "kept")]
    )
    assert [
        len(reopened.unused_folders(versions_to_keep)) for versions_to_keep in (1, 2, 9)
    ] == [4, 3, 0]


def test_merge_moves_row_between_season_partitions_without_rewriting_others(warehouse):
    merge(
        warehouse,
        DIM_GAMES,
        make_df(
            DIM_GAMES,
            [make_game(1, date(2023, 5, 1)), make_game(2, date(2024, 12, 31))],
        ),
    )
    untouched_path, _ = warehouse.snapshot().paths(DIM_GAMES)
    merge(warehouse, DIM_GAMES, make_df(DIM_GAMES, [make_game(2, date(2025, 1, 1))]))
    assert untouched_path in warehouse.snapshot().paths(DIM_GAMES)
    assert [
        values(warehouse.read(DIM_GAMES, [season]), "game_id")
        for season in (2023, 2024, 2025)
    ] == [[1], [], [2]]


def test_merge_rewrites_only_bucket_containing_key(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), buckets=4)
    merge(warehouse, DIM_VENUES, make_venues_df(**{f"v{i}": i for i in range(40)}))
    paths_before = set(warehouse.snapshot().paths(DIM_VENUES))
    int_key_df = make_venues_df(renamed=5).withColumn(
        "venue_id", col("venue_id").cast("int")
    )
    merge(Warehouse(spark, str(tmp_path)), DIM_VENUES, int_key_df)
    assert (
        len(paths_before) == 4
        and len(paths_before & set(warehouse.snapshot().paths(DIM_VENUES))) == 3
    )
    assert dict(values(warehouse.read(DIM_VENUES))) == {
        i: f"v{i}" for i in range(40)
    } | {5: "renamed"}
    assert warehouse.read(DIM_VENUES).count() == 40


def test_concurrent_transactions_conflict_only_on_shared_table(warehouse):
    with warehouse.change("slow") as txn:
        txn.merge(DIM_VENUES, make_venues_df(first=1))
        txn.marks["slow"] = 1
        with warehouse.change("quick") as concurrent_txn:
            concurrent_txn.merge(DIM_GAMES, make_df(DIM_GAMES, [make_game(1)]))
            concurrent_txn.marks["quick"] = 2
    assert warehouse.snapshot().marks == {"slow": 1, "quick": 2}
    with pytest.raises(ConcurrentChangeError), warehouse.change("slow") as txn:
        txn.merge(DIM_VENUES, make_venues_df(lost=2))
        merge(warehouse, DIM_VENUES, make_venues_df(second=2))
    assert values(warehouse.read(DIM_VENUES)) == [(1, "first"), (2, "second")]
    assert warehouse.read(DIM_GAMES).count() == 1


def test_replace_table_supports_self_referencing_query(warehouse):
    merge(
        warehouse,
        DIM_GAMES,
        make_df(DIM_GAMES, [make_game(1), make_game(2, innings=5)]),
    )
    query = (
        "SELECT game_id, game_date, :label AS season FROM {dim_games} WHERE innings = 9"
    )
    replace_table(warehouse, "dim_games", warehouse.sql(query, {"label": "King's Cup"}))
    assert values(warehouse.read("dim_games")) == [(1, date(2025, 7, 18), "King's Cup")]
    replace_table(
        warehouse,
        "dim_games",
        warehouse.sql("SELECT count(*) AS games FROM {dim_games}"),
    )
    assert values(warehouse.read("dim_games")) == [(1,)]


def test_compaction_sorts_each_file_and_preserves_all_rows(warehouse):
    for day in (9, 3, 6):
        lines = [
            make_log_line(player_id, year + 10 * day, date(year, 5, day))
            for year in (2024, 2025)
            for player_id in (3, 1, 2)
        ]
        with warehouse.change("test") as txn:
            txn.append(BATTING_LOG, make_df(BATTING_LOG, lines))
    rows_before = values(warehouse.read(BATTING_LOG))
    compact_tables(warehouse, [BATTING_LOG, DIM_TEAMS])
    assert values(warehouse.read(BATTING_LOG)) == rows_before
    files = list_parquet_files(warehouse, BATTING_LOG)
    assert [file.parts[-3:-1] for file in files] == [
        ("season=2024", "month=5"),
        ("season=2025", "month=5"),
    ]
    for file in files:
        sort_keys = [
            tuple(row.values())
            for row in pq.ParquetFile(file).read(list(BATTING_LOG.sort_by)).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_export_overwrites_previous_export(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "first", dim_games=[make_game(1, date(2024, 5, 1)), make_game(2)]
    )
    second_dir = write_tables(
        tmp_path / "second",
        dim_games=[make_game(3)],
        dim_teams=[{"team_id": 1, "team_name": ""}],
    )
    game_summary_export(spark, first_dir, str(tmp_path / "the export"))
    exported_df = game_summary_export(spark, second_dir, str(tmp_path / "the export"))
    assert values(exported_df, "game_id", "home_name", "away_name") == [(3, "", None)]

    export_dir = tmp_path / "the export" / "game_summaries"
    assert [folder.name for folder in export_dir.glob("*/")] == ["season=2025"]
    with pytest.raises(Exception, match="lost the disk"):
        export_table(
            exported_df.withColumn("game_id", raise_error("lost the disk") + 1),
            GAME_SUMMARIES,
            export_dir.parent,
        )
    for folder in (export_dir, export_dir.parent):
        assert values(spark.read.parquet(str(folder)), "game_id", "season") == [
            (3, 2025)
        ]
        assert pq.read_table(folder)["game_id"].to_pylist() == [3]


def test_export_interrupted_between_renames_recovers_on_next_run(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", dim_games=[make_game(1)])
    export_root = tmp_path / "export"
    game_summary_export(spark, data_dir, str(export_root))
    allowed_moves = iter([Folder.move])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Folder, "move", lambda *args: next(allowed_moves)(*args))
        game_summary_export(spark, data_dir, str(export_root))
    assert not (export_root / "game_summaries").exists()
    assert values(
        game_summary_export(spark, data_dir, str(export_root)), "game_id"
    ) == [1]


def test_scratch_warehouse_preserves_partition_column_values(spark, warehouse):
    rows = [
        {"player_id": 1, "season": year, "game_date": date(year, 5, 1)}
        for year in (2023, 2024, 2025)
    ]
    merge(warehouse, BATTING_FACT, make_df(BATTING_FACT, rows))
    scratch_warehouse = create_scratch_warehouse(
        spark, warehouse.root.location, BATTING_FACT
    )
    merge(
        scratch_warehouse, BATTING_FACT, make_df(BATTING_FACT, [rows[1] | {"hits": 3}])
    )
    assert values(scratch_warehouse.read(BATTING_FACT), "season", "hits") == [
        (2023, None),
        (2024, 3),
        (2025, None),
    ]
    assert values(
        scratch_warehouse.read(BATTING_FACT, {"season": [2025], "month": [5]}), "season"
    ) == [2025]


def test_merge_rewrites_only_attached_file_containing_key(warehouse, tmp_path):
    external_dir = tmp_path / "old games+100%"
    for start_id in (0, 10, 20):
        write_file(
            external_dir / f"{start_id}.parquet",
            DIM_GAMES,
            [make_game(start_id + offset) for offset in range(10)],
        )
    with warehouse.change("test") as txn:
        txn.attach(DIM_GAMES, str(external_dir))
    for game_id, expected in [(99, 1), (15, 10), (25, 10)]:
        with rows_written(warehouse) as written:
            merge(
                warehouse,
                DIM_GAMES,
                make_df(DIM_GAMES, [make_game(game_id, innings=5)]),
            )
        assert written == {"dim_games": expected}
    assert values(warehouse.read(DIM_GAMES), "game_id") == [*range(30), 99]
    assert values(warehouse.read(DIM_GAMES).filter("innings = 5"), "game_id") == [
        15,
        25,
        99,
    ]


def test_transaction_label_rejects_path_traversal(warehouse):
    with pytest.raises(ValueError), warehouse.change("../elsewhere"):
        pass

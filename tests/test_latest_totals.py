"""The latest totals stay in sync with their fact table, so loads do not need to scan the stored fact rows."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from scorebook.operators import partitions
from scorebook.operators.joins import LISTED_IDS
from scorebook.plans.facts import (
    build_fact,
    materialize_latest_totals,
    refresh_fact_after_corrections,
)
from scorebook.plans.logs import correct_lines
from scorebook.plans.setup import create_tables
from scorebook.schemas import DIM_GAMES
from scorebook.sources.warehouse import ConcurrentChangeError, Warehouse
from scorebook.transforms.facts import filter_to_stored_games, build_fact_rows
from scorebook.transforms.roles import BATTING
from tests.builders import make_df, make_game, make_log_line, values
from tests.costs import eager_plans

GAME_DATES = {
    100 * month + day: date(2025, month, day)
    for month in (4, 5, 6)
    for day in range(1, 11)
}
# Too many IDs to push down as an IN filter. Batter 11 played only the first game.
REGULAR_PLAYER_IDS = range(100, 300 + LISTED_IDS)


def build_warehouse(spark, location, buckets: int = 2) -> Warehouse:
    batting_rows = [
        make_log_line(player, *id_and_date, ab=4, hits=player % 3)
        for id_and_date in GAME_DATES.items()
        for player in REGULAR_PLAYER_IDS
    ]
    warehouse = Warehouse(spark, str(location), buckets=buckets)
    with warehouse.change("test") as change:
        change.append(
            DIM_GAMES,
            make_df(
                DIM_GAMES,
                [make_game(*id_and_date) for id_and_date in GAME_DATES.items()],
            ),
        )
        change.append(
            BATTING.log,
            make_df(
                BATTING.log,
                [
                    *batting_rows,
                    make_log_line(11, 401, GAME_DATES[401], ab=3, hits=3, bb=1),
                ],
            ),
        )
        build_fact(change, BATTING)
    return warehouse


def enable_latest_totals(warehouse: Warehouse) -> Warehouse:
    with warehouse.change("test") as change:
        materialize_latest_totals(change, BATTING)
    return warehouse


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return enable_latest_totals(build_warehouse(spark, tmp_path))


def assert_latest_totals_match_fact(warehouse: Warehouse) -> list[tuple]:
    fact_rows = values(warehouse.read(BATTING.fact))
    assert values(warehouse.read(BATTING.latest)) == list(
        {row[:2]: row for row in fact_rows}.values()
    )
    return fact_rows


def assert_matches_full_rebuild(warehouse: Warehouse) -> None:
    rebuilt_df = build_fact_rows(
        filter_to_stored_games(warehouse.read(BATTING.log), warehouse.read(DIM_GAMES)),
        BATTING,
    )
    assert assert_latest_totals_match_fact(warehouse) == values(rebuilt_df)


def test_refresh_fails_if_latest_totals_are_enabled_concurrently(spark, tmp_path):
    warehouse = build_warehouse(spark, tmp_path)
    with pytest.raises(ConcurrentChangeError), warehouse.change("refresh") as change:
        build_fact(change, BATTING, player_id=11, season=2025)
        enable_latest_totals(warehouse)


def test_reset_truncates_latest_totals_and_fact(warehouse):
    create_tables(warehouse, reset=True)
    assert assert_latest_totals_match_fact(warehouse) == []


def test_latest_totals_of_an_up_to_date_fact_do_not_scan_rate_columns(spark, tmp_path):
    warehouse = build_warehouse(spark, tmp_path)
    with eager_plans(spark) as plans:
        enable_latest_totals(warehouse)
    (read_schema,) = (
        line
        for plan in plans
        for line in plan.splitlines()
        if line.startswith("ReadSchema")
    )
    assert "hits" in read_schema and "slg" not in read_schema
    assert_matches_full_rebuild(warehouse)


def test_latest_totals_of_an_imported_fact_preserve_its_stored_rates(warehouse):
    with warehouse.change("test") as change:
        change.replace(
            BATTING.fact, change.read(BATTING.fact).withColumn("slg", lit(9.0))
        )
    assert_latest_totals_match_fact(enable_latest_totals(warehouse))

from __future__ import annotations

import os

import pytest

from scorebook.catalog import JOBS
from scorebook.session import build_session
from scorebook.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _generated_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a function that runs a named job on input rows keyed by table name."""
    return lambda job_name, **rows_by_table: JOBS[job_name](
        spark, write_tables(tmp_path, **rows_by_table)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))

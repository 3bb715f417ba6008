"""Test that every job with a SQL definition returns exactly the same result as that definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from scorebook.catalog import JOBS
from scorebook.definitions import has_sql_definition
from tests.comparison import assert_matches_definition

JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_sql_definition(job)]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit all selected comparisons to a thread pool, since one job on data this small underutilizes the machine."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            assert_matches_definition,
            spark,
            JOBS[case["name"]],
            request.getfixturevalue(case["folder"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_job_matches_sql_definition(comparisons, name, folder):
    comparisons[name, folder].result()

"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clausemill.plans import JOBS, sql
from tests.support import DATA_DIR_FIXTURES, SqlResults, assert_same_table

JOBS_WITH_SQL = [name for name in JOBS if name in sql.definitions()]


@pytest.fixture(scope="module", params=DATA_DIR_FIXTURES)
def outcomes(request, spark):
    """Run the selected jobs concurrently, since a single small job leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["outcomes"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }
        yield request.param, futures, SqlResults(data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcomes, name):
    fixture_name, futures, sql_results = outcomes
    assert_same_table(futures[name].result(), sql_results[name])
    assert sql_results[name].num_rows > 0 or fixture_name == "empty_dir"

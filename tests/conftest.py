import os
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from clausemill.plans import JOBS
from clausemill.sources.tables import constant_table
from tests import awkward_archive
from tests.support import DATA_DIR_FIXTURES, start_spark, write_tables


@pytest.fixture(scope="session")
def spark():
    return start_spark()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A generated archive of about a thousand files."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small archive in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_archive.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Returns a function that writes rows as input tables to a new directory and returns its path."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Returns a function that gets a job's result for a data source.

    The jobs in the test module's `RUN_AHEAD` run concurrently to save time.
    """
    data_dirs = {
        source: request.getfixturevalue(source) for source in DATA_DIR_FIXTURES
    }

    def run_job(name, source):
        return JOBS[name](spark, data_dirs[source]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            case: pool.submit(run_job, *case)
            for case in product(request.module.RUN_AHEAD, DATA_DIR_FIXTURES)
        }
        yield lambda name, source="sample_dir": futures[name, source].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def evaluate(spark):
    """Returns a helper that applies a column function to each value and collects the results in order."""

    def apply(column_fn, values, data_type="string"):
        df = constant_table(
            spark, [(value,) for value in values], f"value {data_type}"
        ).coalesce(1)
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return apply

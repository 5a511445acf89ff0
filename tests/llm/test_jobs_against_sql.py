"""Tests that jobs with a reference SQL query return exactly the same result as that query."""

from pathlib import Path

import duckdb
import pytest

from clausemill.llm import jobs
from clausemill.sources.tables import table_path
from tests.support import assert_same_table

SQL_FILES = sorted(Path(jobs.__file__).with_name("sql").glob("*.sql"))


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_job_matches_reference_sql(spark, sample_dir, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.read_parquet(table_path(sample_dir, name)).create_view(name)
    expected = connection.sql(statement.read_text()).to_arrow_table()
    assert_same_table(
        getattr(jobs, statement.stem)(spark, sample_dir).toArrow(), expected
    )

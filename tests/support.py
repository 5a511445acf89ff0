"""Helpers for building inputs and comparing results. All firms, filings and texts are synthetic test data."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from clausemill import get_session
from clausemill.plans import sql
from clausemill.sources.filesystem import SparkPath
from clausemill.sources.tables import SCHEMAS, table_path

BASE_TIMESTAMP = datetime(2020, 1, 1, 12, tzinfo=UTC)
DATA_DIR_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")
NBSP = "\N{NO-BREAK SPACE}"

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "array<int>": pa.list_(pa.int32()),
    "timestamp": pa.timestamp("us", "UTC"),
}


def start_spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = get_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def crash_at_commit(table: str) -> Iterator[None]:
    """Simulate a crash after a stored table's rows are written, partway through writing the commit marker."""
    original_write_text = SparkPath.write_text

    def failing_write_text(path: SparkPath, text: str) -> None:
        if f"{table}/_current" in path.uri():
            original_write_text(path, text[:5])
            raise OSError("simulated crash")
        original_write_text(path, text)

    with patch.object(SparkPath, "write_text", failing_write_text), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def write_archive(root: Path, attachments, envelopes=()) -> str:
    files = {"/".join(row[:3]): row[3] for row in attachments if row[3] is not None}
    files |= {path: raw.encode() for path, _, raw, _ in envelopes if raw is not None}
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_file_tree(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_shuffled_columns(plan: str) -> set[str]:
    return set(
        re.findall(
            r"(\w+)#",
            " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)),
        )
    )


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(directory: Path, **rows: Iterable[Sequence]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, ())), table_path(str(directory), name)
        )
    return str(directory)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(
            table_path(data_dir, name), columns=make_arrow_table(name, ()).column_names
        )
    )


def make_filing_id(year: int, serial: int = 1) -> str:
    return f"0000000001{year % 100:02d}{serial:06d}"


def format_accession_number(filing_id: str) -> str:
    return f"{filing_id[:10]}-{filing_id[10:12]}-{filing_id[12:]}"


def make_matching_sentence(subject: object) -> str:
    """Return a sentence that passes the built-in filter rules."""
    return f"The Borrower shall keep its supply chain for {subject} free from interruption."


def make_attachment_row(
    cik: object,
    filing_id: str,
    name: str,
    content: str | bytes | None,
    hours: float = 0,
) -> tuple:
    data = content.encode() if isinstance(content, str) else content
    return str(cik), filing_id, name, data, BASE_TIMESTAMP + timedelta(hours=hours)


def make_loan_attachment_row(
    cik: object,
    filing_id: str,
    name: str,
    *sentences: str,
    dated: str = "May 1, 2004",
    hours: float = 0,
) -> tuple:
    return make_attachment_row(
        cik,
        filing_id,
        name,
        " ".join([f"Credit Agreement dated as of {dated}.", *sentences]),
        hours,
    )


def make_document(
    doc_type: str,
    sequence: object,
    name: str,
    body: str,
    description: str | None = None,
) -> str:
    description_tag = f"<DESCRIPTION>{description}\n" if description is not None else ""
    tags = (
        f"<TYPE>{doc_type}\n<SEQUENCE>{sequence}\n<FILENAME>{name}\n{description_tag}"
    )
    return f"<DOCUMENT>\n{tags}<TEXT>\n{body}\n</TEXT>\n</DOCUMENT>\n"


def make_submission(
    filing_id: str,
    *documents: str,
    filers: Sequence[tuple[str, str, str]] = (),
    form: str = "8-K",
    filed: str = "20040215",
    count: object = None,
) -> str:
    filer_blocks = "".join(
        f"\nFILER:\n\tCOMPANY DATA:\n\t\tCOMPANY CONFORMED NAME:\t{name}\n\t\tCENTRAL INDEX KEY:\t{cik}\n"
        f"\t\tSTANDARD INDUSTRIAL CLASSIFICATION:\t{industry}\n\t\tFORMER CONFORMED NAME:\tOLD NAME\n"
        for cik, name, industry in filers
    )
    return (
        f"<SEC-HEADER>header\nACCESSION NUMBER:\t\t{format_accession_number(filing_id)}\nCONFORMED SUBMISSION TYPE:\t{form}\n"
        f"PUBLIC DOCUMENT COUNT:\t\t{len(documents) if count is None else count}\nFILED AS OF DATE:\t\t{filed}\n"
        f"{filer_blocks}</SEC-HEADER>\n{''.join(documents)}"
    )


def make_envelope_row(
    cik: object, filing_id: str, raw: str | None, hours: float = 0, nested: bool = False
) -> tuple:
    path = (
        f"{cik}/{filing_id}/{filing_id}.txt"
        if nested
        else f"{cik}/{format_accession_number(filing_id)}.txt"
    )
    return path, str(cik), raw, BASE_TIMESTAMP + timedelta(hours=hours)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(table[name].to_pylist() for name in columns or table.column_names),
        strict=True,
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"


def _values_match(got: object, wanted: object) -> bool:
    return (
        math.isclose(got, wanted)
        if isinstance(got, float) and isinstance(wanted, float)
        else got == wanted
    )


class SqlResults:
    """Runs the SQL definitions in DuckDB against a directory of tables, materializing each step once."""

    def __init__(self, data_dir: str):
        self._definitions = sql.definitions()
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.read_parquet(table_path(data_dir, name)).create_view(name)

    def __getitem__(self, name: str) -> pa.Table:
        for step in sql.steps(name, self._definitions):
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS {self._definitions[step]}"
            )
        return self._database.table(name).to_arrow_table()

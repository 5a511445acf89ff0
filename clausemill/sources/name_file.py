"""Reader for the company name file, which maps company keys (CIK) to names."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from clausemill.sources.filesystem import SparkPath
from clausemill.sources.tables import constant_table
from clausemill.sources.workspace import materialize

logger = logging.getLogger(__name__)

KEY_COLUMN = "CIK"
NAME_COLUMN = "COMPANY_NAME"

# Spark error conditions that indicate a problem with the file or its schema.
_BAD_FILE_ERROR_PATTERN = re.compile(
    r"\[(?:AMBIGUOUS_REFERENCE|CANNOT_READ_FILE_FOOTER|COLUMN_ALREADY_EXISTS|DATATYPE_MISMATCH|FAILED_READ_FILE"
    r"|MALFORMED_|PARQUET_TYPE_|PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|UNRESOLVED_COLUMN)"
)
# Exceptions that can fail a read even when the file is valid.
_INFRASTRUCTURE_ERRORS = (
    "java.io.InterruptedIOException",
    "java.lang.InterruptedException",
    "java.lang.VirtualMachineError",
    "java.net.SocketException",
    "java.net.UnknownHostException",
    "java.nio.channels.ClosedChannelException",
    "java.util.concurrent.TimeoutException",
)


@dataclass(frozen=True)
class NameFile:
    """A name file's `lines` as (line_no, cik, company_name). If loading failed, they are empty and `error` is set."""

    lines: DataFrame
    error: str | None = None


def load_name_file(
    spark: SparkSession,
    path: str | None,
    name_column: str = NAME_COLUMN,
    is_required: bool = False,
) -> NameFile:
    """Read and materialize a CSV or '.parquet' name file, casting the key to string.

    `line_no` defines the row order. It is the file's own `line_no` column if present, otherwise the file path and
    position. Names are optional, so a file that is missing, is corrupt or lacks a column yields an empty result
    unless `is_required` is set. This includes partially corrupt files, where a later line could otherwise be mistaken
    for a key's first occurrence.

    Failures unrelated to the file, such as a cancelled job, lost executors or a network outage, are re-raised so
    that valid output is not overwritten by rows without names.
    """
    error = None
    if path is not None and not SparkPath(spark, path).exists():
        error = f"{path} does not exist"
    elif path is not None:
        try:
            return NameFile(
                materialize(_read_lines(spark, path, name_column), "name-lines")
            )
        except (PySparkException, Py4JJavaError) as failure:
            if not (file_error := _diagnose_file_error(spark, failure)):
                raise
            error = f"{path} cannot be read: {file_error}"
    if is_required:
        raise ValueError(f"Names are required, but {error or 'no name file is given'}")
    if error:
        logger.warning("Going on without names, as %s", error)
    return NameFile(
        constant_table(spark, [], "line_no bigint, cik string, company_name string"),
        error,
    )


def read_name_file(
    spark: SparkSession, path: str | None, name_column: str = NAME_COLUMN
) -> DataFrame:
    """Return only the `lines` DataFrame from `load_name_file`."""
    return load_name_file(spark, path, name_column).lines


def _diagnose_file_error(
    spark: SparkSession, failure: PySparkException | Py4JJavaError
) -> str | None:
    """Return the error message if the file caused the failure, or None if it may have another cause."""
    if isinstance(failure, PySparkException):
        return (
            str(failure).splitlines()[0]
            if _BAD_FILE_ERROR_PATTERN.match(str(failure))
            else None
        )
    causes = list(_iter_causes(failure.java_exception))
    if any(
        is_instance_of(spark.sparkContext._gateway, cause, java_class)
        for cause in causes
        for java_class in _INFRASTRUCTURE_ERRORS
    ):
        return None
    is_file_error = any(
        _BAD_FILE_ERROR_PATTERN.match(cause.getMessage() or "") for cause in causes
    )
    return causes[-1].toString().splitlines()[0] if is_file_error else None


def _iter_causes(error: JavaObject | None) -> Iterator[JavaObject]:
    while error is not None:
        yield error
        error = error.getCause()


def _read_lines(spark: SparkSession, path: str, name_column: str) -> DataFrame:
    lines = (
        _read_parquet(spark, path)
        if path.rstrip("/").endswith(".parquet")
        else _read_csv(spark, path)
    )
    key = col(KEY_COLUMN).cast("string")
    name = col(name_column).cast("string")
    return lines.select("line_no", key.alias("cik"), name.alias("company_name"))


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    # multiLine makes a file unsplittable, so enable it only for unbalanced quotes, e.g. a name with a line break.
    unbalanced_lines = (
        _strict_reader(spark).text(path).filter("""regexp_count(value, '"') % 2 = 1""")
    )
    lines = _strict_reader(spark).csv(
        path, header=True, multiLine=not unbalanced_lines.isEmpty(), escape='"'
    )
    position = monotonically_increasing_id().alias("position")
    return _with_line_numbers(
        lines, struct("_metadata.file_path", "_metadata.file_block_start", position)
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return _with_line_numbers(
        _strict_reader(spark).parquet(path),
        struct("_metadata.file_path", "_metadata.row_index"),
    )


def _strict_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)


def _with_line_numbers(lines: DataFrame, position: Column) -> DataFrame:
    return lines.withColumn(
        "line_no",
        col("line_no").try_cast("bigint") if "line_no" in lines.columns else position,
    )

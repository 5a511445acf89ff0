"""Metadata columns that `ingest` stores with each file's content, and the readers that use them.

A submission's header is a few hundred bytes at the start of a file that can be many megabytes. Storing the header and
any read error in separate columns lets readers skip the document content. Externally produced tables lack these
columns, so the readers fall back to deriving the same rows from the content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, nullif, when

from clausemill.functions import identifiers as ids
from clausemill.functions.envelopes import header_text
from clausemill.functions.identifiers import FILE_KEY
from clausemill.functions.text import decode_utf8
from clausemill.sources.tables import SCHEMAS

NO_CONTENT_ERROR = "No content was stored"

_ADDED_COLUMNS = {
    "attachments": "role string, header string, error string",
    "envelopes": "role string, header string, error string, original binary",
}


def to_attachment_rows(files: DataFrame) -> DataFrame:
    """Convert files read from filing folders to rows with `role`, read `error` and, for envelope copies, `header`."""
    header = when(
        col("role") == "envelope_copy", header_text(decode_utf8(col("content")))
    ).alias("header")
    return files.withColumn("role", _file_role()).select(
        *FILE_KEY, "content", "fetched_at", "role", header, "error"
    )


def to_envelope_rows(files: DataFrame) -> DataFrame:
    """Convert submission files to rows with the decoded text in `raw`, plus `role`, `header` and read `error`.

    If decoding changes the content, such as its line breaks, the file's bytes are preserved in `original`.
    """
    decoded = files.withColumn(
        "raw", when(isnotnull("content"), decode_utf8(col("content")))
    )
    return decoded.select(
        "path",
        "folder_cik",
        "raw",
        "fetched_at",
        _envelope_role().alias("role"),
        header_text("raw").alias("header"),
        "error",
        nullif("content", col("raw").cast("binary")).alias("original"),
    )


def read_stored(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the 'attachments' or 'envelopes' table with the `ingest` metadata columns, which are null if absent."""
    return spark.read.schema(
        f"{SCHEMAS[table_name]}, {_ADDED_COLUMNS[table_name]}"
    ).parquet(path)


def completed_attachments(files: DataFrame) -> DataFrame:
    """Populate the metadata columns of attachments from `read_stored`, preserving recorded read errors."""
    return to_attachment_rows(files.withColumn("error", read_error("content")))


def completed_envelopes(envelopes: DataFrame) -> DataFrame:
    """Populate the metadata columns of envelopes from `read_stored`, preserving recorded errors and original bytes."""
    return envelopes.withColumns(
        {
            "role": _envelope_role(),
            "header": header_text("raw"),
            "error": read_error("raw"),
        }
    )


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read envelopes as (path, folder_cik, role, header, error), without scanning `raw` in ingested tables."""
    envelopes = read_stored(spark, path, "envelopes")
    if not _is_ingested(envelopes):
        envelopes = completed_envelopes(envelopes)
    return envelopes.select("path", "folder_cik", "role", "header", "error")


def read_file_states(spark: SparkSession, path: str) -> DataFrame:
    """Read attachments as (path, folder_cik, role, error), without scanning `content` in ingested tables."""
    files = read_stored(spark, path, "attachments")
    if not _is_ingested(files):
        files = files.withColumns(
            {"role": _file_role(), "error": read_error("content")}
        )
    return files.select(ids.file_path(), "folder_cik", "role", "error")


def read_error(content_column: str) -> Column:
    """Return the error message for a `read_stored` row without content, or null if it has content."""
    return when(isnull(content_column), coalesce("error", lit(NO_CONTENT_ERROR)))


def stored_files(attachments: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Union the ingested tables into one (path, folder_cik, role, content, header, error) row per file, byte-exact."""
    content = coalesce("original", col("raw").cast("binary"))
    standalone_envelopes = envelopes.filter("role = 'envelope'").withColumn(
        "content", content
    )
    columns = "folder_cik", "role", "content", "header", "error"
    return attachments.select(ids.file_path(), *columns).union(
        standalone_envelopes.select("path", *columns)
    )


def _is_ingested(df: DataFrame) -> bool:
    """Check that every row has a `role`, since a folder may mix schemas. Parquet statistics make this cheap."""
    return df.filter("role IS NULL").isEmpty()


def _file_role() -> Column:
    return when(ids.is_listed(), ids.file_role()).otherwise("not_listed")


def _envelope_role() -> Column:
    return when(col("path").like("%/%/%"), "envelope_copy").otherwise("envelope")

"""Distributed I/O for the archive's folder tree, `<root>/<folder_cik>/<filing_id>/<file_name>`.

A full archive is on the order of a billion small files. Spark's `binaryFile` source would hold the entire
listing on the driver, and it skips empty files and names that start with '_' or '.'. Instead, each level
of the tree is a DataFrame: tasks list each firm's filings, list each filing's files, then read them.
The paths are repartitioned between steps to avoid skew from very large filers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    least,
    lit,
    md5,
    octet_length,
    raise_error,
    split,
    substring_index,
    when,
)

from clausemill.functions.identifiers import (
    FILE_KEY,
    file_path,
    is_envelope_copy,
    is_plain_text,
)
from clausemill.sources import file_tasks
from clausemill.sources.filesystem import SparkPath
from clausemill.sources.ingested import to_envelope_rows
from clausemill.sources.tables import constant_table
from clausemill.sources.workspace import materialize, materialize_with_metric

_HEADER_TAGS = (b"<SEC-HEADER>", b"</SEC-HEADER>")
_MAX_NAME_BYTES = 255
_TASK_BYTES = 128 << 20
# Opening a file takes about as long as reading and mining this many bytes.
_FILE_OPEN_COST_BYTES = 8 << 10


def list_folders(spark: SparkSession, root: str) -> DataFrame:
    """List the folders directly under the root as `folder_cik`. Raise FileNotFoundError if the root is missing."""
    if not SparkPath(spark, root).exists():
        raise FileNotFoundError(f"The archive root {root} does not exist")
    root_df = constant_table(spark, [("",)], "path string")
    return materialize(
        _list(root_df, root).filter("is_folder").selectExpr("path AS folder_cik"),
        "folders",
    )


def list_files(folders: DataFrame, root: str) -> DataFrame:
    """Recursively list the files in the folders' filings with key, `size` and modification time (`fetched_at`)."""
    filings = _list(
        _repartition_paths(folders.selectExpr("folder_cik AS path")), root
    ).filter("is_folder")
    files = _list(_repartition_paths(filings), root, recursive=True).filter(
        "NOT is_folder"
    )
    key_columns = (
        split("path", "/", 3)[level].alias(name) for level, name in enumerate(FILE_KEY)
    )
    return files.select(*key_columns, "size", "fetched_at")


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Add each listed file's `content`. Unreadable files get null content and an `error`.

    Filter the listing first: excluded files are never opened.
    """
    return read_paths(files.select("*", file_path()), root).drop("path")


def read_paths(files: DataFrame, root: str, until: Sequence[bytes] = ()) -> DataFrame:
    """Like `read_files`, for rows with `path` and `size`. If `until` is given, stop shortly after those markers.

    The listing is materialized so retried tasks see the same files. It is range-partitioned by path into tasks of a
    target size, so a table written from the result is sorted by firm.
    """
    listing, cost_bytes = materialize_with_metric(
        files, F.sum(col("size") + _FILE_OPEN_COST_BYTES), "listing"
    )
    read_batches = partial(
        file_tasks.read_files, SparkPath(files.sparkSession, root).uri(), until=until
    )
    n_partitions = max(
        (cost_bytes or 0) // _TASK_BYTES,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_listing = listing.repartitionByRange(
        n_partitions, "path"
    ).sortWithinPartitions("path")
    return sorted_listing.mapInArrow(
        read_batches, f"{listing.schema.toDDL()}, content binary, error string"
    )


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read every file in the tree's filings as a row of the attachments table."""
    return read_files(list_files(list_folders(spark, root), root), root).select(
        *FILE_KEY, "content", "fetched_at"
    )


def list_envelopes(folders: DataFrame, root: str) -> DataFrame:
    """List the '.txt' files next to the filing folders or named after one, as (path, folder_cik, size, fetched_at)."""
    return list_loose_envelopes(folders, root).union(
        envelope_copies(list_files(folders, root))
    )


def list_loose_envelopes(folders: DataFrame, root: str) -> DataFrame:
    """List the standalone envelopes directly under each firm folder, without traversing the filing folders."""
    entries = _list(_repartition_paths(folders.selectExpr("folder_cik AS path")), root)
    envelopes = entries.filter(~col("is_folder") & is_plain_text("path"))
    return envelopes.select(
        "path",
        substring_index("path", "/", 1).alias("folder_cik"),
        "size",
        "fetched_at",
    )


def envelope_copies(files: DataFrame) -> DataFrame:
    """Filter the output of `list_files` to envelope copies, using the schema of `list_envelopes`."""
    return files.filter(is_envelope_copy() & is_plain_text()).select(
        file_path(), "folder_cik", "size", "fetched_at"
    )


def read_envelopes(listing: DataFrame, root: str) -> DataFrame:
    """Read the listed envelopes as rows of the envelopes table, including `header` and any read `error`."""
    return to_envelope_rows(read_paths(listing, root)).drop("role", "original")


def read_headers(listing: DataFrame, root: str) -> DataFrame:
    """Read the listed envelopes as (path, folder_cik, role, header, error), stopping after each file's header."""
    file_prefixes = read_paths(
        listing.withColumn("size", least("size", lit(_FILE_OPEN_COST_BYTES))),
        root,
        _HEADER_TAGS,
    )
    return to_envelope_rows(file_prefixes).select(
        "path", "folder_cik", "role", "header", "error"
    )


def is_storable() -> Column:
    """Return whether a file's key forms a valid file system path that stays inside its filing folder."""
    segments = concat(array("folder_cik", "filing_id"), split("file_name", "/"))
    return forall(
        segments,
        lambda s: ~s.rlike(r"\A\.{0,2}\z|[/\x00]")
        & (octet_length(s) <= _MAX_NAME_BYTES),
    )


def write_tree(files: DataFrame, root: str) -> DataFrame:
    """Write each row's `content` to its path under the root, leaving other files untouched.

    Return the rows with `n_bytes` and `content_md5` in place of the content. Each file is written atomically,
    so task retries and reruns are idempotent. All rows must satisfy `is_storable`.
    """
    invalid_path_error = raise_error(concat(lit("Not a storable path: "), file_path()))
    validated_path = when(is_storable(), file_path()).otherwise(invalid_path_error)
    to_write = with_checksums(files).withColumn("target", validated_path)
    SparkPath(files.sparkSession, root).make_folder()
    write_batches = partial(
        file_tasks.write_files, SparkPath(files.sparkSession, root).uri()
    )
    return materialize(
        to_write.mapInArrow(write_batches, to_write.drop("content").schema).drop(
            "target"
        ),
        "manifest",
    )


def with_checksums(files: DataFrame) -> DataFrame:
    """Add `n_bytes` and `content_md5` columns computed from each row's content."""
    return files.withColumns(
        {
            "n_bytes": octet_length("content").cast("bigint"),
            "content_md5": md5("content"),
        }
    )


def _list(folders: DataFrame, root: str, recursive: bool = False) -> DataFrame:
    list_entries = partial(
        file_tasks.list_folders, SparkPath(folders.sparkSession, root).uri(), recursive
    )
    return folders.select("path").mapInArrow(list_entries, file_tasks.ENTRY_SCHEMA)


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition paths across all cores, since Spark would otherwise pack such small rows into a few tasks."""
    return paths.repartition(paths.sparkSession.sparkContext.defaultParallelism, "path")

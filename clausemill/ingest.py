"""Ingest a directory tree and its name file into input tables, so downstream jobs avoid reading many small files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from clausemill.functions.identifiers import is_firm_folder
from clausemill.operators.archive import filter_listed_files
from clausemill.operators.failures import FAILURE_SCHEMA, log_failures, unreadable_files
from clausemill.sources import ingested, tree
from clausemill.sources.filesystem import SparkPath
from clausemill.sources.name_file import NAME_COLUMN, load_name_file
from clausemill.sources.tables import (
    check_no_path_overlap,
    check_replaceable,
    constant_table,
    table_path,
    write_table,
)
from clausemill.sources.workspace import materialize, materialize_with_metric

logger = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, folder_cik string, role string, content binary, header string, error string"
_TABLE_ENRICHERS = {
    "attachments": ingested.completed_attachments,
    "envelopes": ingested.completed_envelopes,
}
_LOOKUP_TABLES = "firm_map", "filing_index"


@dataclass(frozen=True)
class IngestResult:
    """The ingested `files`, read back from storage, and the `unreadable` subset with each file's `error`.

    `name_file_error` is the reason the name file was rejected, or None if it was loaded or not provided.
    """

    files: DataFrame
    unreadable: DataFrame
    n_firms: int = 0
    n_unreadable: int = 0
    name_file_error: str | None = None

    def inventory(self) -> DataFrame:
        """Return the files with size and checksum instead of content, for reconciliation with the source tree."""
        checksummed = tree.with_checksums(self.files)
        return checksummed.select(
            "path", "folder_cik", "role", "n_bytes", "content_md5", "header", "error"
        )


def ingest(
    spark: SparkSession,
    root: str,
    data_dir: str,
    name_file: str | None = None,
    name_column: str = NAME_COLUMN,
    *,
    listed_only: bool = False,
    requires_names: bool = False,
) -> IngestResult:
    """Write the `attachments`, `envelopes` and `firm_map` tables to `data_dir`, overwriting existing ones.

    The first two are sorted by firm to enable data skipping on firm filters. Each file is stored with its role, and
    each submission's header is stored in a separate column. Unreadable files never fail the run: they are stored with
    null content and the error. `listed_only` skips reading anything that no job extracts from, such as images, more
    deeply nested files and non-firm folders.

    Raises if the root is missing, or if `requires_names` is set and the name file is unusable. Returns an empty result
    if the root has no firm folders. In all of these cases, existing tables are left untouched.
    """
    target_paths = {
        name: table_path(data_dir, name)
        for name in ("attachments", "envelopes", "firm_map")
    }
    for path in target_paths.values():
        check_no_path_overlap(spark, path, root, name_file)
        check_replaceable(spark, path, is_input=True)
    folders = tree.list_folders(spark, root)
    firms = folders.filter(is_firm_folder())
    if not (n_firms := firms.count()):
        logger.warning("%s holds no firm folder, so nothing was written", root)
        return IngestResult(
            constant_table(spark, [], _FILE_SCHEMA),
            constant_table(spark, [], FAILURE_SCHEMA),
        )
    names = load_name_file(spark, name_file, name_column, requires_names)

    files, envelopes = _read_tree(firms if listed_only else folders, root, listed_only)
    files = write_table(
        ingested.to_attachment_rows(files), target_paths["attachments"], is_input=True
    )
    envelopes = write_table(
        ingested.to_envelope_rows(envelopes), target_paths["envelopes"], is_input=True
    )
    write_table(
        _with_line_numbers(names.lines), target_paths["firm_map"], is_input=True
    )
    logger.info(
        "Wrote the tables attachments, envelopes and firm_map of %d firms to %s",
        n_firms,
        data_dir,
    )

    failures = unreadable_files(
        ingested.read_file_states(spark, target_paths["attachments"]), envelopes
    )
    failures, n_unreadable = materialize_with_metric(failures, count("*"), "unreadable")
    log_failures(failures, n_unreadable, "files")
    return IngestResult(
        ingested.stored_files(files, envelopes),
        failures,
        n_firms,
        n_unreadable,
        names.error,
    )


def import_tables(
    spark: SparkSession, source_dir: str, data_dir: str
) -> dict[str, DataFrame]:
    """Copy an archive that exists only as tables to `data_dir`, adding the columns that `ingest` derives.

    With these columns, jobs that identify firms or validate downloads do not need to read document content. All rows
    are preserved and there is no shuffle. The source may mix ingested and raw files, e.g. after another tool appended
    to it. `firm_map` and `filing_index` are also copied if present. Returns the written tables by name.

    Raises before writing anything if the attachments or envelopes table is missing, or if a target path overlaps
    a source table.
    """
    source_paths = {
        name: table_path(source_dir, name)
        for name in (*_TABLE_ENRICHERS, *_LOOKUP_TABLES)
    }
    lookup_names = (
        name for name in _LOOKUP_TABLES if SparkPath(spark, source_paths[name]).exists()
    )
    tables = {name: spark.read.parquet(source_paths[name]) for name in lookup_names}
    for name, enrich in _TABLE_ENRICHERS.items():
        tables[name] = enrich(ingested.read_stored(spark, source_paths[name], name))
    target_paths = {name: table_path(data_dir, name) for name in tables}
    for path in target_paths.values():
        check_no_path_overlap(spark, path, *source_paths.values())
        check_replaceable(spark, path, is_input=True)
    return {
        name: write_table(df, target_paths[name], is_input=True)
        for name, df in tables.items()
    }


def _read_tree(
    folders: DataFrame, root: str, listed_only: bool
) -> tuple[DataFrame, DataFrame]:
    """Read the attachments and submission files, listing the filing directories only once."""
    listing = tree.list_files(folders, root)
    listing = materialize(
        filter_listed_files(listing) if listed_only else listing, "listing"
    )
    envelopes = tree.list_loose_envelopes(folders, root).union(
        tree.envelope_copies(listing)
    )
    return tree.read_files(listing, root), tree.read_paths(envelopes, root)


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    sorted_lines = lines.orderBy("line_no")
    return sorted_lines.selectExpr(
        "monotonically_increasing_id() line_no",
        "cik",
        "company_name",
        "string(NULL) ticker",
    )

"""Jobs that prepare company name lookups and resolve folders to firms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clausemill.incremental.names import StoredNames
from clausemill.operators import firms
from clausemill.operators.archive import firm_folders
from clausemill.plans.inputs import read_headers
from clausemill.sources.name_file import NAME_COLUMN, read_name_file
from clausemill.sources.tables import read_table, table_path, write_table
from clausemill.sources.workspace import scratch_path


def load_firm_map(
    spark: SparkSession,
    data_dir: str,
    *,
    name_file: str | None = None,
    name_column: str = NAME_COLUMN,
) -> DataFrame:
    """Load the dataset's name lookup, keeping the first row for each CIK in the name file.

    Keys are compared as exact strings, and a blank name in the first row stays null. `name_file` is an optional CSV
    or Parquet file to read instead of the table, with names in `name_column`. A missing or unreadable file gives an
    empty result. Errors unrelated to the file, such as a cancelled job, are propagated.
    """
    return firms.get_first_name_per_cik(
        read_name_file(
            spark, name_file or table_path(data_dir, "firm_map"), name_column
        )
    )


def clean_firm_map(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build a normalized name lookup by removing key padding, trimming names and dropping blank names.

    `n_names` above 1 marks a key with conflicting names. Writes the lookup to `<output>/lookup`, and invalid rows
    with a reason to `<output>/rejects`.
    """
    output = output or scratch_path(spark, "names")
    firm_map = read_table(spark, data_dir, "firm_map")
    rejected = firms.validate_name_lines(firm_map).filter("reason IS NOT NULL")
    write_table(rejected.select(*firm_map.columns, "reason"), f"{output}/rejects")
    return write_table(firms.clean_names(firm_map), f"{output}/lookup")


def backfill_firm_map(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the cleaned name lookup, backfilled with firms that appear only in submission headers.

    Each added firm gets the name from its latest submission. `name_source` records where each name came from.
    """
    stored_names = StoredNames(spark, output or scratch_path(spark, "names"))
    stored_names.update(
        read_table(spark, data_dir, "firm_map"), read_headers(spark, data_dir)
    )
    return stored_names.read()


def firm_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each firm folder to a company and report the name's source: 'header', 'map' or 'none'.

    Uses one submission per folder, reported as `envelope_path`. If it has no CIK, falls back to the folder name
    without leading zeros.
    """
    files = read_table(spark, data_dir, "attachments")
    firm_map = read_table(spark, data_dir, "firm_map")
    return firms.identify(
        firm_folders(files), read_headers(spark, data_dir), firm_map
    ).drop("error")

"""Main entry point for building and writing the firm-contract-sentence dataset from an archive of filings."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, split, substring_index, when

from clausemill.functions.identifiers import FILE_KEY, file_path, is_firm_folder
from clausemill.operators.archive import filter_exhibits, firm_folders
from clausemill.operators.dataset import build_dataset, build_dataset_with_identities
from clausemill.operators.failures import log_failures
from clausemill.operators.firms import identify, select_folder_envelopes
from clausemill.operators.sentences import (
    explode_findings,
    extract_records,
    with_findings,
)
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources import ingested, tree
from clausemill.sources.delivery import read_csv, write_csv
from clausemill.sources.name_file import NAME_COLUMN, load_name_file
from clausemill.sources.tables import (
    SCHEMAS,
    check_no_path_overlap,
    constant_table,
    ensure_parallelism,
    table_path,
    write_table,
)
from clausemill.sources.workspace import materialize, materialize_with_metric

logger = logging.getLogger(__name__)

OUTPUT_FORMATS = ("parquet", "csv", "single-csv")


@dataclass(frozen=True)
class BuildConfig:
    """Inputs, extraction rules and output settings for a build.

    `archive` is the root of a directory tree or, if it ends in '.parquet', an attachments table. `name_file`
    is optional unless `requires_names` is set. If `envelopes` (also a tree or a table) is given, submission headers
    take precedence when identifying firms. `output` is a directory, or a single file for 'single-csv'.
    """

    archive: str
    output: str
    name_file: str | None = None
    envelopes: str | None = None
    rules: Rules = DEFAULT_RULES
    output_format: Literal["parquet", "csv", "single-csv"] = "parquet"
    name_column: str = NAME_COLUMN
    requires_names: bool = False

    def __post_init__(self) -> None:
        if self.output_format not in OUTPUT_FORMATS:
            raise ValueError(
                f"The output format must be one of {', '.join(OUTPUT_FORMATS)}"
            )

    @classmethod
    def for_tables(
        cls, data_dir: str, output: str, header_identity: bool = False, **options
    ) -> BuildConfig:
        """Create a configuration that reads the input tables in `data_dir`."""
        envelopes = table_path(data_dir, "envelopes") if header_identity else None
        return cls(
            table_path(data_dir, "attachments"),
            output,
            table_path(data_dir, "firm_map"),
            envelopes,
            **options,
        )


@dataclass(frozen=True)
class BuildResult:
    """The dataset as read back from the output, with run metrics and input failures.

    `unreadable` lists the exhibits that could not be read, and `unreadable_envelopes` the unreadable submissions
    selected to identify a firm, each with its `error`. `name_file_error` explains why a supplied name file was unused.
    """

    dataset: DataFrame
    n_firms: int
    n_rows: int
    unreadable: DataFrame
    unreadable_envelopes: DataFrame
    name_file_error: str | None

    @cached_property
    def n_unreadable(self) -> int:
        """The number of exhibits excluded from the dataset because they could not be read."""
        return self.unreadable.count()

    def failure_report(self) -> DataFrame:
        """Return the unreadable exhibits and envelopes, with the totals `n_unreadable` and `n_rows_written` per row.

        `filing_id` is null for an envelope stored directly in the firm folder.
        """
        filing_id = when(col("path").like("%/%/%"), split("path", "/")[1])
        envelopes_df = self.unreadable_envelopes.select(
            "folder_cik", filing_id, substring_index("path", "/", -1), "error"
        )
        totals = {
            "n_unreadable": self.n_unreadable + envelopes_df.count(),
            "n_rows_written": self.n_rows,
        }
        failures_df = self.unreadable.union(envelopes_df)
        return failures_df.withColumns(
            {name: lit(total).cast("bigint") for name, total in totals.items()}
        )


def build(spark: SparkSession, config: BuildConfig) -> BuildResult:
    """Build the dataset from the archive and write it, overwriting any existing output.

    Empty, unreadable and malformed files produce no rows and never fail the run; the result lists the unreadable
    ones. Raises if the archive is missing, the output overlaps an input, or the job that reads the names fails.
    An archive with no firm folders returns an empty result. In these cases existing output is left untouched.
    """
    check_no_path_overlap(
        spark, config.output, config.archive, config.name_file, config.envelopes
    )
    names = load_name_file(
        spark, config.name_file, config.name_column, config.requires_names
    )
    extract = _mine_table if _is_table(config.archive) else _mine_tree
    firms_df, records_df, unreadable_df = extract(spark, config.archive, config.rules)
    if config.envelopes is None:
        dataset = build_dataset(records_df, names.lines)
        envelope_errors_df = constant_table(
            spark, [], "path string, folder_cik string, error string"
        )
    else:
        identities_df, envelope_errors_df = _identify_firms(
            firms_df, config.envelopes, names.lines
        )
        dataset = build_dataset_with_identities(records_df, identities_df)

    n_firms = firms_df.count()
    if n_firms == 0:
        logger.warning(
            "%s holds no firm folder, so nothing was written", config.archive
        )
        return BuildResult(
            dataset.limit(0), 0, 0, unreadable_df, envelope_errors_df, names.error
        )

    metrics = Observation()
    output_df = _write_dataset(
        dataset.observe(metrics, count("*").alias("n_rows")), config
    )
    logger.info(
        "Wrote %d rows from %d firm folders to %s",
        metrics.get["n_rows"],
        n_firms,
        config.output,
    )
    return BuildResult(
        output_df,
        n_firms,
        metrics.get["n_rows"],
        unreadable_df,
        envelope_errors_df,
        names.error,
    )


def read_envelopes(spark: SparkSession, location: str) -> DataFrame:
    """Read full submission files from a directory tree, or from a table if `location` ends in '.parquet'."""
    if _is_table(location):
        return spark.read.schema(SCHEMAS["envelopes"]).parquet(location)
    return tree.read_envelopes(
        tree.list_envelopes(tree.list_folders(spark, location), location), location
    )


def read_picked_headers(spark: SparkSession, root: str) -> DataFrame:
    """Read the header of the submission selected to identify each folder. No other file is opened.

    Filing subfolders are searched only for folders that have no top-level submission file.
    """
    folders_df = tree.list_folders(spark, root)
    top_level_df = materialize(tree.list_loose_envelopes(folders_df, root), "envelopes")
    unmatched_df = folders_df.join(
        select_folder_envelopes(top_level_df), "folder_cik", "left_anti"
    )
    envelopes_df = top_level_df.union(
        materialize(
            tree.envelope_copies(tree.list_files(unmatched_df, root)), "envelopes"
        )
    )
    return tree.read_headers(
        envelopes_df.join(select_folder_envelopes(envelopes_df), "path", "left_semi"),
        root,
    )


def _identify_firms(
    firms_df: DataFrame, location: str, names_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each firm folder's identity and the selected envelopes that could not be read."""
    read_headers = ingested.read_headers if _is_table(location) else read_picked_headers
    identities_df = identify(
        firms_df, read_headers(firms_df.sparkSession, location), names_df
    )
    identities_df, n_unreadable = materialize_with_metric(
        identities_df, count("error"), "identities"
    )
    unreadable_df = identities_df.filter("error IS NOT NULL").selectExpr(
        "envelope_path AS path", "folder_cik", "error"
    )
    log_failures(unreadable_df, n_unreadable, "submissions that would identify a firm")
    return identities_df, unreadable_df


def _mine_table(
    spark: SparkSession, path: str, rules: Rules
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the firm folders, the extracted records and the exhibits that were unreadable at ingestion."""
    files_df = ingested.read_stored(spark, path, "attachments")
    unreadable_df = (
        filter_exhibits(files_df)
        .filter("content IS NULL")
        .select(*FILE_KEY, ingested.read_error("content").alias("error"))
    )
    return (
        firm_folders(files_df),
        extract_records(ensure_parallelism(files_df), rules),
        unreadable_df,
    )


def _mine_tree(
    spark: SparkSession, root: str, rules: Rules
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the firm folders, extracted records and unreadable exhibits. Only exhibits are opened, once each."""
    firms_df = tree.list_folders(spark, root).filter(is_firm_folder())
    files_df = tree.read_files(filter_exhibits(tree.list_files(firms_df, root)), root)
    findings_df = with_findings(files_df, rules).select(
        *FILE_KEY, "effective_date", "kept", "error"
    )
    findings_df, n_unreadable = materialize_with_metric(
        findings_df, count("error"), "findings"
    )
    unreadable_df = findings_df.select(*FILE_KEY, "error").dropna(subset="error")
    log_failures(unreadable_df.select(file_path(), "error"), n_unreadable, "exhibits")
    return firms_df, explode_findings(findings_df), unreadable_df


def _write_dataset(dataset: DataFrame, config: BuildConfig) -> DataFrame:
    if config.output_format == "parquet":
        return write_table(dataset, config.output)
    write_csv(dataset, config.output, single_file=config.output_format == "single-csv")
    return read_csv(dataset.sparkSession, config.output)


def _is_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")

"""Jobs that build the firm-contract-sentence dataset and its variants."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from clausemill.runner import BuildConfig, build
from clausemill.functions.identifiers import FILE_KEY
from clausemill.operators import dataset, reviews, screening
from clausemill.operators.archive import filter_exhibits
from clausemill.operators.firms import attach_names
from clausemill.operators.sentences import explode_findings, with_findings
from clausemill.operators.submissions import (
    ALL_8K_FILINGS,
    FilingSelection,
    extract_enclosed_files,
    deduplicate_enclosed_files,
)
from clausemill.plans.inputs import read_records
from clausemill.rules import BASIC_RULES, DEFAULT_RULES, Rules
from clausemill.sources.delivery import read_csv, write_csv
from clausemill.sources.tables import read_corpus, read_table, write_table
from clausemill.sources.workspace import materialize, scratch_path
from clausemill.vocabulary import UNKNOWN

logger = logging.getLogger(__name__)


def firm_contract_sentences(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build and write the dataset of each firm's distinct supply-chain sentences, with contract, date and name.

    A sentence is attributed to the first contract containing it, ordered by filing, then '.htm' before '.txt', then
    file name. Undated contracts have the date '', and firms missing from the name file are named 'unknown'.
    """
    return build(
        spark,
        BuildConfig.for_tables(
            data_dir, output or scratch_path(spark, "dataset"), rules=rules
        ),
    ).dataset


def header_identity_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the dataset with firms identified from submission headers, for use when the name file is incomplete.

    The result has the same rows as `firm_contract_sentences`, with `firm_id` and `firm_name` from `firm_identity`
    and the folder name as `folder_cik`.
    """
    output = output or scratch_path(spark, "dataset")
    return build(
        spark,
        BuildConfig.for_tables(data_dir, output, rules=rules, header_identity=True),
    ).dataset


def export_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the dataset from the tables, export it as CSV and read the export back."""
    output = output or scratch_path(spark, "delivery")
    return build(
        spark,
        BuildConfig.for_tables(data_dir, output, rules=rules, output_format="csv"),
    ).dataset


def submissions_to_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    selection: FilingSelection = ALL_8K_FILINGS,
) -> DataFrame:
    """Build the dataset directly from submission files to avoid writing and reading many small files.

    The result matches `unpack_submissions` followed by the standard build. Sentences are extracted before files
    are deduplicated, so only findings are shuffled, never document bodies.
    """
    files = extract_enclosed_files(
        read_corpus(spark, data_dir, "envelopes"), selection
    ).filter("defect IS NULL")
    findings = with_findings(filter_exhibits(files), rules).select(
        *FILE_KEY, "path", "position", "effective_date", "kept"
    )
    dataset_df = dataset.build_dataset(
        explode_findings(deduplicate_enclosed_files(findings)),
        read_table(spark, data_dir, "firm_map"),
    )
    return write_table(dataset_df, output or scratch_path(spark, "dataset"))


def documented_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = BASIC_RULES,
) -> DataFrame:
    """Build a broader dataset with an audit trail: basic keywords, ISO dates, and one row per filing and sentence.

    Prefers text exhibits to HTML, falls back to Latin-1 and skips the loan keyword filter. Under `output`, writes
    `dataset` as CSV, and the tables `log`, `garbled` (files for manual handling) and `unnamed_firms`.
    """
    output = output or scratch_path(spark, "documented")
    screened = materialize(
        screening.screen_exhibits(read_corpus(spark, data_dir), rules), "screened"
    )
    firm_map = read_table(spark, data_dir, "firm_map")
    write_csv(screening.build_filing_dataset(screened, firm_map), f"{output}/dataset")
    audit_log = write_table(screened.drop("kept"), f"{output}/log")
    write_table(audit_log.filter("outcome = 'garbled'"), f"{output}/garbled")
    firms = attach_names(
        audit_log.filter("n_sentences > 0")
        .selectExpr("folder_cik AS firm_id")
        .distinct(),
        firm_map,
    )
    write_table(
        firms.filter(col("firm_name") == UNKNOWN).select("firm_id"),
        f"{output}/unnamed_firms",
    )
    logger.info(
        "Wrote the dataset, its log, the garbled files and the firms without a name under %s",
        output,
    )
    return read_csv(spark, f"{output}/dataset")


def apply_reviews(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the dataset with manual reviews applied: drop rejected contracts and sentences and use verified dates.

    If the file with a firm's first occurrence of a sentence is rejected, the next occurrence is used. Dates are ISO
    or 'unknown'. Under `output`, writes the tables `dataset` and `rejected`, the latter with a `reason` per row.
    """
    output = output or scratch_path(spark, "reviewed")
    review_tables = (
        read_table(spark, data_dir, name)
        for name in ("contract_reviews", "sentence_reviews")
    )
    flagged = materialize(
        reviews.flag_rejected_records(
            read_corpus(spark, data_dir), *review_tables, rules
        ),
        "judged",
    )
    write_table(flagged.filter("reason IS NOT NULL"), f"{output}/rejected")
    lookups = (
        read_table(spark, data_dir, name) for name in ("date_reviews", "firm_map")
    )
    return write_table(
        reviews.build_corrected_dataset(flagged.filter("reason IS NULL"), *lookups),
        f"{output}/dataset",
    )


def dedup_in_filing(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate sentences within each filing, for studies that count a repeated clause once per filing.

    The contract and date come from the first file containing the sentence. `n_files` counts all such files.
    """
    filing_key = ("folder_cik", "filing_id")
    deduped = dataset.deduplicate_records(
        read_records(spark, data_dir, rules),
        count("*").alias("n_files"),
        within=filing_key,
    )
    return deduped.select(
        *filing_key, "sentence", "contract_id", "effective_date", "n_files"
    )


def dedup_joint_filings(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate joint filings across firm folders, returning one row per contract and sentence.

    `firm_ids` lists the folders, and the date comes from the first one.
    """
    return dataset.merge_joint_filings(read_records(spark, data_dir, rules))

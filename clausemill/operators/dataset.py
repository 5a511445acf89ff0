"""Build the firm-contract-sentence dataset from records, with alternative deduplication strategies.

Every grouping key includes the sentence to limit data skew, so a very large filer or a very common clause is
distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    min_by,
    sort_array,
    struct,
)

from clausemill.functions.identifiers import archive_order, contract_id
from clausemill.operators.firms import attach_names
from clausemill.operators.relational import first_per_key, lookup

DATASET_COLUMNS = ("firm_id", "firm_name", "contract_id", "effective_date", "sentence")
DATASET_SCHEMA = ", ".join(f"{name} string" for name in DATASET_COLUMNS)
DATASET_KEY = ("firm_id", "sentence")
COPY_COLUMNS = ("folder_cik", "filing_id", "file_name", "effective_date", "sentence")


def deduplicate_records(
    records: DataFrame, *aggregates: Column, within: Sequence[str] = ("folder_cik",)
) -> DataFrame:
    """Keep the first record in archive order for each sentence and `within` key (the firm by default)."""
    deduplicated = first_per_key(
        records.select(*COPY_COLUMNS),
        [*within, "sentence"],
        archive_order(),
        *aggregates,
    )
    return deduplicated.withColumn("contract_id", contract_id())


def to_dataset_rows(records: DataFrame, name_lines: DataFrame) -> DataFrame:
    """Convert deduplicated records to dataset rows, using the folder as the firm ID and names from the name file."""
    return attach_names(
        records.withColumnRenamed("folder_cik", "firm_id"), name_lines
    ).select(*DATASET_COLUMNS)


def build_dataset(records: DataFrame, name_lines: DataFrame) -> DataFrame:
    """Build the dataset: one row per firm folder and distinct sentence, from the first contract that contains it."""
    return to_dataset_rows(deduplicate_records(records), name_lines)


def build_dataset_with_identities(
    records: DataFrame, identities: DataFrame
) -> DataFrame:
    """Build the dataset using each folder's `firm_id` and `firm_name` from `firms.identify`, keeping `folder_cik`."""
    firm_names = identities.select("folder_cik", "firm_id", "firm_name")
    return lookup(deduplicate_records(records), firm_names, "folder_cik").select(
        "folder_cik", *DATASET_COLUMNS
    )


def merge_joint_filings(records: DataFrame) -> DataFrame:
    """Deduplicate across firm folders to one row per contract and sentence, listing the joint filers."""
    return records.groupBy("filing_id", "file_name", "sentence").agg(
        min_by("effective_date", "folder_cik").alias("effective_date"),
        count("*").alias("n_firms"),
        array_join(sort_array(collect_list("folder_cik")), ",").alias("firm_ids"),
    )


def diff_datasets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows 'added', 'removed' or 'changed' between two datasets, with their old and new values."""

    def nest_values(dataset: DataFrame, alias: str) -> DataFrame:
        return dataset.select(
            *DATASET_KEY, struct("contract_id", "effective_date").alias(alias)
        )

    changes = (
        nest_values(old, "old")
        .join(nest_values(new, "new"), list(DATASET_KEY), "full")
        .filter("old IS DISTINCT FROM new")
    )
    return changes.selectExpr(
        *DATASET_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        "old.contract_id AS old_contract_id",
        "new.contract_id AS new_contract_id",
        "old.effective_date AS old_effective_date",
        "new.effective_date AS new_effective_date",
    )

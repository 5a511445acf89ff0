"""A persisted dataset that is refreshed incrementally by reprocessing only the changed archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from clausemill.functions.identifiers import FILE_KEY
from clausemill.operators.archive import filter_exhibits
from clausemill.operators.dataset import (
    DATASET_KEY,
    DATASET_SCHEMA,
    build_dataset,
    diff_datasets,
    deduplicate_records,
)
from clausemill.operators.downloads import get_newer_versions
from clausemill.operators.firms import attach_names
from clausemill.operators.relational import lookup
from clausemill.operators.sentences import explode_findings, with_findings
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.stored_table import DELETED_COLUMN, BucketedTable
from clausemill.sources.workspace import materialize

_EXHIBIT_RESULT_COLUMNS = {
    "folder_cik": "string",
    "filing_id": "string",
    "file_name": "string",
    "fetched_at": "timestamp",
    "fetch_id": "bigint",
    "effective_date": "string",
    "kept": "array<string>",
}


class StoredDataset:
    """The dataset stored under `path`, plus a findings table with each exhibit's version and extracted sentences.

    When the first occurrence of a sentence is removed, the findings table supplies the next one, so a refresh
    never reads the archive. Use the same rules for the build and all refreshes.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _EXHIBIT_RESULT_COLUMNS.items()
        )
        self.rows = BucketedTable(
            spark, f"{path}/dataset", DATASET_SCHEMA, DATASET_KEY, xxhash64("firm_id")
        )
        self.findings = BucketedTable(
            spark, f"{path}/findings", schema, FILE_KEY, xxhash64("folder_cik")
        )
        self._rules = rules

    def read(self) -> DataFrame:
        """Return the current dataset."""
        return self.rows.read()

    def build(self, attachments: DataFrame, name_lines: DataFrame) -> None:
        """Process the full archive and overwrite the stored findings and dataset."""
        self.findings.replace(
            self._mine(
                filter_exhibits(attachments).withColumn(
                    "fetch_id", lit(None).cast("bigint")
                )
            )
        )
        self.rows.replace(
            build_dataset(explode_findings(self.findings.read()), name_lines)
        )

    def refresh(self, redownloads: DataFrame, name_lines: DataFrame) -> DataFrame:
        """Apply re-downloads that are newer than the processed versions and return the changed rows.

        The findings are committed last, so an interrupted refresh can be completed by rerunning it.
        """
        existing = self.findings.read()
        incoming = materialize(
            self._mine(get_newer_versions(filter_exhibits(redownloads), existing)),
            "findings",
        )
        affected_firms = materialize(incoming.select("folder_cik").distinct(), "firms")

        unchanged = lookup(existing, affected_firms, "folder_cik", "left_semi").join(
            incoming, list(FILE_KEY), "left_anti"
        )
        new_rows = deduplicate_records(
            explode_findings(unchanged.unionByName(incoming))
        ).withColumnRenamed("folder_cik", "firm_id")
        old_rows = lookup(
            self.read(), affected_firms.toDF("firm_id"), "firm_id", "left_semi"
        )
        changes = materialize(diff_datasets(old_rows, new_rows), "changes")

        updates = changes.selectExpr(
            *DATASET_KEY,
            "new_contract_id AS contract_id",
            "new_effective_date AS effective_date",
            f"change_type = 'removed' AS {DELETED_COLUMN}",
        )
        self.rows.apply(attach_names(updates, name_lines))
        self.findings.apply(incoming)
        return changes

    def _mine(self, files: DataFrame) -> DataFrame:
        return with_findings(files, self._rules).select(*_EXHIBIT_RESULT_COLUMNS)

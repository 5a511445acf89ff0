"""Streaming jobs that extract records from incoming files and unpack submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from clausemill.functions.identifiers import archive_order
from clausemill.operators import submissions
from clausemill.operators.dataset import (
    DATASET_COLUMNS,
    DATASET_KEY,
    DATASET_SCHEMA,
    deduplicate_records,
)
from clausemill.operators.firms import attach_names
from clausemill.operators.sentences import extract_records
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.stored_table import BatchTable, BucketedTable
from clausemill.streaming.base import StreamJob


class RecordStream(StreamJob):
    """Appends the records extracted from each incoming file, with its `fetched_at`, to a Parquet table."""

    inputs = ("attachments",)

    def __init__(self, spark: SparkSession, output: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, output)
        self._rules = rules

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/records")

    def _writer(self, files: DataFrame) -> DataStreamWriter:
        records = extract_records(files, self._rules, keep=["fetched_at"])
        return records.writeStream.format("parquet").option(
            "path", f"{self.output}/records"
        )


class DatasetStream(StreamJob):
    """Updates the dataset incrementally, deduplicating records across all batches.

    Each batch is deduplicated and then upserted. On a key conflict, the table keeps the record that comes first
    in archive order. A batch rewrites only the buckets of its own firms, and the job holds no other state.
    """

    inputs = ("attachments",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        name_lines: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, output)
        schema = f"{DATASET_SCHEMA}, filing_id string, file_name string"
        self.table = BucketedTable(
            spark, f"{output}/dataset", schema, DATASET_KEY, xxhash64("firm_id")
        )
        self._name_lines = name_lines
        self._rules = rules

    def read(self) -> DataFrame:
        return self.table.read().select(*DATASET_COLUMNS)

    def _writer(self, files: DataFrame) -> DataStreamWriter:
        return extract_records(files, self._rules).writeStream.foreachBatch(
            self._upsert
        )

    def _upsert(self, records: DataFrame, batch_id: int) -> None:
        unique_records = deduplicate_records(records).withColumnRenamed(
            "folder_cik", "firm_id"
        )
        self.table.apply(
            attach_names(unique_records, self._name_lines),
            label=str(batch_id),
            lowest=archive_order(),
        )


class SubmissionStream(StreamJob):
    """Unpacks incoming submissions of the given form types into a table of documents with their bodies.

    Envelopes without a valid header are written in full to the `quarantine` table, along with a `reason`.
    """

    inputs = ("envelopes",)

    def __init__(
        self, spark: SparkSession, output: str, form_types: tuple[str, ...] = ("8-K",)
    ):
        super().__init__(spark, output)
        self.documents = BatchTable(
            spark,
            f"{output}/documents",
            "path string, position int, folder_cik string, accession string, filed_date date, doc_type string, "
            "sequence int, original_name string, description string, body string, n_chars int",
        )
        self.quarantine = BatchTable(
            spark,
            f"{output}/quarantine",
            "path string, folder_cik string, raw string, reason string",
        )
        self._form_types = form_types

    def read(self) -> DataFrame:
        return self.documents.read()

    def _writer(self, envelopes: DataFrame) -> DataStreamWriter:
        validated = (
            submissions.with_header(envelopes)
            .drop("filers")
            .withColumn("reason", submissions.header_validation_error())
        )
        return validated.writeStream.foreachBatch(self._unpack)

    def _unpack(self, envelopes: DataFrame, batch_id: int) -> None:
        selected_envelopes = envelopes.filter(
            isnull("reason") & col("form_type").isin(*self._form_types)
        )
        documents = submissions.explode_documents(selected_envelopes).withColumn(
            "n_chars", length("body")
        )
        self.documents.append(documents, batch_id)
        self.quarantine.append(envelopes.filter("reason IS NOT NULL"), batch_id)

"""Jobs that incrementally update stored results and resume interrupted runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clausemill.functions.identifiers import file_path
from clausemill.incremental.archive import StoredArchive
from clausemill.incremental.batches import BatchedRun
from clausemill.incremental.dataset import StoredDataset
from clausemill.ingest import import_tables
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.tables import read_corpus, read_table
from clausemill.sources.workspace import scratch_path


def ingest_tables(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Copy the archive tables with headers stored separately, and return each row's `role`, `header` and read `error`.

    `stored_in` names the row's table. Header-only jobs can read the tables under `output` without scanning documents.
    """
    tables = import_tables(spark, data_dir, output or scratch_path(spark, "tables"))
    columns = "folder_cik", "role", "header", "error"
    files = tables["attachments"].select(
        lit("attachments").alias("stored_in"), file_path(), *columns
    )
    return files.union(tables["envelopes"].select(lit("envelopes"), "path", *columns))


def merge_redownloads(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the redownloads into the stored archive and report the `action` taken for every file.

    The latest successful download of each file is used, and nothing is deleted. If the archive under `output` does
    not exist, it is initialized from the attachments.
    """
    archive = StoredArchive(spark, output or scratch_path(spark, "archive"))
    if not archive.table.exists():
        archive.load(read_table(spark, data_dir, "attachments"))
    return archive.merge(read_table(spark, data_dir, "redownloads"))


def refresh_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the redownloads to the stored dataset and report the rows added, removed or changed.

    Only the redownloaded files are processed. If the dataset under `output` does not exist, it is first built from
    the attachments.
    """
    stored_dataset = StoredDataset(
        spark, output or scratch_path(spark, "dataset"), rules
    )
    firm_map = read_table(spark, data_dir, "firm_map")
    if not stored_dataset.rows.exists():
        stored_dataset.build(read_corpus(spark, data_dir), firm_map)
    return stored_dataset.refresh(read_table(spark, data_dir, "redownloads"), firm_map)


def resume_interrupted_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    n_batches: int = 3,
) -> DataFrame:
    """Build the dataset in batches of firms, simulating a crash to verify that a storage location supports recovery.

    The first run completes one batch and stops at the worst-case point, when the next batch is written but not
    yet recorded as complete. A second run then resumes from the stored state. For a normal run, call
    `BatchedRun.run` directly.
    """
    inputs = (read_corpus(spark, data_dir), read_table(spark, data_dir, "firm_map"))
    output = output or scratch_path(spark, "batches")
    interrupted_run = BatchedRun(*inputs, output, n_batches, rules)
    for batch, should_record in zip(
        interrupted_run.pending_batches(), (True, False), strict=False
    ):
        interrupted_run.write(batch)
        if should_record:
            interrupted_run.record(batch)
    return BatchedRun(*inputs, output, n_batches, rules).run()

"""Resumable dataset builds that process firms in batches and checkpoint after each one."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64

from clausemill.operators.archive import firm_folders
from clausemill.operators.dataset import DATASET_SCHEMA, build_dataset
from clausemill.operators.relational import broadcast_if_small, lookup
from clausemill.operators.sentences import extract_records
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.stored_table import BucketedTable
from clausemill.sources.tables import constant_table, write_table
from clausemill.sources.workspace import materialize_with_metric

logger = logging.getLogger(__name__)

_SAMPLED_FIRMS_PER_BATCH = 100


@dataclass(frozen=True)
class Batch:
    """The pending firms in one key range, their files, and the batch number of their output partition."""

    number: int
    firms: DataFrame
    files: DataFrame


class BatchedRun:
    """A run that writes each batch to `<output>/rows/batch=<n>`, then checkpoints its firms in `<output>/finished`.

    Deduplication is per firm, so batches are independent. A batch is committed only once it is checkpointed.
    Numbering resumes from the last committed batch, so after an interruption the next batch overwrites any
    uncommitted output. Each batch is a range of firms that is pushed down to the scan as a filter: if the
    archive is sorted by firm, as `ingest` writes it, each batch reads only its own range.
    """

    def __init__(
        self,
        files: DataFrame,
        name_lines: DataFrame,
        output: str,
        n_batches: int = 4,
        rules: Rules = DEFAULT_RULES,
    ):
        self._files = files
        self._name_lines = name_lines
        self._output = output
        self._rules = rules
        self._n_batches = n_batches
        self.finished = BucketedTable(
            files.sparkSession, f"{output}/finished", "folder_cik string", n_buckets=1
        )

    def run(self) -> DataFrame:
        """Process all pending firms and return the dataset."""
        for batch in self.pending_batches():
            self.write(batch)
            self.record(batch)
        return self.read()

    def pending_batches(self) -> list[Batch]:
        """Return the remaining batches in the order they must be written and committed."""
        finished = self.finished.read().withColumn("done", lit(True))
        firms = (
            firm_folders(self._files)
            .join(finished, "folder_cik", "left")
            .fillna({"done": False})
        )
        firms, n_done = materialize_with_metric(firms, count_if("done"), "firms")
        pending_firms = firms.filter("NOT done").select("folder_cik")
        batches = []
        for batch_number, in_range in enumerate(
            self._ranges(pending_firms), start=self._n_recorded() + 1
        ):
            files = self._files.filter(in_range)
            # Firms are processed in key order, so a range includes finished firms only if new firms were added later.
            if n_done and not firms.filter(in_range & col("done")).isEmpty():
                files = lookup(
                    files,
                    broadcast_if_small(pending_firms.filter(in_range)),
                    "folder_cik",
                    "left_semi",
                )
            batches.append(Batch(batch_number, pending_firms.filter(in_range), files))
        return batches

    def write(self, batch: Batch) -> None:
        """Extract the batch's records and write them to its output partition."""
        dataset = build_dataset(
            extract_records(batch.files, self._rules), self._name_lines
        )
        write_table(dataset, self._folder(batch.number))

    def record(self, batch: Batch) -> None:
        """Commit the batch by marking its firms as finished, including those that produced no rows."""
        self.finished.apply(batch.firms, label=str(batch.number))
        logger.info("Finished batch %d of %s", batch.number, self._output)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        spark = self._files.sparkSession
        batch_paths = [
            self._folder(batch_number)
            for batch_number in range(1, self._n_recorded() + 1)
        ]
        if not batch_paths:
            return constant_table(spark, [], DATASET_SCHEMA)
        return spark.read.schema(DATASET_SCHEMA).parquet(*batch_paths)

    def _ranges(self, pending_firms: DataFrame) -> list[Column]:
        """Return a key range predicate per remaining batch, sampling the firms to roughly balance batch sizes."""
        n_ranges = max(1, self._n_batches - self._n_recorded())
        key = col("folder_cik")
        sampled_firms = pending_firms.orderBy(xxhash64(key)).limit(
            _SAMPLED_FIRMS_PER_BATCH * n_ranges
        )
        sample = sorted(
            set(
                sampled_firms.union(pending_firms.select(F.min(key)))
                .dropna()
                .toArrow()[0]
                .to_pylist()
            )
        )
        starts = sorted(
            {sample[len(sample) * i // n_ranges] for i in range(n_ranges) if sample}
        )
        return [
            (key >= start) & (key < end) if end else key >= start
            for start, end in pairwise([*starts, None])
        ]

    def _n_recorded(self) -> int:
        return int(self.finished.last_label() or 0)

    def _folder(self, batch_number: int) -> str:
        return f"{self._output}/rows/batch={batch_number}"

"""Streaming jobs that monitor download progress, filing completeness and refetched files."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    md5,
    size,
    struct,
    substring,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from clausemill.functions.identifiers import FILE_KEY
from clausemill.operators.archive import size_in_bytes
from clausemill.operators.downloads import unpacked_documents
from clausemill.operators.relational import lookup
from clausemill.operators.sentences import with_findings
from clausemill.operators.submissions import with_header
from clausemill.operators.timeline import count_events_in_range
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.stored_table import BucketedTable
from clausemill.streaming.base import StreamJob


class DownloadProgress(StreamJob):
    """Counts files, bytes, failures, loan exhibits and sentences per UTC hour. Keeps one state row per hour."""

    inputs = ("attachments",)
    has_state = True

    def __init__(self, spark: SparkSession, output: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, output)
        self.table = BucketedTable(
            spark,
            f"{output}/hours",
            "hour_start timestamp, n_files bigint, n_bytes bigint, n_failed bigint, n_loan_exhibits bigint, "
            "n_sentences bigint",
            ["hour_start"],
            n_buckets=1,
        )
        self._rules = rules

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, files: DataFrame) -> DataStreamWriter:
        hourly_stats = (
            with_findings(files, self._rules)
            .groupBy(window("fetched_at", "1 hour"))
            .agg(
                count("*").alias("n_files"),
                F.sum(size_in_bytes()).alias("n_bytes"),
                count_if(size_in_bytes() == 0).alias("n_failed"),
                count_if("is_loan_exhibit").alias("n_loan_exhibits"),
                F.sum(size("kept")).alias("n_sentences"),
            )
        )
        return _upsert_updates(
            hourly_stats.withColumn("hour_start", col("window.start")), self.table
        )


class RefetchedFiles(StreamJob):
    """Tracks the fetch count, failure count and current version of each refetched file.

    The input may contain duplicate and out-of-order events. The state holds one ID per fetch and one checksum
    per file, never content. Duplicates can arrive arbitrarily late, so IDs are never evicted and the state is
    stored on disk.
    """

    inputs = ("redownloads",)
    has_state = True
    state_grows = True

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = BucketedTable(
            spark,
            f"{output}/versions",
            "folder_cik string, filing_id string, file_name string, n_fetches bigint, n_failed bigint, "
            "fetch_id bigint, fetched_at timestamp, content_md5 string",
            FILE_KEY,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, redownloads: DataFrame) -> DataStreamWriter:
        fetches = (
            redownloads.withColumn("content_md5", md5("content"))
            .drop("content")
            .dropDuplicates(["fetch_id"])
        )
        successful_fetch = when(
            isnotnull("content_md5"), struct("fetched_at", "fetch_id", "content_md5")
        )
        file_stats = fetches.groupBy(*FILE_KEY).agg(
            count("*").alias("n_fetches"),
            count_if(isnull("content_md5")).alias("n_failed"),
            F.max(successful_fetch).alias("current"),
        )
        return _upsert_updates(file_stats.select("*", "current.*"), self.table)


class FilingCompleteness(StreamJob):
    """Matches incoming envelopes to their files and reports which filings were complete within the tolerance.

    A file counts if it was fetched within `tolerance` of its envelope. Either side may arrive first, with an
    unbounded delay, so a stream-stream join could never evict its state. Instead, each batch logs its arrivals
    and recounts only the affected filings. The log is bucketed by the year in the accession number, matching
    how downloads are split, so a batch reads and rewrites only the years of its own filings.
    """

    inputs = ("envelopes", "attachments")
    _FILING = ("folder_cik", "accession")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        tolerance: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, output)
        self._year = coalesce(
            F.abs(substring("accession", 12, 2).try_cast("int")), lit(0)
        )
        self.arrivals = BucketedTable(
            spark,
            f"{output}/arrivals",
            "folder_cik string, accession string, fetched_at timestamp, path string, n_declared int, batch_id bigint",
            bucket=self._year,
            n_buckets=100,
        )
        self.table = BucketedTable(
            spark,
            f"{output}/status",
            "path string, accession string, n_declared int, n_arrived bigint, is_complete boolean",
            ["path"],
        )
        self._tolerance = tolerance

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, envelopes: DataFrame, files: DataFrame) -> DataStreamWriter:
        headers = with_header(envelopes).withColumnRenamed(
            "document_count", "n_declared"
        )
        declared_counts = headers.select(
            *self._FILING, "fetched_at", "path", "n_declared"
        ).dropna()
        documents = unpacked_documents(files).select(*self._FILING, "fetched_at")
        return declared_counts.unionByName(
            documents, allowMissingColumns=True
        ).writeStream.foreachBatch(self._recount)

    def _recount(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            years = batch_df.select(collect_set(self._year)).first()[0]
            self.arrivals.apply(
                batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")),
                label=str(batch_id),
            )
        finally:
            batch_df.unpersist()
        arrival_log = self.arrivals.read(years)
        affected_filings = (
            arrival_log.filter(col("batch_id") == batch_id)
            .select(*self._FILING)
            .distinct()
        )
        history = lookup(arrival_log, affected_filings, self._FILING, "left_semi")
        envelopes = history.filter("path IS NOT NULL")
        files = history.filter("path IS NULL")
        file_counts = count_events_in_range(
            envelopes, files, self._FILING, "fetched_at", self._tolerance, "n_arrived"
        )
        self.table.apply(
            file_counts.withColumn("is_complete", expr("n_arrived >= n_declared")),
            label=str(batch_id),
        )


def _upsert_updates(aggregates: DataFrame, table: BucketedTable) -> DataStreamWriter:
    """Returns a writer that upserts each batch's updated aggregate rows into a keyed table.

    The upsert is idempotent, so a replayed batch is applied again. It must not be skipped: Spark commits the
    batch's state only when its rows are read.
    """
    return aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.apply(batch_df)
    )

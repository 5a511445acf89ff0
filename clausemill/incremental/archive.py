"""A persisted attachment archive that supports upserts of re-downloaded and late-arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, md5, struct, xxhash64

from clausemill.functions.identifiers import FILE_KEY
from clausemill.operators.downloads import get_newer_versions
from clausemill.sources.stored_table import BucketedTable
from clausemill.sources.tables import SCHEMAS


class StoredArchive:
    """A bucketed table of attachments with their `fetch_id` (null for the initial load) and `content_md5`.

    A merge picks the latest versions using only the metadata columns and rewrites only the buckets of the affected
    filings. Loading with a higher `n_buckets` reduces write amplification for small feeds. Reads are plain scans.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        schema = f"{SCHEMAS['attachments']}, fetch_id bigint, content_md5 string"
        filing_hash = xxhash64("folder_cik", "filing_id")
        self.table = BucketedTable(
            spark, path, schema, FILE_KEY, filing_hash, n_buckets, large_rows=True
        )

    def read(self) -> DataFrame:
        """Return the current version of every file."""
        return self.table.read()

    def load(self, attachments: DataFrame) -> None:
        """Overwrite the archive with the given attachments."""
        self.table.replace(
            _with_digest(attachments.withColumn("fetch_id", lit(None).cast("bigint")))
        )

    def merge(self, redownloads: DataFrame) -> DataFrame:
        """Atomically upsert re-downloaded files. Feeds can be merged in any order.

        Returns one row per file in the merged archive, with an `action` of 'inserted', 'updated' or
        'unchanged'.
        """
        existing = self.read()
        self.table.apply(_with_digest(get_newer_versions(redownloads, existing)))
        old_checksums = existing.select(*FILE_KEY, struct("content_md5").alias("old"))
        action_expr = """CASE WHEN old IS NULL THEN 'inserted'
                         WHEN old.content_md5 <=> content_md5 THEN 'unchanged'
                         ELSE 'updated' END AS action"""
        joined = self.read().join(old_checksums, list(FILE_KEY), "left")
        return joined.selectExpr(*FILE_KEY, "fetched_at", "content_md5", action_expr)


def _with_digest(files: DataFrame) -> DataFrame:
    return files.withColumn("content_md5", md5("content"))

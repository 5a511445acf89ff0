"""Incrementally updated, partitioned Parquet tables with atomic commits.

New rows are written to a separate partition and become visible once the table's commit marker references it.
This gives readers snapshot isolation. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, get, lit, pmod, split, xxhash64
from pyspark.sql.types import StructType

from clausemill.operators.relational import broadcast_if_small, first_per_key
from clausemill.sources.filesystem import SparkPath
from clausemill.sources.tables import constant_table, write_table
from clausemill.sources.workspace import materialize_with_metric

DELETED_COLUMN = "is_deleted"


class _CommitMarkerTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._marker = SparkPath(spark, f"{path}/_current")
        if SparkPath(spark, f"{path}/commits").exists():
            raise FileExistsError(
                f"{path} has the layout of an earlier release; build the table again in a new folder"
            )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._marker.exists()

    def _state(self) -> dict[str, Any]:
        return json.loads(self._marker.read_text()) if self.exists() else {}


class BatchTable(_CommitMarkerTable):
    """An append-only table of numbered batches in `<path>/batch=<n>`. Committed batches are never rewritten."""

    def read(self) -> DataFrame:
        """Read all committed batches."""
        if not (state := self._state()):
            return constant_table(self._spark, [], self._schema)
        batches = self._spark.read.schema(f"{self._schema}, batch bigint").parquet(
            self._path
        )
        return batches.filter(col("batch") <= state["batch"]).drop("batch")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Commit the rows under an increasing batch ID. Replaying a committed ID is a no-op."""
        if batch_id > self._state().get("batch", -1):
            write_table(df.select(*self._columns), f"{self._path}/batch={batch_id}")
            self._marker.replace_text(json.dumps({"batch": batch_id}))


class BucketedTable(_CommitMarkerTable):
    """A table with one row per `key`, in `<path>/version=<v>/bucket=<b>`. Updates rewrite only the affected buckets.

    `bucket` is an integer expression derived from the key (by default a hash of all key columns), modulo `n_buckets`.
    The bucket count is fixed on first write or replace and defaults to one per core. Without a key, changes are
    append-only. With `large_rows`, an update to a small number of keys copies unchanged rows without a shuffle.

    Superseded buckets are never deleted; `unused_folders` lists those that can be removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        bucket: Column | None = None,
        n_buckets: int | None = None,
        large_rows: bool = False,
    ):
        super().__init__(spark, path, schema)
        self._key = list(key)
        self._bucket = xxhash64(*(key or self._columns)) if bucket is None else bucket
        self._n_buckets = n_buckets or spark.sparkContext.defaultParallelism
        self._large_rows = large_rows

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `buckets`. Later commits do not affect the result."""
        if not (versions := self._state().get("versions")):
            return constant_table(self._spark, [], self._schema)
        reader = self._spark.read.schema(
            f"{self._schema}, version string, bucket int"
        ).option("basePath", self._path)
        df = reader.parquet(
            *(f"{self._path}/version={version}" for version in set(versions))
        )
        df = df.filter(
            col("version") == get(split(lit(",".join(versions)), ","), "bucket")
        )
        return (
            df if buckets is None else df.filter(col("bucket").isin(*buckets))
        ).select(*self._columns)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the entire table with the given rows."""
        self._commit(self._dealt(df, self._n_buckets), [None] * self._n_buckets, label)

    def apply(
        self, changes: DataFrame, label: str = "", lowest: Column | None = None
    ) -> None:
        """Upsert `changes`, which must have unique keys. Rows flagged `is_deleted` delete their key.

        On a key conflict, keep the row with the lower value of `lowest` if given, otherwise the new row. This is a
        no-op if `changes` is empty or `label` matches the last commit's label.
        """
        if label and label == self.last_label():
            return
        versions = self._state().get("versions") or [None] * self._n_buckets
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in changes.columns else lit(False)
        )
        changes = changes.select(*self._columns, is_deleted.alias(DELETED_COLUMN))
        changes, affected_buckets = materialize_with_metric(
            changes, collect_set(self._bucket_of(len(versions))), "changes"
        )
        if affected_buckets:
            merged = self._merged(
                self.read(affected_buckets), changes, lowest, len(versions)
            )
            for bucket in affected_buckets:
                versions[bucket] = None
            self._commit(merged, versions, label)

    def last_label(self) -> str:
        """Return the last commit's label, or '' if it has none or there are no commits."""
        return self._state().get("label", "")

    def unused_folders(self) -> list[str]:
        """List the folders of superseded buckets and incomplete commits, for a retention job to remove."""
        active_folders = {
            f"version={version}/bucket={n}"
            for n, version in enumerate(self._state().get("versions", ()))
        }
        versions = SparkPath(self._spark, self._path).names("version=*")
        all_folders = (
            f"{v}/{name}"
            for v in versions
            for name in SparkPath(self._spark, f"{self._path}/{v}").names("b*")
        )
        return [
            f"{self._path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _merged(
        self,
        existing: DataFrame,
        changes: DataFrame,
        lowest: Column | None,
        n_buckets: int,
    ) -> DataFrame:
        upserts = changes.filter(f"{DELETED_COLUMN} IS NOT TRUE").drop(DELETED_COLUMN)
        if not self._key:
            return self._dealt(existing.union(upserts), n_buckets)
        changed_keys = changes.select(*self._key)
        join_keys = broadcast_if_small(changed_keys)
        if lowest is not None:
            upserts = first_per_key(
                upserts.unionByName(existing.join(join_keys, self._key, "left_semi")),
                self._key,
                lowest,
            )
        unchanged = existing.join(join_keys, self._key, "left_anti")
        if self._large_rows and join_keys is not changed_keys:
            return self._dealt(upserts, n_buckets).unionByName(
                unchanged.select("*", self._bucket_of(n_buckets))
            )
        return self._dealt(unchanged.unionByName(upserts), n_buckets)

    def _bucket_of(self, n_buckets: int) -> Column:
        return pmod(self._bucket, n_buckets).alias("bucket")

    def _dealt(self, df: DataFrame, n_buckets: int) -> DataFrame:
        """Assign buckets and rebalance by them to avoid small files. Spark splits skewed buckets across tasks."""
        return df.select(*self._columns, self._bucket_of(n_buckets)).hint(
            "rebalance", "bucket"
        )

    def _commit(
        self, df: DataFrame, versions: Sequence[str | None], label: str
    ) -> None:
        """Write the rows and commit them as the new version of each bucket whose entry in `versions` is None."""
        new_version = uuid.uuid4().hex[:12]
        df.write.partitionBy("bucket").parquet(f"{self._path}/version={new_version}")
        self._marker.replace_text(
            json.dumps(
                {
                    "label": label,
                    "versions": [version or new_version for version in versions],
                }
            )
        )

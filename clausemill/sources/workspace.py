"""Shared scratch space for intermediate results, under the folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clausemill.sources.filesystem import SparkPath

_run_folders: dict[tuple[str, str], str] = {}


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path accessible to all executors. Its contents are deleted when the application exits."""
    shared_folder = _get_shared_folder(spark)
    run_key = (shared_folder, spark.sparkContext.applicationId)
    if run_key not in _run_folders:
        folder = f"{shared_folder}/clausemill-{uuid.uuid4().hex}"
        SparkPath(spark, folder).make_temporary_folder()
        _run_folders[run_key] = folder
    return f"{_run_folders[run_key]}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss and truncates the lineage. Spark also knows its actual
    size, so later joins broadcast it only if it really is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, metric: Column, name: str = "step"
) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return an aggregate metric observed during the write, without an extra pass."""
    observation = Observation()
    table = materialize(df.observe(observation, metric.alias("value")), name)
    return table, observation.get["value"]


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance partitions before a write to produce reasonably sized files, at the cost of a shuffle.

    Intended for the keys that remain after a large stage, where each task would otherwise write a tiny file.
    """
    return df.hint("rebalance", df.sparkSession.sparkContext.defaultParallelism)


def _get_shared_folder(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")

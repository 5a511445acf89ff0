"""SparkSession setup with defaults for this library. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_START_UP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Rows contain whole documents, so Spark's default batch of 4,096 rows can use gigabytes of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Loading the ICU case mappings takes seconds per executor, and the JVM's built-in mappings are sufficient.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit, whose SQL settings are preserved."""
    builder = SparkSession.builder.appName("clausemill").config(
        map={**_START_UP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark

"""File source and base class shared by the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clausemill.sources.tables import SCHEMAS

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_arrivals(
    spark: SparkSession, folder: str, table: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the schema of the given input table."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for a streaming job that stores its results and checkpoint under `output`."""

    #: Input table names, in the order their streams are passed to `start`.
    inputs: tuple[str, ...]
    #: Whether the query uses Spark's state store.
    has_state = False
    #: Whether state grows with the input. If so, it is stored on disk in RocksDB unless the session sets a provider.
    state_grows = False

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job with trigger interval `every`, such as '5 minutes', or `availableNow` if omitted.

        Spark fixes the number of state `partitions` on the first run and commits each of them in every
        micro-batch, so the default is one per core instead of the larger number used for batch jobs.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._writer(*streams)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
        )
        if not self.has_state:
            return writer.start()
        conf = self.spark.conf
        overrides = {
            _SHUFFLE_PARTITIONS_KEY: partitions
            or self.spark.sparkContext.defaultParallelism
        }
        if self.state_grows:
            overrides[_STATE_STORE_PROVIDER_KEY] = conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            )
        original_conf = {name: conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                conf.set(name, value)
            return writer.start()
        finally:
            for name, value in original_conf.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query and sink, without a checkpoint location or trigger."""

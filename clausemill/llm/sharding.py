"""Shuffle rows uniformly at random into shards of exact sizes, using a single exchange.

The number of rows each source partition sends to each target follows the same distribution as under a uniform
permutation: a matrix with fixed row and column sums, sampled by hypergeometric splits (Gustedt, "Efficient Sampling
of Random Permutations", 2008). Each source randomly assigns its rows to targets, and each target permutes the rows
it receives. No global sort is needed, and shard sizes are known before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from clausemill.llm.columns import unique_column_name, expand_struct
from clausemill.sources.filesystem import SparkPath
from clausemill.sources.workspace import materialize


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add a zero-based `shard` and a consecutive, zero-based `slot` within it. Shard sizes differ by at most one row.

    Assignment is independent of row values, so nulls, duplicates and hot keys are distributed like any other rows.
    With fewer rows than shards, some shards are empty; empty input returns no rows. Each shard is split into enough
    blocks to keep tasks about the size of the input partitions. Only per-partition counts are collected to the driver,
    and each task computes its own row of the transfer matrix.

    The result is deterministic for a given seed and input partitioning. Partitions are first sorted by `key` so that
    a retried task assigns the same rows to the same blocks.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    if _has_exchange(df):
        df = materialize(df, "unsharded")
    partition_counts = (
        df.groupBy(spark_partition_id().alias("partition")).count().toArrow()
    )
    source_sizes = np.bincount(
        partition_counts["partition"], partition_counts["count"], 1
    ).astype(np.int64)
    n_rows = int(source_sizes.sum())
    blocks_per_shard = math.ceil(len(source_sizes) / n_shards)
    n_blocks = n_shards * blocks_per_shard
    target_sizes = np.diff(np.arange(n_blocks + 1) * n_rows // n_blocks)

    def get_block_offset(block: Column) -> Column:
        return call_function("div", block.cast("bigint") * n_rows, lit(n_blocks))

    @arrow_udf("block int, draw bigint")
    def assign_blocks_udf(partition_ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _assign_blocks(source_sizes, target_sizes, seed, partition_ids)

    source_col, assignment_col, block_col = (
        unique_column_name(df, name) for name in ("source", "ticket", "block")
    )
    assigned = df.sortWithinPartitions(key).withColumn(source_col, spark_partition_id())
    assigned = assigned.withColumn(
        assignment_col, assign_blocks_udf.asNondeterministic()(source_col)
    ).withColumn(block_col, col(assignment_col)["block"])
    shard = call_function("div", col(block_col), lit(blocks_per_shard)).cast("int")
    rank = row_number().over(
        Window.partitionBy(block_col).orderBy(col(assignment_col)["draw"])
    )
    slot = (
        get_block_offset(col(block_col))
        - get_block_offset(shard * blocks_per_shard)
        + rank
        - 1
    )
    sharded = expand_struct(
        assigned.repartitionById(n_blocks, block_col),
        struct(shard.alias("shard"), slot.alias("slot")),
    )
    return sharded.drop(source_col, assignment_col, block_col)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard, so that reading a shard's files in name order yields rows in slot order.

    Raise `FileExistsError` without writing if the directory is not empty, since a training run may be reading it.
    """
    spark = sharded.sparkSession
    if SparkPath(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, "append", ["shard"]
    )
    return spark.read.schema(sharded.schema).parquet(path)


def sample_transfer_counts(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source_id: int, seed: int
) -> np.ndarray:
    """Sample the number of rows one source sends to each target, given the sizes of all sources and targets.

    The source range is bisected repeatedly, and each split of the target capacities is seeded by its range. All tasks
    therefore agree on the same matrix, while each follows only its own bisection path and holds at most one row.
    """
    start = 0
    end = len(source_sizes)
    capacities = target_sizes
    while end - start > 1:
        mid = (start + end) // 2
        left_counts = draw_hypergeometric(
            capacities,
            int(source_sizes[start:mid].sum()),
            np.random.default_rng([seed, start, end]),
        )
        start, end, capacities = (
            (start, mid, left_counts)
            if source_id < mid
            else (mid, end, capacities - left_counts)
        )
    return capacities


def draw_hypergeometric(
    category_sizes: np.ndarray, n: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `n` items without replacement and return the count per category. Exact for any 64-bit counts.

    NumPy's sampler is limited to a billion items. Instead, Bernoulli sampling selects a uniform subset of roughly the
    right size, and is repeated to remove the surplus or fill the shortfall.
    """
    sampled = np.zeros_like(category_sizes)
    while shortfall := n - int(sampled.sum()):
        pool = category_sizes - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / int(pool.sum())
        )
    return sampled


def _has_exchange(df: DataFrame) -> bool:
    """Return whether the physical plan has an exchange, in which case partitioning may differ between runs."""
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def _assign_blocks(
    source_sizes: np.ndarray,
    target_sizes: np.ndarray,
    seed: int,
    batches: Iterator[pa.Array],
) -> Iterator[pa.Array]:
    """Yield a target block and random sort key for each row of a partition, given batches of its partition ID."""
    remaining_blocks = np.zeros(0, np.int32)
    rng = None
    for batch in batches:
        if rng is None:
            source_id = batch[0].as_py()
            rng = np.random.default_rng([seed, source_id, source_id + 1])
            counts = (
                sample_transfer_counts(source_sizes, target_sizes, source_id, seed)
                if source_id < len(source_sizes)
                else 0
            )
            remaining_blocks = rng.permutation(
                np.repeat(np.arange(len(target_sizes), dtype=np.int32), counts)
            )
        if len(batch) > len(remaining_blocks):
            raise RuntimeError(
                "A partition has more rows than were counted. Store the input as a table first."
            )
        batch_blocks = remaining_blocks[: len(batch)]
        remaining_blocks = remaining_blocks[len(batch) :]
        yield pa.StructArray.from_arrays(
            [batch_blocks, rng.integers(1 << 63, size=len(batch_blocks))],
            ["block", "draw"],
        )
    if len(remaining_blocks):
        raise RuntimeError(
            "A partition has fewer rows than were counted. Store the input as a table first."
        )

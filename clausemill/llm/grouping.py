"""Skew-resistant group operations that distribute large groups across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from clausemill.operators.relational import broadcast_if_small, lookup
from clausemill.sources.workspace import (
    rebalance_for_write,
    materialize,
    materialize_with_metric,
)

TASK_ROWS = 1 << 18


def with_positions(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`. Group keys must not be null.

    Range partitioning splits large groups across tasks. Rows are numbered within each partition, then offset by the
    group's row count in preceding partitions. The input is scanned twice, so it should be materialized.
    """
    sorted_df = df.repartitionByRange(key, *order_by).sortWithinPartitions(
        key, *order_by
    )
    numbered = sorted_df.withColumns(
        {"share": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    numbered = materialize(numbered, "numbered")
    partition_stats = numbered.groupBy(key, "share").agg(
        count("*").alias("n"), F.min("serial").alias("first")
    )
    window = Window.partitionBy(key)
    offset = F.sum("n").over(window.orderBy("share")) - col("n") - col("first")
    offsets = partition_stats.select(
        key, "share", offset.alias("shift"), F.sum("n").over(window).alias("group_size")
    )
    joined = lookup(
        numbered, broadcast_if_small(materialize(offsets, "offsets")), [key, "share"]
    )
    return joined.select(
        *df.columns, (col("serial") + col("shift")).alias("position"), "group_size"
    )


def with_row_numbers(
    df: DataFrame, key: str, order_by: Sequence[str], task_rows: int = TASK_ROWS
) -> DataFrame:
    """Add a one-based row `number` within each group, assuming most groups are small. Group keys must not be null.

    Groups larger than `task_rows` are split across tasks, even if their rows are identical. Scans `df` at least twice.
    """
    hot_keys = df.groupBy(key).count().where(col("count") > task_rows).select(key)
    hot_keys, n_hot_keys = materialize_with_metric(
        rebalance_for_write(hot_keys), count("*"), "large-groups"
    )
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
    )
    if not n_hot_keys:
        return df.withColumn("number", row_number)
    hot_keys = broadcast_if_small(hot_keys)
    skewed_df = lookup(df, hot_keys, key, "left_semi").withColumn(
        "tie", monotonically_increasing_id()
    )
    numbered = with_positions(
        materialize(skewed_df, "crowded"), key, [*order_by, "tie"]
    )
    numbered = numbered.select(*df.columns, (col("position") + 1).alias("number"))
    return numbered.unionByName(
        lookup(df, hot_keys, key, "left_anti").withColumn("number", row_number)
    )


def cogroup_in_batches(
    build_df: DataFrame,
    probe_df: DataFrame,
    key: str,
    batch_rows: int,
    salt_cols: Sequence[str],
) -> PandasCogroupedOps:
    """Cogroup a few `build_df` rows per key with any number of `probe_df` rows, in batches of about `batch_rows`.

    `probe_df` is salted by a hash of `salt_cols` and is scanned twice. Rows of `build_df` are replicated to every
    batch for their key, and dropped if the key has no match in `probe_df`.
    """
    batch_counts = probe_df.groupBy(key).agg(
        ceil(count("*") / batch_rows).alias("n_batches")
    )
    batch_counts = broadcast_if_small(materialize(batch_counts, "loads"))
    all_salts = explode(sequence(lit(0), col("n_batches") - 1))
    row_salt = pmod(xxhash64(*salt_cols), col("n_batches"))
    replicated_df, salted_df = (
        lookup(df, batch_counts, key, "inner")
        .select(*df.columns, salt)
        .toDF(*df.columns, "batch")
        for df, salt in ((build_df, all_salts), (probe_df, row_salt))
    )
    return replicated_df.groupBy(key, "batch").cogroup(salted_df.groupBy(key, "batch"))

"""Skew-tolerant join, ranking and projection helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    min_by,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

_RANKING_SALTS = 256
_BROADCAST_BYTES = 8 << 20


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines the projected expression into the filter, so filtering on extracted text
    would extract it twice. Spark cannot push down filters on a generator's output, while filters on the
    other columns still reach the scan.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(fields)))


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with few rows per key.

    Spark broadcasts the table if its measured size is small. Otherwise adaptive query execution splits the
    skewed partitions, but only if neither input nor the next step shares the join's partitioning, as a table
    just grouped by the join key would. Adding the key's hash to the join keys prevents that.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("key_hash", key_hash).join(
        table.withColumn("key_hash", key_hash), ["key_hash", *keys], how
    )
    return joined.drop("key_hash")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Measure the table and add a broadcast hint if it fits in `_BROADCAST_BYTES`; otherwise return it unchanged.

    Use this when the other side of the join is so large that even starting to shuffle it would be costly.
    """
    size_bytes = table.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(table) if size_bytes <= _BROADCAST_BYTES else table


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the row with the lowest `order_by` per key, plus any `aggregates` over all rows of that key.

    Uses an aggregation instead of a window so that rows are reduced map-side before the shuffle.
    """
    first_row = min_by(
        struct(*(name for name in rows.columns if name not in key)), order_by
    )
    return (
        rows.groupBy(*key)
        .agg(first_row.alias("first"), *aggregates)
        .select("*", "first.*")
        .drop("first")
    )


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per group, numbered from 1 in `rank_col`. The ordering must have no ties.

    For small `n`, Spark applies the limit in each task before the shuffle. Above its window group limit
    threshold, the groups are first ranked within salted partitions.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rank_and_limit(
            rows, *group, pmod(xxhash64(*rows.columns), _RANKING_SALTS)
        )
    return rank_and_limit(rows, *group)

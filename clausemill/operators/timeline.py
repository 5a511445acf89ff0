"""As-of joins and range counts that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    unix_micros,
)

from clausemill.operators.relational import lookup

_SLOT_MICROS = 60_000_000


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, on: str, since: str
) -> DataFrame:
    """Join each row to the history entry in effect at its `on` date, falling back to the key's earliest entry.

    `history` must have one row per key and `since` date. Only distinct dates enter a key's timeline, so the window
    partition size is bounded by the date range, even for skewed keys. `df` is scanned twice.
    """
    entry = struct(*(name for name in history.columns if name != key))
    entries = history.select(key, col(since).alias(on), entry.alias("entry"))
    timeline = entries.unionByName(
        df.select(key, on).distinct(), allowMissingColumns=True
    )
    window = Window.partitionBy(key).orderBy(on, isnull("entry"))
    latest_entry = last("entry", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    effective_entry = coalesce(
        latest_entry, first("entry", ignorenulls=True).over(unbounded_window)
    )
    entries_by_date = (
        timeline.withColumn("in_force", effective_entry)
        .filter(isnull("entry"))
        .select(key, on, "in_force.*")
    )
    return lookup(df, entries_by_date, [key, on])


def count_events_in_range(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    output_col: str,
) -> DataFrame:
    """Add to each row the count of events with the same key whose `time_col` is within `tolerance` of the row's.

    Time is bucketed into blocks the length of the range, so each range is a suffix of one block plus a prefix of
    the next. Both come from cumulative sums, computed within one-minute slots and then across a block's slots.
    This spreads a hot key over many tasks. Both inputs are scanned more than once.
    """
    micros = unix_micros(time_col)
    tolerance_micros = tolerance // timedelta(microseconds=1)
    bounds = create_map(
        micros - tolerance_micros - 1, lit(True), micros + tolerance_micros, lit(False)
    )
    probes = (
        df.select(*key, time_col)
        .distinct()
        .select("*", explode(bounds).alias("moment", "opens"))
    )
    event_counts = events.groupBy(*key, micros.alias("moment")).agg(
        count("*").alias("n")
    )
    timeline = (
        probes.withColumn("n", lit(0))
        .unionByName(event_counts, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"moment - pmod(moment, {2 * tolerance_micros + 1}) AS block",
            f"moment div {_SLOT_MICROS} AS slot",
        )
    )
    block_key = [*key, "block"]
    slot_key = [*key, "block", "slot"]

    count_before_slot = F.sum("n").over(
        Window.partitionBy(*block_key).orderBy("slot")
    ) - col("n")
    slot_totals = (
        timeline.groupBy(*slot_key)
        .agg(F.sum("n").alias("n"))
        .select(
            *slot_key,
            count_before_slot.alias("before_slot"),
            F.sum("n").over(Window.partitionBy(*block_key)).alias("in_block"),
        )
    )
    slot_running_count = F.sum("n").over(
        Window.partitionBy(*slot_key).orderBy("moment")
    )
    probe_totals = lookup(
        timeline.withColumn("in_slot", slot_running_count).filter(isnotnull("opens")),
        slot_totals,
        slot_key,
    )
    range_count = expr(
        "sum(if(opens, in_block - before_slot - in_slot, before_slot + in_slot))"
    )
    return lookup(
        df,
        probe_totals.groupBy(*key, time_col).agg(range_count.alias(output_col)),
        [*key, time_col],
    )

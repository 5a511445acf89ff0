"""Build a trie of shared conversation prefixes and aggregate its subtrees with time-forward processing.

The method follows Chiang et al., "External-Memory Graph Algorithms", 1995. Spark sorts the nodes of each partition by
descending depth, so a task processes every node after its children and reads their totals from a priority queue.

Each partition contains whole pieces of the trie. Nodes are assigned to stages by the order of magnitude of their
conversation count, and a piece is a connected component within one stage. This limits the branches per piece even under
skew, such as a greeting that starts most conversations. The totals at the roots of completed pieces are summed per
parent and propagated to later stages.

Levels are also split into depth bands to spread very long conversations across tasks. All bands are then aggregated in
parallel in two passes: first independently, then including the totals from deeper bands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    expr,
    floor,
    lag,
    last,
    lead,
    length,
    lit,
    log,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from clausemill.llm.buffers import objects
from clausemill.llm.columns import whole_text
from clausemill.llm.grouping import TASK_ROWS, with_row_numbers
from clausemill.llm.spilling_queue import SpillingQueue
from clausemill.operators.relational import broadcast_if_small, lookup
from clausemill.sources.filesystem import SparkPath
from clausemill.sources.workspace import (
    rebalance_for_write,
    materialize,
    materialize_with_metric,
    scratch_path,
)

_NODE = ["conv_id", "depth"]
_TOTALS = ["n_children", "n_leaves", "saved_tokens"]
_PREFIX = ["prefix_high", "prefix_low"]
_ID_RANGE_BITS = 14
_BATCH_ROWS = 10_000

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a distinct prefix of `depth` turns. Its members are the conversations sharing it.

    `nodes` is keyed by depth and minimum member `conv_id`; `parent_conv_id` identifies the parent and is null for the
    root. A node has `n_convs` members and `n_children` children. Its subtree, including itself, has `n_leaves` leaves,
    and `saved_tokens` is the number of code points saved in that subtree by deduplicating shared turns.

    `ends` maps each conversation (`member`) to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, the digest of the sorted, comma-separated IDs that end at each node.

        ID ranges are concatenated in parallel. SHA-256 is sequential, so one task then streams all of a node's ranges.
        """
        by_range = self.ends.groupBy(
            *_NODE, shiftright("member", _ID_RANGE_BITS).alias("range")
        )
        ids = array_join(sort_array(collect_list("member")).cast("array<string>"), ",")
        ranges = (
            by_range.agg(ids.alias("ids"))
            .repartition(*_NODE)
            .sortWithinPartitions(*_NODE, "range")
        )
        digests = ranges.drop("range").mapInArrow(
            _digest_ends, "conv_id bigint, depth bigint, ends_sha256 string"
        )
        return self.nodes.join(digests, _NODE, "left").fillna(
            {"ends_sha256": sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    piece_branches: int = 64,
    queue_entries: int = 250_000,
    band_levels: int = TASK_ROWS,
) -> PrefixTrie:
    """Build a trie from (conv_id, turn, role, text) rows. `conversations` may add IDs that have no turns.

    Turns are ordered by `turn`, nulls first, with ties broken by a digest of role and text. A null role or text is
    treated as empty, and duplicate rows count as separate turns. Rows without an integer ID are dropped and other
    columns are ignored. With no conversations, the trie is empty and has no root.

    Text is never shuffled: prefixes are compared by 128-bit hashes. A piece has fewer than `piece_branches`
    branches and at most `band_levels` levels, and a task's queue spills to the shared scratch directory at
    `queue_entries` entries. These tuning parameters do not affect the result.
    """
    if min(piece_branches, band_levels) < 2:
        raise ValueError("A piece needs room for at least two branches and two levels")
    path_nodes = _resolve_prefix_nodes(
        _prefixes(turns, conversations, band_levels), piece_branches, band_levels
    )
    required_rows = path_nodes.filter("is_end OR opens_band OR member = conv_id")
    metrics = struct(
        collect_set("stage").alias("stages"), bool_or("opens_band").alias("has_bands")
    )
    path_nodes, (stages, has_bands) = materialize_with_metric(
        required_rows, metrics, "steps"
    )
    spill_folder = SparkPath(
        turns.sparkSession, scratch_path(turns.sparkSession, "queues")
    )
    spill_folder.make_folder()
    aggregate_bands = partial(
        _aggregate_within_bands,
        partial(_propagate_totals, spill_folder.uri(), queue_entries),
        stages,
    )

    zero = lit(0).cast("bigint")
    initial_totals = {
        "n_children": zero,
        "n_leaves": zero,
        "saved_tokens": (col("n_convs") - 1) * col("n_chars"),
    }
    nodes = (
        path_nodes.filter("member = conv_id")
        .withColumns(initial_totals)
        .drop("member", "is_end", "n_chars")
    )
    if has_bands:
        # Count children in the next band so that their parents are not treated as leaves.
        band_totals = aggregate_bands(
            _add_child_totals(
                nodes.filter("opens_band").withColumn("saved_tokens", zero), nodes
            )
        )
        nodes = _add_child_totals(
            _aggregate_across_bands(
                band_totals.filter("opens_band"), path_nodes.filter("opens_band")
            ),
            nodes,
        )
    ends = path_nodes.filter("is_end").select("member", *_NODE)
    return PrefixTrie(
        aggregate_bands(nodes).select(*_NODE, "parent_conv_id", "n_convs", *_TOTALS),
        ends,
    )


def _prefixes(
    turns: DataFrame, conversations: DataFrame | None, band_levels: int
) -> DataFrame:
    """Return the prefix hash and the last turn's `n_chars` for each `member` and `depth`, starting at depth 0."""
    member = col("conv_id").cast("bigint").alias("member")
    role = whole_text("role")
    text = whole_text("text")
    digest = unhex(sha2(concat_ws(":", length(role), role, text), 256)).substr(1, 16)
    hashed = turns.select(
        member, "turn", digest.alias("digest"), length(text).alias("n_chars")
    )
    hashed = materialize(hashed.dropna(subset="member"), "turn-digests")
    numbered = with_row_numbers(
        hashed, "member", ["turn", "digest"], band_levels
    ).withColumnRenamed("number", "depth")
    banded = numbered.withColumn("band", expr(f"depth div {band_levels}"))
    window = (
        Window.partitionBy("member", "band")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hash_cols = (
        bit_xor(xxhash64(lit(name), "depth", "digest")).over(window).alias(name)
        for name in _PREFIX
    )
    prefixes = banded.select("member", "band", "depth", "n_chars", *hash_cols)
    prefixes, last_band = materialize_with_metric(prefixes, F.max("band"), "prefixes")

    members = prefixes.filter("depth = 1").select("member")
    if conversations is not None:
        members = members.union(conversations.select(member).dropna()).distinct()
    if last_band:
        prefixes = _chain_band_hashes(prefixes, band_levels)
    return (
        prefixes.drop("band").unionByName(members, allowMissingColumns=True).fillna(0)
    )


def _chain_band_hashes(prefixes: DataFrame, band_levels: int) -> DataFrame:
    """Combine each band's running hashes with those of the preceding bands to get full prefix hashes."""
    window = Window.partitionBy("member").orderBy("band")
    running_hash = struct(
        *(bit_xor(name).over(window).alias(name) for name in _PREFIX)
    ).alias("earlier")
    band_hashes = prefixes.filter((col("depth") + 1) % band_levels == 0).select(
        "member", "band", running_hash
    )
    band_hashes = materialize(
        rebalance_for_write(band_hashes.withColumn("band", col("band") + 1)),
        "carried-hashes",
    )
    full_hashes = {
        name: expr(f"{name} ^ coalesce(earlier.{name}, 0)") for name in _PREFIX
    }
    return (
        lookup(prefixes, broadcast_if_small(band_hashes), ["member", "band"])
        .withColumns(full_hashes)
        .drop("earlier")
    )


def _resolve_prefix_nodes(
    prefixes: DataFrame, piece_branches: int, band_levels: int
) -> DataFrame:
    """Map each prefix to its trie node, adding the node's parent, `stage`, `piece` and `opens_band` flag."""
    shared = prefixes.groupBy(*_PREFIX).agg(
        F.min("member").alias("conv_id"), count("*").alias("n_convs")
    )
    shared = broadcast_if_small(
        materialize(
            rebalance_for_write(shared.filter("n_convs > 1")), "shared-prefixes"
        )
    )
    singleton_defaults = {
        "conv_id": coalesce("conv_id", "member"),
        "n_convs": coalesce("n_convs", lit(1)),
    }
    resolved = (
        lookup(prefixes, shared, _PREFIX).drop(*_PREFIX).withColumns(singleton_defaults)
    )
    staged = resolved.withColumn("stage", floor(log(float(piece_branches), "n_convs")))

    # Replicate boundary rows into the adjacent band so that lag and lead can see them.
    replicated = staged.selectExpr(
        "*",
        f"depth > 0 AND depth % {band_levels} = 0 AS opens_band",
        f"explode(sequence((depth - 1) div {band_levels}, (depth + 1) div {band_levels})) AS band",
    )
    path_window = Window.partitionBy("member", "band").orderBy("depth")
    adjacency_cols = {
        "parent_conv_id": lag("conv_id").over(path_window),
        "parent_stage": when(~col("opens_band"), lag("stage").over(path_window)),
        "is_end": lead("depth").over(path_window).isNull(),
    }
    linked = replicated.withColumns(adjacency_cols).filter(
        f"band = depth div {band_levels}"
    )
    piece_root = when(~col("stage").eqNullSafe(col("parent_stage")), xxhash64(*_NODE))
    return linked.withColumn(
        "piece", last(piece_root, ignorenulls=True).over(path_window)
    ).drop("band")


def _aggregate_within_bands(
    pass_totals_up: Callable[[Batches], Batches],
    stages: Sequence[int],
    nodes: DataFrame,
) -> DataFrame:
    """Aggregate node totals bottom-up within each band, one stage at a time."""
    completed = None
    for stage in sorted(stages) or [0]:
        stage_nodes = nodes.filter(col("stage") == stage)
        if completed is not None:
            stage_nodes = _add_child_totals(
                completed.filter(col("parent_stage") == stage), stage_nodes
            )
        partitioned = (
            stage_nodes.repartition("piece")
            .sortWithinPartitions(desc("depth"), "conv_id")
            .drop("piece")
        )
        aggregated = materialize(
            partitioned.mapInArrow(pass_totals_up, partitioned.schema), "trie-nodes"
        )
        completed = (
            aggregated if completed is None else completed.unionByName(aggregated)
        )
    return completed


def _aggregate_across_bands(
    band_roots: DataFrame, root_members: DataFrame
) -> DataFrame:
    """Compute the full subtree totals of band roots from their within-band totals and one row per member.

    Each descendant band root is counted once, on the path of its minimum member ID.
    """
    sum_cols = _TOTALS[1:]
    band_totals = band_roots.select(col("conv_id").alias("member"), "depth", *sum_cols)
    bottom_up_window = Window.partitionBy("member").orderBy(desc("depth"))
    paths = root_members.join(band_totals, ["member", "depth"], "left")
    paths = paths.withColumns(
        {name: F.sum(name).over(bottom_up_window) for name in sum_cols}
    )
    return paths.groupBy(*_NODE, "parent_conv_id").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def _add_child_totals(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the totals at the roots of completed pieces to their parent nodes."""
    sums = struct(
        count("*").alias("n_children"),
        *(F.sum(name).alias(name) for name in _TOTALS[1:]),
    )
    child_totals = (
        children.groupBy("parent_conv_id", col("depth") - 1)
        .agg(sums)
        .toDF(*_NODE, "sent")
    )
    updated_totals = {
        name: col(name) + coalesce(col("sent")[name], lit(0)) for name in _TOTALS
    }
    return (
        nodes.join(child_totals, _NODE, "left").withColumns(updated_totals).drop("sent")
    )


def _propagate_totals(folder_uri: str, queue_entries: int, batches: Batches) -> Batches:
    """Compute subtree totals for one partition. Nodes must arrive in queue order: descending depth, then `conv_id`."""
    queue = SpillingQueue(folder_uri, width=4, capacity=queue_entries)
    for batch in batches:
        names = *_NODE, "parent_conv_id", "stage", "parent_stage", *_TOTALS
        nodes = zip(
            *(objects(batch[name].fill_null(-1)) for name in names), strict=True
        )
        totals = []
        for (
            conv_id,
            depth,
            parent_id,
            stage,
            parent_stage,
            n_children,
            n_leaves,
            n_saved,
        ) in nodes:
            for _, _, child_leaves, child_saved in queue.pop_below(
                (-depth, conv_id + 1)
            ):
                n_children = n_children + 1
                n_leaves = n_leaves + child_leaves
                n_saved = n_saved + child_saved
            n_leaves = n_leaves if n_children else 1
            if parent_stage == stage:
                queue.push((1 - depth, parent_id, n_leaves, n_saved))
            totals.append((n_children, n_leaves, n_saved))
        for name, values in zip(_TOTALS, zip(*totals, strict=True), strict=True):
            batch = batch.set_column(
                batch.schema.get_field_index(name), batch.field(name), pa.array(values)
            )
        yield batch


def _digest_ends(batches: Batches) -> Batches:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        ranges = (
            row
            for batch in batches
            for row in zip(*map(objects, batch.columns), strict=True)
        )
        for node, node_ranges in groupby(ranges, key=lambda row: row[:2]):
            digest = sha256(next(node_ranges)[2].encode())
            for *_, ids in node_ranges:
                digest.update(f",{ids}".encode())
            yield *node, digest.hexdigest()

    digests = iter_digests()
    while rows := list(islice(digests, _BATCH_ROWS)):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows, strict=True))), [*_NODE, "ends_sha256"]
        )

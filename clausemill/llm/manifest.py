"""A dataset manifest as a persistent Merkle tree, where a changed row creates a new version by path copying.

Each row is a leaf. A group's leaves are sorted by ID and hashed pairwise up to the group's subroot, and the subroots
are hashed the same way up to the root. A node without a sibling is hashed alone. Digests are lowercase hex SHA-256,
and a parent's digest is the hash of its children's concatenated hex digests.

The tree is stored as tiers of aligned blocks: a block holds a fixed number of consecutive nodes, and its root (`top`)
is a member of a block in the next tier. A version copies only the ancestors of its leaf and shares all other nodes
with the original. Paths are copied block by block, one tier at a time. Every version passes through the few upper
blocks, so those are replicated across as many tasks as needed to avoid skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    named_struct,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
)

from clausemill.llm.buffers import objects
from clausemill.llm.columns import apply_arrow_udf, expand_struct
from clausemill.llm.grouping import cogroup_in_batches, with_positions
from clausemill.operators.relational import broadcast_if_small, first_per_key, lookup
from clausemill.sources.tables import constant_table
from clausemill.sources.workspace import materialize, materialize_with_metric

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE_SCHEMA = "digest string, left string, right string"
_NODE_LISTS = pa.list_(
    pa.struct((name, pa.string()) for name in ("digest", "left", "right"))
)
_PROOF_SCHEMA = "id bigint, leaf string, subroot string, siblings string, sides string"
_VERSION_SCHEMA = f"doc_id bigint, leaf string, new_leaf string, id bigint, digest string, copies array<struct<{_NODE_SCHEMA}>>"


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's fields, encoding each as '<byte length>:<text>', or as '-' if null."""
    values = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def root_from_proof(
    leaf: Column | str = "leaf", siblings: str = "siblings", sides: str = "sides"
) -> Column:
    """Recompute the root from a leaf and its inclusion proof, so a row can be verified without the manifest."""

    def apply_proof_step(state: Column, side: Column) -> Column:
        sibling = substring(siblings, state["used"] * 64 + 1, 64)
        children = concat_ws(
            "", when(side == "L", sibling), state["node"], when(side == "R", sibling)
        )
        return struct(
            sha2(children, 256).alias("node"),
            (state["used"] + (side != "-").cast("int")).alias("used"),
        )

    initial_state = named_struct(lit("node"), leaf, lit("used"), lit(0))
    return aggregate(
        regexp_extract_all(sides, lit("."), 0),
        initial_state,
        apply_proof_step,
        lambda state: state["node"],
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    doc_id: str = "doc_id",
    group: str = "lang",
    block_levels: int = 10,
) -> Manifest:
    """Build a Merkle tree over the `fields` of every row, with a subtree for each value of `group`.

    Groups are sorted bytewise by their string value, and rows by integer ID and then digest, with nulls first. Each
    duplicate row gets its own leaf, and null and empty fields hash differently. Other columns are ignored. An empty
    table has no root. A block holds up to `2 ** block_levels` members; the block size does not affect any digest.
    Rows are hashed map-side, so only digests are shuffled, not texts.
    """
    if block_levels < 1:
        raise ValueError("A block must span at least one level")
    group_key = coalesce(concat(lit("="), col(group).cast("string")), lit("")).cast(
        "binary"
    )
    leaves = materialize(
        docs.select(group_key.alias("tree"), *_id_and_digest(doc_id, fields)), "leaves"
    )
    *lower_tiers, subtrees = _build_tiers(
        with_positions(leaves, "tree", ["id", "digest"]), block_levels
    )
    subroots = subtrees.selectExpr(
        "X'' AS tree", "tree AS name", "block AS id", "top AS digest"
    )
    upper_tiers = _build_tiers(with_positions(subroots, "tree", ["name"]), block_levels)
    tiers = (
        blocks.select(
            lit(tier).alias("tier"), "block", "height", "ids", "digests", "top"
        )
        for tier, blocks in enumerate([*lower_tiers, subtrees, *upper_tiers])
    )
    return Manifest(
        reduce(DataFrame.union, tiers).withColumn(
            "ends_group", col("tier") == len(lower_tiers)
        )
    )


@dataclass(frozen=True)
class ManifestVersions:
    """The tree versions produced by applying single-row updates to a manifest.

    For each distinct row, `roots` holds its `doc_id`, the `leaf` it replaces, its `new_leaf`, the `version_root`, and
    a `verified` flag that is true if the version root matches the manifest root. `nodes` holds the copied ancestors
    (doc_id, new_leaf, digest, left, right); any child not listed there is either the leaf or a node shared with
    the manifest.
    """

    roots: DataFrame
    nodes: DataFrame


class Manifest:
    """A Merkle tree and its `root`. To persist it, write `blocks` as a table; to reload it, pass that table in."""

    def __init__(self, blocks: DataFrame):
        self.blocks = blocks
        last_tier, self.root = blocks.select(
            F.max("tier"), max_by("top", "tier")
        ).first()
        self._tiers = [
            blocks.filter(col("tier") == tier) for tier in range((last_tier or 0) + 1)
        ]

    def nodes(self) -> DataFrame:
        """Return each inner node's `digest` and its `left` and `right` child digests. A single child is `left`."""
        block_nodes = apply_arrow_udf(
            _inner_nodes,
            f"nodes array<struct<{_NODE_SCHEMA}>>",
            col("digests"),
            col("height"),
        )
        return expand_struct(self.blocks, block_nodes).select(inline("nodes"))

    def proofs(self) -> DataFrame:
        """Return each row's `doc_id`, `leaf`, `subroot`, `root` and inclusion proof.

        `sides` has one character per level, from the leaf up: 'L' or 'R' for the sibling's side, or '-' if there is
        no sibling. `siblings` holds the concatenated sibling digests. Each block extends the proof of its root from
        the tier above, so leaf proofs are never shuffled.
        """
        proofs = constant_table(self.blocks.sparkSession, [], _PROOF_SCHEMA)
        for blocks in reversed(self._tiers):
            joined = blocks.join(
                proofs.withColumnRenamed("id", "block"), "block", "left"
            )
            subroot = (
                when(col("ends_group"), col("top"))
                .otherwise(col("subroot"))
                .alias("subroot")
            )
            proofs = joined.select(
                "ids", "digests", "height", subroot, "siblings", "sides"
            ).mapInArrow(_generate_proofs, _PROOF_SCHEMA)
        root = lit(self.root).cast("string").alias("root")
        return proofs.select(
            col("id").alias("doc_id"), "leaf", "subroot", root, "siblings", "sides"
        )

    def versions(
        self,
        docs: DataFrame,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        doc_id: str = "doc_id",
        batch_rows: int = 4096,
    ) -> ManifestVersions:
        """Create an independent version per distinct row by replacing the leaf with its ID and recomputing the root.

        An unchanged row copies no nodes. If several leaves share its ID, a row replaces one with the same digest,
        falling back to the one with the lowest digest. ID matching is null-safe. A row whose ID is not in the manifest
        is not verified and has no version. Each task copies the paths of about `batch_rows` versions at a time.
        """
        located = materialize(
            self._locate(docs.select(*_id_and_digest(doc_id, fields)).distinct()),
            "located",
        )
        updates = located.filter("leaf IS NOT NULL").withColumn(
            "digest", col("new_leaf")
        )
        copied_nodes = []
        for tier, blocks in enumerate(self._tiers):
            if tier:
                locations = broadcast_if_small(_explode_members(blocks).drop("leaf"))
                updates = lookup(updates.drop("copies"), locations, "id").drop("id")
            original_blocks = blocks.select("block", "height", "digests")
            cogrouped = cogroup_in_batches(
                original_blocks, updates, "block", batch_rows, ["doc_id", "new_leaf"]
            )
            updates = materialize(
                cogrouped.applyInArrow(_copy_paths, _VERSION_SCHEMA), "versions"
            )
            copied_nodes.append(updates.select("doc_id", "new_leaf", inline("copies")))

        results = updates.unionByName(
            located.filter("leaf IS NULL"), allowMissingColumns=True
        )
        verified = (col("digest") == lit(self.root)).eqNullSafe(True).alias("verified")
        roots = results.select(
            "doc_id", "leaf", "new_leaf", col("digest").alias("version_root"), verified
        )
        return ManifestVersions(roots, reduce(DataFrame.union, copied_nodes))

    def _locate(self, rows: DataFrame) -> DataFrame:
        """Look up the `leaf` that each row replaces, along with its `block` and `slot`."""
        join_key = struct("id").alias("key")
        leaves = _explode_members(self._tiers[0]).select(
            join_key, "leaf", struct("leaf", "block", "slot").alias("place")
        )
        distinct_leaves = first_per_key(leaves, ["key", "leaf"], "place").toDF(
            "key", "digest", "equal"
        )
        fallback_leaves = distinct_leaves.groupBy("key").agg(
            F.min("equal").alias("lowest")
        )
        joined = lookup(
            lookup(rows.select("*", join_key), distinct_leaves, ["key", "digest"]),
            fallback_leaves,
            "key",
        )
        return joined.selectExpr(
            "id AS doc_id",
            "digest AS new_leaf",
            "inline(array(coalesce(equal, lowest)))",
        )


class _Node:
    """An immutable Merkle tree node that can be shared across versions."""

    __slots__ = ("children", "digest")

    def __init__(self, digest: str, children: Sequence[_Node] = ()):
        self.digest, self.children = digest, children

    @staticmethod
    def over(children: Sequence[_Node]) -> _Node:
        return _Node(
            sha256("".join([child.digest for child in children]).encode()).hexdigest(),
            children,
        )

    @staticmethod
    def of_block(digests: pa.ListScalar, height: pa.Scalar) -> _Node:
        level = [_Node(digest) for digest in objects(digests.values)]
        for _ in range(height.as_py()):
            level = [
                _Node.over(level[start : start + 2])
                for start in range(0, len(level), 2)
            ]
        return level[0]

    def with_member(
        self, height: int, slot: int, digest: str, copies: list[_Node]
    ) -> _Node:
        """Return a version of this tree with `digest` at `slot`, appending the copied ancestors to `copies`."""
        if not height:
            return _Node(digest)
        children = list(self.children)
        side = slot >> (height - 1) & 1
        children[side] = children[side].with_member(height - 1, slot, digest, copies)
        copy = _Node.over(children)
        if copy.digest == self.digest:
            return self
        copies.append(copy)
        return copy

    def proofs(self, siblings: str, sides: str) -> list[tuple[str, str]]:
        """Extend this node's inclusion proof into a proof for each member below it."""
        if not self.children:
            return [(siblings, sides)]
        if len(self.children) == 1:
            return self.children[0].proofs(siblings, "-" + sides)
        left, right = self.children
        return left.proofs(right.digest + siblings, "R" + sides) + right.proofs(
            left.digest + siblings, "L" + sides
        )

    def inner_nodes(self) -> list[_Node]:
        return (
            [self, *(node for child in self.children for node in child.inner_nodes())]
            if self.children
            else []
        )

    def record(self) -> tuple[str, str, str | None]:
        left, *right = self.children
        return self.digest, left.digest, right[0].digest if right else None


def _id_and_digest(doc_id: str, fields: Sequence[str]) -> tuple[Column, Column]:
    return col(doc_id).cast("bigint").alias("id"), leaf_digest(fields).alias("digest")


def _build_tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Group nodes into blocks by position, repeating on the block roots until each tree has a single block."""
    tiers = []
    while True:
        grouped = nodes.groupBy(
            "tree", "group_size", shiftright("position", levels).alias("number")
        )
        last_position = col("group_size") - 1
        blocks = grouped.agg(
            sort_array(collect_list(struct("position", "id", "digest"))).alias("all")
        ).select(
            "tree",
            "number",
            (shiftright(last_position, levels) + 1).alias("n_blocks"),
            when(last_position > 0, least(length(F.bin(last_position)), lit(levels)))
            .otherwise(0)
            .alias("height"),
            col("all.id").alias("ids"),
            col("all.digest").alias("digests"),
        )
        blocks = expand_struct(
            blocks, apply_arrow_udf(_tops, "top string", col("digests"), col("height"))
        )
        blocks = blocks.withColumn("block", monotonically_increasing_id())
        blocks, max_blocks = materialize_with_metric(
            blocks, F.max("n_blocks"), "blocks"
        )
        tiers.append(blocks)
        if (max_blocks or 0) <= 1:
            return tiers
        nodes = blocks.selectExpr(
            "tree", "number position", "n_blocks group_size", "block id", "top digest"
        )


def _explode_members(blocks: DataFrame) -> DataFrame:
    members = blocks.select(
        "block", posexplode(arrays_zip("ids", "digests")).alias("slot", "member")
    )
    return members.selectExpr(
        "member.ids AS id", "member.digests AS leaf", "block", "slot"
    )


def _tops(digests: pa.Array, heights: pa.Array) -> list[list[str]]:
    return [[root.digest for root in map(_Node.of_block, digests, heights)]]


def _inner_nodes(digests: pa.Array, heights: pa.Array) -> list[list]:
    return [
        [
            [node.record() for node in root.inner_nodes()]
            for root in map(_Node.of_block, digests, heights)
        ]
    ]


def _generate_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, digests, height, subroot, *block_proof in zip(
            *batch.columns, strict=True
        ):
            proofs = _Node.of_block(digests, height).proofs(
                *(part.as_py() or "" for part in block_proof)
            )
            columns = (
                ids.values,
                digests.values,
                pa.repeat(subroot, len(proofs)),
                *zip(*proofs, strict=True),
            )
            yield pa.record_batch(
                list(map(pa.array, columns)),
                ["id", "leaf", "subroot", "siblings", "sides"],
            )


def _copy_paths(block: pa.Table, versions: pa.Table) -> pa.Table:
    """Apply each version's update to one block, returning its copied nodes (`copies`) and block root `digest`."""
    original_root = _Node.of_block(block["digests"][0], block["height"][0])
    height = block["height"][0].as_py()
    copies = [[] for _ in range(len(versions))]
    updates = zip(
        versions["slot"].to_pylist(),
        versions["digest"].to_pylist(),
        copies,
        strict=True,
    )
    root_digests = [
        original_root.with_member(height, *update).digest for update in updates
    ]
    records = pa.array(
        [[node.record() for node in path] for path in copies], _NODE_LISTS
    )
    passthrough = versions.select(
        ["doc_id", "leaf", "new_leaf", "block"]
    ).rename_columns({"block": "id"})
    return passthrough.append_column("digest", pa.array(root_digests)).append_column(
        "copies", records
    )

"""Tests for the Merkle manifest against an in-memory reference tree hashed level by level."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import isnotnull

from clausemill.llm.grouping import cogroup_in_batches, with_positions
from clausemill.llm.manifest import Manifest, build_manifest, root_from_proof
from clausemill.sources.tables import constant_table, write_table
from tests.llm.support import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import configured, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# The last two keys sort differently by UTF-8 bytes than by UTF-16 code units.
GROUP_SIZES = {"en": 37, None: 5, "": 1, "de": 16, "\N{FULLWIDTH TILDE}": 2, "😀": 17}
LANGS = [lang for lang, size in GROUP_SIZES.items() for _ in range(size)]
DOCS = [
    (
        n * 37 % 101 - 50,
        f"s{n % 3}" if n % 5 else None,
        lang,
        n,
        f"é{generate_text(n, 5)}",
    )
    for n, lang in enumerate(LANGS)
]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_and_proof(level, position):
    """Return the Merkle root and the concatenated sibling hashes on the path from the given position."""
    siblings = ""
    while len(level) > 1:
        siblings += "".join(level[position ^ 1 :][:1])
        level, position = [
            digest(*level[n : n + 2]) for n in range(0, len(level), 2)
        ], position // 2
    return level[0], siblings


def reference_merkle_proof(rows, row, replacement=None):
    """Return the subroot, root and sibling hashes for a row, substituting the replacement at its position if given."""
    groups = defaultdict(list)
    for other in sorted(
        rows,
        key=lambda other: (other[0] is not None, other[0], compute_leaf_hash(other)),
    ):
        groups[other[2]].append(compute_leaf_hash(other))
    position = groups[row[2]].index(compute_leaf_hash(row))
    groups[row[2]][position] = compute_leaf_hash(replacement or row)
    group_keys = sorted(
        groups, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subroot, leaf_proof = compute_root_and_proof(groups[row[2]], position)
    root, subroot_proof = compute_root_and_proof(
        [compute_root_and_proof(groups[key], 0)[0] for key in group_keys],
        group_keys.index(row[2]),
    )
    return subroot, root, leaf_proof + subroot_proof


def collect_leaves(node, children):
    return [
        leaf
        for child in children[node]
        if child
        for leaf in collect_leaves(child, children)
    ] or [node]


def table(spark, rows):
    return with_conflicting_columns(constant_table(spark, rows, SCHEMA)).selectExpr(
        "*", "1 tree", "2 digest", "3 leaf"
    )


@pytest.fixture(scope="module", params=[2, 10], ids=["many tiers", "one block"])
def manifest(request, spark):
    return build_manifest(table(spark, DOCS), block_levels=request.param)


def test_proofs_match_reference_and_reconstruct_root(manifest):
    proofs = manifest.proofs().withColumn("folded", root_from_proof()).toArrow()
    expected = sorted(
        (row[0], compute_leaf_hash(row), *reference_merkle_proof(DOCS, row))
        for row in DOCS
    )
    assert (
        collect_sorted_rows(proofs, "doc_id", "leaf", "subroot", "root", "siblings")
        == expected
    )
    assert set(proofs["folded"].to_pylist()) == {manifest.root}


def test_changed_row_copies_ancestors_and_shares_other_nodes(spark, manifest, tmp_path):
    reloaded = Manifest(write_table(manifest.blocks, str(tmp_path)))
    audited_rows = [
        (*row[:4], "changed") if n % 3 == 0 else row for n, row in enumerate(DOCS)
    ]
    versions = reloaded.versions(table(spark, audited_rows), batch_rows=10)
    pairs = list(zip(DOCS, audited_rows, strict=True))
    roots = collect_sorted_rows(versions.roots)
    assert roots == sorted(
        (
            old[0],
            compute_leaf_hash(old),
            compute_leaf_hash(new),
            reference_merkle_proof(DOCS, old, new)[1],
            old == new,
        )
        for old, new in pairs
    )

    shared_nodes = defaultdict(
        tuple,
        {node: children for node, *children in collect_sorted_rows(reloaded.nodes())},
    )
    original_leaves = collect_leaves(manifest.root, shared_nodes)
    copied_nodes = collect_sorted_rows(versions.nodes)
    sides = dict(collect_sorted_rows(reloaded.proofs(), "doc_id", "sides"))
    for doc_id, leaf, new_leaf, root, verified in roots:
        version_nodes = {
            node: children
            for node_doc_id, _, node, *children in copied_nodes
            if node_doc_id == doc_id
        }
        assert len(version_nodes) == (0 if verified else len(sides[doc_id]))
        assert collect_leaves(root, shared_nodes | version_nodes) == [
            new_leaf if other == leaf else other for other in original_leaves
        ]


def test_handles_edge_case_rows(spark):
    duplicate_row = (4, "a", "en", 1, "x")
    rows = [
        (None,) * 5,
        (1, None, "en", None, None),
        (2, "", "en", 0, ""),
        (3, "a", "en", 9, LONG_TEXT),
        duplicate_row,
        duplicate_row,
    ]
    rows.append((4, "a", "de", 1, "y"))
    manifest = build_manifest(table(spark, rows))
    assert manifest.root == reference_merkle_proof(rows, duplicate_row)[1]
    recomputed_roots_df = manifest.proofs().select("leaf", root_from_proof())
    assert collect_sorted_rows(recomputed_roots_df) == sorted(
        (compute_leaf_hash(row), manifest.root) for row in rows
    )
    versions = manifest.versions(
        table(spark, [*rows, (4, "a", "en", 1, "z"), (5, "a", "en", 1, "new")])
    )
    results = collect_sorted_rows(
        versions.roots.select("doc_id", "verified", isnotnull("version_root"))
    )
    unchanged = [(doc_id, True, True) for doc_id in (None, 1, 2, 3)]
    assert results == [
        *unchanged,
        (4, False, True),
        (4, True, True),
        (4, True, True),
        (5, False, False),
    ]


def test_single_leaf_is_root(spark):
    manifest = build_manifest(table(spark, DOCS[:1]))
    leaf = compute_leaf_hash(DOCS[0])
    changed_row = (*DOCS[0][:4], "")
    assert collect_sorted_rows(manifest.proofs().select("*", root_from_proof())) == [
        (DOCS[0][0], leaf, leaf, leaf, "", "", leaf)
    ]
    assert collect_sorted_rows(
        manifest.versions(table(spark, [changed_row])).roots, "version_root"
    ) == [(compute_leaf_hash(changed_row),)]


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = build_manifest(table(spark, []))
    assert (
        manifest.root,
        collect_sorted_rows(manifest.proofs()),
        collect_sorted_rows(manifest.nodes()),
    ) == (None, [], [])
    assert collect_sorted_rows(
        manifest.versions(table(spark, DOCS[:1])).roots, "version_root", "verified"
    ) == [(None, False)]


def test_large_group_gets_consecutive_positions_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 10 = 0, id % 7, -1) AS group", "-id AS rank"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = collect_sorted_rows(with_positions(df, "group", ["rank"]))
    for group in range(-1, 7):
        group_rows = [row[2:] for row in numbered_rows if row[0] == group]
        assert group_rows == [
            (position, len(group_rows)) for position in range(len(group_rows))
        ]


def test_cogroup_splits_skewed_key_into_batches(spark):
    left_df = spark.range(3).toDF("key")
    right_df = spark.range(1000).selectExpr("least(id, 1) AS key", "id")
    cogrouped = cogroup_in_batches(left_df, right_df, "key", 100, ["id"])
    batch_sizes_df = cogrouped.applyInArrow(
        lambda left, right: left.select(["key"]).append_column("n", [[len(right)]]),
        "key long, n long",
    )
    single_row_batch, *hot_key_batches = collect_sorted_rows(batch_sizes_df)
    assert (
        single_row_batch == (0, 1)
        and sum(n for _, n in hot_key_batches) == 999
        and max(hot_key_batches) < (1, 150)
    )

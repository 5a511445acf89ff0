"""An exact Jaccard self-join of word shingles on PartEnum signatures, returned as connected components.

1. Identical texts are deduplicated into a single node.
2. Nodes that share a signature form a bucket. Each node skips as many of its largest buckets, typically caused by
   boilerplate, as its spare signatures allow. Buckets have a global order, so any two similar nodes still share one.
3. Each node is compared with the most representative node in its buckets. This clusters near-duplicates with one
   comparison per member, regardless of cluster size. A cluster that picked a neighbouring cluster's leader and failed
   to match it is retried separately.
4. Nodes that share a bucket but are still in different components are also compared, so no edge that affects
   connectivity is missed. Parity sketches of a few bits per shingle prune nearly all of these pairs before their texts
   are shuffled.
5. Dense buckets, such as a cluster with its near misses or texts from one template, avoid pairwise comparison. Their
   nodes are represented by their differences from a consensus shingle set, and become candidate pairs only if they
   share enough of these differences to reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    min_by,
    sha2,
    shiftright,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from clausemill.llm.buffers import as_lists, blocks, parent_indices
from clausemill.llm.columns import apply_arrow_udf, whole_text, expand_struct
from clausemill.llm.partenum import (
    PARITY_WORDS,
    PartEnum,
    ShingleSets,
    hamming_lower_bound,
)
from clausemill.operators.graph import connected_components, find_tree_roots
from clausemill.operators.relational import broadcast_if_small, first_per_key, lookup
from clausemill.sources.workspace import (
    rebalance_for_write,
    materialize,
    materialize_with_metric,
)

_HOT_IN_BATCH = 8
_SLICE_NODES = 256
_GROUP_NODES = 2
_DENSE_GROUP_NODES = 16
_DENSE_BUCKET_COMPONENTS = 64
_MIN_PROGRESS = 0.1

Batches = Iterator[pa.RecordBatch]
Verifier = Callable[[DataFrame], DataFrame]


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum ID in its connected component.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingles are its distinct n-grams of
    `shingle_words` words; a shorter text forms a single shingle. Two texts are connected if their Jaccard similarity
    is at least `percent` percent. Shingles are compared by 64-bit hashes.

    A text that is null or has no words has no shingles and no edges. IDs are integers, and rows with a null ID are
    dropped. Duplicate rows produce duplicate results; different texts with the same minimum ID are treated as
    connected. Empty input returns no rows.
    """
    scheme = PartEnum(percent)
    rows = docs.select(
        col(doc_id).cast("bigint").alias("id"), whole_text(text).alias("text")
    ).dropna(subset="id")
    rows = rows.withColumn("digest", unhex(sha2("text", 256)).substr(1, 16))
    schema = "size bigint, spare array<bigint>, parity array<bigint>"
    profile = apply_arrow_udf(
        partial(_compute_profiles, scheme, shingle_words), schema, col("text")
    )
    profiles = materialize(expand_struct(rows, profile).drop("text"), "profiles")
    nodes = first_per_key(
        profiles.filter("size > 0"), ["digest"], "id", count("*").alias("n_rows")
    )
    nodes = materialize(nodes, "nodes")

    duplicated = broadcast_if_small(
        nodes.filter("n_rows > 1").selectExpr("digest", "id AS node")
    )
    canonical = (
        lookup(rows, duplicated, "digest")
        .filter("node IS NULL OR id = node")
        .select("id", "text")
    )
    postings = canonical.mapInArrow(
        partial(_emit_postings, scheme, shingle_words),
        "signature bigint, id bigint, salt bigint",
    )
    buckets = materialize(
        _required_buckets(materialize(_shared_buckets(postings), "shared"), nodes),
        "buckets",
    )

    candidates = rows.join(
        broadcast_if_small(buckets.select("id").distinct()), "id", "left_semi"
    )
    texts = materialize(candidates.select("id", "text").distinct(), "candidates")
    clusters = _cluster_groups(
        buckets, percent, partial(_verified, texts, shingle_words, percent)
    )
    components = _merge_remaining_components(
        buckets, clusters, texts, shingle_words, percent
    )

    min_ids = components.groupBy("component").agg(F.min("id").alias("lowest"))
    labels = lookup(nodes, lookup(components, min_ids, "component"), "id")
    labelled = lookup(
        profiles,
        labels.selectExpr("digest", "coalesce(lowest, id) AS lowest"),
        "digest",
    )
    return labelled.selectExpr(
        "id AS doc_id", "size AS n_shingles", "coalesce(lowest, id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum ID in each component, breaking ties by text in ascending order.

    Rows with a null ID are always kept, and a text without words forms its own component.
    """
    components = similarity_components(docs, shingle_words, percent, doc_id, text)
    id_stats = components.groupBy("doc_id").agg(
        expr("bool_or(doc_id = component_id) AS stays"), count("*").alias("n")
    )
    duplicates = rebalance_for_write(id_stats.filter("NOT stays OR n > 1"))
    duplicates, n_tied_ids = materialize_with_metric(
        duplicates, count_if("stays"), "duplicates"
    )
    deduped = docs.join(
        broadcast_if_small(duplicates.select(col("doc_id").alias(doc_id))),
        doc_id,
        "left_anti",
    )
    if n_tied_ids:
        tied_rows = docs.join(
            duplicates.filter("stays").select(col("doc_id").alias(doc_id)),
            doc_id,
            "left_semi",
        )
        sort_key = struct(col(text).isNull(), col(text), xxhash64(to_json(struct("*"))))
        keyed = tied_rows.select(
            col(doc_id).alias("id"), sort_key.alias("order"), struct("*").alias("row")
        )
        deduped = deduped.unionByName(
            keyed.groupBy("id").agg(min_by("row", "order").alias("row")).select("row.*")
        )
    # Restore the original column order, since the join moved the join key to the front.
    return docs.limit(0).unionByName(deduped)


def _compute_profiles(scheme: PartEnum, width: int, texts: pa.Array) -> list:
    shingles = ShingleSets.of(texts, width)
    matrices = scheme.spare_signatures(shingles.sizes), shingles.parities()
    return [
        shingles.sizes,
        *(
            as_lists(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])
            for matrix in matrices
        ),
    ]


def _emit_postings(scheme: PartEnum, width: int, batches: Batches) -> Batches:
    """Emit one posting per signature of each text, with a default salt of 0 to co-locate equal signatures.

    A signature that is frequent within a batch is already known to be shared, so its postings are salted to avoid
    skew. A single unsalted marker row with a null ID flags it as shared for the unsalted postings of other batches.
    """
    for batch in batches:
        block_signatures = [
            (
                batch["id"][block].to_numpy(),
                *scheme.signatures(ShingleSets.of(batch["text"][block], width)),
            )
            for block in blocks(batch["text"])
        ]
        ordered = np.concatenate([signatures for _, signatures, _ in block_signatures])
        ordered.sort()
        hot_keys = pa.array(
            np.unique(
                ordered[_HOT_IN_BATCH:][
                    ordered[_HOT_IN_BATCH:] == ordered[:-_HOT_IN_BATCH]
                ]
            )
        )
        yield pa.record_batch(
            {
                "signature": hot_keys,
                "id": pa.nulls(len(hot_keys), pa.int64()),
                "salt": np.zeros(len(hot_keys), int),
            }
        )
        for ids, signatures, row_indices in block_signatures:
            salts = np.where(pc.is_in(signatures, hot_keys), ids[row_indices] | 1, 0)
            yield pa.record_batch(
                {"signature": signatures, "id": ids[row_indices], "salt": salts}
            )


def _shared_buckets(postings: DataFrame) -> DataFrame:
    """Return each node's shared buckets. Signatures with the same members form one bucket; `weight` is their count."""
    signature_window = Window.partitionBy("signature", "salt")
    with_counts = postings.withColumns(
        {
            "n_rows": count("*").over(signature_window),
            "n_holders": count("id").over(signature_window),
            "holders": F.sum(shiftright(xxhash64("id"), 24)).over(signature_window),
        }
    )
    bucket = expr(
        "if(salt = 0 AND n_holders = n_rows, xxhash64(holders, signature & 1), signature) AS bucket"
    )
    shared = with_counts.filter("salt != 0 OR n_rows > 1").dropna(subset="id")
    return shared.groupBy("id", expr("int(signature & 1) AS side"), bucket).agg(
        count("*").alias("weight")
    )


def _required_buckets(shared_buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the buckets each node cannot skip, with its profile and its representativeness score, `typical`."""
    bucket_sizes = (
        shared_buckets.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    enriched = lookup(shared_buckets, bucket_sizes, "bucket", "inner").join(
        nodes.select("id", "size", "spare", "parity"), "id"
    )
    running_window = Window.partitionBy("id", "side").orderBy(desc("crowd"), "bucket")
    required = enriched.withColumn(
        "so_far", F.sum("weight").over(running_window)
    ).filter("so_far > spare[side]")
    leader_score = expr("sum(weight * ln(crowd))").over(Window.partitionBy("id"))
    return required.select(
        "bucket", "id", "size", "parity", leader_score.alias("typical")
    )


def _cluster_groups(buckets: DataFrame, percent: int, verify: Verifier) -> DataFrame:
    """Assign nodes to leaders, retrying buckets with many unassigned nodes until progress stalls.

    Without retries, a cluster that narrowly fails to match a larger cluster's leader would need pairwise comparison.
    """
    components = _assign_to_leaders(buckets, percent, verify)
    n_previous = math.inf
    while True:
        unassigned = buckets.join(components, "id", "left_anti")
        dense_buckets = (
            unassigned.groupBy("bucket")
            .count()
            .filter(col("count") > _DENSE_GROUP_NODES)
        )
        buckets, n_remaining = materialize_with_metric(
            lookup(unassigned, dense_buckets, "bucket", "left_semi"),
            count("*"),
            "alone",
        )
        if not 0 < n_remaining < (1 - _MIN_PROGRESS) * n_previous:
            return components
        components = components.unionByName(
            _assign_to_leaders(buckets, percent, verify)
        )
        n_previous = n_remaining


def _assign_to_leaders(buckets: DataFrame, percent: int, verify: Verifier) -> DataFrame:
    """Return the `component` of each node that matches its top-scoring candidate leader, and of those leaders."""
    members = buckets.select(
        "bucket", struct("typical", "id", "size", "parity").alias("a")
    )
    leaders = members.groupBy("bucket").agg(F.max("a").alias("b"))
    candidates = lookup(members, leaders, "bucket", "inner").filter(
        expr("a.id != b.id") & _passes_size_and_parity_filter(percent)
    )
    best_pairs = candidates.groupBy(col("a.id").alias("a")).agg(
        expr("max(struct(b.typical, b.id)).id AS b")
    )
    edges = materialize(rebalance_for_write(verify(best_pairs)), "leader-links")
    endpoints = edges.selectExpr("stack(2, a, b, b, bigint(null)) AS (node, parent)")
    parents = endpoints.groupBy("node").agg(F.max("parent").alias("parent"))
    return find_tree_roots(parents).selectExpr("node AS id", "root AS component")


def _merge_remaining_components(
    buckets: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    width: int,
    percent: int,
) -> DataFrame:
    """Merge components by comparing the nodes outside each bucket's main component with the bucket's other nodes.

    Dense buckets, which contain a cluster or many components, are first refined into smaller ones that yield the same
    components: each node is paired with its pivot's centre and with the nodes that share enough of its differences.
    """
    labelled = lookup(buckets, components, "id").withColumn(
        "component", coalesce("component", "id")
    )
    node = struct("component", "id", "size", "parity").alias("node")
    is_dense = (col("n_main") > _GROUP_NODES) | (
        col("n_components") > _DENSE_BUCKET_COMPONENTS
    )
    unsettled = _mixed_buckets(
        labelled.select("bucket", node, lit(False).alias("is_loner")), is_dense
    )
    unsettled, has_dense_buckets = materialize_with_metric(
        unsettled, bool_or("in_crowd"), "unsettled"
    )
    if has_dense_buckets:
        unsettled = materialize(_with_pivots(unsettled), "pivots")
        variants = _with_centres(
            _diff_from_consensus(unsettled.dropna(subset="pivot"), texts, width),
            percent,
        )
        centre_buckets = variants.selectExpr(
            "variant AS bucket",
            "explode(array(node, centre)) AS node",
            "false is_loner",
        )
        refined = materialize(
            rebalance_for_write(
                _prefix_filter_buckets(variants, percent).unionByName(centre_buckets)
            ),
            "finer",
        )
        unsettled = (
            unsettled.filter("pivot IS NULL")
            .drop("pivot")
            .unionByName(_mixed_buckets(refined, lit(True)))
        )
    pairs = _meetings(unsettled).filter(
        expr("b.component = main OR a.component < b.component")
        & _passes_size_and_parity_filter(percent)
    )
    pairs = pairs.selectExpr(
        "least(a.id, b.id) AS a",
        "greatest(a.id, b.id) AS b",
        "least(a.component, b.component) AS from",
        "greatest(a.component, b.component) AS to",
    ).distinct()
    edges = _prefilter_and_verify_pairs(texts, width, percent, pairs).select(
        col("from").alias("a"), col("to").alias("b")
    )
    merged = connected_components(edges).selectExpr("node AS component", "lowest")
    labels = components.unionByName(
        merged.selectExpr(
            "explode(array(component, lowest)) AS id", "lowest AS component"
        )
    )
    return (
        lookup(labels, merged, "component")
        .selectExpr("id", "coalesce(lowest, component) AS component")
        .distinct()
    )


def _mixed_buckets(members: DataFrame, is_dense: Column) -> DataFrame:
    """Return the rows of buckets that span multiple components, with each bucket's most frequent component as `main`.

    Large buckets are split into slices to distribute their comparisons across tasks.
    """
    counts = count("*").alias("count"), count_if("is_loner").alias("n_loners")
    counts_by_bucket = (
        members.groupBy("bucket", "node.component").agg(*counts).groupBy("bucket")
    )
    bucket_stats = counts_by_bucket.agg(
        expr("max(struct(count, component)).component AS main"),
        F.max("count").alias("n_main"),
        F.sum("count").alias("n_nodes"),
        count("*").alias("n_components"),
        ceil(expr("sum(count - n_loners)") / _SLICE_NODES).alias("n_slices"),
    )
    return lookup(
        members, bucket_stats.filter("n_components > 1"), "bucket", "inner"
    ).withColumn("in_crowd", is_dense)


def _meetings(unsettled: DataFrame) -> DataFrame:
    """Pair each node `a` outside a bucket's main component with each member `b`, unless both have `is_loner` set."""
    kind_expr = "explode(if(in_crowd AND NOT is_loner, array(false, true), array(false))) AS kind"
    probes = unsettled.filter("node.component != main").selectExpr("*", kind_expr)
    probes = probes.selectExpr(
        "bucket", "explode(sequence(0, n_slices - 1)) slice", "kind", "node a", "main"
    )
    members = unsettled.selectExpr(
        "bucket", "pmod(xxhash64(node.id), n_slices) slice", "is_loner kind", "node b"
    )
    return probes.join(members, ["bucket", "slice", "kind"])


def _with_pivots(unsettled: DataFrame) -> DataFrame:
    """Add a `pivot`, the ID of a similar reference text, to each bucket with at least half its nodes in dense buckets.

    If one cluster makes up most of the bucket, its leader is the pivot. Other buckets use the largest cluster that
    shares a bucket with any of their nodes, to limit the pivots per node. The choice affects only cost, not results.
    """
    largest_clusters = (
        unsettled.filter("in_crowd")
        .groupBy("node.id")
        .agg(expr("max(struct(n_main, main)) AS largest"))
    )
    nodes = unsettled.selectExpr(
        "bucket",
        "node.id",
        "if(in_crowd AND 2 * n_main > n_nodes, main, null) AS leader",
    )
    pivot = expr(
        "if(2 * count(largest) >= count(*), coalesce(max(leader), max(largest).main), null) AS pivot"
    )
    return lookup(
        unsettled,
        lookup(nodes, largest_clusters, "id").groupBy("bucket").agg(pivot),
        "bucket",
    )


def _diff_from_consensus(
    dense_buckets: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Compute each text's `differences` from the consensus set: the shingles found in most texts with its pivot."""

    def diff_shingles(node_texts: pa.Array, pivot_texts: pa.Array) -> list:
        shingles = ShingleSets.of(node_texts, width)
        differences = shingles.differences(ShingleSets.of(pivot_texts, width))
        parities = as_lists(
            shingles.parities().ravel(), np.arange(len(node_texts) + 1) * PARITY_WORDS
        )
        return [
            shingles.sizes,
            parities,
            as_lists(differences.hashes.view(np.int64), differences.offsets),
        ]

    members = materialize(
        rebalance_for_write(dense_buckets.select("pivot", "node").distinct()), "crowds"
    )
    pivots = texts.join(
        broadcast_if_small(members.selectExpr("pivot AS id").distinct()),
        "id",
        "left_semi",
    )
    pivots = pivots.groupBy(col("id").alias("pivot")).agg(
        F.min("text").alias("pivot_text")
    )
    text_pairs = lookup(
        lookup(members.select("*", "node.id"), texts, "id", "inner"),
        pivots,
        "pivot",
        "inner",
    )
    schema = "size bigint, parity array<bigint>, differences array<bigint>"
    diffs = expand_struct(
        text_pairs,
        apply_arrow_udf(diff_shingles, schema, col("text"), col("pivot_text")),
    )
    # An ID can have multiple texts, so match each text to its own profile.
    diffs = diffs.filter("size = node.size AND parity = node.parity")
    diffs = diffs.selectExpr(
        "pivot", "node", "xxhash64(pivot, id, text) AS variant", "differences"
    )
    diffs = materialize(rebalance_for_write(diffs), "differences")

    counts = (
        diffs.selectExpr("pivot", "explode(differences) AS shingle")
        .groupBy("pivot", "shingle")
        .count()
    )
    counts = lookup(
        counts,
        diffs.groupBy("pivot").agg(count("*").alias("n_texts")),
        "pivot",
        "inner",
    )
    majority_diffs = (
        counts.filter("2 * count > n_texts")
        .groupBy("pivot")
        .agg(collect_list("shingle").alias("usual"))
    )
    symmetric_diff = "coalesce(concat(array_except(differences, usual), array_except(usual, differences)), differences)"
    return lookup(diffs, majority_diffs, "pivot").selectExpr(
        "pivot", "node", "variant", f"{symmetric_diff} AS differences"
    )


def _with_centres(variants: DataFrame, percent: int) -> DataFrame:
    """Add each text's `excess` of differences over its half of a pair's difference budget, and its pivot's `centre`.

    Shared differences cancel out. Two texts that share k of them match if and only if their excesses sum to at most
    2k(100 + percent). A text that matches another with k = 0 therefore also matches the centre, the node with the
    minimum excess, and is assigned to the centre's `component` for the later steps.
    """
    excess = expr(
        f"bigint(size(differences)) * {100 + percent} - node.size * {100 - percent}"
    )
    variants = materialize(variants.withColumn("excess", excess), "variants")
    centres = variants.groupBy("pivot").agg(expr("min(struct(excess, node)) AS best"))
    centres = materialize(
        rebalance_for_write(
            centres.selectExpr("pivot", "best.excess lowest", "best.node centre")
        ),
        "centres",
    )
    component = expr("if(excess + lowest <= 0, centre.component, node.component)")
    with_centres = lookup(variants, centres, "pivot", "inner").withColumn(
        "component", component
    )
    return with_centres.withColumn("is_central", expr("component = centre.component"))


def _prefix_filter_buckets(variants: DataFrame, percent: int) -> DataFrame:
    """Bucket nodes by differences shared across components, pruning them with a prefix filter.

    Differences are ordered globally by frequency. From their rarest shared difference onwards, two nodes can share
    at most as many as either has remaining, which gives each an upper bound, `room`, on the other's excess.
    `is_loner` flags nodes whose `room` is below their own excess; two such nodes need not be compared. Differences
    with the same members form one bucket.
    """
    postings = variants.select(
        "pivot", "variant", "component", "is_central", "excess", explode("differences")
    )
    postings = postings.withColumn("difference", xxhash64("pivot", "col")).drop(
        "pivot", "col"
    )
    diff_stats = postings.groupBy("difference").agg(
        expr("min(component) != max(component) AS is_shared"),
        count("*").alias("crowd"),
        bit_xor("variant").alias("bucket"),
        F.min("excess").alias("least"),
        expr("min(excess) FILTER (WHERE NOT is_central) AS least_outside"),
    )
    n_remaining = count("*").over(
        Window.partitionBy("variant").orderBy(desc("crowd"), "bucket")
    )
    ranked = lookup(postings, diff_stats.filter("is_shared"), "difference", "inner")
    ranked = ranked.withColumn(
        "room", 2 * n_remaining * (100 + percent) - col("excess")
    )
    required = ranked.filter("room >= if(is_central, least_outside, least)")
    required = required.selectExpr(
        "variant", "bucket", "excess", "room", "room < excess AS is_loner"
    ).distinct()
    required = materialize(rebalance_for_write(required), "needed-differences")
    bucket_bounds = required.filter("NOT is_loner").groupBy("bucket")
    bucket_bounds = bucket_bounds.agg(
        F.min("excess").alias("least"), F.max("room").alias("most_room")
    )
    required = lookup(required, bucket_bounds, "bucket", "inner").filter(
        "room >= least AND excess <= most_room"
    )
    nodes = variants.select(
        "variant", col("node").withField("component", col("component")).alias("node")
    )
    return lookup(required, nodes, "variant", "inner").select(
        "bucket", "node", "is_loner"
    )


def _passes_size_and_parity_filter(percent: int) -> Column:
    """Return a predicate for whether nodes `a` and `b` could reach the threshold, given their sizes and parities."""
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
        for word in range(PARITY_WORDS)
    )
    return _meets_similarity_threshold(
        f"greatest(abs(a.size - b.size), {hamming_distance})",
        "a.size + b.size",
        percent,
    )


def _meets_similarity_threshold(
    distance_expr: str, total_size_expr: str, percent: int
) -> Column:
    return expr(
        f"{distance_expr} * {100 + percent} <= ({total_size_expr}) * {100 - percent}"
    )


def _prefilter_and_verify_pairs(
    texts: DataFrame, width: int, percent: int, pairs: DataFrame
) -> DataFrame:
    """Prune pairs with wide parity sketches, then call `_verified`. Suited to many pairs per text with few matches."""

    def compute_sketches(block: pa.Array) -> list:
        shingles = ShingleSets.of(block, width)
        return [shingles.sizes, shingles.wide_parities()]

    pairs = materialize(pairs, "pairs")
    node_ids = broadcast_if_small(
        pairs.selectExpr("explode(array(a, b)) AS id").distinct()
    )
    texts = texts.join(node_ids, "id", "left_semi")
    sketches = texts.select(
        "id",
        apply_arrow_udf(
            compute_sketches, "size bigint, parity binary", col("text")
        ).alias("sketch"),
    )
    sketch_pairs = _join_pair_nodes(pairs, materialize(sketches, "sketches"), "sketch")
    parities = col("a_sketch.parity"), col("b_sketch.parity")
    with_bounds = expand_struct(
        sketch_pairs,
        apply_arrow_udf(
            lambda a, b: [hamming_lower_bound(a, b)], "differences bigint", *parities
        ),
    )
    candidates = with_bounds.filter(
        _meets_similarity_threshold(
            "differences", "a_sketch.size + b_sketch.size", percent
        )
    )
    # Materialize first: two Python UDFs in one stage would double the Python workers on each executor.
    return _verified(
        texts,
        width,
        percent,
        materialize(
            rebalance_for_write(candidates.select(*pairs.columns)), "likely-pairs"
        ),
    )


def _verified(
    texts: DataFrame, width: int, percent: int, pairs: DataFrame
) -> DataFrame:
    """Return the ID pairs (a, b) whose texts meet the Jaccard similarity threshold."""

    def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> list[np.ndarray]:
        a = ShingleSets.of(left_texts, width)
        b = ShingleSets.of(right_texts, width)
        overlaps = a.overlaps(b)
        return [100 * overlaps >= percent * np.maximum(a.sizes + b.sizes - overlaps, 1)]

    text_pairs = _join_pair_nodes(pairs, texts, "text")
    compared = expand_struct(
        text_pairs,
        apply_arrow_udf(are_similar, "is_link boolean", col("a_text"), col("b_text")),
    )
    return compared.filter("is_link").select(*pairs.columns)


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    for side in ("b", "a"):
        pairs = lookup(
            pairs,
            nodes.selectExpr(f"id AS {side}", f"{column} AS {side}_{column}"),
            side,
            "inner",
        )
    return pairs

"""Tests comparing pivot-distance search with brute-force inner product search. All vectors are synthetic."""

import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from clausemill.llm import annuli
from clausemill.llm.annuli import (
    HIGHEST,
    LOWEST,
    Annuli,
    TopKMatches,
    SortedVectors,
    pivot_distances,
    lengths,
)
from clausemill.llm.search import IndexOptions, build_index, quantize
from clausemill.sources.tables import constant_table
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows

SMALL_PARTITION_OPTIONS = IndexOptions(cell_rows=40, ring_rows=7, task_values=300)


def table(spark, rows):
    return with_conflicting_columns(
        constant_table(spark, rows, "vec_id bigint, embedding array<bigint>")
    )


def brute_force_knn(vectors, queries, k, skips_own_id=True):
    matches = []
    for query_id, query in queries:
        candidates = (
            (vec_id, vector)
            for vec_id, vector in vectors
            if vec_id != query_id or not skips_own_id
        )
        scores = (
            (sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
        )
        top_k = sorted(
            (-max(-HIGHEST, min(score, HIGHEST)), vec_id) for score, vec_id in scores
        )[:k]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return sorted(matches)


def generate_clustered_vectors(n_vectors, n_clusters=10, n_dims=8):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(n_clusters, n_dims))
    centroids = (1000 * centroids / lengths(centroids)[:, None]).round()
    return centroids, (
        centroids[np.arange(n_vectors) % n_clusters]
        + rng.normal(0, 20, (n_vectors, n_dims))
    ).astype(int)


@pytest.mark.parametrize(
    ("vectors", "k", "options"),
    [
        (generate_clustered_vectors(600)[1], 5, SMALL_PARTITION_OPTIONS),
        (
            np.random.default_rng(2).integers(-1, 2, (600, 3)),
            30,
            SMALL_PARTITION_OPTIONS,
        ),
        (
            np.random.default_rng(3).integers(-9, 10, (600, 4))
            * np.arange(600)[:, None] ** 2,
            1,
            SMALL_PARTITION_OPTIONS,
        ),
        (np.random.default_rng(4).integers(-128, 128, (600, 32)), 5, IndexOptions()),
    ],
    ids=["clusters", "ties", "uneven lengths", "no structure"],
)
def test_search_matches_brute_force(spark, vectors, k, options):
    rows = list(zip(range(-300, 300), vectors.tolist(), strict=True))
    matches_df = build_index(table(spark, rows), options=options).search(
        table(spark, rows[::3]), k
    )
    assert matches_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(matches_df) == brute_force_knn(rows, rows[::3], k)


def test_duplicate_vectors_do_not_skew_shards(spark):
    rows = [
        (n, vector if n % 2 else [500] * 8)
        for n, vector in enumerate(generate_clustered_vectors(800)[1].tolist())
    ]
    index = build_index(table(spark, rows), options=SMALL_PARTITION_OPTIONS)
    assert (
        max(
            count
            for _, count in collect_sorted_rows(index.entries.groupBy("shard").count())
        )
        < 80
    )
    assert collect_sorted_rows(
        index.search(table(spark, rows[::5]), 3)
    ) == brute_force_knn(rows, rows[::5], 3)


def test_handles_edge_case_vectors(spark):
    large_value = 3_000_000_001
    valid_rows = [
        (1, [1, 2, 3]),
        (2, []),
        (3, [5]),
        (4, [large_value, 1]),
        (5, [large_value, 0]),
        (6, [LOWEST] * 3),
        (HIGHEST, [0, 0, 1]),
    ]
    rows = [
        *valid_rows,
        (1, [1, 2, 3]),
        (3, [4, 9]),
        (7, None),
        (8, [1, None]),
        (None, [9, 9, 9]),
    ]
    index = build_index(
        table(spark, rows), options=IndexOptions(cell_rows=2, ring_rows=1)
    )
    assert collect_sorted_rows(index.search(table(spark, rows), 10)) == brute_force_knn(
        valid_rows, valid_rows, 10
    )
    external_queries = [(1, [0, 1, 1, 7])]
    assert collect_sorted_rows(
        index.search(table(spark, external_queries), 2, skips_own_id=False)
    ) == [(1, 1, 1, 5), (1, 2, 4, 1)]
    assert collect_sorted_rows(index.search(table(spark, []), 2)) == []


@pytest.mark.parametrize("rows", [[], [(1, [1])]], ids=["empty", "only the query"])
def test_returns_no_matches_without_other_vectors(spark, rows):
    assert (
        collect_sorted_rows(
            build_index(table(spark, rows)).search(table(spark, [(1, [1])]), 5)
        )
        == []
    )


def test_float_vectors_must_be_quantized(spark, evaluate):
    vectors = [[0.5, -0.001, 0.999], [], None, [1.0, None], [math.nan], [-math.inf]]
    assert evaluate(lambda _: quantize("value"), vectors, "array<float>") == [
        [128, -1, 255],
        [],
        *[None] * 4,
    ]
    with pytest.raises(ValueError, match="integers"):
        build_index(constant_table(spark, [], "vec_id bigint, embedding array<float>"))


@pytest.mark.parametrize("scale", [3, 1000, 10**9])
def test_scores_never_exceed_annulus_upper_bound(scale):
    queries, vectors, pivots = np.random.default_rng(scale).integers(
        -scale, scale, (3, 300, 2)
    )
    distances = pivot_distances(vectors, pivots.astype(float)).diagonal()
    bounds = Annuli(
        pivots.astype(float), distances, distances, lengths(vectors), np.arange(300)
    ).highest_scores(queries)
    assert (bounds.astype(object) >= queries.astype(object) @ vectors.T).all()


@pytest.mark.parametrize("are_copies", [False, True], ids=["clusters", "copies"])
def test_bounds_prune_most_inner_products(are_copies):
    centroids, vectors = generate_clustered_vectors(4000, n_clusters=20)
    vectors = vectors[[0] * 4000] if are_copies else vectors
    distances = pivot_distances(vectors, centroids)
    ids = np.lexsort((distances.min(axis=1), distances.argmin(axis=1)))
    shard = SortedVectors(
        centroids,
        distances.argmin(axis=1)[ids],
        distances.min(axis=1)[ids],
        ids,
        vectors[ids],
        ring_rows=20,
    )
    top_k = TopKMatches(np.full(50, LOWEST), np.full(50, HIGHEST), k=3)
    with patch.object(
        annuli, "inner_products", wraps=annuli.inner_products
    ) as inner_products_spy:
        shard.improve(top_k, vectors[:50], None)
    assert (
        top_k.ids.tolist()
        == np.argsort(-vectors[:50] @ vectors.T, axis=1, stable=True)[:, :3].tolist()
    )
    assert (
        sum(
            len(call.args[0]) * len(call.args[1])
            for call in inner_products_spy.call_args_list
        )
        < 0.1 * 50 * 4000
    )


def test_high_scoring_match_prunes_shards(spark):
    vectors = generate_clustered_vectors(2000)[1]
    options = IndexOptions(cell_rows=40, task_values=2000)
    index = build_index(
        table(spark, list(enumerate(vectors.tolist()))), options=options
    )

    def count_shard_probes(scores):
        first_shards, last_shards = index.cells.shard_ranges(
            pa.array(vectors[:20].tolist()), pa.array(scores), pa.array([0] * 20)
        )
        return (
            last_shards.flatten().to_numpy() - first_shards.flatten().to_numpy() + 1
        ).sum()

    assert (
        count_shard_probes([LOWEST] * 20)
        == 20 * index.entries.select("shard").distinct().count()
    )
    assert count_shard_probes(
        (vectors[:20] @ vectors.T).max(axis=1)
    ) < 0.7 * count_shard_probes([LOWEST] * 20)

"""Exact maximum inner product search over a pivot-distance index (Jagadish et al., "iDistance", 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot, and the keys are range-partitioned into
equal-sized shards. A query first probes its home shard, one of the shards of its nearest pivot, to get a score
threshold. It then uses the triangle inequality to prune the cells and annuli that cannot contain a better match.

Pruning effectiveness depends on the data. If the vectors are not clustered, nothing is pruned and every query probes
every shard, in batches of bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    asc,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from clausemill.llm.annuli import (
    HIGHEST,
    LOWEST,
    Annuli,
    TopKMatches,
    SortedVectors,
    ranks_before,
    pivot_distances,
    lengths,
)
from clausemill.llm.buffers import as_lists, lengths_to_offsets, mix64
from clausemill.llm.columns import apply_arrow_udf, expand_struct
from clausemill.llm.grouping import cogroup_in_batches
from clausemill.operators.relational import top_per_group
from clausemill.sources.tables import constant_table
from clausemill.sources.workspace import materialize, materialize_with_metric

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_INTEGER_BITS = {"tinyint": 7, "smallint": 15, "int": 31}
_KMEANS_ITERATIONS = 5
_QUERY_BATCH_SIZE = 4096


@dataclass(frozen=True)
class IndexOptions:
    """Index layout options. None of them affect search results.

    The index has one pivot per `cell_rows` vectors, up to `max_pivots`, fitted on at most `sample_rows` vectors. Each
    annulus holds `ring_rows` vectors. `task_values` is the approximate maximum number of vector components in the
    sample, a shard or a query batch.
    """

    cell_rows: int = 1024
    max_pivots: int = 1024
    sample_rows: int = 16_384
    ring_rows: int = 256
    task_values: int = 1 << 22


def quantize(vector_col: str, scale: int = 256) -> Column:
    """Quantize each component x to the integer floor(scale * x). Return null if any is null, infinite or NaN."""
    values = col(vector_col).cast("array<double>")
    return when(
        forall(values, lambda x: F.abs(x) < math.inf),
        transform(values, lambda x: floor(x * scale)),
    )


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    options: IndexOptions = IndexOptions(),
) -> PivotIndex:
    """Build an index over a column of integer arrays, such as the output of `quantize`.

    Rows with a null ID, vector or component are dropped. Rows are deduplicated by ID, keeping the vector that sorts
    last. Short and empty vectors are zero-padded. Other columns are ignored, and empty input produces an index that
    returns no matches.
    """
    prepared, n_rows, dim = _prepare_vectors(vectors, id_col, vector_col)
    rows_per_task = max(options.task_values // dim, 1)
    n_pivots = min(n_rows // options.cell_rows + 1, options.max_pivots)
    pivots = _fit_pivots(
        _sample_vectors(prepared, n_rows, min(options.sample_rows, rows_per_task), dim),
        n_pivots,
    )

    index_key = apply_arrow_udf(
        partial(_key, pivots),
        "pivot int, distance double, length double",
        col("vector"),
    )
    n_shards = max(
        math.ceil(n_rows / rows_per_task),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    # Include the ID in the range key so duplicates of a frequent vector spread across shards, avoiding skew.
    partitioned = expand_struct(prepared, index_key).repartitionByRange(
        n_shards, "pivot", "distance", "id"
    )
    entries = materialize(
        partitioned.withColumn("shard", spark_partition_id()), "pivot-index"
    )
    return PivotIndex(entries, pivots, _Cells.of(entries, pivots), options)


@dataclass(frozen=True)
class PivotIndex:
    """Materialized index `entries` (id, vector, pivot, distance, length, shard) and a summary of each pivot's cell."""

    entries: DataFrame
    pivots: np.ndarray
    cells: _Cells
    options: IndexOptions

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        skips_own_id: bool = True,
    ) -> DataFrame:
        """Return up to `k` top matches per query as `query_id`, `rank`, `vec_id` and `score`.

        The score is the exact inner product, limited to the 64-bit range. Ranks start at 1, and ties go to the lower
        ID. Queries are preprocessed like the indexed vectors. If `skips_own_id` is true, a query never matches the
        vector with the same ID.
        """
        if k < 1:
            raise ValueError("A search must ask for at least one match")
        if not len(self.cells.first_shard):
            return _rank_top_k(
                constant_table(queries.sparkSession, [], _HITS_SCHEMA), k
            )
        prepared, _, _ = _prepare_vectors(
            queries, id_col, vector_col, self.pivots.shape[1]
        )
        home_shard = apply_arrow_udf(
            self.cells.home_shards, "home int", col("vector"), col("id")
        )
        routed = materialize(expand_struct(prepared, home_shard), "queries")
        default_threshold = {"score": lit(LOWEST), "vec_id": lit(HIGHEST)}
        home_hits = self._visit(
            routed.withColumns({**default_threshold, "shard": col("home")}),
            k,
            skips_own_id,
        )
        home_hits = materialize(home_hits, "near-matches")

        thresholds = (
            _rank_top_k(home_hits, k)
            .filter(col("rank") == k)
            .selectExpr("query_id AS id", "score", "vec_id")
        )
        bounded = routed.join(thresholds, "id", "left")
        bounded = bounded.withColumns(
            {
                name: coalesce(name, default)
                for name, default in default_threshold.items()
            }
        )
        return _rank_top_k(
            home_hits.unionByName(
                self._visit(self._other_visits(bounded), k, skips_own_id)
            ),
            k,
        )

    def _other_visits(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and `shard` that may contain a better match, excluding the query's home shard."""
        inputs = col("vector"), col("score"), col("vec_id")
        routed = expand_struct(
            queries,
            apply_arrow_udf(
                self.cells.shard_ranges, "first array<int>, last array<int>", *inputs
            ),
        )
        ranges = routed.select(*queries.columns, inline(arrays_zip("first", "last")))
        return ranges.withColumn("shard", explode(sequence("first", "last"))).filter(
            "shard != home"
        )

    def _visit(self, probes: DataFrame, k: int, skips_own_id: bool) -> DataFrame:
        probes = probes.select("shard", "id", "vector", "score", "vec_id")
        batch_size = max(self.options.task_values // self.pivots.shape[1], 1)
        cogrouped = cogroup_in_batches(
            self.entries.drop("length"), probes, "shard", batch_size, ["id"]
        )
        search = partial(
            _search_shard, self.pivots, self.options.ring_rows, k, skips_own_id
        )
        return cogrouped.applyInArrow(
            lambda entries, queries: search(entries, queries), _HITS_SCHEMA
        )


@dataclass(frozen=True)
class _Cells:
    """The bounding annulus and shard range of each pivot's vectors. Size is bounded by the number of pivots."""

    annuli: Annuli
    first_shard: np.ndarray
    last_shard: np.ndarray

    @staticmethod
    def of(entries: DataFrame, pivots: np.ndarray) -> _Cells:
        aggregates = (
            F.min("distance"),
            F.max("distance"),
            F.max("length"),
            F.min("id"),
            F.min("shard"),
            F.max("shard"),
        )
        summary = entries.groupBy("pivot").agg(*aggregates).toArrow().sort_by("pivot")
        pivot_ids, *annulus_stats, first_shard, last_shard = (
            column.to_numpy() for column in summary.columns
        )
        return _Cells(
            Annuli(pivots[pivot_ids], *annulus_stats), first_shard, last_shard
        )

    def home_shards(self, vectors: pa.Array, ids: pa.Array) -> list[np.ndarray]:
        """Assign each query to one of its nearest pivot's shards by hashing its ID."""
        cells = pivot_distances(_to_matrix(vectors), self.annuli.pivots).argmin(axis=1)
        id_hashes = mix64(ids.to_numpy().view(np.uint64)).view(np.int64)
        return [
            self.first_shard[cells]
            + id_hashes % (self.last_shard - self.first_shard + 1)[cells]
        ]

    def shard_ranges(
        self, vectors: pa.Array, scores: pa.Array, ids: pa.Array
    ) -> list[pa.Array]:
        """For each query, return non-overlapping shard ranges covering the cells that may beat its threshold."""
        upper_bounds = self.annuli.highest_scores(_to_matrix(vectors))
        is_candidate = ranks_before(
            upper_bounds,
            self.annuli.lowest_id,
            scores.to_numpy()[:, None],
            ids.to_numpy()[:, None],
        )
        ends = np.where(is_candidate, self.last_shard, -1)
        starts = np.tile(self.first_shard, (len(ends), 1))
        starts[:, 1:] = np.maximum(
            starts[:, 1:], np.maximum.accumulate(ends, axis=1)[:, :-1] + 1
        )
        is_nonempty = starts <= ends
        return [
            as_lists(
                endpoints[is_nonempty], lengths_to_offsets(is_nonempty.sum(axis=1))
            )
            for endpoints in (starts, ends)
        ]


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, dim: int | None = None
) -> tuple[DataFrame, int, int]:
    """Filter, deduplicate, resize and downcast vectors. Return the (id, vector) rows, row count and dimension."""
    vectors = df.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    if dict(vectors.dtypes)["vector"] not in (
        f"array<{dtype}>" for dtype in (*_INTEGER_BITS, "bigint")
    ):
        raise ValueError(
            f"The column {vector_col} must hold arrays of integers; see `quantized`"
        )
    valid = vectors.filter(isnotnull("id") & forall("vector", isnotnull))
    deduplicated = valid.groupBy("id").agg(F.max("vector").alias("vector"))
    magnitude = greatest(array_max("vector"), bitwise_not(array_min("vector")))
    metrics = array(count("*"), F.max(size("vector")), F.max(magnitude))
    materialized, (n_rows, max_dim, max_magnitude) = materialize_with_metric(
        deduplicated, metrics, "vectors"
    )
    dim = dim or max_dim or 1
    dtype = next(
        (
            dtype
            for dtype, bits in _INTEGER_BITS.items()
            if (max_magnitude or 0) < 1 << bits
        ),
        "bigint",
    )
    resized = F.slice(
        concat("vector", array_repeat(lit(0), dim - size("vector"))), 1, dim
    )
    return (
        materialized.withColumn("vector", resized.cast(f"array<{dtype}>")),
        n_rows,
        dim,
    )


def _sample_vectors(
    vectors: DataFrame, n_rows: int, sample_size: int, dim: int
) -> np.ndarray:
    id_hash = xxhash64("id")
    sample = (
        vectors.filter(pmod(id_hash, n_rows // sample_size + 1) == 0)
        .orderBy(id_hash)
        .limit(sample_size)
        .toArrow()
    )
    return (
        _to_matrix(sample["vector"].combine_chunks()).astype(float)
        if len(sample)
        else np.zeros((1, dim))
    )


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit pivots with k-means, initialized from the first sample vectors, to tighten the pruning bounds."""
    pivots = sample[:n_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        batches = np.array_split(sample, len(sample) // _QUERY_BATCH_SIZE + 1)
        labels = np.concatenate(
            [pivot_distances(batch, pivots).argmin(axis=1) for batch in batches]
        )
        pivots = np.array(
            [sample[labels == cell].mean(axis=0) for cell in np.unique(labels)]
        )
    # Integer-valued sums do not depend on summation order, so a retried task produces the same keys.
    return pivots.round()


def _key(pivots: np.ndarray, vectors: pa.Array) -> list[np.ndarray]:
    matrix = _to_matrix(vectors)
    distances = pivot_distances(matrix, pivots)
    return [distances.argmin(axis=1), distances.min(axis=1), lengths(matrix)]


def _search_shard(
    pivots: np.ndarray,
    ring_rows: int,
    k: int,
    skips_own_id: bool,
    entries: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    """Return up to `k` matches per query that rank ahead of its (`score`, `vec_id`) threshold."""
    entries = entries.sort_by(
        [(name, "ascending") for name in ("pivot", "distance", "id")]
    )
    keys = (entries[name].to_numpy() for name in ("pivot", "distance", "id"))
    shard = SortedVectors(
        pivots, *keys, _to_matrix(entries["vector"].combine_chunks()), ring_rows
    )
    hits = []
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_ids, threshold_scores, threshold_ids = (
            batch[name].to_numpy() for name in ("id", "score", "vec_id")
        )
        top_k = TopKMatches(threshold_scores, threshold_ids, k)
        shard.improve(
            top_k, _to_matrix(batch["vector"]), query_ids if skips_own_id else None
        )
        is_hit = ranks_before(
            top_k.scores, top_k.ids, threshold_scores[:, None], threshold_ids[:, None]
        ) & (top_k.scores > LOWEST)
        hit_columns = (
            np.repeat(query_ids, is_hit.sum(axis=1)),
            top_k.ids[is_hit],
            top_k.scores[is_hit],
        )
        hits.append(pa.table(hit_columns, ["query_id", "vec_id", "score"]))
    return pa.concat_tables(hits)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    top_k = top_per_group(hits, ["query_id"], [desc("score"), asc("vec_id")], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")

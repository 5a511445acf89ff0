"""Tests for uniform shuffling into shards of exact sizes."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clausemill.llm import jobs, sharding
from clausemill.llm.sharding import (
    draw_hypergeometric,
    sample_transfer_counts,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
)
from tests.support import collect_sorted_rows


def assert_balanced_shards(result, n_shards):
    positions = collect_sorted_rows(result, "shard", "slot")
    sizes = [
        sum(shard == shard_id for shard, _ in positions) for shard_id in range(n_shards)
    ]
    assert positions == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert max(sizes) - min(sizes) <= 1


def test_samples_follow_hypergeometric_distribution():
    category_sizes = np.array([3, 0, 2, 4])
    rng = np.random.default_rng(1)
    observed = Counter(
        tuple(draw_hypergeometric(category_sizes, 4, rng).tolist()) for _ in range(8000)
    )
    for counts, frequency in observed.items():
        probability = math.prod(
            map(math.comb, category_sizes.tolist(), counts)
        ) / math.comb(9, 4)
        assert sum(counts) == 4 and abs(frequency - 8000 * probability) < 4 * math.sqrt(
            8000 * probability
        )


def test_separately_sampled_transfer_counts_are_consistent_for_trillions_of_rows():
    source_sizes = np.array([5, 0, 3, 1, 0, 2, 1]) * 10**12
    target_sizes = np.full(4, 3 * 10**12)
    matrix = np.array(
        [
            sample_transfer_counts(source_sizes, target_sizes, source, seed=7)
            for source in range(len(source_sizes))
        ]
    )
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()
    assert matrix == pytest.approx(np.outer(source_sizes, [0.25] * 4), rel=1e-4)
    assert len(set(matrix[0])) == 4


def test_all_permutations_are_equally_likely():
    source_sizes = np.array([1, 3])
    target_sizes = np.array([2, 2])

    def sample_permutation(seed):
        partitions = (
            sharding._assign_blocks(
                source_sizes, target_sizes, seed, [pa.array([n] * size)]
            )
            for n, size in enumerate(source_sizes)
        )
        assignments = [
            tuple(assignment.values())
            for partition in partitions
            for batch in partition
            for assignment in batch.to_pylist()
        ]
        return tuple(sorted(range(4), key=assignments.__getitem__))

    observed = Counter(map(sample_permutation, range(4800)))
    assert len(observed) == math.factorial(4) and all(
        abs(frequency - 200) < 4 * math.sqrt(200) for frequency in observed.values()
    )


def test_shuffle_is_random_reproducible_and_uses_one_exchange(spark, capsys):
    input_df = spark.range(6001, numPartitions=7).toDF("doc_id")
    sharded_df = shuffle_into_shards(input_df, 3)
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_balanced_shards(sharded_df, 3)
    order = np.array(
        [row[2] for row in collect_sorted_rows(sharded_df, "shard", "slot", "doc_id")]
    )
    assert sorted(order) == list(range(6001))
    assert abs(np.corrcoef(order, np.arange(6001))[0, 1]) < 0.05
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.05
    assert (
        collect_sorted_rows(sharded_df)
        == collect_sorted_rows(shuffle_into_shards(input_df, 3))
        != collect_sorted_rows(shuffle_into_shards(input_df, 3, seed=1))
    )


@pytest.mark.parametrize("n_shards", [2, 12])
def test_shuffle_preserves_edge_case_documents(spark, n_shards):
    docs = documents(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    result = shuffle_into_shards(docs.repartition("source"), n_shards).toArrow()
    assert_balanced_shards(result, n_shards)
    assert collect_sorted_rows(result, "doc_id", "text") == collect_sorted_rows(
        docs, "doc_id", "text"
    )
    assert_extra_columns_preserved(result, "shard", "slot")


def test_empty_input_returns_no_shards(spark):
    assert shuffle_into_shards(documents(spark, []), 8).collect() == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(100, numPartitions=6), 2, key="id"),
        str(tmp_path),
    )
    files = sorted((tmp_path / "shard=1").glob("part-*"))
    assert len(files) == 3
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(50))


def test_write_shards_preserves_special_column_names_and_never_overwrites(
    spark, tmp_path
):
    sharded_df = shuffle_into_shards(
        documents(spark, [(1, "a"), (2, None)], clashing=True), 2
    )
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    with pytest.raises(FileExistsError):
        write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "text", "a.b") == [
        (1, "a", "mine"),
        (2, None, "mine"),
    ]


def test_job_reports_document_sizes_and_checksums(spark, sample_dir):
    result = jobs.shuffled_shards(spark, sample_dir).toArrow()
    assert_balanced_shards(result, 8)
    texts = collect_sorted_rows(
        jobs.read_input(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(result, "doc_id", "size", "text_crc32") == expected

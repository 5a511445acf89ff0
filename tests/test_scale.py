"""Tests for the physical plan properties that determine whether jobs scale to a large archive."""

import re
import tempfile
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clausemill import build_dataset, extract_records
from clausemill.incremental.archive import StoredArchive
from clausemill.incremental.batches import BatchedRun
from clausemill.operators import (
    firms,
    quality,
    relational,
    research,
    reviews,
    screening,
    tuning,
)
from clausemill.operators.relational import lookup, top_per_group
from clausemill.operators.sentences import loan_sentences, with_neighbours
from clausemill.plans import archive, stages, submissions
from clausemill.sources import tree
from clausemill.sources.tables import read_table, ensure_parallelism
from clausemill.sources.workspace import rebalance_for_write, materialize, scratch_path
from clausemill.unpack import unpack
from tests.support import (
    configured,
    get_query_plan,
    collect_sorted_rows,
    get_shuffled_columns,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

TRANSFORMS = {
    "records": lambda files_df, _: extract_records(files_df),
    "dataset": lambda files_df, names_df: build_dataset(
        extract_records(files_df), names_df
    ),
    "context": lambda files_df, _: with_neighbours(files_df),
    "screen": lambda files_df, _: screening.screen_exhibits(files_df),
    "totals": lambda files_df, _: quality.count_by_stage(files_df),
    "date verdicts": lambda files_df, _: quality.date_phrase_verdicts(files_df),
    "panel": lambda files_df, _: research.build_yearly_panel(files_df),
    "ablation": lambda files_df, _: tuning.noise_rule_effects(loan_sentences(files_df)),
}


@pytest.mark.parametrize("name", TRANSFORMS)
def test_text_is_extracted_and_split_once_in_jvm_and_not_shuffled(
    spark, sample_dir, name
):
    with configured(
        spark, NO_BROADCAST_CONF | {"spark.sql.debug.maxToStringFields": "1000"}
    ):
        files_df = read_table(spark, sample_dir, "attachments")
        names_df = read_table(spark, sample_dir, "firm_map")
        plan = get_query_plan(TRANSFORMS[name](files_df, names_df))
    assert plan.count("tryValidateUTF8String") == 1
    assert plan.count(r"(?U)(?=\S)") == 1
    assert not re.search(
        "Python|Arrow\\b|Cartesian|NestedLoop|BroadcastExchange", plan.split("\n\n")[0]
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert bool(exchange_inputs) == (name not in ("records", "context"))
    assert not any(
        re.search(r"\b(content|text|raw_text|sentences)#", columns)
        for columns in exchange_inputs
    )


def test_listing_jobs_prune_content_and_filters_are_pushed_down(spark, sample_dir):
    for job in (
        archive.scan_attachments,
        archive.prefer_txt,
        archive.filing_catalog,
        archive.contract_id_short,
    ):
        assert "content" not in get_query_plan(job(spark, sample_dir))
    plan = get_query_plan(submissions.select_filings(spark, sample_dir))
    assert "EqualTo(form_type,8-K), GreaterThanOrEqual(date_filed" in plan


def test_envelope_content_is_not_scanned_for_selection_or_shuffled(spark, sample_dir):
    assert "raw" not in get_query_plan(stages.pick_envelope(spark, sample_dir))
    with configured(spark, NO_BROADCAST_CONF), patch.object(
        firms, "broadcast_if_small", lambda df: df
    ):
        shuffled_columns = get_shuffled_columns(
            get_query_plan(
                firms.folder_filers(read_table(spark, sample_dir, "envelopes"))
            )
        )
    assert "header" in shuffled_columns and "raw" not in shuffled_columns


def test_reading_merged_archive_does_not_shuffle_content(spark, awkward_dir, tmp_path):
    stored_archive = StoredArchive(spark, str(tmp_path))
    stored_archive.load(read_table(spark, awkward_dir, "attachments"))
    stored_archive.merge(read_table(spark, awkward_dir, "redownloads"))
    with configured(spark, NO_BROADCAST_CONF):
        assert not get_shuffled_columns(get_query_plan(stored_archive.read()))


def test_content_is_not_shuffled_when_reviews_exceed_broadcast_threshold(
    spark, sample_dir
):
    files_df = read_table(spark, sample_dir, "attachments")
    reviews_df = read_table(spark, sample_dir, "date_reviews")
    with configured(spark, NO_BROADCAST_CONF), patch.object(
        relational, "_BROADCAST_BYTES", 0
    ):
        shuffled_columns = get_shuffled_columns(
            get_query_plan(reviews.date_rule_scores(files_df, reviews_df))
        )
    assert "tried" in shuffled_columns and shuffled_columns.isdisjoint(
        {"content", "text"}
    )


def test_unpack_does_not_shuffle_document_bodies(spark, awkward_dir, tmp_path):
    with configured(spark, NO_BROADCAST_CONF), patch.object(
        tree, "write_tree"
    ) as mock_write_tree:
        unpack(
            read_table(spark, awkward_dir, "envelopes"),
            str(tmp_path / "tree"),
            str(tmp_path / "rejects"),
        )
        assert not get_shuffled_columns(
            get_query_plan(mock_write_tree.call_args.args[0])
        )


def test_batch_firm_range_filter_is_pushed_down(spark, sample_dir, tmp_path):
    files_df = read_table(spark, sample_dir, "attachments")
    names_df = read_table(spark, sample_dir, "firm_map")
    plans = [
        get_query_plan(batch.files)
        for batch in BatchedRun(
            files_df, names_df, str(tmp_path), n_batches=3
        ).pending_batches()
    ]
    assert all("GreaterThanOrEqual(folder_cik," in plan for plan in plans)
    assert ["LessThan(folder_cik," in plan for plan in plans] == [True, True, False]


def test_skew_join_is_applied_between_aggregations_on_join_key(spark):
    ids_df = spark.range(300_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS text"
    )
    lookup_df = (
        spark.range(1000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("value"))
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with configured(spark, NO_BROADCAST_CONF | skew_conf):
        totals_df = (
            lookup(skewed_df, lookup_df, "key")
            .groupBy("key")
            .agg(F.max("text"), count("value").alias("n"))
        )
        assert sum(row["n"] for row in totals_df.collect()) == 300_000
        assert "skew=true" in get_query_plan(totals_df)


@pytest.mark.parametrize("n", [3, 1200])
def test_top_per_group_is_exact_with_and_without_salting(spark, n):
    top_df = top_per_group(
        spark.range(5000).selectExpr("id % 2 AS parity", "id"),
        ["parity"],
        [col("id")],
        n,
        "rank",
    )
    assert collect_sorted_rows(top_df) == [
        (parity, 2 * index + parity, index + 1)
        for parity in (0, 1)
        for index in range(n)
    ]


def test_ensure_parallelism_repartitions_only_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(1000, numPartitions=3 * parallelism)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(spark.range(1000, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        f"{urlparse(shared_dir).path.rstrip('/')}/clausemill-" in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "step")


def test_rebalance_for_write_coalesces_small_partitions_into_one_file(spark):
    materialized_df = materialize(
        rebalance_for_write(spark.range(0, 400, numPartitions=40).filter("id % 10 = 0"))
    )
    assert len(materialized_df.inputFiles()) == 1 and sorted(
        row.id for row in materialized_df.collect()
    ) == list(range(0, 400, 10))

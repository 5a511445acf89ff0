"""Tests for stored tables, upserts and crash recovery."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from clausemill.incremental.archive import StoredArchive
from clausemill.incremental.batches import BatchedRun
from clausemill.incremental.dataset import StoredDataset
from clausemill.incremental.names import StoredNames
from clausemill.plans import firms, maintenance
from clausemill.sources.filesystem import SparkPath
from clausemill.sources.stored_table import BatchTable, BucketedTable
from clausemill.sources.tables import constant_table, read_table
from tests.support import (
    DATA_DIR_FIXTURES,
    SqlResults,
    assert_same_table,
    crash_at_commit,
    get_query_plan,
    collect_sorted_rows,
    read_table_rows,
)

SCHEMA = "id int, value string"


def make_changes_df(spark, *rows):
    return constant_table(spark, rows, "id int, value string, is_deleted boolean")


@pytest.mark.parametrize("large_rows", [False, True])
@pytest.mark.parametrize("n_buckets", [1, 5])
def test_keyed_table_applies_upserts_and_deletes(
    spark, tmp_path, n_buckets, large_rows
):
    table = BucketedTable(
        spark, str(tmp_path), SCHEMA, ["id"], n_buckets=n_buckets, large_rows=large_rows
    )
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    table.replace(
        make_changes_df(spark, (1, "a", None), (2, "b", None), (3, "c", None))
    )
    snapshot_df = table.read()
    table.apply(
        make_changes_df(spark, (1, "A", False), (2, None, True), (4, "d", False)),
        label="first",
    )
    table = BucketedTable(
        spark, str(tmp_path), SCHEMA, ["id"], n_buckets=3, large_rows=large_rows
    )
    table.apply(
        make_changes_df(spark, (4, None, True), (2, "back", False)), label="batch-2"
    )
    table.apply(make_changes_df(spark, (9, "replayed", False)), label="batch-2")
    assert collect_sorted_rows(table.read()) == [(1, "A"), (2, "back"), (3, "c")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]
    table.apply(make_changes_df(spark, *((n, None, True) for n in range(9))))
    assert table.exists() and collect_sorted_rows(table.read()) == []


def test_empty_changeset_is_not_committed(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.apply(make_changes_df(spark))
    assert not table.exists()
    table.apply(make_changes_df(spark, (1, "a", None)))
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_unaffected_buckets_are_not_read_or_rewritten(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), SCHEMA, ["id"], col("id"), n_buckets=2)
    table.replace(
        make_changes_df(spark, (1, "a", None), (2, "b", None), (4, "d", None))
    )
    [even_bucket_dir], [odd_bucket_file] = tmp_path.glob("*/bucket=0"), tmp_path.glob(
        "*/bucket=1/part-*"
    )
    original_bytes = odd_bucket_file.read_bytes()
    # Deliberately corrupt the test file so that any read of this bucket fails.
    odd_bucket_file.write_bytes(bytes(len(original_bytes)))
    table.apply(make_changes_df(spark, (2, "B", None)))
    odd_bucket_file.write_bytes(original_bytes)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "B"), (4, "d")]
    assert list(tmp_path.glob("*/bucket=1/part-*")) == [
        odd_bucket_file
    ] and table.unused_folders() == [str(even_bucket_dir)]


def test_unchanged_large_rows_are_copied_without_shuffle(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), SCHEMA, ["id"], large_rows=True)
    table.replace(make_changes_df(spark, (1, "a", None)))
    with patch.object(table, "_commit") as mock_commit:
        table.apply(make_changes_df(spark, (1, "A", None)))
    _, union_line, _, *branch_lines = (
        get_query_plan(mock_commit.call_args.args[0]).split("\n\n")[0].splitlines()[1:]
    )
    assert "Union" in union_line and not any(
        "- Exchange" in line for line in branch_lines
    )


def test_batch_append_skips_listing_previous_batches_and_ignores_uncommitted_data(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for batch_id in (0, 1, 1):
        table.append(make_changes_df(spark, (batch_id, "a", None)), batch_id)
    with crash_at_commit(str(tmp_path)):
        table.append(make_changes_df(spark, (7, "lost", None)), 2)
    assert collect_sorted_rows(table.read(), "id") == [(0,), (1,)]
    with patch.object(
        SparkPath, "names", autospec=True, side_effect=SparkPath.names
    ) as mock_names:
        table.append(make_changes_df(spark, (2, "a", None)), 2)
    assert [call.args[0].uri() for call in mock_names.call_args_list] == [
        f"file:{tmp_path}/batch=2"
    ]
    assert collect_sorted_rows(table.read(), "id") == [(0,), (1,), (2,)]


def test_crash_before_commit_leaves_table_unchanged(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), SCHEMA)
    table.apply(make_changes_df(spark, (1, "a", None)), label="1")
    with crash_at_commit(str(tmp_path)):
        table.apply(make_changes_df(spark, (2, "b", None)), label="2")
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert len(table.unused_folders()) == 1
    table.apply(make_changes_df(spark, (2, "b", None)), label="2")
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_commit_marker_is_replaced_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.markers.link./data", f"file://{tmp_path}"
    )
    marker = SparkPath(spark, "viewfs://markers/data/_current")
    for text in ("first", "second"):
        marker.replace_text(text)
        assert marker.read_text() == text


def test_legacy_table_layout_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "commits").mkdir()
    with pytest.raises(FileExistsError, match="earlier release"):
        BucketedTable(spark, str(tmp_path), SCHEMA)


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    archive = StoredArchive(spark, str(tmp_path))
    archive.load(read_table(spark, awkward_dir, "attachments"))
    redownloads_df = read_table(spark, awkward_dir, "redownloads")
    archive.merge(redownloads_df.filter("fetch_id >= 5"))
    archive.merge(redownloads_df.filter("fetch_id < 5"))
    assert set(collect_sorted_rows(archive.merge(redownloads_df), "action")) == {
        ("unchanged",)
    }
    merged_df = archive.read().drop("fetch_id", "content_md5")
    assert_same_table(merged_df.toArrow(), SqlResults(awkward_dir)["merged_archive"])


def recompute_after_merge(data_dir, tables):
    merged_rows = collect_sorted_rows(SqlResults(data_dir)["merged_archive"])
    return SqlResults(
        tables(attachments=merged_rows, firm_map=read_table_rows(data_dir, "firm_map"))
    )["firm_contract_sentences"]


@pytest.mark.parametrize("source", DATA_DIR_FIXTURES)
def test_incremental_refresh_reports_changes_and_matches_full_rebuild(
    spark, tables, tmp_path, request, source
):
    data_dir = request.getfixturevalue(source)
    rebuilt = recompute_after_merge(data_dir, tables)
    old, new = (
        {
            (firm, sentence): (contract, contract_date)
            for firm, _, contract, contract_date, sentence in collect_sorted_rows(
                dataset
            )
        }
        for dataset in (SqlResults(data_dir)["firm_contract_sentences"], rebuilt)
    )
    expected = []
    for key in sorted(key for key in old | new if old.get(key) != new.get(key)):
        change_type = (
            "added" if key not in old else "removed" if key not in new else "changed"
        )
        contracts, dates = zip(
            old.get(key, (None, None)), new.get(key, (None, None)), strict=True
        )
        expected.append((*key, change_type, *contracts, *dates))

    assert (
        collect_sorted_rows(
            maintenance.refresh_dataset(spark, data_dir, output=str(tmp_path))
        )
        == expected
    )
    assert {row[2] for row in expected} == {
        "added",
        "removed",
        "changed",
    } or source == "empty_dir"
    assert_same_table(StoredDataset(spark, str(tmp_path)).read().toArrow(), rebuilt)


def test_refresh_recovers_from_crash_and_is_idempotent(
    spark, awkward_dir, tables, tmp_path
):
    attachments_df, redownloads_df, firm_map_df = (
        read_table(spark, awkward_dir, name)
        for name in ("attachments", "redownloads", "firm_map")
    )
    dataset = StoredDataset(spark, str(tmp_path))
    dataset.build(attachments_df, firm_map_df)
    with crash_at_commit(f"{tmp_path}/findings"):
        dataset.refresh(redownloads_df, firm_map_df)
    dataset.refresh(redownloads_df, firm_map_df)
    assert collect_sorted_rows(dataset.refresh(redownloads_df, firm_map_df)) == []
    assert_same_table(
        dataset.read().toArrow(), recompute_after_merge(awkward_dir, tables)
    )


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    stored_names = StoredNames(spark, str(tmp_path))
    stored_names.load(read_table(spark, awkward_dir, "firm_map"))
    for _ in range(2):
        stored_names.backfill(read_table(spark, awkward_dir, "envelopes"))
    assert_same_table(
        stored_names.read().toArrow(), SqlResults(awkward_dir)["backfill_firm_map"]
    )


def test_backfill_job_preserves_data_on_rerun_or_crash(
    spark, awkward_dir, tables, tmp_path
):
    first_run_rows = collect_sorted_rows(
        firms.backfill_firm_map(spark, awkward_dir, output=str(tmp_path))
    )
    paths_before = set(tmp_path.rglob("*"))
    assert (
        collect_sorted_rows(
            firms.backfill_firm_map(spark, awkward_dir, output=str(tmp_path))
        )
        == first_run_rows
    )
    assert set(tmp_path.rglob("*")) == paths_before

    extended_map_dir = tables(
        firm_map=[*read_table_rows(awkward_dir, "firm_map"), (99, "999", "NEW", None)]
    )
    with crash_at_commit(str(tmp_path)):
        firms.backfill_firm_map(spark, extended_map_dir, output=str(tmp_path))
    assert (
        collect_sorted_rows(StoredNames(spark, str(tmp_path)).read()) == first_run_rows
    )
    assert collect_sorted_rows(
        firms.backfill_firm_map(spark, extended_map_dir, output=str(tmp_path))
    ) == [*first_run_rows, ("999", "NEW", "map")]


def test_restart_skips_completed_firms_when_batch_count_changes(
    spark, awkward_dir, tmp_path
):
    run_args = (
        read_table(spark, awkward_dir, "attachments"),
        read_table(spark, awkward_dir, "firm_map"),
        str(tmp_path),
    )
    sql_results = SqlResults(awkward_dir)
    interrupted_run = BatchedRun(*run_args, n_batches=5)
    first_batch, second_batch, *_ = interrupted_run.pending_batches()
    interrupted_run.write(first_batch)
    interrupted_run.record(first_batch)
    interrupted_run.write(second_batch)
    committed_files = set((tmp_path / "rows" / "batch=1").iterdir())

    resumed_run = BatchedRun(*run_args, n_batches=2)
    assert_same_table(
        resumed_run.run().toArrow(), sql_results["firm_contract_sentences"]
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/rows").drop("batch").toArrow(),
        sql_results["firm_contract_sentences"],
    )
    assert set((tmp_path / "rows" / "batch=1").iterdir()) == committed_files
    assert collect_sorted_rows(resumed_run.finished.read()) == collect_sorted_rows(
        sql_results["scan_firms"], "folder_cik"
    )

    paths_before = set(tmp_path.rglob("*"))
    BatchedRun(*run_args).run()
    assert set(tmp_path.rglob("*")) == paths_before

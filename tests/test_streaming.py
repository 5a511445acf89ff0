"""Tests that streaming jobs converge to the batch results regardless of arrival order or point of failure."""

import hashlib
import uuid
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clausemill import streaming
from clausemill.cli import main
from clausemill.sources.tables import read_table
from tests.awkward_archive import ATTACHMENTS, F04, F05, F09, TABLES
from tests.support import (
    BASE_TIMESTAMP,
    SqlResults,
    make_arrow_table,
    assert_same_table,
    make_attachment_row,
    crash_at_commit,
    make_envelope_row,
    format_accession_number,
    collect_sorted_rows,
    make_submission,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes each table's rows to one new file and runs a job on the pending input."""

    def write_and_process(job, **rows_by_table):
        for table_name in job.inputs:
            (tmp_path / table_name).mkdir(exist_ok=True)
        for table_name, rows in rows_by_table.items():
            pq.write_table(
                make_arrow_table(table_name, rows),
                tmp_path / table_name / f"{uuid.uuid4().hex}.parquet",
            )
        job.catch_up(
            *(
                streaming.read_arrivals(spark, str(tmp_path / table_name), table_name)
                for table_name in job.inputs
            )
        )
        return job.read()

    return write_and_process


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def run_stream_with_crashes(feed, job, table_name, crashing, rows=None):
    """Stream a table in reverse order as three micro-batches, forcing the first two to be replayed.

    The first fails just after writing its output, the second just before committing to the `crashing` table.
    """
    rows = (rows or TABLES[table_name])[::-1]
    feed(job, **{table_name: rows[0::3]})
    uncommit_last_batch(job.output)
    with crash_at_commit(f"{job.output}/{crashing}"):
        feed(job, **{table_name: rows[1::3]})
    return feed(job, **{table_name: rows[2::3]})


def uncommit_last_batch(output):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output) / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def test_records_are_appended_exactly_once(spark, feed, output, tmp_path, awkward_dir):
    for batch_index in range(3):
        feed(
            streaming.RecordStream(spark, output),
            attachments=ATTACHMENTS[batch_index::3],
        )
        uncommit_last_batch(output)
    main(["stream", "records", str(tmp_path), output])
    records_df = streaming.RecordStream(spark, output).read()
    assert_same_table(
        records_df.drop("fetched_at").toArrow(),
        SqlResults(awkward_dir)["contract_sentences"],
    )


def test_late_first_occurrence_replaces_stored_duplicate(
    spark, feed, output, awkward_dir
):
    job = streaming.DatasetStream(
        spark, output, read_table(spark, awkward_dir, "firm_map")
    )
    dataset_df = run_stream_with_crashes(feed, job, "attachments", crashing="dataset")
    assert_same_table(
        dataset_df.toArrow(), SqlResults(awkward_dir)["firm_contract_sentences"]
    )


def test_changes_are_merged_into_rewritten_dataset(spark, feed, output, awkward_dir):
    job = streaming.DatasetStream(
        spark, output, read_table(spark, awkward_dir, "firm_map")
    )
    feed(job, attachments=ATTACHMENTS[1::2])
    job.table.replace(job.table.read(), job.table.last_label())
    dataset_df = feed(job, attachments=ATTACHMENTS[0::2])
    assert_same_table(
        dataset_df.toArrow(), SqlResults(awkward_dir)["firm_contract_sentences"]
    )


def test_recovers_from_crash_between_document_and_quarantine_commits(
    spark, feed, output, awkward_dir
):
    job = streaming.SubmissionStream(spark, output)
    sql_results = SqlResults(awkward_dir)
    headers = collect_sorted_rows(
        sql_results["envelope_headers"], "path", "form_type", "filed_date"
    )
    invalid_paths = {path for path, _, filed_date in headers if not filed_date}
    rows_with_one_invalid_per_batch = sorted(
        TABLES["envelopes"], key=lambda row: row[0] in invalid_paths
    )
    documents_df = run_stream_with_crashes(
        feed,
        job,
        "envelopes",
        crashing="quarantine",
        rows=rows_with_one_invalid_per_batch,
    )
    selected_paths = {
        path
        for path, form_type, filed_date in headers
        if form_type == "8-K" and filed_date
    }
    expected = [
        row
        for row in collect_sorted_rows(sql_results["explode_submissions"])
        if row[0] in selected_paths
    ]
    assert (
        collect_sorted_rows(
            documents_df, *sql_results["explode_submissions"].column_names
        )
        == expected
    )
    expected_reasons = [
        ("10", "no_filed_date"),
        ("40", "unreadable"),
        ("50", "no_header"),
    ]
    assert (
        collect_sorted_rows(job.quarantine.read(), "folder_cik", "reason")
        == expected_reasons
    )


def test_late_files_are_aggregated_by_event_time_hour(spark, feed, output, awkward_dir):
    outcomes = {
        row[:3]: row[3:5]
        for row in collect_sorted_rows(SqlResults(awkward_dir)["extraction_log"])
    }
    metrics_by_hour = defaultdict(list)
    for *key, content, fetched_at in ATTACHMENTS:
        outcome, n_found = outcomes[tuple(key)]
        is_loan = outcome in ("no_sentences", "only_repeats", "written")
        metrics_by_hour[fetched_at.replace(minute=0, second=0)].append(
            (1, len(content or b""), not content, is_loan, n_found)
        )
    expected = sorted(
        (hour, *map(sum, zip(*file_metrics, strict=True)))
        for hour, file_metrics in metrics_by_hour.items()
    )
    assert (
        collect_sorted_rows(
            run_stream_with_crashes(
                feed, streaming.DownloadProgress(spark, output), "attachments", "hours"
            )
        )
        == expected
    )


def test_refetched_files_handles_duplicate_and_late_fetches(spark, feed, output):
    versions_df = run_stream_with_crashes(
        feed,
        streaming.RefetchedFiles(spark, output),
        "redownloads",
        crashing="versions",
    )
    stats_by_filename = {row[2]: row[3:] for row in collect_sorted_rows(versions_df)}
    latest_checksum = hashlib.md5(TABLES["redownloads"][0][4]).hexdigest()
    assert len(stats_by_filename) == 6
    assert any(
        Path(output, "checkpoint", "state").rglob("*.zip")
    ), "The state must be RocksDB's, which lives on disk"
    assert stats_by_filename["0003-(EX-10.2)_LOAN_b.htm"] == (
        3,
        1,
        5,
        BASE_TIMESTAMP + timedelta(hours=24),
        latest_checksum,
    )
    assert stats_by_filename["0002-(EX-99)_empty.txt"] == (
        1,
        0,
        3,
        BASE_TIMESTAMP + timedelta(hours=1),
        hashlib.md5(b"").hexdigest(),
    )
    assert stats_by_filename["0002-(EX-10.1)_lost.txt"] == (1, 1, None, None, None)


def test_filing_completes_regardless_of_stream_arrival_order(spark, feed, output):
    def feed_and_get_status(**rows_by_table):
        return collect_sorted_rows(
            feed(job, **rows_by_table), "accession", "n_arrived", "is_complete"
        )

    job = streaming.FilingCompleteness(spark, output)
    accession_04 = format_accession_number(F04)
    accession_09 = format_accession_number(F09)
    assert (
        feed_and_get_status(
            attachments=[
                make_attachment_row(1, F04, "0001-(8-K)_a.htm", "x", hours=-24)
            ]
        )
        == []
    )
    envelope_rows = [
        make_envelope_row(1, filing, make_submission(filing, count=2))
        for filing in (F04, F09)
    ]
    assert feed_and_get_status(
        envelopes=[*envelope_rows, make_envelope_row(1, F05, None)]
    ) == [(accession_04, 1, False), (accession_09, 0, False)]
    late_attachments = [
        make_attachment_row(1, accession_04, "0002-(EX-1)_b.htm", "x", hours=24),
        make_attachment_row(1, F09, "0001-(8-K)_too_late.htm", "x", hours=24.001),
        make_attachment_row(1, F09, "0002-(EX-1)_empty.htm", ""),
        make_attachment_row(1, F09, "unnumbered.htm", "x"),
        make_attachment_row(2, F09, "0002-(EX-1)_other_firm.htm", "x"),
    ]
    with crash_at_commit(f"{output}/status"):
        feed_and_get_status(attachments=late_attachments)
    assert feed_and_get_status() == [(accession_04, 2, True), (accession_09, 0, False)]


def test_batch_reads_only_affected_year_partitions_of_arrival_log(spark, feed, output):
    job = streaming.FilingCompleteness(spark, output)
    feed(
        job,
        envelopes=[
            make_envelope_row(1, filing, make_submission(filing, count=1))
            for filing in (F04, F09)
        ],
    )
    [other_year_file] = Path(output, "arrivals").rglob("bucket=9/part-*")
    # Deliberately corrupt this test file so that reading its partition would fail.
    other_year_file.write_bytes(b"not a table")
    status_df = feed(
        job, attachments=[make_attachment_row(1, F04, "0001-(8-K)_a.htm", "x")]
    )
    assert collect_sorted_rows(status_df, "accession", "is_complete") == [
        (format_accession_number(F04), True),
        (format_accession_number(F09), False),
    ]

"""Tests for ingesting a file tree with headers and read errors, and for downstream jobs. All files are synthetic."""

import hashlib
import io
import logging
from contextlib import contextmanager
from unittest.mock import Mock, patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from clausemill import BuildConfig, build, runner
from clausemill.cli import main
from clausemill.ingest import import_tables, ingest
from clausemill.plans import JOBS
from clausemill.sources import file_tasks, name_file
from clausemill.sources.ingested import read_headers, stored_files
from clausemill.sources.name_file import load_name_file
from clausemill.sources.tables import table_path
from tests.support import (
    make_arrow_table,
    make_matching_sentence,
    configured,
    make_document,
    make_envelope_row,
    read_file_tree,
    make_filing_id,
    format_accession_number,
    get_query_plan,
    collect_sorted_rows,
    get_scanned_columns,
    make_submission,
    write_tables,
)

F04 = make_filing_id(2004)
LOAN = f"Credit Agreement dated as of May 1, 2004. {make_matching_sentence('steel')}".encode()
FILE_NOT_FOUND_ERROR = "FileNotFoundError: No such file or directory"


def make_submission_with_filers(*filers):
    return make_submission(
        F04,
        make_document("8-K", 1, "a.htm", "text"),
        filers=[(*filer, "") for filer in filers],
    ).encode()


def extract_sec_header(content):
    return content.decode().partition("<SEC-HEADER>")[2].partition("</SEC-HEADER>")[0]


# None marks a file that appears in the directory listing but cannot be read.
ARCHIVE_FILES = {
    "1/a.txt": make_submission_with_filers(("9", "PARTNER"), ("0000000001", "ONE INC")),
    "1/b.txt": None,
    f"1/{F04}/0001-(8-K)_form.htm": make_submission_with_filers(("1", "IN A FORM")),
    f"1/{F04}/empty.txt": b"",
    f"1/{F04}/lost.htm": None,
    f"1/{F04}/lost.jpg": None,
    f"1/{F04}/old/deep.txt": b"deep",
    f"2/{F04}/{F04}.txt": make_submission_with_filers(("2", "TWO INC")),
    "3/a.txt": None,
    "3/b.txt": make_submission_with_filers(("3", "NEVER CONSULTED")),
    f"4/{F04}/{F04}.txt": None,
    "5/a.txt": b"<SEC-\xffHEADER>\r\nFILER:\r\tCOMPANY CONFORMED NAME: F\xe9IVE\r\n</SEC-HEADER>",
    "6/a.txt": b"<SEC-HEADER>cut off",
    "7/a.txt": b"<SEC-HEADER></SEC-HEADER>",
    "8/a.txt": make_submission_with_filers(("8", " ")),
    "9/a.txt": make_submission_with_filers(("1", "ONE INC")),
    "tmp/a.txt": make_submission_with_filers(("77", "NO FIRM")),
    **{f"{firm}/{F04}/loan.txt": LOAN for firm in range(1, 11)},
}
EXPECTED_FAILURES = [
    (f"1/{F04}/lost.htm", "1", "exhibit", False, FILE_NOT_FOUND_ERROR),
    (f"1/{F04}/lost.jpg", "1", "not_listed", False, FILE_NOT_FOUND_ERROR),
    ("1/b.txt", "1", "envelope", False, FILE_NOT_FOUND_ERROR),
    ("3/a.txt", "3", "envelope", True, FILE_NOT_FOUND_ERROR),
    (f"4/{F04}/{F04}.txt", "4", "envelope_copy", True, FILE_NOT_FOUND_ERROR),
]
HEADER_JOBS = (
    "header_cik header_name firm_identity envelope_headers envelope_filers download_gaps qc_header_coverage "
    "unreadable_files"
).split()


def write_file_tree(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        if content is None:
            (root / path).symlink_to(root / "nothing")
        else:
            (root / path).write_bytes(content)
    return str(root)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return write_file_tree(tmp_path_factory.mktemp("tree"), ARCHIVE_FILES)


@pytest.fixture(scope="module")
def landed(spark, root, tmp_path_factory):
    """Ingest the file tree and return the table directory and the ingestion result."""
    data_dir = str(tmp_path_factory.mktemp("landed"))
    index_rows = [
        (
            f"data/{firm}/{format_accession_number(F04)}.txt",
            str(firm),
            None,
            "8-K",
            None,
        )
        for firm in (1, 11)
    ]
    pq.write_table(
        make_arrow_table("filing_index", index_rows),
        table_path(data_dir, "filing_index"),
    )
    return data_dir, ingest(spark, root, data_dir)


@pytest.fixture(scope="module")
def plain_dir(spark, landed, tmp_path_factory):
    """Return a directory with the same tables, excluding the columns that `ingest` adds."""
    table_names = ("attachments", "envelopes", "filing_index")
    tables = {
        name: spark.read.parquet(table_path(landed[0], name)) for name in table_names
    }
    rows_by_table = {
        name: collect_sorted_rows(df, *make_arrow_table(name, ()).column_names)
        for name, df in tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("plain"), **rows_by_table)


def test_ingest_stores_exact_bytes_with_role_and_header(landed):
    files = landed[1].files.toArrow()
    assert dict(
        collect_sorted_rows(files, "path", "content")
    ) == ARCHIVE_FILES and files.num_rows == len(ARCHIVE_FILES)
    metadata = {
        path: rest
        for path, *rest in collect_sorted_rows(files, "path", "role", "header")
    }
    assert metadata["1/a.txt"] == [
        "envelope",
        extract_sec_header(ARCHIVE_FILES["1/a.txt"]),
    ]
    assert metadata[f"2/{F04}/{F04}.txt"] == [
        "envelope_copy",
        extract_sec_header(ARCHIVE_FILES[f"2/{F04}/{F04}.txt"]),
    ]
    assert metadata["5/a.txt"] == [
        "envelope",
        "\nFILER:\n\tCOMPANY CONFORMED NAME: FIVE\n",
    ]
    assert (metadata["6/a.txt"], metadata["7/a.txt"]) == (
        ["envelope", None],
        ["envelope", ""],
    )
    assert metadata[f"1/{F04}/0001-(8-K)_form.htm"] == ["main_form", None]
    assert metadata[f"1/{F04}/old/deep.txt"] == ["not_listed", None]


def test_ingest_result_and_unreadable_files_job_report_read_errors(spark, landed):
    data_dir, result = landed
    assert (result.n_firms, result.n_unreadable, result.name_file_error) == (
        10,
        5,
        None,
    )
    assert (
        collect_sorted_rows(result.unreadable)
        == collect_sorted_rows(JOBS["unreadable_files"](spark, data_dir))
        == EXPECTED_FAILURES
    )


def test_extracts_firm_ciks_and_names_from_stored_headers(spark, landed):
    ciks, names = (
        collect_sorted_rows(JOBS[job](spark, landed[0]))
        for job in ("header_cik", "header_name")
    )
    assert ciks == [
        ("1", "1", False),
        ("2", "2", False),
        ("8", "8", False),
        ("9", "1", True),
        ("tmp", "77", True),
    ]
    assert names == [
        ("1", "ONE INC"),
        ("2", "TWO INC"),
        ("5", "FIVE"),
        ("9", "ONE INC"),
        ("tmp", "NO FIRM"),
    ]
    assert collect_sorted_rows(JOBS["qc_header_coverage"](spark, landed[0])) == [
        ("1", "1/a.txt", "ok", None),
        ("10", None, "no_envelope", None),
        ("2", f"2/{F04}/{F04}.txt", "ok", None),
        ("3", "3/a.txt", "unreadable", FILE_NOT_FOUND_ERROR),
        ("4", f"4/{F04}/{F04}.txt", "unreadable", FILE_NOT_FOUND_ERROR),
        ("5", "5/a.txt", "no_key", None),
        ("6", "6/a.txt", "no_header", None),
        ("7", "7/a.txt", "no_filer", None),
        ("8", "8/a.txt", "no_name", None),
        ("9", "9/a.txt", "other_firm", None),
    ]


@pytest.mark.parametrize("name", HEADER_JOBS)
def test_header_jobs_prune_ingested_content_and_match_plain_table_results(
    spark, landed, plain_dir, name
):
    ingested_df = JOBS[name](spark, landed[0])
    plain_df = JOBS[name](spark, plain_dir)
    assert get_scanned_columns(get_query_plan(ingested_df)).isdisjoint(
        {"raw", "original", "content"}
    )
    assert "raw" in get_scanned_columns(get_query_plan(plain_df))
    assert (
        collect_sorted_rows(ingested_df.drop("error"))
        == collect_sorted_rows(plain_df.drop("error"))
        != []
    )


def test_read_headers_handles_mixed_plain_and_ingested_schemas(spark, landed, tmp_path):
    spark.read.parquet(table_path(landed[0], "envelopes")).write.parquet(
        str(tmp_path), "append"
    )
    plain_row = make_envelope_row(11, F04, "<SEC-HEADER>new</SEC-HEADER>")
    pq.write_table(make_arrow_table("envelopes", [plain_row]), tmp_path / "zz.parquet")
    headers = dict(
        collect_sorted_rows(read_headers(spark, str(tmp_path)), "path", "header")
    )
    assert (headers[plain_row[0]], headers["1/a.txt"]) == (
        "new",
        extract_sec_header(ARCHIVE_FILES["1/a.txt"]),
    )


@pytest.mark.parametrize("source", ["tree", "tables"])
def test_build_reports_read_errors_for_selected_envelopes(
    spark, root, landed, tmp_path, caplog, source
):
    tables_config = BuildConfig.for_tables(
        landed[0], str(tmp_path), header_identity=True
    )
    with patch.object(runner, "identify", wraps=runner.identify) as mock_identify:
        result = build(
            spark,
            (
                tables_config
                if source == "tables"
                else BuildConfig(root, str(tmp_path), envelopes=root)
            ),
        )
    assert "raw" not in get_scanned_columns(
        get_query_plan(mock_identify.call_args.args[1])
    )
    named_rows = [
        row
        for row in collect_sorted_rows(
            result.dataset, "folder_cik", "firm_id", "firm_name"
        )
        if row[2] != "unknown"
    ]
    assert named_rows == [
        ("1", "1", "ONE INC"),
        ("2", "2", "TWO INC"),
        ("5", "5", "FIVE"),
        ("9", "1", "ONE INC"),
    ]
    assert collect_sorted_rows(result.unreadable_envelopes) == [
        ("3/a.txt", "3", FILE_NOT_FOUND_ERROR),
        (f"4/{F04}/{F04}.txt", "4", FILE_NOT_FOUND_ERROR),
    ]
    failed_keys = [
        ("1", F04, "lost.htm"),
        ("3", None, "a.txt"),
        ("4", F04, f"{F04}.txt"),
    ]
    assert collect_sorted_rows(result.failure_report()) == [
        (*key, FILE_NOT_FOUND_ERROR, 3, 10) for key in failed_keys
    ]
    assert "2 submissions that would identify a firm could not be read" in caplog.text
    assert f"3/a.txt: {FILE_NOT_FOUND_ERROR}" in caplog.text


@pytest.mark.parametrize(
    ("opening", "is_cut"),
    [
        (b"<A>header</A>", True),
        (b"<A>" + b"x" * (2**14 - 5) + b"</A>", True),
        (b"</A>" + b"x" * 100_000 + b"<A>" + b"x" * 100_000 + b"</A>", True),
        (b"</A><A>never closed", False),
    ],
    ids=["short", "tag across two reads", "stray closing tag", "unclosed"],
)
def test_read_files_stops_after_header(opening, is_cut):
    content = opening + b"document " * 200_000
    mock_filesystem = Mock(open_input_file=lambda _: io.BytesIO(content))
    with patch.object(file_tasks, "open_folder", return_value=(mock_filesystem, "")):
        [batch] = file_tasks.read_files(
            "", [pa.record_batch({"path": ["a"]})], until=(b"<A>", b"</A>")
        )
    bytes_read = batch["content"][0].as_py()
    assert (
        content.startswith(bytes_read)
        and (len(opening) <= len(bytes_read) <= 2 * len(opening) + 2**14) == is_cut
    )
    assert is_cut or bytes_read == content


def test_rerun_overwrites_tables_unless_root_is_invalid_or_names_are_missing(
    spark, root, tmp_path, caplog
):
    tables_dir = tmp_path / "tables"
    report_path = str(tmp_path / "report")
    main(
        ["ingest", root, str(tables_dir), "--listed-only", "--unreadable", report_path]
    )
    assert collect_sorted_rows(spark.read.parquet(report_path)) == [
        row for row in EXPECTED_FAILURES if row[2] != "not_listed"
    ]
    assert (
        "4 files could not be read" in caplog.text
        and f"1/b.txt: {FILE_NOT_FOUND_ERROR}" in caplog.text
    )
    files_before = read_file_tree(tables_dir)

    with pytest.raises(FileNotFoundError):
        ingest(spark, str(tmp_path / "missing"), str(tables_dir))
    with pytest.raises(ValueError, match="Names are required, but .* does not exist"):
        ingest(
            spark,
            root,
            str(tables_dir),
            str(tmp_path / "missing.csv"),
            requires_names=True,
        )
    with pytest.raises(ValueError, match="overlaps"):
        ingest(spark, str(tmp_path), str(tables_dir))
    assert (
        collect_sorted_rows(
            ingest(
                spark,
                write_file_tree(tmp_path / "no firms", {"tmp/a.txt": b""}),
                str(tables_dir),
            ).inventory()
        )
        == []
    )
    assert read_file_tree(tables_dir) == files_before

    caplog.set_level(logging.INFO, "clausemill")
    rerun_result = ingest(
        spark,
        write_file_tree(tmp_path / "smaller", {"1/a.txt": b"a\r\n"}),
        str(tables_dir),
    )
    checksum = hashlib.md5(b"a\r\n").hexdigest()
    assert collect_sorted_rows(rerun_result.inventory()) == [
        ("1/a.txt", "1", "envelope", 3, checksum, None, None)
    ]
    assert "0 files could not be read" in caplog.text


@contextmanager
def cancelled_jobs(spark):
    spark.sparkContext.setJobGroup("doomed", "jobs that are cancelled as they start")
    spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs("doomed")
    try:
        yield
    finally:
        spark.sparkContext._jsc.clearJobGroup()


@pytest.mark.parametrize("name", ["names.csv", "names.parquet"])
def test_cancelled_name_file_read_fails_build_and_preserves_output(
    spark, landed, tmp_path, name
):
    def load_while_cancelled(*args):
        with cancelled_jobs(spark):
            return load_name_file(*args)

    (tmp_path / "names.csv").write_text("CIK,COMPANY_NAME\n1,ONE\n")
    pq.write_table(
        pa.table({"CIK": ["1"], "COMPANY_NAME": ["ONE"]}), tmp_path / "names.parquet"
    )
    config = BuildConfig(
        table_path(landed[0], "attachments"),
        str(tmp_path / "out"),
        str(tmp_path / name),
    )
    assert collect_sorted_rows(build(spark, config).dataset, "firm_id", "firm_name")[
        0
    ] == ("1", "ONE")
    files_before = read_file_tree(tmp_path / "out")
    with patch.object(runner, "load_name_file", load_while_cancelled), pytest.raises(
        Py4JJavaError, match="CANCELLED"
    ):
        build(spark, config)
    assert read_file_tree(tmp_path / "out") == files_before


@pytest.mark.parametrize(
    ("name", "content", "cause"),
    [
        ("names.parquet", b"\x00\xff not a table", "not a Parquet file"),
        ("names.csv.gz", b"\x1f\x8b not compressed", "Exception"),
        ("names.csv", b"CIK,TICKER\n1,ONE\n", "COMPANY_NAME"),
    ],
    ids=["corrupt table", "corrupt archive", "missing column"],
)
def test_invalid_name_file_reports_error_and_raises_only_if_names_required(
    spark, tmp_path, name, content, cause
):
    # These synthetic files are deliberately corrupt.
    (tmp_path / name).write_bytes(content)
    result = load_name_file(spark, str(tmp_path / name))
    assert collect_sorted_rows(result.lines) == [] and cause in result.error
    with pytest.raises(ValueError, match=f"Names are required, but .*{cause}"):
        build(
            spark,
            BuildConfig(
                "never opened",
                str(tmp_path / "out"),
                str(tmp_path / name),
                requires_names=True,
            ),
        )


@pytest.mark.parametrize(
    ("message", "cause"),
    [
        (
            "Job aborted due to stage failure: ExecutorLostFailure",
            "java.lang.RuntimeException",
        ),
        ("[TASK_WRITE_FAILED] No space left on device", "java.io.IOException"),
        (
            "[FAILED_READ_FILE.NO_HINT] Encountered error while reading file",
            "java.net.SocketTimeoutException",
        ),
        (
            "[FAILED_READ_FILE.NO_HINT] Encountered error while reading file",
            "java.lang.OutOfMemoryError",
        ),
    ],
)
def test_load_name_file_propagates_cluster_failures(spark, tmp_path, message, cause):
    error = Py4JJavaError(
        "",
        spark._jvm.org.apache.spark.SparkException(
            message, getattr(spark._jvm, cause)()
        ),
    )
    with patch.object(name_file, "_read_lines", side_effect=error), pytest.raises(
        Py4JJavaError
    ):
        load_name_file(spark, str(tmp_path))


def test_imported_tables_identify_firms_without_reading_documents(
    spark, plain_dir, tmp_path
):
    imported_dir = str(tmp_path / "adopted")
    JOBS["ingest_tables"](spark, plain_dir, output=imported_dir)
    for name in ("header_cik", "header_name", "download_gaps"):
        assert collect_sorted_rows(
            JOBS[name](spark, imported_dir)
        ) == collect_sorted_rows(JOBS[name](spark, plain_dir))
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "raw:string" in get_query_plan(JOBS["header_name"](spark, plain_dir))
        assert "raw:string" not in get_query_plan(
            JOBS["header_name"](spark, imported_dir)
        )


def test_import_tables_preserves_ingested_bytes_and_read_errors(
    spark, landed, tmp_path
):
    tables = import_tables(spark, landed[0], str(tmp_path))
    assert collect_sorted_rows(
        stored_files(tables["attachments"], tables["envelopes"])
    ) == collect_sorted_rows(landed[1].files)


def test_import_tables_rejects_overlapping_or_missing_source(
    spark, plain_dir, tmp_path
):
    with pytest.raises(ValueError, match="overlaps"):
        import_tables(spark, plain_dir, plain_dir)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        import_tables(spark, str(tmp_path / "missing"), str(tmp_path / "adopted"))
    assert list(tmp_path.iterdir()) == []

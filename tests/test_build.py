"""Tests for the end-to-end build and its sources and sinks."""

import csv
import io
from unittest.mock import Mock, patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clausemill import BuildConfig, FilingSelection, build, extract_records
from clausemill.cli import main
from clausemill.functions.identifiers import FILE_KEY
from clausemill.ingest import ingest
from clausemill.operators.dataset import DATASET_SCHEMA
from clausemill.operators.firms import select_folder_envelopes
from clausemill.plans import JOBS, datasets, documents, firms, submissions
from clausemill.runner import read_envelopes, read_picked_headers
from clausemill.sources import file_tasks, tree
from clausemill.sources.delivery import HEADINGS, read_csv, write_csv
from clausemill.sources.tables import SCHEMAS, constant_table, read_table, write_table
from tests import awkward_archive
from tests.support import (
    BASE_TIMESTAMP,
    DATA_DIR_FIXTURES,
    SqlResults,
    assert_same_table,
    make_matching_sentence,
    configured,
    make_document,
    make_envelope_row,
    read_file_tree,
    make_filing_id,
    format_accession_number,
    write_archive,
    make_loan_attachment_row,
    collect_sorted_rows,
    read_table_rows,
    make_submission,
)

F04 = make_filing_id(2004)
CSV_HEADER = (",".join(HEADINGS.values()) + "\r\n").encode("utf-8-sig")


@pytest.fixture(scope="module")
def awkward_files(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("files")
    with open(base_dir / "names.csv", "w", newline="", encoding="utf-8-sig") as file:
        rows = [
            (cik, name)
            for _, cik, name, _ in sorted(awkward_archive.TABLES["firm_map"])
        ]
        csv.writer(file).writerows([("CIK", "COMPANY_NAME"), *rows])
    root = write_archive(
        base_dir / "my archive 100%",
        awkward_archive.ATTACHMENTS,
        awkward_archive.ENVELOPES,
    )
    return root, str(base_dir / "names.csv")


def test_build_from_directory_tree_matches_sql_reference(
    spark, awkward_files, awkward_dir, tmp_path
):
    root, name_file = awkward_files
    result = build(
        spark,
        BuildConfig(
            root, str(tmp_path / "new" / "out"), name_file, output_format="csv"
        ),
    )
    sql_results = SqlResults(awkward_dir)
    assert_same_table(result.dataset.toArrow(), sql_results["firm_contract_sentences"])
    assert [(result.n_firms, result.n_rows)] == collect_sorted_rows(
        sql_results["run_totals"], "n_firms", "n_rows"
    )


def test_build_identifies_firms_from_submission_headers(
    spark, awkward_files, awkward_dir, tmp_path
):
    root, name_file = awkward_files
    result = build(
        spark, BuildConfig(root, str(tmp_path / "out"), name_file, envelopes=root)
    )
    assert_same_table(
        result.dataset.toArrow(), SqlResults(awkward_dir)["header_identity_dataset"]
    )


def test_ingest_preserves_every_file_byte_for_byte(
    spark, awkward_files, awkward_dir, tmp_path
):
    ingest(spark, awkward_files[0], str(tmp_path), awkward_files[1])
    ingested = collect_sorted_rows(
        read_table(spark, str(tmp_path), "attachments").drop("fetched_at")
    )
    envelopes = sorted(
        row[:3] for row in awkward_archive.ENVELOPES if row[2] is not None
    )
    nested_envelopes = [
        (*path.split("/"), raw.encode())
        for path, _, raw in envelopes
        if path.count("/") == 2
    ]
    assert ingested == sorted(
        [row[:4] for row in awkward_archive.ATTACHMENTS if row[3] is not None]
        + nested_envelopes
    )
    expected_paths = sorted(
        [row[:1] for row in envelopes]
        + [(f"10/{F04}/{format_accession_number(F04)}.txt",)]
    )
    assert (
        collect_sorted_rows(read_table(spark, str(tmp_path), "envelopes"), "path")
        == expected_paths
    )
    assert_same_table(
        firms.load_firm_map(spark, str(tmp_path)).toArrow(),
        SqlResults(awkward_dir)["load_firm_map"],
    )


def test_file_deleted_after_listing_has_null_content(spark, tmp_path):
    root = write_archive(
        tmp_path, [("1", F04, "gone.txt", b"a"), ("1", F04, "here.txt", b"b")]
    )
    files_df = tree.read_tree(spark, root)
    (tmp_path / "1" / F04 / "gone.txt").unlink()
    assert collect_sorted_rows(files_df, "file_name", "content") == [
        ("gone.txt", None),
        ("here.txt", b"b"),
    ]


def test_build_reports_unreadable_exhibits(spark, tmp_path, caplog):
    root = write_archive(
        tmp_path / "archive",
        [
            make_loan_attachment_row(1, F04, "a.txt", make_matching_sentence("steel")),
            ("1", F04, "empty.txt", b""),
        ],
    )
    assert build(spark, BuildConfig(root, str(tmp_path / "out"))).n_unreadable == 0
    for name in ("lost.htm", "lost.jpg"):
        (tmp_path / "archive" / "1" / F04 / name).symlink_to(tmp_path / "nothing")
    main(
        ["build", root, str(tmp_path / "out"), "--unreadable", str(tmp_path / "report")]
    )
    [(*key, error, n_unreadable, n_rows)] = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report"))
    )
    assert (key, n_unreadable, n_rows) == (["1", F04, "lost.htm"], 1, 1)
    assert (
        "FileNotFoundError" in error and "1 exhibits could not be read" in caplog.text
    )


def test_throttled_read_is_retried_with_backoff():
    side_effects = [OSError("slow down")] * 2 + [io.BytesIO(b"a")] + [OSError("no")] * 4
    mock_fs = Mock(open_input_file=Mock(side_effect=side_effects))
    with patch.object(
        file_tasks, "open_folder", return_value=(mock_fs, "")
    ), patch.object(file_tasks, "time") as mock_time:
        [batch] = file_tasks.read_files(
            "", [pa.record_batch({"path": ["first", "second"]})]
        )
    assert collect_sorted_rows(pa.table(batch)) == [
        ("first", b"a", None),
        ("second", None, "OSError: no"),
    ]
    assert [call.args[0] for call in mock_time.sleep.call_args_list] == [
        0.2,
        1,
        0.2,
        1,
        4,
    ]


def test_open_folder_raises_on_unmounted_directory(tmp_path):
    with pytest.raises(FileNotFoundError, match="mount"):
        file_tasks.open_folder(f"file:{tmp_path}/unmounted")


def test_reads_only_one_envelope_per_firm(spark, awkward_files):
    headers_df = read_picked_headers(spark, awkward_files[0])
    envelopes_df = read_envelopes(spark, awkward_files[0])
    assert collect_sorted_rows(headers_df, "folder_cik", "path") == collect_sorted_rows(
        select_folder_envelopes(envelopes_df)
    )
    assert (
        spark.read.parquet(*headers_df.inputFiles()).count()
        == headers_df.count()
        < envelopes_df.count()
    )


def test_rejects_output_path_overlapping_input(spark, tmp_path):
    attachments_df = constant_table(
        spark,
        [make_loan_attachment_row(1, F04, "a.txt", make_matching_sentence("steel"))],
        SCHEMAS["attachments"],
    )
    for name in ("attachments.parquet", "year=2004/mine.parquet"):
        attachments_df.write.parquet(str(tmp_path / name))
    (tmp_path / "link").symlink_to(tmp_path / "year=2004")
    files_before = read_file_tree(tmp_path)
    for output in (
        "year=2004/mine.parquet/",
        "year=2004",
        "year=2004/mine.parquet/out",
        "link/mine.parquet",
    ):
        with pytest.raises(ValueError, match="overlaps"):
            build(
                spark,
                BuildConfig(
                    f"{tmp_path}/year=2004/mine.parquet", f"{tmp_path}/{output}"
                ),
            )
    with pytest.raises(ValueError, match="input table"):
        documents.load_documents(
            spark, str(tmp_path), output=str(tmp_path / "attachments.parquet")
        )
    assert read_file_tree(tmp_path) == files_before


def test_build_overwrites_output_unless_archive_is_missing_or_has_no_firms(
    spark, tmp_path
):
    def run_build(archive_name):
        return build(
            spark,
            BuildConfig(
                str(tmp_path / archive_name), str(tmp_path / "out"), output_format="csv"
            ),
        )

    write_archive(
        tmp_path / "full",
        [make_loan_attachment_row(1, F04, "a.txt", make_matching_sentence("steel"))],
    )
    write_archive(
        tmp_path / "no firms",
        [make_loan_attachment_row("tmp", F04, "a.txt", make_matching_sentence("tin"))],
    )
    (tmp_path / "no rows" / "7").mkdir(parents=True)
    assert collect_sorted_rows(run_build("full").dataset) == [
        ("1", "unknown", f"{F04}_a.txt", "May 1, 2004", make_matching_sentence("steel"))
    ]
    files_before = read_file_tree(tmp_path / "out")

    with pytest.raises(FileNotFoundError):
        run_build("missing")
    assert run_build("no firms").n_firms == 0
    assert read_file_tree(tmp_path / "out") == files_before

    assert run_build("no rows").n_firms == 1
    assert [part.read_bytes() for part in (tmp_path / "out").glob("part-*")] == [
        CSV_HEADER
    ]


EDGE_CASE_VALUES = [
    "a\nb",
    "a\rb",
    "a\r\nb",
    "",
    " x ",
    'q"q',
    '"q"',
    "a,b",
    "\x00",
    "#c",
    "b\\",
    '\\"',
    '"',
    "007",
    "é供",
]


def test_single_file_csv_matches_stdlib_writer(spark, tmp_path):
    rows = [(value,) * 5 for value in EDGE_CASE_VALUES]
    target = tmp_path / "new" / "dataset.csv"
    for _ in range(2):
        write_csv(
            constant_table(spark, rows, DATASET_SCHEMA).coalesce(1),
            str(target),
            single_file=True,
        )
    expected = io.StringIO()
    csv.writer(expected).writerows(rows)
    assert read_file_tree(target.parent) == {
        target.name: CSV_HEADER + expected.getvalue().encode()
    }
    assert collect_sorted_rows(read_csv(spark, str(target))) == sorted(rows)


def test_every_part_file_has_bom_and_header(spark, tmp_path):
    df = constant_table(
        spark, [(value,) * 5 for value in EDGE_CASE_VALUES], DATASET_SCHEMA
    )
    empty_first_partition_df = df.repartition(4).filter("spark_partition_id() > 0")
    write_csv(empty_first_partition_df, str(tmp_path))
    parts = [part.read_bytes() for part in tmp_path.glob("part-*")]
    assert [
        (part.startswith(CSV_HEADER), part.count(CSV_HEADER)) for part in parts
    ] == [(True, 1)] * 4
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == collect_sorted_rows(
        empty_first_partition_df
    )


def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("mine")
    empty_df = constant_table(spark, [], DATASET_SCHEMA)
    for writer in (write_table, write_csv):
        for target in (tmp_path, tmp_path / "thesis.txt"):
            with pytest.raises(FileExistsError):
                writer(empty_df, str(target))
    with pytest.raises(FileExistsError):
        write_csv(empty_df, str(tmp_path), single_file=True)
    assert read_file_tree(tmp_path) == {"thesis.txt": b"mine"}


@pytest.mark.parametrize("other", ['THE "OTHER"', "TWO\nLINES"])
def test_load_firm_map_preserves_row_order_and_leading_zeros(spark, tmp_path, other):
    rows = [("007", "Z, FIRST"), ("7", other), *(("007", f"A {n}") for n in range(500))]
    with open(tmp_path / "names.csv", "w", newline="") as file:
        csv.writer(file).writerows([("CIK", "COMPANY_NAME"), *rows])
    pq.write_table(
        pa.table(list(zip(*rows, strict=True)), ["CIK", "COMPANY_NAME"]),
        tmp_path / "names.parquet",
    )
    for name in ("names.csv", "names.parquet"):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            lookup_df = firms.load_firm_map(spark, "", name_file=str(tmp_path / name))
            assert collect_sorted_rows(lookup_df) == [
                ("007", "Z, FIRST", 501),
                ("7", other, 1),
            ]


@pytest.mark.parametrize(
    "name",
    ["missing.csv", "missing.parquet", "broken.parquet", "broken.csv", "empty.csv"],
)
def test_missing_or_invalid_name_file_returns_empty_lookup(spark, tmp_path, name):
    # Deliberately corrupt synthetic files.
    for corrupt_file in ("broken.parquet", "broken.csv"):
        (tmp_path / corrupt_file).write_bytes(b"\x00\xff not a table")
    (tmp_path / "empty.csv").touch()
    assert (
        collect_sorted_rows(
            firms.load_firm_map(spark, "", name_file=str(tmp_path / name))
        )
        == []
    )


def test_partially_corrupt_name_file_warns_and_returns_empty_lookup(
    spark, tmp_path, caplog
):
    names_dir = tmp_path / "names.parquet"
    names_dir.mkdir()
    for part in range(3):
        pq.write_table(
            pa.table({"CIK": ["7"], "LABEL": [f"NAME {part}"]}),
            names_dir / f"part-{part}.parquet",
        )
    assert collect_sorted_rows(
        firms.load_firm_map(spark, "", name_file=str(names_dir), name_column="LABEL")
    ) == [("7", "NAME 0", 3)]
    # Deliberately corrupt one of the synthetic part files.
    (names_dir / "part-1.parquet").write_bytes(b"\x00\xff not a table")
    assert (
        collect_sorted_rows(
            firms.load_firm_map(
                spark, "", name_file=str(names_dir), name_column="LABEL"
            )
        )
        == []
    )
    assert "Going on without names" in caplog.text


def test_unpack_preserves_rejects_from_previous_quarter(spark, tables, tmp_path):
    for quarter, filing_date, document in [
        (1, "20040331", make_document("EX-1", 1, "", "x")),
        (2, "20040401", ""),
    ]:
        data_dir = tables(
            envelopes=[
                (
                    f"1/{quarter}.txt",
                    "1",
                    make_submission(F04, document, filed=filing_date),
                    BASE_TIMESTAMP,
                )
            ]
        )
        selection = FilingSelection.quarter(2004, quarter)
        submissions.unpack_submissions(
            spark, data_dir, output=str(tmp_path), selection=selection
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "rejects"))) == [
        ("1/1.txt", 1, "no_original_name", "8-K_from_2004-01-01_to_2004-03-31"),
        ("1/2.txt", None, "no_documents", "8-K_from_2004-04-01_to_2004-06-30"),
    ]


def test_unpack_is_isolated_per_quarter_and_idempotent(spark, tables, tmp_path):
    q1_filing = make_filing_id(2004, 1)
    q2_filing = make_filing_id(2004, 2)
    data_dir = tables(
        envelopes=[
            make_envelope_row(
                1,
                q1_filing,
                make_submission(
                    q1_filing,
                    make_document("EX-10.1", 2, "a.gz", "é", "A B/C"),
                    filed="20040331",
                ),
            ),
            make_envelope_row(
                1,
                q2_filing,
                make_submission(
                    q2_filing, make_document("EX-4", 1, "b.txt", "b"), filed="20040401"
                ),
            ),
        ]
    )
    expected = {
        f"1/{q1_filing}/0002-(EX-10.1)_A_B_C_a.gz": "é".encode(),
        f"1/{q2_filing}/0001-(EX-4)_b.txt": b"b",
    }
    for quarter, n_files in [(1, 1), (2, 2), (1, 2)]:
        selection = FilingSelection.quarter(2004, quarter)
        unpacked_df = submissions.unpack_submissions(
            spark, data_dir, output=str(tmp_path), selection=selection
        )
        assert collect_sorted_rows(unpacked_df, "filing_quarter") == [
            (f"2004Q{quarter}",)
        ]
        assert read_file_tree(tmp_path / "tree") == dict(
            list(expected.items())[:n_files]
        )


def test_unpack_reports_rejects_and_prevents_path_traversal(spark, tables, tmp_path):
    valid_doc, unnamed_doc, long_name_doc = (
        make_document("EX-1", 1, name, "x") for name in ("a.txt", "", "n" * 300)
    )
    # Synthetic accession number that attempts path traversal.
    traversal_submission = make_submission(F04, valid_doc).replace(
        "0000000001-04-000001", "../../outside"
    )
    raw_submissions = [
        make_submission(F04, valid_doc, unnamed_doc, long_name_doc),
        traversal_submission,
        None,
        "error page",
    ]
    data_dir = tables(
        envelopes=[
            (f"1/{n}.txt", "1", raw, BASE_TIMESTAMP)
            for n, raw in enumerate(raw_submissions)
        ]
    )
    submissions.unpack_submissions(spark, data_dir, output=str(tmp_path))
    assert [path for path in read_file_tree(tmp_path) if "rejects" not in path] == [
        f"tree/1/{F04}/0001-(EX-1)_a.txt"
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejects")), "path", "position", "defect"
    ) == [
        ("1/0.txt", 2, "no_original_name"),
        ("1/0.txt", 3, "unsafe_path"),
        ("1/1.txt", 1, "unsafe_path"),
        ("1/2.txt", None, "unreadable"),
        ("1/3.txt", None, "no_header"),
    ]


@pytest.mark.parametrize("source", DATA_DIR_FIXTURES)
def test_dataset_from_submissions_matches_dataset_from_unpacked_files(
    spark, tables, request, source
):
    data_dir = request.getfixturevalue(source)
    unpacked_rows = collect_sorted_rows(
        SqlResults(data_dir)["unpacked_files"],
        "folder_cik",
        "filing_id",
        "file_name",
        "content",
    )
    archive_dir = tables(
        attachments=[(*row, BASE_TIMESTAMP) for row in unpacked_rows],
        firm_map=read_table_rows(data_dir, "firm_map"),
    )
    expected = SqlResults(archive_dir)["firm_contract_sentences"]
    assert_same_table(
        datasets.submissions_to_dataset(spark, data_dir).toArrow(), expected
    )


def test_extract_records_accepts_loaded_documents(spark, awkward_dir):
    records_df = extract_records(documents.load_documents(spark, awkward_dir))
    assert_same_table(
        records_df.toArrow(), SqlResults(awkward_dir)["contract_sentences"]
    )


def test_documented_dataset_writes_audit_tables(spark, awkward_dir, tmp_path):
    datasets.documented_dataset(spark, awkward_dir, output=str(tmp_path))
    log_df, garbled_df, unnamed_firms_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("log", "garbled", "unnamed_firms")
    )
    assert collect_sorted_rows(log_df, *FILE_KEY) == collect_sorted_rows(
        SqlResults(awkward_dir)["exhibit_texts"], *FILE_KEY
    )
    assert collect_sorted_rows(garbled_df, "file_name") == [
        ("0003-(EX-10.2)_scan.txt",)
    ]
    assert collect_sorted_rows(unnamed_firms_df) == [
        ("0010",),
        ("20",),
        ("30",),
        ("50",),
        ("60",),
    ]


def test_garbled_files_and_invalid_firm_map_rows_are_quarantined(
    spark, awkward_dir, tmp_path
):
    documents.quarantine_garbled(spark, awkward_dir, output=str(tmp_path / "files"))
    expected_garbled = [
        (row[2], row[3]) for row in awkward_archive.ATTACHMENTS if "scan" in row[2]
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "files" / "is_garbled=true")),
            "file_name",
            "content",
        )
        == expected_garbled
    )

    firms.clean_firm_map(spark, awkward_dir, output=str(tmp_path / "names"))
    reject_reasons = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "names" / "rejects")), "line_no", "reason"
        )
    )
    assert reject_reasons == {
        2: "missing_name",
        6: "missing_cik",
        8: "invalid_cik",
        9: "invalid_cik",
        10: "missing_cik",
    }


def test_save_credit_agreements_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        documents.save_credit_agreements(spark, awkward_dir, output=str(tmp_path))
    )
    assert (
        collect_sorted_rows(
            documents.save_credit_agreements(spark, awkward_dir, output=str(tmp_path))
        )
        == first_run_rows
    )


def test_cli_builds_with_rules_file(spark, tmp_path):
    root = write_archive(
        tmp_path / "archive",
        [make_loan_attachment_row(1, F04, "a.txt", "Acme Inc. has a supply chain.")],
    )
    (tmp_path / "rules.toml").write_text("min_length = 5\nsplitter = 'literal'\n")
    main(
        [
            "build",
            root,
            str(tmp_path / "out.csv"),
            "--format",
            "single-csv",
            "--rules",
            str(tmp_path / "rules.toml"),
        ]
    )
    expected = f'1,unknown,{F04}_a.txt,"May 1, 2004",has a supply chain.\r\n'
    assert (tmp_path / "out.csv").read_bytes() == CSV_HEADER + expected.encode()


def test_cli_fails_fast_on_invalid_regex(spark, tmp_path, capsys):
    (tmp_path / "rules.toml").write_text("[noise]\nbroken = '(unclosed'\n")
    with pytest.raises(SystemExit):
        main(
            [
                "build",
                "no archive",
                "no output",
                "--rules",
                str(tmp_path / "rules.toml"),
            ]
        )
    assert "(unclosed" in capsys.readouterr().err


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(
        [
            "run",
            "select_filings",
            awkward_dir,
            "--quarter",
            "2009Q3",
            "--forms",
            "8-K/A",
            "--save",
            str(tmp_path),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "cik", "filing_id"
    ) == [("10", awkward_archive.F09)]
    with pytest.raises(SystemExit):
        main(["run", "scan_firms", awkward_dir, "--output", str(tmp_path)])
    assert "takes no output" in capsys.readouterr().err

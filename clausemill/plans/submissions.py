"""Jobs that select, validate and unpack downloads using full submission files and the filing index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clausemill.functions.identifiers import FILE_KEY
from clausemill.operators import downloads, submissions
from clausemill.operators.submissions import ALL_8K_FILINGS, FilingSelection
from clausemill.plans.inputs import read_headers
from clausemill.sources.tables import read_corpus, read_table
from clausemill.sources.workspace import scratch_path
from clausemill.unpack import unpack

FIRST_QUARTER = FilingSelection.quarter(2004, 1)
EVERY_8K = FilingSelection(start=None)


def envelope_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the accession, form type, document count and filing date from each submission header.

    Returns one row per file. Missing or malformed fields are null.
    """
    return submissions.with_header(read_headers(spark, data_dir)).select(
        "path",
        "folder_cik",
        "has_header",
        "accession",
        "form_type",
        "document_count",
        "filed_date",
        "n_filers",
    )


def envelope_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per submission and filer, numbered in header order.

    `cik` has no leading zeros, and `sic_code` is the four-digit industry code.
    """
    filers_df = submissions.explode_filers(read_headers(spark, data_dir))
    return filers_df.select("path", "filer_no", "cik", "company_name", "sic_code")


def explode_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each submission file into one row per document, with its `position`, tags and `body`.

    A document truncated before its closing tag is dropped; the preceding documents are kept.
    """
    return submissions.explode_documents(
        read_corpus(spark, data_dir, "envelopes")
    ).select(
        "path",
        "position",
        "folder_cik",
        "doc_type",
        "sequence",
        "original_name",
        "description",
        "body",
    )


def unpack_submissions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    selection: FilingSelection = ALL_8K_FILINGS,
) -> DataFrame:
    """Write the documents of the selected submissions as files, in the directory layout the build expects.

    Files are written to `<output>/tree`, and unpacking failures are recorded in the table `<output>/rejects`.
    Returns one row per written file, with its quarter, size and checksum.
    """
    output = output or scratch_path(spark, "unpacked")
    manifest_df = unpack(
        read_corpus(spark, data_dir, "envelopes"),
        f"{output}/tree",
        f"{output}/rejects",
        selection,
    )
    return manifest_df.select(*FILE_KEY, "filing_quarter", "n_bytes", "content_md5")


def select_filings(
    spark: SparkSession, data_dir: str, *, selection: FilingSelection = FIRST_QUARTER
) -> DataFrame:
    """Build the download list: index entries for the selected forms and dates, deduplicated by filer and file.

    Defaults to 8-K filings from the first quarter of 2004. Duplicate entries resolve to the earliest date within
    the range.
    """
    return downloads.build_download_list(
        read_table(spark, data_dir, "filing_index"), selection
    )


def download_gaps(
    spark: SparkSession, data_dir: str, *, selection: FilingSelection = EVERY_8K
) -> DataFrame:
    """Return indexed filings that have no files in the archive.

    `status` is 'not_unpacked' if the submission file exists, and 'not_downloaded' otherwise.
    """
    index_df = read_table(spark, data_dir, "filing_index")
    files_df = read_table(spark, data_dir, "attachments")
    envelopes_df = read_headers(spark, data_dir)
    return downloads.find_missing_filings(index_df, files_df, envelopes_df, selection)


def reconcile_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each submission's document counts across its header, its body and the archive.

    `status` is the first failed check: 'bad_header', 'count_mismatch', 'not_unpacked', 'files_missing' or
    'extra_files'. It is 'ok' if all checks pass.
    """
    return downloads.reconcile(
        read_table(spark, data_dir, "envelopes"),
        read_table(spark, data_dir, "attachments"),
    )

"""Plan and reconcile downloads against the filing index, and select the latest version of each file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    isnull,
    lit,
    max_by,
    size,
    struct,
)

from clausemill.functions import identifiers as ids
from clausemill.functions.envelopes import document_blocks
from clausemill.functions.expressions import first_true
from clausemill.functions.identifiers import FILE_KEY
from clausemill.operators.relational import lookup
from clausemill.operators.submissions import (
    FilingSelection,
    get_error_column,
    with_header,
)


def build_download_list(index: DataFrame, selection: FilingSelection) -> DataFrame:
    """Return the selected index entries, deduplicated by filer and file, with the earliest selected filing date."""
    selected = index.filter(selection.includes("form_type", "date_filed"))
    accession = ids.accession_in_path("file_path")
    return (
        selected.groupBy("cik", "file_path")
        .agg(F.min("date_filed").alias("date_filed"))
        .select(
            "cik",
            "file_path",
            accession.alias("accession"),
            _filing_id_from_path("file_path"),
            "date_filed",
        )
    )


def find_missing_filings(
    index: DataFrame, files: DataFrame, envelopes: DataFrame, selection: FilingSelection
) -> DataFrame:
    """Return selected filings missing from the archive: 'not_unpacked' with a valid envelope, else 'not_downloaded'."""
    selected = index.filter(selection.includes("form_type", "date_filed"))
    expected = selected.groupBy("cik", _filing_id_from_path("file_path")).agg(
        F.min("date_filed").alias("date_filed")
    )
    join_keys = ["cik", "filing_id"]
    cik = col("folder_cik").alias("cik")
    unpacked = files.select(
        cik, ids.strip_hyphens("filing_id").alias("filing_id")
    ).distinct()
    downloaded = (
        envelopes.filter(get_error_column(envelopes).isNull())
        .select(cik, _filing_id_from_path("path"))
        .distinct()
    )
    return (
        expected.join(unpacked, join_keys, "left_anti")
        .join(downloaded.withColumn("status", lit("not_unpacked")), join_keys, "left")
        .fillna({"status": "not_downloaded"})
    )


def with_date_filed(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add `date_filed`: the earliest date in the index for each row's firm and filing, or null if unmatched."""
    filings = index.groupBy(
        col("cik").alias("folder_cik"),
        _filing_id_from_path("file_path").alias("filing"),
    )
    filing_dates = filings.agg(F.min("date_filed").alias("date_filed"))
    keyed = df.withColumn("filing", ids.strip_hyphens("filing_id"))
    return lookup(keyed, filing_dates, ["folder_cik", "filing"]).drop("filing")


def unpacked_documents(files: DataFrame) -> DataFrame:
    """Parse `accession` and `sequence` from each file's path and keep the non-empty files that have both."""
    parsed = files.withColumns(
        {"accession": ids.accession(), "sequence": ids.document_sequence()}
    )
    return parsed.filter(
        "octet_length(content) > 0 AND accession IS NOT NULL AND sequence IS NOT NULL"
    )


def reconcile(envelopes: DataFrame, files: DataFrame) -> DataFrame:
    """Compare each envelope's declared, enclosed and unpacked document counts and assign a status."""
    join_keys = ["folder_cik", "accession"]
    declared = with_header(envelopes).select(
        "path",
        *join_keys,
        col("document_count").alias("n_declared"),
        size(document_blocks("raw")).alias("n_enclosed"),
    )
    unpacked = (
        unpacked_documents(files)
        .groupBy(*join_keys)
        .agg(count_distinct("sequence").cast("int").alias("n_unpacked"))
    )
    checks = {
        "bad_header": "accession IS NULL OR n_declared IS NULL",
        "count_mismatch": "n_enclosed != n_declared",
        "not_unpacked": "n_unpacked = 0",
        "files_missing": "n_unpacked < n_declared",
        "extra_files": "n_unpacked > n_declared",
    }
    status = first_true(
        {name: expr(check) for name, check in checks.items()}, otherwise="ok"
    )
    counts = lookup(declared, unpacked, join_keys).fillna({"n_unpacked": 0})
    return counts.select(
        "path", "n_declared", "n_enclosed", "n_unpacked", status.alias("status")
    )


def version_order() -> Column:
    """Return the version sort key: fetch time, then fetch ID. The archive's original has no fetch ID and loses ties."""
    return struct("fetched_at", "fetch_id")


def get_newer_versions(redownloads: DataFrame, current: DataFrame) -> DataFrame:
    """Return the latest successful download of each file that is missing or outdated in `current`.

    Only the file key, `fetched_at` and `fetch_id` are read from `current`.
    """
    latest = max_by(struct("content", "fetched_at", "fetch_id"), version_order()).alias(
        "latest"
    )
    downloads = (
        redownloads.filter("content IS NOT NULL")
        .groupBy(*FILE_KEY)
        .agg(latest)
        .select(*FILE_KEY, "latest.*")
    )
    joined = downloads.join(
        current.select(*FILE_KEY, version_order().alias("held")), list(FILE_KEY), "left"
    )
    return joined.filter(isnull("held") | (version_order() > col("held"))).drop("held")


def _filing_id_from_path(path_col: str) -> Column:
    return ids.strip_hyphens(ids.accession_in_path(path_col)).alias("filing_id")

"""Jobs that list and catalog the archive. File content is read only to compute sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clausemill.functions import identifiers as ids
from clausemill.functions.identifiers import FILE_KEY
from clausemill.operators import archive
from clausemill.sources.tables import read_table


def scan_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an inventory of the archive with one row per firm folder.

    Firm folders have all-digit names; '007' and '7' are distinct firms. All file types count towards `n_files`
    and `n_bytes`, but only exhibits eligible for extraction count towards `n_exhibits`.
    """
    return archive.firm_inventory(read_table(spark, data_dir, "attachments"))


def scan_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every '.htm' and '.txt' file directly inside a firm's filing, along with its `role`.

    The role is 'main_form' for the 8-K itself, 'envelope_copy' for a file named after the filing, and 'exhibit'
    otherwise. Only exhibits are included in the dataset. Other jobs refer to these rows as the listed files.
    """
    return archive.filter_listed_files(
        read_table(spark, data_dir, "attachments")
    ).select(
        *FILE_KEY,
        ids.file_role().alias("role"),
        ids.contract_id().alias("contract_id"),
        ids.filing_year().alias("filing_year"),
    )


def prefer_txt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the exhibits to read, preferring plain text over HTML.

    If a filing has any '.txt' exhibits, only those are selected, regardless of content. `n_passed_over` counts
    the '.htm' exhibits skipped as a result.
    """
    files = read_table(spark, data_dir, "attachments").select(*FILE_KEY)
    preferred = archive.with_format_choice(
        archive.filter_exhibits(files), files
    ).filter("is_preferred")
    return preferred.select(*FILE_KEY, "file_format", "n_passed_over")


def filing_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse metadata from each file's path, so files can be selected without reading them.

    Includes the accession number with its year and serial, the document sequence and type, and the file format.
    Fields missing from the path are null. Exhibit 10 is flagged because contracts are filed under that number.
    """
    return archive.build_catalog(read_table(spark, data_dir, "attachments"))


def contract_id_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the links recorded by researchers against the archive, returning one row per linked exhibit.

    `contract_id` uses the short, citable form: the filing plus the stem of the original file name. Malformed
    links are dropped, and `file_name` is null if the exhibit is missing from the archive.
    """
    links = read_table(spark, data_dir, "exhibit_links")
    return archive.resolve_links(links, read_table(spark, data_dir, "attachments"))

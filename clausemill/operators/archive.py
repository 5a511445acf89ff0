"""List and catalog archive files, given as (folder_cik, filing_id, file_name, content) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    count_distinct,
    count_if,
    endswith,
    explode,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    split,
)

from clausemill.functions import identifiers as ids
from clausemill.functions.identifiers import FILE_KEY
from clausemill.functions.text import strip
from clausemill.operators.relational import lookup

_LINK_PATH = r"data/([0-9]+/[0-9]{18}/[^/]*\.(?:htm|txt))\z"


def size_in_bytes(content: Column | str = "content") -> Column:
    """Return the file size in bytes, or 0 for an unreadable file."""
    return coalesce(octet_length(content), lit(0)).cast("bigint")


def firm_folders(files: DataFrame) -> DataFrame:
    """Return the distinct `folder_cik` values that identify firms."""
    return files.select("folder_cik").filter(ids.is_firm_folder()).distinct()


def firm_inventory(files: DataFrame) -> DataFrame:
    """Count the filings, files, exhibits and bytes in each firm folder."""
    return (
        files.filter(ids.is_firm_folder())
        .groupBy("folder_cik")
        .agg(
            count_distinct("filing_id").alias("n_filings"),
            count("*").alias("n_files"),
            count_if(ids.is_exhibit()).alias("n_exhibits"),
            F.sum(size_in_bytes()).alias("n_bytes"),
        )
    )


def filter_listed_files(files: DataFrame) -> DataFrame:
    """Keep the files eligible for mining: '.htm' and '.txt' files directly under a filing in a firm folder."""
    return files.filter(ids.is_listed())


def filter_exhibits(files: DataFrame) -> DataFrame:
    """Keep the listed files, excluding main forms and envelope copies."""
    return files.filter(ids.is_exhibit())


def build_catalog(files: DataFrame) -> DataFrame:
    """Return the metadata parsed from each file's path."""
    return files.select(
        *FILE_KEY,
        ids.accession().alias("accession"),
        ids.filing_year().alias("filing_year"),
        ids.filing_serial().alias("filing_serial"),
        ids.document_sequence().alias("sequence"),
        ids.document_type().alias("doc_type"),
        ids.exhibit_number().alias("exhibit_no"),
        ids.is_material_contract().alias("is_material_contract"),
        ids.file_format().alias("file_format"),
    )


def preferred_formats(files: DataFrame) -> DataFrame:
    """Return the preferred format ('txt' if present) and skipped exhibit count for each filing folder with exhibits."""
    counts = (
        filter_exhibits(files)
        .groupBy("folder_cik", "filing_id")
        .agg(
            bool_or(ids.is_plain_text()).alias("has_txt"),
            count_if(~ids.is_plain_text()).alias("n_htm"),
        )
    )
    return counts.selectExpr(
        "folder_cik",
        "filing_id",
        "if(has_txt, 'txt', 'htm') AS file_format",
        "if(has_txt, n_htm, 0) AS n_passed_over",
    )


def with_format_choice(exhibits: DataFrame, files: DataFrame) -> DataFrame:
    """Add the `preferred_formats` columns and an `is_preferred` flag to each exhibit row."""
    joined = lookup(exhibits, preferred_formats(files), ["folder_cik", "filing_id"])
    return joined.withColumn("is_preferred", endswith("file_name", "file_format"))


def resolve_links(links: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per exhibit referenced by a valid link, with its short contract ID and archive file name.

    An archive file name ends with '_' plus the original name, but may contain other underscores. Each file is
    therefore exploded into one row per suffix that follows an underscore, so the match can use an equi-join.
    """
    base_url = regexp_extract(strip("url"), r"\A[^?#]*", 0)
    paths = links.groupBy(regexp_extract(base_url, _LINK_PATH, 1).alias("path")).agg(
        count("*").alias("n_links")
    )
    join_keys = ["cik", "filing_id", "original_name"]
    segments = (
        get(split("path", "/"), index).alias(name)
        for index, name in enumerate(join_keys)
    )
    targets = paths.filter("path != ''").select(*segments, "n_links")

    suffixes = explode(regexp_extract_all("file_name", lit("(?s)_(?=(.*))"), 1))
    candidates = (
        filter_listed_files(files)
        .withColumnRenamed("folder_cik", "cik")
        .withColumn("original_name", suffixes)
    )
    resolved = lookup(
        targets,
        candidates.groupBy(*join_keys).agg(F.min("file_name").alias("file_name")),
        join_keys,
    )
    short_id = ids.contract_id(file_name=ids.stem("original_name"))
    return resolved.select(
        *join_keys, short_id.alias("contract_id"), "n_links", "file_name"
    )

"""Reporting on unreadable files and on firms that cannot be identified from their submissions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from clausemill.functions.expressions import first_true
from clausemill.functions.identifiers import strip_leading_zeros
from clausemill.operators.firms import folder_filers, select_folder_envelopes

logger = logging.getLogger(__name__)

FAILURE_SCHEMA = (
    "path string, folder_cik string, role string, identifies_firm boolean, error string"
)

_LOGGED_FAILURES = 20


def unreadable_files(files: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return one row per attachment or envelope path with a read error.

    Both inputs have the columns (path, folder_cik, role, error). `identifies_firm` flags the envelope selected
    for its folder; if that one is unreadable, the firm cannot be identified from its header.
    """
    selected_envelopes = select_folder_envelopes(envelopes).withColumn(
        "identifies_firm", lit(True)
    )
    failed_envelopes = envelopes.filter("error IS NOT NULL").join(
        selected_envelopes, ["folder_cik", "path"], "left"
    )
    failures = files.filter("error IS NOT NULL").unionByName(
        failed_envelopes, allowMissingColumns=True
    )
    return failures.groupBy("path", "folder_cik").agg(
        F.min("role").alias("role"),
        (count("identifies_firm") > 0).alias("identifies_firm"),
        F.min("error").alias("error"),
    )


def header_coverage(folders: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return each folder's `envelope_path`, read `error` and `status` (the first failed header check, or 'ok')."""
    failure_conditions = {
        "no_envelope": isnull("envelope_path"),
        "unreadable": isnotnull("error"),
        "no_header": ~col("has_header"),
        "no_filer": col("n_filers") == 0,
        "no_key": isnull("header_cik"),
        "no_name": isnull("header_name"),
        "other_firm": col("header_cik") != strip_leading_zeros(),
    }
    status = first_true(failure_conditions, otherwise="ok").alias("status")
    folder_headers = folders.join(folder_filers(envelopes), "folder_cik", "left")
    return folder_headers.select("folder_cik", "envelope_path", status, "error")


def log_failures(failures: DataFrame, total: int, file_type: str) -> None:
    """Log the number of unreadable files of a type, even if zero, and the `path` and `error` of the first few."""
    logger.log(
        logging.WARNING if total else logging.INFO,
        "%d %s could not be read",
        total,
        file_type,
    )
    for path, error in failures.select("path", "error").take(
        min(total, _LOGGED_FAILURES)
    ):
        logger.warning("Among them is %s: %s", path, error)

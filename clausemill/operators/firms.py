"""Company name and CIK resolution from the name file and submission headers.

The name file is passed as `lines`, with the columns (line_no, cik, company_name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    mode,
    struct,
    when,
)

from clausemill.functions.expressions import first_true, null_if_empty
from clausemill.functions.identifiers import parse_cik, strip_leading_zeros
from clausemill.functions.text import strip
from clausemill.operators.relational import broadcast_if_small, first_per_key, lookup
from clausemill.operators.submissions import (
    get_error_column,
    explode_filers,
    get_header_column,
    parse_header,
)
from clausemill.vocabulary import UNKNOWN


def get_first_name_per_cik(lines: DataFrame) -> DataFrame:
    """Return the first listed name and the line count for each CIK, comparing CIKs as exact strings."""
    return (
        lines.filter("cik != ''")
        .groupBy("cik")
        .agg(
            null_if_empty(min_by("company_name", "line_no")).alias("company_name"),
            count("*").alias("n_entries"),
        )
    )


def attach_names(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `firm_name`: the first listed name whose CIK exactly matches `firm_id`, or 'unknown'."""
    names = get_first_name_per_cik(lines).selectExpr(
        "cik AS firm_id", "company_name AS firm_name"
    )
    return lookup(rows, names, "firm_id").fillna({"firm_name": UNKNOWN})


def validate_name_lines(lines: DataFrame) -> DataFrame:
    """Add the unpadded `clean_cik`, the trimmed `clean_name` and a rejection `reason` if either is null."""
    cleaned = lines.withColumns(
        {
            "clean_cik": parse_cik(strip("cik")),
            "clean_name": null_if_empty(strip("company_name")),
        }
    )
    rejection_reasons = {
        "missing_cik": isnull(null_if_empty(strip("cik"))),
        "invalid_cik": isnull("clean_cik"),
        "missing_name": isnull("clean_name"),
    }
    return cleaned.withColumn("reason", first_true(rejection_reasons))


def clean_names(lines: DataFrame) -> DataFrame:
    """Return the first valid name for each unpadded CIK. `n_names` above 1 indicates conflicting names."""
    return (
        validate_name_lines(lines)
        .filter("reason IS NULL")
        .groupBy(col("clean_cik").alias("cik"))
        .agg(
            min_by("clean_name", "line_no").alias("company_name"),
            count_distinct(lower("clean_name")).alias("n_names"),
        )
    )


def get_latest_header_names(envelopes: DataFrame) -> DataFrame:
    """Return the most recently filed name for each CIK, as (cik, company_name)."""
    newest_first = expr(
        "struct(filed_date IS NULL, -unix_date(filed_date), path, filer_no)"
    )
    filers = explode_filers(envelopes).dropna(subset=["cik", "company_name"])
    return filers.groupBy("cik").agg(
        min_by("company_name", newest_first).alias("company_name")
    )


def get_primary_industries(envelopes: DataFrame) -> DataFrame:
    """Return the most frequent SIC code for each CIK, as (cik, industry). Ties resolve to the lowest code."""
    filers = explode_filers(envelopes).dropna(subset=["cik", "sic_code"])
    return filers.groupBy("cik").agg(
        mode("sic_code", deterministic=True).alias("industry")
    )


def select_folder_envelopes(envelopes: DataFrame) -> DataFrame:
    """Select one representative envelope `path` per folder, based only on the paths.

    Envelopes directly in the folder take precedence over those inside a filing. Ties resolve to the lowest path.
    """
    depth = when(col("path").rlike(r"\A[^/]+/[^/]+\.txt\z"), 1).when(
        col("path").rlike(r"\A[^/]+/([^/]+)/\1\.txt\z"), 2
    )
    candidates = envelopes.select("folder_cik", "path").filter(depth.isNotNull())
    return first_per_key(candidates, ["folder_cik"], struct(depth, "path"))


def folder_filers(envelopes: DataFrame) -> DataFrame:
    """Return each folder's selected `envelope_path` with its filer's `header_cik` and `header_name`.

    Only the selected headers are parsed, and no documents are shuffled. Joint filings use the filer matching the
    folder's CIK, falling back to the first. `error`, `has_header` and `n_filers` explain a missing filer.
    """
    headers = envelopes.select(
        "folder_cik", "path", get_header_column(envelopes), get_error_column(envelopes)
    )
    parsed = parse_header(
        headers.join(
            broadcast_if_small(select_folder_envelopes(envelopes)),
            ["folder_cik", "path"],
        )
    )
    matching_filers = F.filter(
        "filers", lambda filer: filer["cik"] == strip_leading_zeros()
    )
    return parsed.withColumn(
        "filer", coalesce(get(matching_filers, 0), get("filers", 0))
    ).selectExpr(
        "folder_cik",
        "path AS envelope_path",
        "filer.cik AS header_cik",
        "filer.company_name AS header_name",
        "error",
        "has_header",
        "n_filers",
    )


def identify(folders: DataFrame, envelopes: DataFrame, lines: DataFrame) -> DataFrame:
    """Resolve each folder's `firm_id` and `firm_name` from its envelope header.

    The ID falls back to the folder's CIK, and the name to the name file and then 'unknown'.
    `error` holds the envelope's read error, if any.
    """
    folder_headers = folders.join(folder_filers(envelopes), "folder_cik", "left")
    with_ids = folder_headers.withColumn(
        "firm_id", coalesce("header_cik", strip_leading_zeros())
    )
    with_names = lookup(
        with_ids,
        clean_names(lines).selectExpr("cik AS firm_id", "company_name"),
        "firm_id",
    )
    source = first_true(
        {"header": isnotnull("header_name"), "map": isnotnull("company_name")},
        otherwise="none",
    )
    name = coalesce("header_name", "company_name", lit(UNKNOWN))
    identities = with_names.withColumns({"firm_name": name, "name_source": source})
    return identities.select(
        "folder_cik", "envelope_path", "firm_id", "firm_name", "name_source", "error"
    )

"""Extract document text from file content. All transformations are row-wise, so documents are never shuffled."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    length,
    lit,
    try_divide,
    when,
)

from clausemill.functions import identifiers as ids
from clausemill.functions.dates import extract_effective_dates
from clausemill.functions.keywords import has_loan_keyword
from clausemill.functions.markup import plain_text, remove_markup
from clausemill.functions.text import (
    decode_utf8,
    decode_utf8_or_latin1,
    count_unusual_characters,
)
from clausemill.operators.archive import filter_exhibits
from clausemill.operators.relational import compute_once
from clausemill.rules import DEFAULT_RULES, Rules

GARBLED_RATIO_THRESHOLD = 0.3


def get_text_column(files: DataFrame, rules: Rules = DEFAULT_RULES) -> Column:
    """Return a file's plain text, extracted from `content` or from the `decoded` column of an ingested corpus."""
    return _build_text_column(
        files.sparkSession, "decoded" in files.columns, rules.lenient_markup
    )


# Cache the expression per session, since building it takes hundreds of JVM calls.
@lru_cache(maxsize=4)
def _build_text_column(
    _session: SparkSession, is_decoded: bool, lenient: bool
) -> Column:
    return plain_text(
        col("decoded") if is_decoded else decode_utf8(col("content")), lenient
    )


def with_text(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `text`: the decoded content with markup removed, or '' for an empty or unreadable file."""
    return compute_once(files, text=get_text_column(files, rules))


def loan_exhibits(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the exhibits whose `text` contains a loan keyword."""
    return with_text(filter_exhibits(files), rules).filter(
        has_loan_keyword("text", rules)
    )


def with_loan_flag(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `is_exhibit`, `text` (null for non-exhibits) and `is_loan_exhibit`, keeping all files."""
    flagged = files.withColumn("is_exhibit", ids.is_exhibit())
    documents = compute_once(
        flagged, text=when(col("is_exhibit"), get_text_column(files, rules))
    )
    return documents.withColumn(
        "is_loan_exhibit", col("is_exhibit") & has_loan_keyword("text", rules)
    )


def dated_contracts(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The loan exhibits that state a real effective date, as `effective_on`.

    `cited_on` is the first earlier date that they go on to state, as an amendment does for the contract
    that it amends.
    """
    exhibits = compute_once(
        loan_exhibits(files, rules), dates=extract_effective_dates("text", rules)
    )
    contracts = exhibits.withColumn("effective_on", get("dates", 0)).filter(
        "effective_on IS NOT NULL"
    )
    return contracts.withColumn(
        "cited_on", expr("get(filter(dates, day -> day < effective_on), 0)")
    ).drop("dates")


def with_text_by_format(files: DataFrame) -> DataFrame:
    """Add `raw_text`, decoding without dropping bytes and removing markup based only on the file extension."""
    decoded = files.withColumn("decoded", decode_utf8_or_latin1(col("content")))
    raw_text = when(ids.is_plain_text(), col("decoded")).otherwise(
        remove_markup("decoded")
    )
    return compute_once(decoded, raw_text=raw_text).drop("decoded")


def with_garbled_flag(
    documents: DataFrame,
    text_col: str = "raw_text",
    threshold: float = GARBLED_RATIO_THRESHOLD,
) -> DataFrame:
    """Add `n_chars`, `n_odd`, `odd_share` and `is_garbled` (more than `threshold` of the text is not plain ASCII)."""
    with_counts = compute_once(
        documents, n_chars=length(text_col), n_odd=count_unusual_characters(text_col)
    )
    ratio = try_divide("n_odd", "n_chars")
    return with_counts.withColumns(
        {"odd_share": ratio, "is_garbled": coalesce(ratio > threshold, lit(False))}
    )

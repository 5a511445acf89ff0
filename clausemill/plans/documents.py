"""Jobs that convert archive files to text, identify loan documents and extract their dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    isnotnull,
    length,
    md5,
    octet_length,
    when,
)

from clausemill.functions import dates, markup, text
from clausemill.functions import identifiers as ids
from clausemill.functions.identifiers import FILE_KEY
from clausemill.functions.keywords import extract_loan_keywords
from clausemill.operators import documents, quality
from clausemill.operators.archive import filter_exhibits, filter_listed_files
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.tables import read_corpus, write_table
from clausemill.sources.workspace import scratch_path


def load_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the listed files as decoded text so that later runs can skip reading the raw bytes.

    Invalid UTF-8 is dropped, line breaks are normalized to LF and markup is preserved. The extraction operators
    accept the output table in place of the archive.
    """
    decoded = filter_listed_files(read_corpus(spark, data_dir)).select(
        *FILE_KEY,
        text.decode_utf8(col("content")).alias("decoded"),
        octet_length("content").cast("bigint").alias("n_bytes"),
    )
    return write_table(
        decoded.withColumn("n_chars", length("decoded")),
        output or scratch_path(spark, "documents"),
    )


def load_mixed_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the listed files, preserving accented characters from legacy encodings.

    A file with any invalid UTF-8 is decoded entirely as Latin-1. `encoding` holds the encoding used, or null for
    an unreadable file.
    """
    is_utf8 = text.is_utf8(col("content"))
    return filter_listed_files(read_corpus(spark, data_dir)).select(
        *FILE_KEY,
        when(is_utf8, "utf-8").when(isnotnull("content"), "latin-1").alias("encoding"),
        text.decode_utf8_or_latin1(col("content")).alias("decoded"),
    )


def extract_text(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the text that the rules are applied to, one row per listed file.

    Where `is_markup` is true, tags, comments, scripts and styles are removed, character references are decoded and
    the remaining fragments are joined by single spaces. Other files are only decoded.
    """
    return (
        filter_listed_files(read_corpus(spark, data_dir))
        .withColumn("decoded", text.decode_utf8(col("content")))
        .withColumn("is_markup", markup.is_markup("decoded", rules.lenient_markup))
        .withColumn(
            "text",
            when(col("is_markup"), markup.remove_markup("decoded")).otherwise(
                col("decoded")
            ),
        )
        .select(*FILE_KEY, "is_markup", "text")
    )


def extract_missed_markup(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return HTML exhibits whose tags are not stripped, to show what `Rules.lenient_markup` would change.

    These pages start with a doctype or with attributes in '<html'. Each row has the cleaned `text` and the record
    count before (`n_strict`) and after (`n_lenient`) cleaning.
    """
    return quality.missed_markup(read_corpus(spark, data_dir), rules)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each exhibit to a single line of text so that layout does not affect sentence comparison.

    Decoding falls back to Latin-1, and markup is always stripped from '.htm' files. `n_removed` counts the control
    characters, byte order marks and extra whitespace removed.
    """
    raw = documents.with_text_by_format(filter_exhibits(read_corpus(spark, data_dir)))
    cleaned = raw.withColumn("text", text.normalize("raw_text"))
    return cleaned.selectExpr(
        *FILE_KEY, "text", "length(raw_text) - length(text) AS n_removed"
    )


def quarantine_garbled(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Measure the share of each exhibit that is not plain ASCII, and quarantine exhibits above 30%.

    These files are mostly failed scans that need manual review. The metrics are written under `output`, where
    garbled files retain their `content` in the partition `is_garbled=true`.
    """
    flagged = documents.with_garbled_flag(
        documents.with_text_by_format(filter_exhibits(read_corpus(spark, data_dir)))
    )
    report = flagged.selectExpr(
        *FILE_KEY,
        "n_chars",
        "n_odd",
        "odd_share",
        "is_garbled",
        "if(is_garbled, content, NULL) AS content",
    )
    return write_table(
        report, output or scratch_path(spark, "quarantine"), ["is_garbled"]
    ).drop("content")


def loan_gate(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the exhibits that contain a loan keyword and therefore qualify for sentence splitting.

    `loan_words` lists the matches alphabetically. Matching is whole-word and case-insensitive; plurals do not match.
    """
    return documents.loan_exhibits(read_corpus(spark, data_dir), rules).select(
        *FILE_KEY,
        array_join(extract_loan_keywords("text", rules), ",").alias("loan_words"),
        length("text").alias("n_chars"),
    )


def effective_date(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the dataset's date for each loan exhibit: the text after 'dated as of' or similar, ending at a year.

    Only the start of the text is searched. The phrase is returned verbatim, may not be a valid date, and is ''
    if there is no match.
    """
    contracts = documents.loan_exhibits(read_corpus(spark, data_dir), rules)
    return contracts.select(
        *FILE_KEY, dates.extract_date_phrase("text", rules).alias("effective_date")
    )


def effective_date_iso(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract each loan exhibit's effective date as YYYY-MM-DD, or 'unknown'.

    Uses the first valid, complete date after 'effective date' or 'as of' at the start of the text.
    """
    contracts = documents.loan_exhibits(read_corpus(spark, data_dir), rules)
    return contracts.select(
        *FILE_KEY, dates.iso_effective_date("text", rules).alias("effective_date")
    )


def save_credit_agreements(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the loan exhibits filed as exhibit 10 to a much smaller corpus for further analysis.

    The table under `output` holds each exhibit's original bytes and plain text. The returned inventory, with lengths
    and checksums, is computed from the written table.
    """
    contracts = documents.loan_exhibits(
        read_corpus(spark, data_dir).filter(ids.is_material_contract()), rules
    ).select(
        *FILE_KEY,
        ids.contract_id().alias("contract_id"),
        ids.filing_year().alias("filing_year"),
        dates.extract_date_phrase("text", rules).alias("effective_date"),
        "text",
        "content",
    )
    saved = write_table(contracts, output or scratch_path(spark, "contracts"))
    return saved.withColumns(
        {"n_chars": length("text"), "content_md5": md5("content")}
    ).drop("text", "content")

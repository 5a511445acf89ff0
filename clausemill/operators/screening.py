"""Broad screening of all exhibits in their preferred format, using normalized text and parsed dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size, when

from clausemill.functions.dates import iso_effective_date
from clausemill.functions.expressions import first_true
from clausemill.functions.identifiers import FILE_KEY
from clausemill.functions.keywords import kept_sentences
from clausemill.functions.text import normalize
from clausemill.operators.archive import filter_exhibits, with_format_choice
from clausemill.operators.dataset import deduplicate_records, to_dataset_rows
from clausemill.operators.documents import with_garbled_flag, with_text_by_format
from clausemill.operators.sentences import explode_findings
from clausemill.rules import BASIC_RULES, Rules


def screen_exhibits(files: DataFrame, rules: Rules = BASIC_RULES) -> DataFrame:
    """Return one row per exhibit with its `outcome`, `odd_share`, `effective_date`, `kept` sentences and their count.

    The format choice is joined after extraction to avoid shuffling the document content.
    """
    clean_text = when(col("is_garbled"), "").otherwise(normalize("raw_text"))
    documents = with_garbled_flag(
        with_text_by_format(filter_exhibits(files))
    ).withColumn("text", clean_text)
    extracted = documents.select(
        *FILE_KEY,
        "is_garbled",
        "odd_share",
        iso_effective_date("text", rules).alias("effective_date"),
        kept_sentences(rules.splitter(col("text")), rules).alias("kept"),
    )
    checks = {
        "passed_over": "NOT is_preferred",
        "empty": "odd_share IS NULL",
        "garbled": "is_garbled",
        "no_sentences": "size(kept) = 0",
    }
    outcome = first_true(
        {name: expr(check) for name, check in checks.items()}, otherwise="extracted"
    )
    return (
        with_format_choice(extracted, files)
        .withColumn("outcome", outcome)
        .withColumn("kept", expr("if(outcome = 'extracted', kept, array())"))
        .select(*FILE_KEY, "outcome", "odd_share", "effective_date", "kept")
        .withColumn("n_sentences", size("kept"))
    )


def build_filing_dataset(screened: DataFrame, name_lines: DataFrame) -> DataFrame:
    """Build the dataset with one row per firm, filing and distinct sentence, using `filing_id` as `contract_id`."""
    deduplicated = deduplicate_records(
        explode_findings(screened), within=("folder_cik", "filing_id")
    )
    return to_dataset_rows(
        deduplicated.withColumn("contract_id", col("filing_id")), name_lines
    )

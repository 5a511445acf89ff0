"""Jobs that expose the intermediate stages of the dataset build.

Each job returns the rows at one stage, for tracing why a file or sentence was included or excluded. The jobs
reuse the build's operators. The `noise_*` jobs return all matches of a rule, regardless of sentence length.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from clausemill.functions import identifiers as ids
from clausemill.functions import keywords
from clausemill.functions.identifiers import FILE_KEY
from clausemill.functions.patterns import matches
from clausemill.functions.splitting import clean_sentence
from clausemill.operators import firms
from clausemill.operators.archive import (
    filter_exhibits,
    firm_folders,
    filter_listed_files,
)
from clausemill.operators.dataset import deduplicate_records
from clausemill.operators.documents import loan_exhibits, with_text
from clausemill.operators.relational import lookup
from clausemill.operators.sentences import find_sentences
from clausemill.plans.inputs import read_headers, read_records, read_sentences
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.tables import read_corpus, read_table


def drop_main_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed files, excluding the main 8-K forms."""
    return (
        filter_listed_files(read_table(spark, data_dir, "attachments"))
        .filter(~ids.is_main_form())
        .select(*FILE_KEY)
    )


def drop_envelope_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed files, excluding copies of full submissions."""
    return (
        filter_listed_files(read_table(spark, data_dir, "attachments"))
        .filter(~ids.is_envelope_copy())
        .select(*FILE_KEY)
    )


def contract_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each exhibit to its contract ID, which links a dataset row to its source file."""
    exhibits_df = filter_exhibits(read_table(spark, data_dir, "attachments"))
    return exhibits_df.select(*FILE_KEY, ids.contract_id().alias("contract_id"))


def drop_unusable(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return exhibits with their text length, excluding empty, unreadable and image-only files."""
    texts_df = with_text(filter_exhibits(read_corpus(spark, data_dir)), rules)
    return texts_df.filter("text != ''").select(
        *FILE_KEY, length("text").alias("n_chars")
    )


def clean_sentences(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sentences changed by line feed cleanup, with the raw text in `as_filed` for searching the source file."""
    raw_df = read_sentences(
        spark,
        data_dir,
        replace(rules, splitter=getattr(rules.splitter, "cut", rules.splitter)),
    )
    cleaned_df = raw_df.withColumns(
        {"as_filed": col("sentence"), "sentence": clean_sentence(col("sentence"))}
    )
    return cleaned_df.filter("sentence != as_filed")


def min_length(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sentences that meet the minimum length."""
    return read_sentences(spark, data_dir, rules).filter(
        keywords.is_long_enough("sentence", rules)
    )


def match_core(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sentences of any length that contain a core supply chain phrase."""
    return read_sentences(spark, data_dir, rules).filter(
        keywords.has_core("sentence", rules)
    )


def noise_legal(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sentences classified as court motion titles or statute citations."""
    return _read_noise_matches("legal", spark, data_dir, rules)


def noise_table(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sentences classified as table rows, separators or headers."""
    return _read_noise_matches("table", spark, data_dir, rules)


def noise_list(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sentences classified as list items."""
    return _read_noise_matches("list", spark, data_dir, rules)


def noise_dots(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sentences that contain table-of-contents dot leaders."""
    return _read_noise_matches("dots", spark, data_dir, rules)


def noise_page_number(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sentences that end in a standalone number, such as headings followed by a page number."""
    return _read_noise_matches("page_number", spark, data_dir, rules)


def noise_garbage(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sentences that contain no letters."""
    return _read_noise_matches("garbage", spark, data_dir, rules)


def noise_definition(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sentences classified as term definitions."""
    return _read_noise_matches("definition", spark, data_dir, rules)


def drop_noise(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return relevant sentences that match no noise rule, before deduplication."""
    return read_sentences(spark, data_dir, rules).filter(
        keywords.is_kept("sentence", rules)
    )


def dedup_in_document(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate retained sentences within each loan exhibit and number them by first occurrence."""
    return find_sentences(
        loan_exhibits(read_corpus(spark, data_dir), rules).select(*FILE_KEY, "text"),
        rules=rules,
    )


def dedup_in_firm(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate sentences within each firm, returning each sentence's first source file and file count."""
    return deduplicate_records(
        read_records(spark, data_dir, rules), count("*").alias("n_files")
    ).select(*FILE_KEY, "sentence", "effective_date", "n_files")


def dedup_firm_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name file rows with a non-empty CIK, flagging the first row per CIK as `is_used`."""
    names_df = read_table(spark, data_dir, "firm_map").filter("cik != ''")
    first_lines_df = names_df.groupBy("cik").agg(
        F.min("line_no").alias("first_line_no")
    )
    return lookup(names_df, first_lines_df, "cik").selectExpr(
        "line_no", "cik", "company_name", "line_no = first_line_no is_used"
    )


def pick_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submission file used to identify each folder's firm."""
    return firms.select_folder_envelopes(read_table(spark, data_dir, "envelopes")).toDF(
        "folder_cik", "envelope_path"
    )


def header_cik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CIK from each folder's submission header and whether it differs from the folder CIK."""
    filers_df = firms.folder_filers(read_headers(spark, data_dir)).filter(
        "header_cik IS NOT NULL"
    )
    return filers_df.select(
        "folder_cik",
        "header_cik",
        (col("header_cik") != ids.strip_leading_zeros()).alias("differs"),
    )


def header_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company name from each folder's submission header."""
    filers_df = firms.folder_filers(read_headers(spark, data_dir))
    return filers_df.filter("header_name IS NOT NULL").select(
        "folder_cik", "header_name"
    )


def attach_firm_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each firm folder's company name in the name file, defaulting to 'unknown'."""
    folders_df = firm_folders(read_table(spark, data_dir, "attachments")).toDF(
        "firm_id"
    )
    return firms.attach_names(folders_df, read_table(spark, data_dir, "firm_map"))


def _read_noise_matches(
    noise_rule: str, spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    return read_sentences(spark, data_dir, rules).filter(
        matches("sentence", *rules.noise.get(noise_rule, ()))
    )

"""Jobs that approximate corpus statistics at a fraction of the cost of exact computation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clausemill.operators import estimates
from clausemill.plans.inputs import read_records
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.tables import read_corpus, read_table


def approx_distinct_sentences(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count total and distinct sentences per year to measure duplication in the loan exhibits.

    `distinct_in_year` and the cumulative `distinct_to_date` are estimates with a standard error below 1%.
    """
    return estimates.distinct_sentences_by_year(read_corpus(spark, data_dir), rules)


def approx_date_offsets(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate quantiles of the date phrase's character offset, for tuning `Rules.date_window`.

    Searches the full texts and returns the median and three upper quantiles for each file format.
    """
    return estimates.date_offset_quantiles(read_corpus(spark, data_dir), rules)


def approx_frequent_phrases(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the word trigrams that each account for at least 0.1% of all trigrams in the records.

    The error in each `estimate` is at most 0.01% of `n_total`, so phrases just below the threshold may also appear.
    """
    return estimates.frequent_phrases(read_records(spark, data_dir, rules))


def trial_run_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    fraction: float = 0.1,
) -> DataFrame:
    """Estimate a full run's counts by extrapolating from a deterministic sample of `fraction` of the exhibits.

    Returns one row each for exhibits, loan exhibits, sentences and records.
    """
    return estimates.estimate_from_sample(
        read_table(spark, data_dir, "attachments"), rules, fraction
    )

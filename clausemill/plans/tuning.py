"""Jobs for evaluating and tuning the rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clausemill.operators import lexicon, tuning
from clausemill.operators.labels import sentence_labels
from clausemill.operators.trials import evaluate_rule_sets
from clausemill.plans.inputs import read_records, read_sentences
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.tables import read_table

SWEPT_LENGTHS = tuple(range(0, 201, 10))


def rule_set_trials(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate how each proposed keyword set would affect the dataset, without changing the rules.

    Returns one row per set in `keyword_terms`, with the resulting dataset size and the rows gained and lost.
    """
    return evaluate_rule_sets(
        read_sentences(spark, data_dir, rules),
        read_table(spark, data_dir, "keyword_terms"),
        rules,
    )


def compare_keyword_rules(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the sentences selected by the basic rule and the full rules, per filing year.

    `overlap` is the Jaccard similarity (intersection over union) of the two selections.
    """
    return tuning.compare_rules(read_sentences(spark, data_dir, rules), rules)


def noise_rule_ablation(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the impact of each noise rule on the relevant sentences.

    Counts the sentences where the rule matches, is the first match and is the only match. `n_rows_gained` is the
    number of rows the dataset would gain if the rule were disabled.
    """
    return tuning.noise_rule_effects(read_sentences(spark, data_dir, rules), rules)


def keyword_yield(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the records and firms that match each keyword, including keywords with no matches.

    `n_sole` counts the records that would be lost if the term were removed from its list.
    """
    return tuning.term_yields(read_records(spark, data_dir, rules), rules)


def keyword_pairs(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the pairs of counterparty and operational terms that co-occur in records.

    `lift` is the ratio of observed co-occurrences to those expected by chance.
    """
    return tuning.term_pairs(read_records(spark, data_dir, rules), rules)


def keyword_candidates(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES, top: int = 100
) -> DataFrame:
    """Suggest new keywords: the `top` unlisted words most strongly associated with retained sentences.

    Among distinct sentences containing the word, `ratio` is the retained count divided by the excluded count. A
    word must have at least four letters and occur in at least five sentences of each class.
    """
    return lexicon.find_distinctive_words(
        read_sentences(spark, data_dir, rules), rules, top
    )


def expand_keywords(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Bootstrap counterparty keywords from the seed words 'supplier' and 'customer' using shared contexts.

    Each of five iterations adds the three words that share the most contexts with the current lexicon. `round_no`
    is the iteration, and `score` is the number of shared contexts.
    """
    return lexicon.expand_lexicon(read_sentences(spark, data_dir, rules))


def min_length_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    lengths: Sequence[int] = SWEPT_LENGTHS,
) -> DataFrame:
    """Count the dataset's rows and firms at each threshold in `lengths`, for tuning `Rules.min_length`."""
    return tuning.sweep_min_length(
        read_sentences(spark, data_dir, rules), lengths, rules
    )


def rule_accuracy(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the rules against human labels, returning confusion matrix counts, precision and recall.

    Returns one row each for the 'basic' rule, the 'keywords' without length and noise filters, and the 'full'
    rules. Each sentence is labelled by a strict majority vote of its reviews.
    """
    labels_df = sentence_labels(read_table(spark, data_dir, "sentence_reviews"))
    return tuning.evaluate_predictions(labels_df, tuning.rule_predictions(rules))

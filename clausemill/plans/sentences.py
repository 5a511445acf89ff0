"""Jobs that split loan exhibits into sentences and apply the keyword and noise rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clausemill.functions import keywords
from clausemill.functions.identifiers import FILE_KEY, file_role
from clausemill.functions.patterns import matches
from clausemill.functions.splitting import split_literal
from clausemill.operators import sentences
from clausemill.operators.archive import filter_listed_files
from clausemill.operators.documents import with_text
from clausemill.plans.inputs import read_records, read_sentences
from clausemill.rules import BASIC_RULES, DEFAULT_RULES, Rules
from clausemill.sources.tables import read_corpus
from clausemill.vocabulary import BASIC_KEYWORDS


def split_sentences(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Split loan exhibits into sentences, numbered from 1 within each file and including duplicates.

    Periods after initials and abbreviations such as 'Inc.' do not end a sentence. Line feeds are replaced with
    spaces; all other whitespace is preserved.
    """
    return read_sentences(spark, data_dir, rules).withColumn(
        "n_chars", length("sentence")
    )


def split_sentences_literal(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run `split_sentences` with a split at every '. ', for comparison with simpler tools.

    Set `Rules.splitter` to `split_literal` to use this splitter in any other job.
    """
    return split_sentences(
        spark, data_dir, rules=replace(rules, splitter=split_literal)
    )


def match_party(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Index counterparty terms: one row per sentence and term, with its `side` and mention count.

    Plurals and variant spellings are reported under the term's canonical name.
    """
    return sentences.index_terms(
        read_sentences(spark, data_dir, rules), rules.party, group="side"
    )


def match_operational(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Index operational terms: one row per sentence and term, with its `category` and mention count.

    Overlapping terms are counted separately, so 'provide services' is also a mention of 'service'.
    """
    return sentences.index_terms(
        read_sentences(spark, data_dir, rules), rules.operational, group="category"
    )


def match_basic_keywords(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sentences that mention a supplier, a customer or the supply chain, with a flag for each keyword.

    No length or noise filter is applied, so this serves as the baseline for the full rules.
    """
    matched_df = read_sentences(spark, data_dir, rules).filter(
        keywords.has_keywords("sentence", BASIC_RULES)
    )
    return matched_df.withColumns(
        {
            f"has_{name}": matches("sentence", word)
            for name, word in BASIC_KEYWORDS.items()
        }
    )


def relevant_sentences(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return candidate sentences for the dataset, before noise filtering and deduplication.

    Candidates meet the minimum length and contain either a core phrase or both a counterparty term and an
    operational term. Three flag columns show which of these matched.
    """
    relevant_df = read_sentences(spark, data_dir, rules).filter(
        keywords.is_relevant("sentence", rules)
    )
    return sentences.with_keyword_flags(relevant_df, rules)


def noise_reasons(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate each noise rule on every sentence that meets the minimum length, regardless of relevance.

    `reason` is the name of the first matching rule, or null if none matches.
    """
    eligible_df = read_sentences(spark, data_dir, rules).filter(
        keywords.is_long_enough("sentence", rules)
    )
    return sentences.with_noise_flags(eligible_df, rules).drop("sentence")


def contract_sentences(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one record per loan exhibit and distinct retained sentence, with the contract ID and date.

    Sentences are deduplicated only within a file, and `sentence_no` refers to the first occurrence. The dataset
    and most reports are derived from these records.
    """
    return read_records(spark, data_dir, rules)


def supply_chain_sentences(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return retained sentences from all listed files, to show what the loan exhibit filter excludes.

    Main forms and files without a loan keyword are included. `position` numbers a file's distinct retained
    sentences in text order. For other corpora, use `find_sentences` directly.
    """
    texts_df = with_text(filter_listed_files(read_corpus(spark, data_dir)), rules)
    matched_df = sentences.find_sentences(
        texts_df.select(*FILE_KEY, file_role().alias("role"), "text"), rules=rules
    )
    return matched_df.select(*FILE_KEY, "position", "role", "sentence")


def sentence_context(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each record with its previous and next sentence, for manual review of matches and boundaries.

    Adjacent sentences are included whether or not they pass the rules, and are null at either end of a file.
    """
    return sentences.with_neighbours(read_corpus(spark, data_dir), rules)

"""Extract sentences and records from documents. Files are processed independently, so no shuffle is needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    explode,
    expr,
    get,
    inline,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from clausemill.functions import keywords
from clausemill.functions.dates import extract_date_phrase
from clausemill.functions.expressions import bind, constant_map, first_true
from clausemill.functions.identifiers import FILE_KEY, contract_id
from clausemill.functions.text import words
from clausemill.operators.documents import loan_exhibits, with_loan_flag
from clausemill.operators.relational import compute_once
from clausemill.rules import DEFAULT_RULES, Rules, Term

SENTENCE_KEY = (*FILE_KEY, "sentence_no")
RECORD_COLUMNS = (*SENTENCE_KEY, "contract_id", "effective_date", "sentence")


def explode_sentences(
    documents: DataFrame, text_col: str = "text", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replace `text_col` with one row per sentence, numbered by a 1-based `sentence_no`."""
    sentences = posexplode(rules.splitter(col(text_col))).alias(
        "sentence_no", "sentence"
    )
    return (
        documents.select("*", sentences)
        .drop(text_col)
        .withColumn("sentence_no", col("sentence_no") + 1)
    )


def find_sentences(
    documents: DataFrame, text_col: str = "text", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replace `text_col` with one row per distinct sentence that passes `rules`, numbered by a 1-based `position`."""
    kept = posexplode(
        keywords.kept_sentences(rules.splitter(col(text_col)), rules)
    ).alias("position", "sentence")
    return (
        documents.select("*", kept)
        .drop(text_col)
        .withColumn("position", col("position") + 1)
    )


def explode_words(sentences: DataFrame, with_digits: bool = False) -> DataFrame:
    """Replace `sentence` with one row per lowercase `word`, along with its index `i` in the `words` array.

    Project what you need from `words` immediately, e.g. with `word_at`, so the array is not copied to every row.
    """
    tokenized = compute_once(sentences, words=words("sentence", with_digits)).drop(
        "sentence"
    )
    return tokenized.select("*", posexplode("words").alias("i", "word"))


def word_at(offset: int) -> Column:
    """Return the word `offset` positions after the current `explode_words` row, or null if out of bounds."""
    return expr(f"get(words, i + {offset})")


def loan_sentences(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the file key, `sentence_no` and `sentence` for every loan exhibit sentence, including duplicates."""
    return explode_sentences(
        loan_exhibits(files, rules).select(*FILE_KEY, "text"), rules=rules
    )


def extract_records(
    files: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract one record per loan exhibit and distinct kept sentence, with the contract's effective date.

    `keep` lists additional columns of `files` to pass through. Supports batch and streaming DataFrames.
    """
    contracts = loan_exhibits(files, rules).withColumns(
        {
            "contract_id": contract_id(),
            "effective_date": extract_date_phrase("text", rules),
        }
    )
    kept = inline(keywords.numbered_kept_sentences(rules.splitter(col("text")), rules))
    return contracts.select("*", kept).select(*RECORD_COLUMNS, *keep)


def with_findings(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per file with every extraction stage's output, for reports that need them in a single pass.

    Adds `is_exhibit`, `text`, `is_loan_exhibit`, `effective_date` and two arrays that are empty except for
    loan exhibits: `sentences`, and `kept` (the distinct sentences that pass `rules`).
    """
    sentences = when(col("is_loan_exhibit"), rules.splitter(col("text"))).otherwise(
        array()
    )
    segmented = with_loan_flag(files, rules).withColumn("sentences", sentences)
    return segmented.withColumns(
        {
            "kept": keywords.kept_sentences("sentences", rules),
            "effective_date": extract_date_phrase("text", rules),
        }
    )


def explode_findings(findings: DataFrame) -> DataFrame:
    """Explode `with_findings` output into one record per kept sentence, with the file key and `effective_date`."""
    return findings.select(
        *FILE_KEY, "effective_date", explode("kept").alias("sentence")
    )


def with_neighbours(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each record's sentence with the previous and next sentence in its file (null at file boundaries)."""

    def add_context(sentences: Column) -> Column:
        return transform(
            keywords.numbered_kept_sentences(sentences, rules),
            lambda record: struct(
                record["sentence_no"].alias("sentence_no"),
                get(sentences, record["sentence_no"] - 2).alias("previous_sentence"),
                record["sentence"].alias("sentence"),
                get(sentences, record["sentence_no"]).alias("next_sentence"),
            ),
        )

    return loan_exhibits(files, rules).select(
        *FILE_KEY, inline(bind(rules.splitter(col("text")), add_context))
    )


def index_terms(sentences: DataFrame, terms: Sequence[Term], group: str) -> DataFrame:
    """Replace `sentence` with one row per matched term: `term`, its side or category as `group`, and `n_mentions`."""
    group_by_term = constant_map({term.name: term.group for term in terms})

    def count_mentions(mentions: Column) -> Column:
        return transform(
            array_distinct(mentions),
            lambda term: struct(
                term.alias("term"),
                group_by_term[term].alias(group),
                (size(mentions) - size(array_remove(mentions, term))).alias(
                    "n_mentions"
                ),
            ),
        )

    return sentences.select(
        "*", inline(bind(keywords.term_mentions("sentence", terms), count_mentions))
    ).drop("sentence")


def with_keyword_flags(sentences: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the `has_core`, `has_party` and `has_operational` flags."""
    return sentences.withColumns(
        {
            "has_core": keywords.has_core("sentence", rules),
            "has_party": keywords.has_term("sentence", rules.party),
            "has_operational": keywords.has_term("sentence", rules.operational),
        }
    )


def with_noise_flags(sentences: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add an `is_<rule>` flag per noise rule and a `reason` column naming the first matching rule."""
    flags = {
        f"is_{name}": flag
        for name, flag in keywords.noise_flags("sentence", rules).items()
    }
    reason = first_true({name: col(f"is_{name}") for name in rules.noise})
    return sentences.withColumns(flags).withColumn("reason", reason)

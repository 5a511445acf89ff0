"""Use manual reviews to evaluate the date extraction rules and correct the dataset."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    get,
    inline,
    isnull,
    lit,
    pmod,
    regexp_replace,
    struct,
    when,
)

from clausemill.functions import dates
from clausemill.functions.expressions import bind, first_true
from clausemill.functions.identifiers import FILE_KEY
from clausemill.functions.keywords import kept_sentences
from clausemill.operators.dataset import DATASET_COLUMNS, deduplicate_records
from clausemill.operators.documents import loan_exhibits
from clausemill.operators.firms import attach_names
from clausemill.operators.labels import (
    latest_reviewed_dates,
    contract_labels,
    sentence_labels,
)
from clausemill.operators.relational import lookup
from clausemill.operators.sentences import explode_findings
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.tables import constant_table
from clausemill.vocabulary import UNKNOWN

_WHOLE_TEXT_WINDOW = 2**31 - 1
_FILTER_SLOTS = 1 << 21


def date_rule_scores(
    files: DataFrame, date_reviews: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score each date rule against the reviewed dates, for both the header and whole-text search scopes.

    The scan is prefiltered on the hash buckets of the reviewed files, which bounds the broadcast size regardless of
    the number of reviews. The rules run map-side, so only their predictions are joined to the reviews.
    """
    reviewed_dates = latest_reviewed_dates(date_reviews)
    bucket = pmod(F.hash(*FILE_KEY), _FILTER_SLOTS).alias("slot")
    candidates = files.select("*", bucket).join(
        broadcast(reviewed_dates.select(bucket).distinct()), "slot", "left_semi"
    )
    scopes = {
        "header": rules,
        "whole_text": replace(rules, date_window=_WHOLE_TEXT_WINDOW),
    }
    variants = {
        (name, scope): predict(scoped_rules)
        for name, predict in {
            "phrase": _predict_phrase_date,
            "iso": _predict_iso_date,
        }.items()
        for scope, scoped_rules in scopes.items()
    }
    prediction_array = array(
        *(
            struct(*map(lit, key), prediction.alias("answer"))
            for key, prediction in variants.items()
        )
    )
    reviewed = (
        loan_exhibits(candidates, rules)
        .select(*FILE_KEY, prediction_array.alias("tried"))
        .join(reviewed_dates, [*FILE_KEY])
    )
    predictions = reviewed.select(
        "checked_on", inline("tried").alias("rule_name", "scope", "answer")
    )
    all_variants = constant_table(
        files.sparkSession, variants, "rule_name string, scope string"
    )
    outcomes = {
        "n_right": "answer.day = checked_on",
        "n_wrong": "answer.is_given AND checked_on IS NOT NULL AND answer.day IS DISTINCT FROM checked_on",
        "n_missed": "NOT answer.is_given AND checked_on IS NOT NULL",
        "n_spurious": "answer.is_given AND checked_on IS NULL",
        "n_undated": "NOT answer.is_given AND checked_on IS NULL",
    }
    by_variant = predictions.unionByName(
        all_variants, allowMissingColumns=True
    ).groupBy("rule_name", "scope")
    return by_variant.agg(
        *(count_if(expr(condition)).alias(name) for name, condition in outcomes.items())
    ).selectExpr(
        "*",
        "try_divide(n_right, n_right + n_wrong + n_spurious) AS precision",
        "try_divide(n_right, n_right + n_wrong + n_missed) AS recall",
    )


def flag_rejected_records(
    files: DataFrame,
    contract_reviews: DataFrame,
    sentence_reviews: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return records with ISO dates, setting `reason` where a majority of reviews reject the contract or sentence.

    Sentence matching ignores quotes and whitespace, because reviewers alter both when copying a sentence.
    """
    kept = kept_sentences(rules.splitter(col("text")), rules)
    findings = {"effective_date": dates.iso_effective_date("text", rules), "kept": kept}
    normalized_sentence = regexp_replace("sentence", r"""(?U)[\s"'“”’]+""", "")
    records = explode_findings(
        loan_exhibits(files, rules).withColumns(findings)
    ).withColumn("wording", normalized_sentence)
    loan_labels = contract_labels(contract_reviews).withColumnRenamed(
        "label", "is_loan"
    )
    relevance_labels = sentence_labels(
        sentence_reviews.withColumn("sentence", normalized_sentence)
    ).toDF("wording", "is_relevant")
    reason = first_true(
        {"not_a_loan": ~col("is_loan"), "not_relevant": ~col("is_relevant")}
    )
    labelled = lookup(
        lookup(records, loan_labels, FILE_KEY), relevance_labels, "wording"
    )
    return labelled.select(
        *FILE_KEY, "effective_date", "sentence", reason.alias("reason")
    )


def build_corrected_dataset(
    records: DataFrame, date_reviews: DataFrame, name_lines: DataFrame
) -> DataFrame:
    """Build the dataset, overriding extracted dates with reviewed ones. `date_source` records which was used."""
    reviewed_date = coalesce(col("checked_on").cast("string"), lit(UNKNOWN)).alias(
        "checked"
    )
    joined = lookup(
        deduplicate_records(records),
        latest_reviewed_dates(date_reviews).select(*FILE_KEY, reviewed_date),
        FILE_KEY,
    )
    date_source = (
        when(isnull("checked"), "rule").otherwise("review").alias("date_source")
    )
    corrected = joined.withColumn(
        "effective_date", coalesce("checked", "effective_date")
    )
    return attach_names(
        corrected.withColumnRenamed("folder_cik", "firm_id"), name_lines
    ).select(*DATASET_COLUMNS, date_source)


def _predict_phrase_date(rules: Rules) -> Column:
    return bind(
        dates.extract_date_phrase("text", rules),
        lambda phrase: _build_date_prediction(
            phrase != "", dates.parse_written_date(phrase)
        ),
    )


def _predict_iso_date(rules: Rules) -> Column:
    return bind(
        get(dates.extract_effective_dates("text", rules), 0),
        lambda date: _build_date_prediction(date.isNotNull(), date),
    )


def _build_date_prediction(has_prediction: Column, predicted_date: Column) -> Column:
    return struct(has_prediction.alias("is_given"), predicted_date.alias("day"))

"""Metrics for tuning the rules: the impact of each keyword, noise rule and threshold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    md5,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    when,
)

from clausemill.functions import keywords
from clausemill.functions.expressions import bind
from clausemill.functions.identifiers import filing_period
from clausemill.functions.splitting import Splitter
from clausemill.functions.text import letters_and_digits
from clausemill.operators.relational import compute_once, lookup
from clausemill.rules import BASIC_RULES, DEFAULT_RULES, Rules
from clausemill.sources.tables import constant_table
from clausemill.sources.workspace import materialize_with_metric


def compare_rules(
    sentences: DataFrame, current: Rules = DEFAULT_RULES, basic: Rules = BASIC_RULES
) -> DataFrame:
    """Count the sentences kept by both rule sets, only one or neither per filing year, and compute their overlap."""
    flagged = sentences.select(
        "filing_id",
        keywords.is_kept("sentence", basic).alias("basic"),
        keywords.is_kept("sentence", current).alias("current"),
    )
    return (
        flagged.groupBy(filing_period().alias("period"))
        .agg(
            expr("count_if(basic AND current) AS n_both"),
            expr("count_if(basic AND NOT current) AS n_basic_only"),
            expr("count_if(current AND NOT basic) AS n_current_only"),
            expr("count_if(NOT (basic OR current)) AS n_neither"),
        )
        .withColumn(
            "overlap",
            expr("try_divide(n_both, n_both + n_basic_only + n_current_only)"),
        )
    )


def noise_rule_effects(sentences: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count each noise rule's total, first and exclusive matches among the relevant sentences.

    `n_rows_gained` is the number of dataset rows that removing the rule would add.
    """
    hits = array(
        *(
            when(flag, name)
            for name, flag in keywords.noise_flags("sentence", rules).items()
        )
    )
    relevant = sentences.filter(keywords.is_relevant("sentence", rules))
    matched = compute_once(
        relevant, hits=array_compact(hits.cast("array<string>"))
    ).selectExpr(
        "posexplode(hits) AS (turn, noise_rule)",
        "if(size(hits) = 1, struct(folder_cik, sentence), NULL) AS alone",
    )
    effects = matched.groupBy("noise_rule").agg(
        count("*").alias("n_matched"),
        expr("count_if(turn = 0) AS n_first"),
        count("alone").alias("n_alone"),
        count_distinct("alone").alias("n_rows_gained"),
    )
    return _fill_missing_keys(
        effects, [(name,) for name in rules.noise], "noise_rule string"
    )


def term_yields(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the records and firms that use each term, and the records that would be irrelevant without it."""
    flagged = _with_terms(records, rules).withColumn(
        "has_core", keywords.has_core("sentence", rules)
    )
    terms_by_kind = flagged.selectExpr(
        "folder_cik",
        "has_core",
        "stack(2, 'party', party, 'operational', operational) AS (kind, terms)",
    )
    occurrences = terms_by_kind.selectExpr(
        "*", "size(terms) = 1 AND NOT has_core AS is_sole", "explode(terms) AS term"
    )
    term_counts = occurrences.groupBy("term", "kind").agg(
        count("*").alias("n_records"),
        count_distinct("folder_cik").alias("n_firms"),
        count_if("is_sole").alias("n_sole"),
    )
    configured_terms = {
        (term.name, kind)
        for kind in ("party", "operational")
        for term in getattr(rules, kind)
    }
    return _fill_missing_keys(
        term_counts, sorted(configured_terms), "term string, kind string"
    )


def term_pairs(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the record count, firm count and lift for each co-occurring pair of counterparty and operational terms."""
    # A null term acts as a wildcard, so the marginal totals needed for lift are computed in the same pass.
    pair_counts = (
        _with_terms(records, rules)
        .selectExpr(
            "folder_cik",
            "operational",
            "explode(array_append(party, NULL)) AS party_term",
        )
        .selectExpr(
            "folder_cik",
            "party_term",
            "explode(array_append(operational, NULL)) AS operational_term",
        )
        .groupBy("party_term", "operational_term")
        .agg(
            count("*").alias("n_records"), count_distinct("folder_cik").alias("n_firms")
        )
    )
    # There is at most one row per pair of configured terms, so the window partitions do not grow with the data.
    n_total, n_party, n_operational = (
        F.max("n_records").over(Window.partitionBy(*partition_cols)).cast("double")
        for partition_cols in ([], ["party_term"], ["operational_term"])
    )
    lift = col("n_records") * n_total / (n_party * n_operational)
    return pair_counts.withColumn("lift", lift).dropna(
        subset=["party_term", "operational_term"]
    )


def sweep_min_length(
    sentences: DataFrame, lengths: Sequence[int], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows and firms the dataset would have at each minimum sentence length."""
    candidates = sentences.filter(
        keywords.is_kept("sentence", replace(rules, min_length=min(lengths)))
    )
    thresholds_met = F.filter(
        lit(list(lengths)), lambda threshold: threshold <= col("n_chars")
    )
    counts = (
        candidates.select("folder_cik", "sentence")
        .distinct()
        .select("folder_cik", F.length("sentence").alias("n_chars"))
        .select("folder_cik", explode(thresholds_met).alias("min_length"))
        .groupBy("min_length")
        .agg(count("*").alias("n_rows"), count_distinct("folder_cik").alias("n_firms"))
    )
    return _fill_missing_keys(
        counts, [(length,) for length in lengths], "min_length int"
    )


def splitter_recall(
    documents: DataFrame, true_sentences: DataFrame, splitters: Mapping[str, Splitter]
) -> DataFrame:
    """Return each splitter's sentence count and exact-match recall against the distinct ground-truth sentences.

    Only letters and digits are compared, because reviewers alter quotes and whitespace when copying a sentence.
    """
    fingerprint = unhex(md5(letters_and_digits("sentence"))).alias("fingerprint")
    ground_truth, n_true = materialize_with_metric(
        true_sentences.select(fingerprint).dropna().distinct(), count("*")
    )
    splits = (
        struct(lit(name), split(col("text")).alias("sentences"))
        for name, split in splitters.items()
    )
    sentences = documents.select(
        inline(array(*splits)).alias("splitter", "sentences")
    ).select("splitter", explode("sentences").alias("sentence"))
    ground_truth_lookup = ground_truth.withColumn("found", col("fingerprint"))
    counts = (
        lookup(
            sentences.select("splitter", fingerprint),
            ground_truth_lookup,
            "fingerprint",
        )
        .groupBy("splitter")
        .agg(count("*").alias("n_sentences"), count_distinct("found").alias("n_found"))
    )
    filled = _fill_missing_keys(
        counts, [(name,) for name in splitters], "splitter string"
    )
    return filled.withColumn("recall", try_divide("n_found", lit(n_true)))


def boundary_accuracy(
    annotated: DataFrame, splitters: Mapping[str, Splitter]
) -> DataFrame:
    """Score each splitter's sentence boundaries against distinct annotated rows of (text_id, text, sentence_ends).

    Annotations are code point offsets. Two boundaries match if no letter or digit lies between them, so an annotation
    may fall on either side of a period or whitespace. Unannotated texts and offsets at or beyond either end of a text
    are ignored. Precision is 0 if no boundaries are predicted, and recall is 0 if none are annotated.
    """
    splits = [
        _marked_sentences(),
        *(split(col("text")) for split in splitters.values()),
    ]
    segmentations = annotated.dropna(subset="sentence_ends").select(
        "text_id", posexplode(array(*splits)).alias("by", "cut")
    )
    sentences = segmentations.select(
        "text_id", "by", posexplode("cut").alias("i", "sentence")
    )
    lengths = sentences.select(
        "text_id", "by", "i", F.length(letters_and_digits("sentence")).alias("size")
    )
    window = Window.partitionBy("text_id", "by")
    offsets = lengths.withColumns(
        {
            "place": F.sum("size").over(window.orderBy("i")),
            "last": F.sum("size").over(window),
        }
    )
    boundaries = (
        offsets.filter("place > 0 AND place < last")
        .groupBy("text_id", "place")
        .agg(collect_set("by").alias("by"))
    )
    predictions = {
        name: array_contains("by", index) for index, name in enumerate(splitters, 1)
    }
    return evaluate_predictions(
        boundaries.withColumn("label", array_contains("by", 0)), predictions
    ).selectExpr(
        "rule_name AS splitter",
        "true_pos AS n_right_ends",
        "false_pos AS n_false_ends",
        "false_neg AS n_missed_ends",
        "coalesce(precision, 0) AS end_precision",
        "coalesce(recall, 0) AS end_recall",
    )


def rule_predictions(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return predicates on `sentence` for the 'basic' rule, the 'keywords' alone and the 'full' rules."""
    return {
        "basic": keywords.has_keywords("sentence", BASIC_RULES),
        "keywords": keywords.has_keywords("sentence", rules),
        "full": keywords.is_kept("sentence", rules),
    }


def evaluate_predictions(
    labelled: DataFrame, predictions: Mapping[str, Column]
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each named prediction against the `label` column."""
    structs = (
        struct(lit(name).alias("rule_name"), prediction.alias("accepted"))
        for name, prediction in predictions.items()
    )
    counts = (
        labelled.select("label", inline(array(*structs)))
        .groupBy("rule_name")
        .agg(
            expr("count_if(accepted AND label) AS true_pos"),
            expr("count_if(accepted AND NOT label) AS false_pos"),
            expr("count_if(label AND NOT accepted) AS false_neg"),
            expr("count_if(NOT (accepted OR label)) AS true_neg"),
        )
    )
    return _fill_missing_keys(
        counts, [(name,) for name in predictions], "rule_name string"
    ).selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS precision",
        "try_divide(true_pos, true_pos + false_neg) AS recall",
    )


def _marked_sentences() -> Column:
    def split_at_offsets(end_offsets: Column) -> Column:
        def extract_sentence(end: Column, index: Column) -> Column:
            start = coalesce(get(end_offsets, index - 1), lit(0))
            return substring("text", start + 1, end - start)

        return transform(end_offsets, extract_sentence)

    offsets = F.filter("sentence_ends", lambda offset: offset > 0)
    return bind(
        sort_array(array_union(offsets, array(F.length("text")))), split_at_offsets
    )


def _with_terms(records: DataFrame, rules: Rules) -> DataFrame:
    return records.withColumns(
        {
            "party": keywords.extract_terms("sentence", rules.party),
            "operational": keywords.extract_terms("sentence", rules.operational),
        }
    )


def _fill_missing_keys(
    counts: DataFrame, keys: Sequence[tuple], key_schema: str
) -> DataFrame:
    """Return one row of counts per key in `keys`, filling missing keys with zeros."""
    expected = constant_table(counts.sparkSession, keys, key_schema)
    return expected.join(counts, expected.columns, "left").fillna(0)

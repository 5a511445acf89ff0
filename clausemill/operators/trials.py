"""Evaluate many proposed keyword extensions in a single pass over the archive.

Proposals are (rule_set, category, term) rows. They are joined to the sentence tokens instead of being
compiled into the query plan, so the cost is nearly independent of the number of proposals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    bool_or,
    col,
    concat,
    count_if,
    explode_outer,
    expr,
    isnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    struct,
    transform,
    when,
)

from clausemill.functions import keywords
from clausemill.functions.patterns import WORD_END, WORD_START, Pattern, matches
from clausemill.functions.text import clause_form, strip
from clausemill.operators.relational import broadcast_if_small, lookup
from clausemill.operators.sentences import with_keyword_flags
from clausemill.rules import DEFAULT_RULES, TERM_CATEGORIES, Rules
from clausemill.sources.tables import constant_table
from clausemill.sources.workspace import materialize_with_metric

# Sentinel token that never occurs in text. It tags currently kept sentences so the same pass counts the baseline.
_BASELINE_RULE_SET = ""


def evaluate_rule_sets(
    sentences: DataFrame, proposals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return, per rule set, the dataset row count with its terms added to `rules`, and the rows gained and lost."""
    effects = (
        with_keyword_flags(_affected_sentences(sentences, proposals, rules), rules)
        .filter(~keywords.is_noise("sentence", rules))
        .selectExpr(
            "rule_set",
            "has_core OR (has_party AND has_operational) AS before",
            "(has_core OR core OR ((has_party OR party) AND (has_operational OR operational))) AND NOT noise AS after",
        )
        .groupBy("rule_set")
        .agg(
            count_if("before").alias("n_before"),
            expr("count_if(after AND NOT before) AS n_gained"),
            expr("count_if(before AND NOT after) AS n_lost"),
        )
    )
    effects, n_baseline = materialize_with_metric(
        effects, expr("sum(if(rule_set IS NULL, n_before, 0))"), "trials"
    )
    all_rule_sets = (
        proposals.select("rule_set")
        .distinct()
        .join(effects, "rule_set", "left")
        .fillna(0)
    )
    return all_rule_sets.selectExpr(
        "rule_set",
        f"{n_baseline or 0} + n_gained - n_lost AS n_rows",
        "n_gained",
        "n_lost",
    )


def _affected_sentences(
    sentences: DataFrame, proposals: DataFrame, rules: Rules
) -> DataFrame:
    """Return one row per rule set, firm and sentence matching any of the set's terms, with a flag per term category.

    Sentences kept by `rules` also appear under a null rule set, which serves as the baseline.
    """
    baseline_marker = array_compact(
        array(when(keywords.has_keywords("sentence", rules), _BASELINE_RULE_SET))
    )
    tokens = concat(array_distinct(_tokens(lower("sentence"))), baseline_marker)
    candidates = sentences.filter(keywords.is_long_enough("sentence", rules)).select(
        "folder_cik", "sentence", tokens.alias("tokens")
    )
    occurrences = candidates.select(
        "folder_cik", "sentence", explode_outer("tokens").alias("token")
    )
    baseline = constant_table(
        sentences.sparkSession, [(_BASELINE_RULE_SET,)], "token string"
    )
    terms = _searchable_terms(proposals).unionByName(baseline, allowMissingColumns=True)
    return (
        lookup(occurrences, broadcast_if_small(terms), "token", "inner")
        .filter(isnull("regex") | rlike(clause_form("sentence"), "regex"))
        .groupBy("rule_set", "folder_cik", "sentence")
        .agg(
            *(
                bool_or(col("category") == category).alias(category)
                for category in TERM_CATEGORIES
            )
        )
    )


def _searchable_terms(proposals: DataFrame) -> DataFrame:
    """Return the valid terms, each with its longest `token` as the join key.

    Terms other than a single plain word also get a `regex` to verify the match.
    """
    valid_proposals = proposals.filter(col("category").isin(*TERM_CATEGORIES))
    terms = valid_proposals.select(
        "rule_set", "category", clause_form(strip("term")).alias("term")
    ).filter("term != ''")
    tokens_with_length = transform(
        _tokens("term"), lambda token: struct(length(token), token.alias("token"))
    )
    escaped = regexp_replace("term", r"\p{Punct}", r"\\$0")
    regex = when(
        matches("term", Pattern(r"\W")), concat(lit(WORD_START), escaped, lit(WORD_END))
    )
    return terms.distinct().withColumns(
        {"token": array_max(tokens_with_length)["token"], "regex": regex}
    )


def _tokens(text: Column | str) -> Column:
    """Tokenize text into words, treating any other non-whitespace character as its own token."""
    return regexp_extract_all(text, lit(r"(?U)[\p{L}\p{N}_]+|\S"), 0)

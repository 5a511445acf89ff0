"""Discovery of candidate terms missing from the keyword lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    least,
    length,
    row_number,
)

from clausemill.functions import keywords
from clausemill.functions.text import words
from clausemill.operators.relational import compute_once, lookup
from clausemill.operators.sentences import explode_words, word_at
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.tables import constant_table
from clausemill.sources.workspace import materialize

SEED_WORDS = ("supplier", "suppliers", "customer", "customers")
MIN_LETTERS = 4


def find_distinctive_words(
    sentences: DataFrame,
    rules: Rules = DEFAULT_RULES,
    top_n: int = 100,
    min_count: int = 5,
) -> DataFrame:
    """Return the top non-keyword words, ranked by the ratio of kept to rejected sentences containing them.

    Sentences are deduplicated first so that boilerplate does not dominate the ranking.
    """
    deduplicated = (
        sentences.filter(keywords.is_long_enough("sentence", rules))
        .select("sentence")
        .distinct()
    )
    classified = deduplicated.select(
        keywords.is_kept("sentence", rules).alias("is_kept"), "sentence"
    )
    word_counts = (
        classified.select(
            "is_kept", explode(array_distinct(words("sentence"))).alias("word")
        )
        .filter(length("word") >= MIN_LETTERS)
        .groupBy("word")
        .agg(
            count_if("is_kept").alias("n_kept"),
            expr("count_if(NOT is_kept) AS n_other"),
        )
        .filter(least("n_kept", "n_other") >= max(min_count, 1))
    )
    flagged = compute_once(
        word_counts,
        is_listed=keywords.has_term("word", rules.party + rules.operational),
    )
    order = (desc("ratio"), col("word"))
    top_words = (
        flagged.filter("NOT is_listed")
        .withColumn("ratio", expr("n_kept / n_other"))
        .orderBy(*order)
        .limit(top_n)
    )
    # The unpartitioned window is safe because at most `top_n` rows remain.
    position = row_number().over(Window.orderBy(*order))
    return top_words.select(
        "word", position.alias("position"), "n_kept", "n_other", "ratio"
    )


def expand_lexicon(
    sentences: DataFrame,
    seeds: Sequence[str] = SEED_WORDS,
    max_rounds: int = 5,
    words_per_round: int = 3,
) -> DataFrame:
    """Bootstrap a lexicon from seed words, adding in each round the words that share the most contexts with it.

    A context is the two words before and the two after an occurrence. Returns the added words with the
    round that added them, as `round_no`, and their number of shared contexts, as `score`.
    """
    pairs = materialize(_shared_contexts(sentences, seeds), "contexts")
    lexicon, additions = list(seeds), []
    for round_no in range(1, max_rounds + 1):
        in_lexicon = col("word").isin(lexicon)
        lexicon_contexts = pairs.filter(in_lexicon).select("context").distinct()
        scores = (
            lookup(pairs.filter(~in_lexicon), lexicon_contexts, "context", "left_semi")
            .groupBy("word")
            .count()
        )
        top_words = scores.orderBy(desc("count"), "word").take(words_per_round)
        if not top_words:
            break
        lexicon += [word for word, _ in top_words]
        additions += [(word, round_no, score) for word, score in top_words]
    return constant_table(
        sentences.sparkSession, additions, "word string, round_no int, score bigint"
    )


def _shared_contexts(sentences: DataFrame, seeds: Sequence[str]) -> DataFrame:
    """Return distinct (word, context) pairs, excluding contexts seen with only one word (the vast majority)."""
    inner_words = explode_words(sentences.select("sentence").distinct()).filter(
        "i BETWEEN 2 AND size(words) - 3"
    )
    pairs = inner_words.select(
        "word", concat_ws(" ", *map(word_at, (-2, -1, 1, 2))).alias("context")
    )
    eligible = materialize(
        pairs.filter(
            (length("word") >= MIN_LETTERS) | col("word").isin(*seeds)
        ).distinct()
    )
    shared_contexts = (
        eligible.groupBy("context").count().filter("count > 1").select("context")
    )
    return lookup(eligible, shared_contexts, "context", "left_semi")

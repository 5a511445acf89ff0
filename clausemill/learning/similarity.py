"""Distributional word similarity from co-occurrence counts (Levy and Goldberg, 2014).

A word's vector holds its positive pointwise mutual information (PPMI) with each context word at each
offset. Vectors are stored as a sparse (word, context, weight) table, so the vocabulary does not have to fit
in a single process's memory and the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    transform,
    when,
)

from clausemill.functions.expressions import constant_map
from clausemill.functions.patterns import WORD_END, any_of
from clausemill.functions.text import clause_form, words
from clausemill.operators.relational import compute_once, lookup, top_per_group
from clausemill.operators.sentences import word_at
from clausemill.rules import Term
from clausemill.sources.workspace import materialize, materialize_with_metric

_CONTEXT_OFFSETS = (-2, -1, 1, 2)


def word_vectors(
    sentences: DataFrame, min_count: int = 5, terms: Sequence[Term] = ()
) -> DataFrame:
    """Return L2-normalized PPMI vectors as (word, context, weight) for words with at least `min_count` occurrences.

    Sentences are deduplicated so that boilerplate does not dominate the vectors. All spellings of each of the
    `terms`, including plurals and phrases, are normalized to a single token: the lowercased term name.
    """
    contexts = array(
        *(
            concat_ws(" ", lit(str(offset)), word_at(offset))
            for offset in _CONTEXT_OFFSETS
        )
    )
    pair_counts = (
        compute_once(
            sentences.select("sentence").distinct(),
            words=_tokenize_with_terms("sentence", terms),
        )
        .select("words", posexplode("words").alias("i", "word"))
        .select("word", explode(contexts).alias("context"))
        .groupBy("word", "context")
        .agg(count("*").cast("double").alias("n"))
    )
    pair_counts, n_pairs = materialize_with_metric(pair_counts, F.sum("n"), "pairs")
    word_counts = (
        pair_counts.groupBy("word")
        .agg(F.sum("n").alias("n_word"))
        .filter(col("n_word") >= min_count * len(_CONTEXT_OFFSETS))
    )
    context_counts = (
        pair_counts.groupBy("context")
        .agg(F.sum("n").alias("n_context"))
        .filter(col("n_context") >= min_count)
    )
    pmi = log(col("n") / col("n_word") * (n_pairs or 0.0) / col("n_context"))
    weights = lookup(
        lookup(pair_counts, word_counts, "word", "inner"),
        context_counts,
        "context",
        "inner",
    )
    weights = materialize(
        weights.select("word", "context", pmi.alias("weight")).filter("weight > 0"),
        "weights",
    )
    norms = weights.groupBy("word").agg(expr("sqrt(sum(weight * weight)) AS length"))
    return lookup(weights, norms, "word").selectExpr(
        "word", "context", "weight / length AS weight"
    )


def nearest_words(
    vectors: DataFrame, keywords: Sequence[str], n: int = 10
) -> DataFrame:
    """Return the top `n` words by cosine `similarity` for each keyword that has a vector, ranked in `position`."""
    keyword_vectors = vectors.filter(col("word").isin(*keywords)).toDF(
        "keyword", "context", "keyword_weight"
    )
    similarities = (
        lookup(vectors, keyword_vectors, "context", "inner")
        .filter("word != keyword")
        .groupBy("keyword", "word")
        .agg(expr("round(sum(weight * keyword_weight), 9) AS similarity"))
    )
    return top_per_group(
        similarities, ["keyword"], [desc("similarity"), col("word")], n, "position"
    )


def _tokenize_with_terms(text_column: str, terms: Sequence[Term]) -> Column:
    names = {
        " ".join(spelling.lower().split()): term.name.lower()
        for term in terms
        for spelling in term.spellings
    }
    if phrases := [
        spelling for spelling in names if spelling and not spelling.isalpha()
    ]:
        tokens = regexp_extract_all(
            clause_form(text_column), lit(rf"{any_of(phrases)}{WORD_END}|\p{{L}}+"), 0
        )
    else:
        tokens = words(text_column)
    return transform(
        tokens,
        lambda token: when(token.isin(*names), constant_map(names)[token]).otherwise(
            token
        ),
    )

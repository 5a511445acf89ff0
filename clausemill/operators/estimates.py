"""Approximate corpus statistics using mergeable sketches and sampling, which shuffle summaries instead of text."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from clausemill.functions import identifiers as ids
from clausemill.functions.dates import date_phrase_end
from clausemill.functions.identifiers import FILE_KEY
from clausemill.operators.archive import filter_exhibits
from clausemill.operators.documents import loan_exhibits
from clausemill.operators.sentences import (
    explode_sentences,
    explode_words,
    with_findings,
    word_at,
)
from clausemill.rules import DEFAULT_RULES, Rules

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 10_000
_SKETCH_GROUPS = 64


def distinct_sentences_by_year(
    files: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count loan exhibit sentences per filing year, with yearly and cumulative HyperLogLog distinct counts."""
    documents = loan_exhibits(files, rules).select(
        ids.filing_year().alias("filing_year"), "text"
    )
    yearly_sketches = (
        explode_sentences(documents.filter("filing_year IS NOT NULL"), rules=rules)
        .groupBy("filing_year")
        .agg(
            count("*").alias("n_sentences"),
            hll_sketch_agg("sentence", _HLL_BITS).alias("sketch"),
        )
    )
    # The unpartitioned window is safe because there is only one sketch per year.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("filing_year"))
    return yearly_sketches.select(
        "filing_year",
        "n_sentences",
        hll_sketch_estimate("sketch").alias("distinct_in_year"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
    )


def date_offset_quantiles(
    files: DataFrame,
    rules: Rules = DEFAULT_RULES,
    quantiles: Sequence[float] = (0.5, 0.9, 0.95, 0.99),
) -> DataFrame:
    """Estimate quantiles of the character offset at which a loan exhibit's date phrase ends, per file format."""
    offsets = loan_exhibits(files, rules).select(
        ids.file_format().alias("file_format"),
        date_phrase_end("text", rules).alias("offset"),
    )
    format_stats = offsets.groupBy("file_format").agg(
        count("offset").alias("n_documents"),
        percentile_approx("offset", list(quantiles), _QUANTILE_ACCURACY).alias(
            "char_offset"
        ),
    )
    return (
        format_stats.withColumn(
            "quantile", lit(list(quantiles)).cast("array<decimal(3,2)>")
        )
        .select(
            "file_format", "n_documents", inline(arrays_zip("quantile", "char_offset"))
        )
        .select("file_format", "quantile", "n_documents", "char_offset")
    )


def frequent_phrases(
    sentences: DataFrame, length: int = 3, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Return all n-grams of `length` words with a relative frequency of at least `support`, with estimated counts.

    Counts are off by at most `error` times the total, and no phrase below `support - 2 * error` is returned.
    Per-task sketches are merged in a fixed number of groups so that no single task receives all of them.
    """
    # Split the error budget evenly between the sketch (3.5 / max_items_tracked) and top-k truncation.
    max_items_tracked = math.ceil(7 / error)
    top_k = math.ceil(2 / error)
    ngram_starts = explode_words(sentences.select("sentence")).filter(
        word_at(length - 1).isNotNull()
    )
    ngrams = ngram_starts.select(
        pmod(spark_partition_id(), _SKETCH_GROUPS).alias("task_group"),
        concat_ws(" ", *map(word_at, range(length))).alias("phrase"),
    )
    estimates = (
        ngrams.groupBy("task_group")
        .agg(
            F.expr(f"approx_top_k(phrase, {top_k}, {max_items_tracked}) AS top"),
            count("*").alias("n"),
        )
        .withColumn("n_total", F.sum("n").over(Window.partitionBy()))
        .selectExpr("inline(top) AS (phrase, in_group)", "n_total")
        .groupBy("phrase")
        .agg(F.sum("in_group").alias("estimate"), F.max("n_total").alias("n_total"))
    )
    return estimates.filter(col("estimate") >= col("n_total") * (support - error))


def estimate_from_sample(
    files: DataFrame, rules: Rules = DEFAULT_RULES, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Extrapolate corpus counts from a deterministic sample of exhibits, selected by hashing each file's path."""
    population = filter_exhibits(files)
    normalized_hash = shiftrightunsigned(xxhash64(*FILE_KEY, lit(seed)), 11) / 2.0**53
    measures = {
        "exhibits": "1",
        "loan_exhibits": "int(is_loan_exhibit)",
        "sentences": "size(sentences)",
        "records": "size(kept)",
    }
    sample_findings = with_findings(
        population.filter(normalized_hash < fraction), rules
    )
    counts = sample_findings.selectExpr(
        *(f"{expr} AS {name}" for name, expr in measures.items())
    )
    totals = counts.unionByName(
        population.selectExpr("1 AS listed"), allowMissingColumns=True
    ).selectExpr(
        "count(listed) AS n_population",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in measures),
    )
    estimate = F.round(col("in_sample") / fraction).cast("bigint")
    unpivoted = totals.unpivot("n_population", list(measures), "measure", "in_sample")
    return unpivoted.select(
        "measure", "n_population", "in_sample", estimate.alias("estimate")
    )

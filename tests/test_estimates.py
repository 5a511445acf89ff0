"""Tests that sketch- and sample-based estimates stay within their error bounds of the exact results."""

import math
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import concat, expr, lit, translate

from clausemill.functions.identifiers import FILE_KEY
from clausemill.operators.estimates import frequent_phrases
from clausemill.plans import estimates
from clausemill.vocabulary import DATE_PHRASE_PATTERN
from tests import plain
from tests.support import DATA_DIR_FIXTURES, SqlResults, collect_sorted_rows


@pytest.fixture(scope="module", params=DATA_DIR_FIXTURES)
def archive(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, SqlResults(data_dir)


def test_approx_distinct_sentences_within_error_bounds(spark, archive):
    data_dir, sql_results = archive
    sentences = [
        row
        for row in collect_sorted_rows(
            sql_results["loan_sentences"], "filing_year", "sentence"
        )
        if row[0]
    ]
    expected = [
        (
            year,
            count,
            pytest.approx(
                len({text for filing_year, text in sentences if filing_year == year}),
                rel=0.05,
                abs=2,
            ),
            pytest.approx(
                len({text for filing_year, text in sentences if filing_year <= year}),
                rel=0.05,
                abs=2,
            ),
        )
        for year, count in Counter(year for year, _ in sentences).items()
    ]
    assert (
        collect_sorted_rows(estimates.approx_distinct_sentences(spark, data_dir))
        == expected
    )


def test_approx_date_offsets_within_rank_error_bounds(spark, archive):
    data_dir, sql_results = archive
    offsets = defaultdict(list)
    for file_name, text in collect_sorted_rows(
        sql_results["loan_exhibits"], "file_name", "text"
    ):
        if match := re.search(DATE_PHRASE_PATTERN.regex, text, re.IGNORECASE):
            offsets[file_name[-3:]].append(match.end())
    rows = collect_sorted_rows(estimates.approx_date_offsets(spark, data_dir))
    assert [(row[0], float(row[1])) for row in rows] == list(
        product(sorted(offsets), (0.5, 0.9, 0.95, 0.99))
    )
    for file_format, quantile, n, offset in rows:
        ranks = [
            rank
            for rank, value in enumerate(sorted(offsets[file_format]), 1)
            if value == offset
        ]
        assert n == len(offsets[file_format])
        assert any(abs(rank - float(quantile) * n) <= 0.002 * n + 1 for rank in ranks)


def assert_frequent_phrases(result_df, sentences):
    sentence_trigrams = (
        zip(words, words[1:], words[2:], strict=False)
        for words in map(plain.words, sentences)
    )
    exact_counts = Counter(
        " ".join(trigram) for trigrams in sentence_trigrams for trigram in trigrams
    )
    total = exact_counts.total()
    rows = collect_sorted_rows(result_df)
    assert {
        phrase for phrase, count in exact_counts.items() if count >= 0.001 * total
    } <= {row[0] for row in rows}
    for phrase, estimate, n_total in rows:
        assert exact_counts[phrase] >= 0.0008 * total
        assert abs(estimate - exact_counts[phrase]) <= 0.0002 * total
        assert n_total == total


def test_approx_frequent_phrases_within_error_bounds(spark, archive):
    data_dir, sql_results = archive
    sentences = sql_results["records"]["sentence"].to_pylist()
    assert_frequent_phrases(
        estimates.approx_frequent_phrases(spark, data_dir), sentences
    )


def test_frequent_phrases_within_error_bounds_when_sketches_overflow(spark):
    word_id = expr("if(id % 3 = 0, int(sqrt(id % 40000)), id)")
    word = translate(word_id.cast("string"), "0123456789", "abcdefghij")
    sentences_df = spark.range(450_000, numPartitions=3).select(
        concat(lit("one two "), word).alias("sentence")
    )
    assert_frequent_phrases(
        frequent_phrases(sentences_df), sentences_df.toArrow()["sentence"].to_pylist()
    )


def test_trial_run_estimate_within_sampling_error(spark, archive):
    data_dir, sql_results = archive
    table_by_measure = {
        "exhibits": "exhibit_texts",
        "loan_exhibits": "loan_gate",
        "sentences": "split_sentences",
        "records": "records",
    }
    counts_per_file = {
        measure: Counter(collect_sorted_rows(sql_results[table], *FILE_KEY))
        for measure, table in table_by_measure.items()
    }
    rows = collect_sorted_rows(estimates.trial_run_estimate(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (measure, len(counts_per_file["exhibits"]))
        for measure in sorted(table_by_measure)
    ]
    for measure, _, sample_count, estimate in rows:
        assert estimate == 10 * sample_count
        assert abs(estimate - counts_per_file[measure].total()) <= 15 * math.hypot(
            *counts_per_file[measure].values()
        )

    full_sample_rows = collect_sorted_rows(
        estimates.trial_run_estimate(spark, data_dir, fraction=1.0),
        "measure",
        "estimate",
    )
    assert full_sample_rows == sorted(
        (measure, counts.total()) for measure, counts in counts_per_file.items()
    )

"""Tests for language identification: brute-force checks of segmentation likelihoods and held-out accuracy."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clausemill.llm import jobs
from clausemill.llm.language import (
    MAX_LANGUAGES,
    LanguageModel,
    PieceIndex,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows

PIECES = [b"ab", b"ba", b"aba", b"bab", b" a", b"abab", b"ka", b"lo", "ж".encode()]
CYRILLIC_SYLLABLES = ("жа", "ко", "ли")


def enumerate_segmentations(word, pieces):
    if not word:
        return [[]]
    prefixes = (
        word[:size] for size in range(1, len(word) + 1) if word[:size] in pieces
    )
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :], pieces)
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    index = PieceIndex(PIECES)
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(index)), 2).T
    piece_probs = dict(zip(index.spellings.to_pylist(), probabilities, strict=True))
    words = [b"a", b"abababab", b" abba", "жabж".encode(), b"z" * 64]
    likelihoods = [
        sum(
            math.prod(map(piece_probs.get, segmentation))
            for segmentation in enumerate_segmentations(word, piece_probs)
        )
        for word in words
    ]
    model = LanguageModel(index, ["x", "y"], np.array([0.5, 0.5]), probabilities)
    assert model.log_likelihoods(pa.array(words)) == pytest.approx(np.log(likelihoods))


def test_training_weights_piece_counts_by_segmentation_probability(spark):
    model = train_language_model(
        documents(spark, [(1, "Abab, abba abba 7", "x")]), PIECES, iterations=1
    )
    pieces = model.pieces.spellings.to_pylist()
    expected_counts = Counter()
    for word in (b"abab", b" abba", b" abba"):
        segmentations = enumerate_segmentations(word, pieces)
        weights = [len(pieces) ** -len(segmentation) for segmentation in segmentations]
        for segmentation, weight in zip(segmentations, weights, strict=True):
            for piece in segmentation:
                expected_counts[piece] += weight / sum(weights)
    assert model.probabilities[:, 0] == pytest.approx(
        [expected_counts[piece] / expected_counts.total() for piece in pieces],
        2e-3,
        1e-5,
    )


def compute_prefix_log_sums(word, log_probs):
    """Return the log of the total probability over all segmentations for each prefix of the word."""
    log_sums = [0.0]
    for end in range(1, len(word) + 1):
        starts = (
            start
            for start in range(max(0, end - 4), end)
            if word[start:end] in log_probs
        )
        log_sums.append(
            np.logaddexp.reduce(
                [log_sums[start] + log_probs[word[start:end]] for start in starts]
            )
        )
    return log_sums


def test_log_likelihood_does_not_truncate_long_words():
    index = PieceIndex(PIECES)
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(index)), 2).T
    log_probs = dict(
        zip(index.spellings.to_pylist(), np.log(probabilities), strict=True)
    )
    words = [
        b"ab" * 250,
        b"z" * 3000,
        b"a",
        "жaba".encode() * 100,
        *(b"abab" * 4 + b"a" * n for n in (0, 1, 16)),
    ]
    model = LanguageModel(index, ["x", "y"], np.array([0.5, 0.5]), probabilities)
    expected = np.array(
        [compute_prefix_log_sums(word, log_probs)[-1] for word in words]
    )
    assert model.log_likelihoods(pa.array(words)) == pytest.approx(expected, rel=1e-9)


def test_training_counts_all_pieces_in_long_word(spark):
    word = b"ab" * 150 + b"ka" * 100
    model = train_language_model(
        documents(spark, [(1, word.decode(), "x")]), PIECES, iterations=1
    )
    log_probs = dict.fromkeys(
        model.pieces.spellings.to_pylist(), -math.log(len(model.pieces))
    )
    forward = compute_prefix_log_sums(word, log_probs)
    backward = compute_prefix_log_sums(
        word[::-1], {piece[::-1]: log_prob for piece, log_prob in log_probs.items()}
    )[::-1]
    piece_starts = [
        [n for n in range(len(word)) if word.startswith(piece, n)]
        for piece in log_probs
    ]
    expected_counts = [
        sum(
            math.exp(forward[n] + backward[n + len(piece)] - forward[-1])
            for n in starts
        )
        for piece, starts in zip(log_probs, piece_starts)
    ]
    assert model.probabilities[:, 0] == pytest.approx(
        np.array(expected_counts) / sum(expected_counts), 2e-3, 1e-5
    )


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(
            documents(spark, [(n, "a", str(n)) for n in range(MAX_LANGUAGES + 1)]),
            PIECES,
        )


def test_edge_case_documents_are_identified_or_undetermined(spark):
    training_rows = [(n, generate_text(n, 40), "latin") for n in range(9)]
    training_rows += [
        (n, generate_text(n, 40, CYRILLIC_SYLLABLES), "slavic") for n in range(9)
    ]
    model = train_language_model(
        documents(spark, training_rows + EDGE_CASE_DOCUMENTS, clashing=True),
        PIECES,
        6,
        iterations=1,
    )
    assert model.languages == ["latin", "slavic"]
    mixed_language_doc = (
        908,
        f"{generate_text(1, 2000)} {generate_text(1, 9000, CYRILLIC_SYLLABLES).upper()}",
    )
    result = identify_languages(
        documents(spark, [*EDGE_CASE_DOCUMENTS, mixed_language_doc], clashing=True),
        model,
    ).toArrow()
    rows = [
        row
        for row in collect_sorted_rows(result, "doc_id", "lang_pred", "score")
        if row[0] != 907
    ]
    full_confidence = pytest.approx(1)
    assert rows == [
        (None, "latin", full_confidence),
        *((doc_id, "und", 0) for doc_id in range(901, 905)),
        *((doc_id, "latin", full_confidence) for doc_id in (905, 906, 906)),
        (908, "slavic", full_confidence),
    ]
    assert all(0 <= score <= 1 for score in result["score"].to_pylist())
    assert_extra_columns_preserved(result, "lang_pred", "score")
    assert identify_languages(documents(spark, []), model).collect() == []


def test_ties_resolve_to_first_language_in_sort_order(spark):
    docs_df = documents(spark, [(1, "abab", "y"), (2, "abab", "x")])
    predictions_df = identify_languages(
        docs_df, train_language_model(docs_df, PIECES, iterations=1)
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("x", 0.5)] * 2


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(documents(spark, []), PIECES)
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "words")]), model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = dict(
        collect_sorted_rows(
            jobs.read_input(spark, sample_dir, "documents"), "doc_id", "lang"
        )
    )
    rows = collect_sorted_rows(jobs.document_languages(spark, sample_dir))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        >= 0.98
    )

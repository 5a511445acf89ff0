"""Tests for the positive-unlabelled toxicity classifier. The insults are made-up nonsense words."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from clausemill.llm import jobs, toxicity
from clausemill.llm.toxicity import (
    ToxicityModel,
    TrainingOptions,
    minimize_risk,
    score_toxicity,
    train_toxicity_model,
)
from clausemill.sources.tables import constant_table, table_path
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows

INSULTS = ["blorfy", "Zanqhead", "wexgrub!", "fjörbix", "grubwexling"]
CORPUS = [
    (
        n,
        " ".join(
            [generate_text(n, 40), *random.Random(n).sample(INSULTS, 2 * (n % 8 == 0))]
        ),
    )
    for n in range(800)
]


@pytest.fixture(scope="module")
def model(spark):
    positives_df = constant_table(
        spark, [(n,) for n in [*range(0, 800, 24), 0, None, 5000]], "doc_id bigint"
    )
    docs = documents(spark, CORPUS + EDGE_CASE_DOCUMENTS, clashing=True)
    return train_toxicity_model(
        docs, positives_df, 1 / 8, TrainingOptions(max_unlabelled=600)
    )


def test_detects_unlabelled_toxic_documents(spark, model):
    predictions = collect_sorted_rows(
        score_toxicity(documents(spark, CORPUS), model), "doc_id", "predicted"
    )
    assert predictions == [(n, int(n % 8 == 0)) for n in range(800)]


def test_edge_case_documents_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    docs = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (1, f"{LONG_TEXT} BLORFY,wexgrub")], clashing=True
    )
    result = score_toxicity(docs, model).toArrow()
    rows = collect_sorted_rows(result, "doc_id", "score", "predicted")
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 1
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) == (doc_id == 1)
        for doc_id, score, predicted in rows
    )
    assert_extra_columns_preserved(result, "score", "predicted")
    assert score_toxicity(documents(spark, []), model).collect() == []


def reference_features(text):
    """Return each space-padded word and its byte 5-grams."""
    words = [f" {word} ".encode() for word in re.findall(r"[^\W\d_]+", text.lower())]
    return [
        feature
        for word in words
        for feature in [(word,), *(word[n : n + 5] for n in range(len(word) - 4))]
    ]


def test_scores_match_brute_force_and_detect_features_at_any_offset_in_unspaced_text(
    spark,
):
    words = ["blorfy", "kalo", "乌龟蛋"]
    hashes, _ = toxicity._hash_word_features(pa.array(words))
    weights = np.random.default_rng(0).random(len(hashes))
    model = ToxicityModel(-2, np.sort(hashes), weights[np.argsort(hashes)])
    feature_weights = dict(
        zip(reference_features(" ".join(words)), weights, strict=True)
    )
    texts = [text for _, text in CORPUS[:50]] + [
        "天" * offset + "乌龟蛋" + "地" * 50 for offset in range(1, 200)
    ]
    expected = [
        1
        / (
            1
            + np.exp(
                2
                - sum(feature_weights.get(f, 0) for f in set(reference_features(text)))
            )
        )
        for text in texts
    ]
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, list(enumerate(texts))), model),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(expected) and min(
        expected[50:]
    ) > 0.5


def test_optimizer_follows_numerical_gradient_of_non_negative_risk():
    is_toxic = np.arange(60) < 10
    prior = 0.4
    options = TrainingOptions(dropout=0, steps=60)
    has_feature = (
        np.random.default_rng(0).random((60, 5))
        < np.where(is_toxic, 0.7, 0.05)[:, None]
    )

    def compute_risks(parameters):
        scores = 1 / (
            1 + np.exp(-has_feature.astype(float) @ parameters[:-1] - parameters[-1])
        )
        positive_risk = prior * (1 - scores[is_toxic]).mean()
        return np.array(
            [positive_risk, scores[~is_toxic].mean() - prior * scores[is_toxic].mean()]
        )

    parameters, first_moment, second_moment, n_corrections = (
        np.append(np.zeros(5), np.log(prior / (1 - prior))),
        0,
        0,
        0,
    )
    for step in range(1, options.steps + 1):
        risk_gradients = (
            np.array(
                [
                    compute_risks(parameters + delta)
                    - compute_risks(parameters - delta)
                    for delta in 1e-5 * np.eye(6)
                ]
            )
            / 2e-5
        )
        n_corrections += (is_negative := compute_risks(parameters)[1] < 0)
        gradient = -risk_gradients[:, 1] if is_negative else risk_gradients.sum(axis=1)
        gradient[:-1] += options.penalty * prior / 10
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        parameters -= (
            options.learning_rate
            * first_moment
            / (1 - 0.9**step)
            / np.sqrt(second_moment / (1 - 0.99**step))
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    fitted = minimize_risk(
        *np.nonzero(has_feature), is_toxic, ~is_toxic, 5, prior, options
    )
    assert (
        fitted == pytest.approx(parameters, abs=1e-5)
        and 0 < n_corrections < options.steps
    )


@pytest.mark.parametrize("task_pairs", [TrainingOptions.task_pairs, 100_000])
def test_learns_insults_despite_near_duplicates_of_long_toxic_text(spark, task_pairs):
    long_text = generate_text(
        "rant",
        1500,
        [consonant + vowel for consonant in "bcfghjwxyz" for vowel in "aeiou"],
    )
    near_duplicates = [
        (n, f"{long_text} {generate_text(n, 3)}") for n in range(1000, 1150)
    ]
    positives_df = constant_table(
        spark,
        [(n,) for n in [*range(0, 800, 24), *range(1000, 1150, 3)]],
        "doc_id bigint",
    )
    docs = documents(spark, CORPUS + near_duplicates)
    model = train_toxicity_model(
        docs, positives_df, 250 / 950, TrainingOptions(task_pairs=task_pairs)
    )
    predictions = collect_sorted_rows(
        score_toxicity(docs, model), "doc_id", "predicted"
    )
    assert predictions == [
        (n, int(n % 8 == 0 or n >= 1000)) for n, _ in CORPUS + near_duplicates
    ]


def test_shards_are_bounded_and_cover_all_positive_and_unlabelled_examples(spark):
    rows = [(n, n < 12, n >= 6, list(range(10 * (n < 40)))) for n in range(100)]
    examples_df = constant_table(
        spark,
        rows,
        "text bigint, is_toxic boolean, is_unlabelled boolean, cues array<int>",
    )
    shards = toxicity._shard_examples(examples_df, 12, 94, task_pairs=90).toPandas()
    totals = (
        shards.assign(pairs=shards["cues"].map(len))
        .groupby("shard")[["toxic", "unlabelled", "pairs"]]
        .sum()
    )
    assert totals.sum().tolist() == pytest.approx([12, 94, 400])
    assert (
        len(totals) == 5 and totals["pairs"].max() <= 90 and totals["toxic"].min() == 2
    )


def test_aggregating_featureless_examples_does_not_change_fit():
    is_toxic = np.arange(200) < 20
    feature_lists = [[3, 7][: n % 3] if n < 50 else [] for n in range(200)]
    rows = [
        (n, float(is_toxic[n]), float(not is_toxic[n]), features)
        for n, features in enumerate(feature_lists)
    ]
    featureless_row = -1, *np.sum([row[1:3] for row in rows if not row[3]], axis=0), []
    shard = pa.table(
        list(zip(featureless_row, *(row for row in rows if row[3]))),
        ["text", "toxic", "unlabelled", "cues"],
    )
    pairs = np.array(
        [
            (n, column)
            for n, features in enumerate(feature_lists)
            for column in range(len(features))
        ]
    ).T
    fit = toxicity._fit_shard(shard, 0.1, TrainingOptions())
    expected = minimize_risk(*pairs, is_toxic, ~is_toxic, 2, 0.1, TrainingOptions())
    assert fit["cue"].to_pylist() == [3, 7, -1] and fit[
        "weight"
    ].to_numpy() == pytest.approx(expected)


def test_featureless_examples_produce_bias_only_model(spark):
    docs = documents(spark, [(1, "kalo"), (2, None), (3, "mira")])
    model = train_toxicity_model(docs, docs.where("doc_id = 1"), prior=0.2)
    assert model.bias < 0 and not len(model.cues)


def test_class_prior_corrects_for_unlabelled_positives():
    """All toxic texts have the feature but only a tenth are labelled, so treating the rest as negatives would reject it."""
    is_toxic = np.arange(1020) < 20
    example_indices = np.arange(220)
    weight, bias = minimize_risk(
        example_indices,
        example_indices * 0,
        is_toxic,
        ~is_toxic,
        1,
        0.2,
        TrainingOptions(),
    )
    assert bias < 0 < weight + bias
    assert (
        sum(
            minimize_risk(
                example_indices,
                example_indices * 0,
                is_toxic,
                ~is_toxic,
                1,
                0.02,
                TrainingOptions(),
            )
        )
        < 0
    )


def test_overfitting_cannot_make_risk_negative():
    is_toxic = np.arange(1020) < 20
    example_indices = np.arange(20)
    *weights, bias = minimize_risk(
        example_indices,
        example_indices,
        is_toxic,
        ~is_toxic,
        20,
        0.2,
        TrainingOptions(dropout=0),
    )
    scores = 1 / (1 + np.exp(-bias - np.append(weights, 0)))
    assert scores[-1] - 0.2 * scores[:-1].mean() > -0.02


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = train_toxicity_model(empty_df, empty_df, prior=0.9)
    assert collect_sorted_rows(
        score_toxicity(documents(spark, CORPUS[:1]), model), "predicted"
    ) == [(0,)]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    """Every held-out label is flipped, so only a model trained without them disagrees with all of them."""
    held_out = {n for n in range(800) if zlib.crc32(b"%d" % n) % 5 == 0}
    labels = [
        (n, None if n % 7 == 0 else int((n % 8 == 0) != (n in held_out)))
        for n in range(600)
    ]
    constant_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        table_path(str(tmp_path), "labels")
    )
    documents(spark, CORPUS).write.parquet(table_path(str(tmp_path), "documents"))
    rows = collect_sorted_rows(
        jobs.toxicity_scores(spark, str(tmp_path)), "doc_id", "held_out", "predicted"
    )
    assert rows == [(n, n in held_out, int(n % 8 == 0)) for n in range(800)]

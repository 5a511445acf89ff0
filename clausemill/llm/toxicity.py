"""A positive-unlabelled (PU) toxicity classifier, trained on confirmed toxic documents and unlabelled text.

The negative-class risk is estimated as the risk on unlabelled text minus the toxic contribution, derived from the
class prior and the confirmed examples. A flexible model can drive that estimate below zero by overfitting, so it is
clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

Features are binary indicators for words and their character 5-grams. Spark counts them over the sample and selects
those overrepresented in the confirmed examples (the model's `cues`). Weights are non-negative, so a few insults are
detected in a text of any length. Tasks fit the weights on bounded-size shards of the sample, and Spark averages
them, so only the model is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count_if,
    expr,
    lit,
    log,
    row_number,
    size,
    struct,
    xxhash64,
)

from clausemill.llm.buffers import (
    as_lists,
    blocks,
    lengths_to_offsets,
    parent_indices,
    pack,
    mix64,
    segment_sum,
    unpack,
)
from clausemill.llm.columns import apply_arrow_udf, whole_text, expand_struct
from clausemill.llm.words import Pretokenizer, WordCache
from clausemill.operators.relational import lookup
from clausemill.sources.tables import constant_table
from clausemill.sources.workspace import (
    rebalance_for_write,
    materialize,
    materialize_with_metric,
)

_NGRAM_BYTES = 5
_BIAS = -1
_EXAMPLE_SCHEMA = (
    "shard int, text bigint, toxic double, unlabelled double, cues array<int>"
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TrainingOptions:
    """Sample size limits, feature selection thresholds and optimizer settings.

    A feature is selected if its estimated precision is at least `min_precision` and its log-likelihood ratio against
    chance is at least `min_evidence`. `penalty` is the L1 regularization strength, in misclassified confirmed examples
    per unit of weight. Each step masks a `dropout` fraction of feature occurrences, so that a text can be recognized
    from a subset of its features. Each task fits about `task_pairs` (text, feature) pairs.
    """

    max_toxic: int = 10_000
    max_unlabelled: int = 30_000
    min_evidence: float = 4
    min_precision: float = 0.5
    penalty: float = 0.08
    dropout: float = 0.5
    steps: int = 400
    learning_rate: float = 0.1
    task_pairs: int = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: a text's log-odds are `bias` plus the `weights` of its matching `cues` (sorted feature hashes)."""

    bias: float
    cues: np.ndarray = field(default_factory=partial(np.zeros, 0, np.int64))
    weights: np.ndarray = field(default_factory=partial(np.zeros, 0))


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    options: TrainingOptions = TrainingOptions(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a model with the IDs in `confirmed` as positive examples and all documents as unlabelled data.

    `prior` is the fraction of all documents that are toxic, and the confirmed ones should be representative of them.
    At most `max_toxic` confirmed and `max_unlabelled` unlabelled IDs are sampled by hash, and their full texts are
    read. Identical texts are deduplicated, null texts are treated as empty, and rows with a null ID are ignored.
    With no confirmed examples, the model has no features and predicts every text as non-toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share between 0 and 1")
    rows = docs.select(col(doc_id).alias("id"), whole_text(text).alias("text"))
    label_counts = struct(count_if("is_toxic"), count_if("is_unlabelled"))
    sampled_rows = _draw_sample(
        rows, confirmed.select(col(doc_id).alias("id")), options
    )
    sample, (n_toxic, n_unlabelled) = materialize_with_metric(
        sampled_rows, label_counts, "toxicity-sample"
    )
    if not n_toxic:
        return ToxicityModel(_logit(min(prior, 0.49)))

    features = _select_features(sample, n_toxic, n_unlabelled, prior, options)
    matcher = _FeatureMatcher(features)
    matched_features = apply_arrow_udf(
        lambda texts: [as_lists(*matcher(texts))], "cues array<int>", col("text")
    )
    examples = expand_struct(sample, matched_features).withColumn(
        "text", xxhash64("text")
    )
    shards = _shard_examples(
        examples, n_toxic, n_unlabelled, options.task_pairs
    ).groupBy("shard")
    shard_weights = shards.applyInArrow(
        lambda shard: _fit_shard(shard, prior, options),
        "cue int, weight double, toxic double",
    )
    averaged_weights = shard_weights.groupBy("cue").agg(
        expr("sum(weight * toxic) / sum(toxic) AS weight")
    )
    coefficients = (
        averaged_weights.filter(f"weight > 0 OR cue = {_BIAS}").toArrow().sort_by("cue")
    )
    feature_indices = coefficients["cue"].to_numpy()
    weights = coefficients["weight"].to_numpy()
    return ToxicityModel(float(weights[0]), features[feature_indices[1:]], weights[1:])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text, and `predicted`: 1 if the score is at least 0.5, otherwise 0.

    Words are never truncated. Null and empty texts score the same as a text with no matching features, duplicate
    rows get the same score, and empty input returns no rows. No shuffle is required.
    """
    matcher = _FeatureMatcher(model.cues)

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        feature_indices, offsets = matcher(texts)
        scores = _sigmoid(
            model.bias
            + segment_sum(model.weights[feature_indices], offsets, np.float64)
        )
        return scores, (scores >= 0.5).astype(np.int32)

    return expand_struct(
        docs,
        apply_arrow_udf(score_batch, "score double, predicted int", whole_text(text)),
    )


def minimize_risk(
    example_indices: np.ndarray,
    feature_indices: np.ndarray,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    n_features: int,
    prior: float,
    options: TrainingOptions,
) -> np.ndarray:
    """Fit on sparse (example, feature) index pairs and return the feature weights followed by the bias.

    Uses Adam on the non-negative PU risk with the sigmoid loss. When the estimated negative-class risk is below zero,
    the step performs gradient ascent on that estimate instead. For an example that represents multiple texts,
    `is_toxic` and `is_unlabelled` hold their counts.
    """
    toxic_weights = prior * is_toxic / is_toxic.sum()
    unlabelled_weights = is_unlabelled / is_unlabelled.sum()
    clean_weights = unlabelled_weights - toxic_weights
    penalty = options.penalty * prior / is_toxic.sum()
    parameters = np.append(np.zeros(n_features), _logit(prior))
    first_moment = np.zeros(n_features + 1)
    second_moment = np.zeros(n_features + 1)
    rng = np.random.default_rng(0)
    for step in range(1, options.steps + 1):
        keep_mask = rng.random(len(feature_indices)) >= options.dropout
        scores = _sigmoid(
            parameters[-1]
            + np.bincount(
                example_indices, parameters[feature_indices] * keep_mask, len(is_toxic)
            )
        )
        score_grads = (
            clean_weights - toxic_weights
            if np.sum(clean_weights * scores) >= 0
            else -clean_weights
        )
        logit_grads = score_grads * scores * (1 - scores)
        gradient = np.append(
            np.bincount(
                feature_indices, logit_grads[example_indices] * keep_mask, n_features
            )
            + penalty,
            logit_grads.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= options.learning_rate * direction
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters


def _draw_sample(
    docs: DataFrame, confirmed: DataFrame, options: TrainingOptions
) -> DataFrame:
    def sample_by_hash(ids: DataFrame, n: int, is_toxic: bool) -> DataFrame:
        return (
            ids.orderBy(xxhash64("id"), "id")
            .limit(n)
            .withColumn("is_toxic", lit(is_toxic))
        )

    ids = docs.select("id").dropna()
    toxic_ids = sample_by_hash(
        lookup(confirmed.distinct(), ids, "id", "left_semi"), options.max_toxic, True
    )
    sampled_ids = toxic_ids.unionByName(
        sample_by_hash(ids, options.max_unlabelled, False)
    ).distinct()
    sampled_ids = materialize(rebalance_for_write(sampled_ids), "toxicity-ids")
    label_aggs = bool_or("is_toxic").alias("is_toxic"), bool_or(~col("is_toxic")).alias(
        "is_unlabelled"
    )
    return docs.join(broadcast(sampled_ids), "id").groupBy("text").agg(*label_aggs)


def _select_features(
    sample: DataFrame,
    n_toxic: int,
    n_unlabelled: int,
    prior: float,
    options: TrainingOptions,
) -> np.ndarray:
    """Return the sorted hashes of features significantly more frequent in confirmed texts than in unlabelled ones."""
    partial_counts = sample.mapInArrow(
        partial(_count_features, Pretokenizer()), "cue bigint, toxic int, other int"
    )
    counts = partial_counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    observed = col("toxic")
    expected = (col("other") + 1) * n_toxic / (n_unlabelled + 1)
    candidates = counts.filter(
        (observed > expected) & (prior * observed >= options.min_precision * expected)
    )
    log_likelihood_ratio = observed * log(observed / expected) - observed + expected
    selected = candidates.filter(log_likelihood_ratio >= options.min_evidence)
    return np.sort(selected.select("cue").toArrow()["cue"].to_numpy())


def _shard_examples(
    examples: DataFrame, n_toxic: int, n_unlabelled: int, task_pairs: int
) -> DataFrame:
    """Assign texts with features to shards round-robin, stratified by toxic and unlabelled membership.

    Texts without features are interchangeable, so each shard gets a single weighted row for its share of them.
    """
    metrics = array(
        F.sum(size("cues")), count_if("is_toxic"), count_if("is_unlabelled")
    )
    matched, (n_pairs, n_matched_toxic, n_matched_unlabelled) = materialize_with_metric(
        examples.filter("size(cues) > 0"), metrics, "toxicity-cues"
    )
    n_shards = min((n_pairs or 0) // task_pairs + 1, n_toxic, n_unlabelled)
    # Sort texts that are both toxic and unlabelled in the middle, so that each stratum has consecutive row numbers.
    shard_window = Window.orderBy(
        expr("int(is_unlabelled) - int(is_toxic)"), col("n_cues"), "text"
    )
    keys = matched.select(
        "text", "is_toxic", "is_unlabelled", size("cues").alias("n_cues")
    )
    assignments = keys.select(
        "text", (row_number().over(shard_window) % n_shards).alias("shard")
    )
    sharded = matched.join(broadcast(assignments), "text")
    sharded = sharded.selectExpr(
        "shard", "text", "double(is_toxic)", "double(is_unlabelled)", "cues"
    )
    featureless_row = (
        0,
        (n_toxic - n_matched_toxic) / n_shards,
        (n_unlabelled - n_matched_unlabelled) / n_shards,
        [],
    )
    return constant_table(
        examples.sparkSession,
        [(shard, *featureless_row) for shard in range(n_shards)],
        _EXAMPLE_SCHEMA,
    ).union(sharded)


def _fit_shard(examples: pa.Table, prior: float, options: TrainingOptions) -> pa.Table:
    """Fit one shard and return the bias and the weights of features in its confirmed texts, with support counts."""
    examples = examples.sort_by("text")
    feature_lists = examples["cues"].combine_chunks()
    row_indices = pc.list_parent_indices(feature_lists).to_numpy()
    features, column_indices = np.unique(
        feature_lists.flatten().to_numpy(), return_inverse=True
    )
    toxic = examples["toxic"].to_numpy()
    unlabelled = examples["unlabelled"].to_numpy()
    weights = minimize_risk(
        row_indices, column_indices, toxic, unlabelled, len(features), prior, options
    )
    support = np.append(
        np.bincount(column_indices, toxic[row_indices], len(features)), toxic.sum()
    )
    coefficients = pa.table(
        {
            "cue": np.append(features, _BIAS).astype(np.int32),
            "weight": weights,
            "toxic": support,
        }
    )
    return coefficients.filter(support > 0)


def _count_features(pretokenizer: Pretokenizer, batches: Batches) -> Batches:
    for rows in (batch[block] for batch in batches for block in blocks(batch["text"])):
        words, offsets = pretokenizer.letter_words(rows["text"])
        words = words.dictionary_encode()
        hashes, word_offsets = _hash_word_features(words.dictionary)
        features = pa.array(hashes).dictionary_encode()
        codes, offsets = _deduplicate_features_per_text(
            pack(features.indices.to_numpy(), word_offsets).take(words.indices), offsets
        )
        label_masks = (
            np.repeat(np.asarray(rows[label]), np.diff(offsets))
            for label in ("is_toxic", "is_unlabelled")
        )
        counts = [
            np.bincount(codes[mask], minlength=len(features.dictionary)).astype(
                np.int32
            )
            for mask in label_masks
        ]
        yield pa.record_batch([features.dictionary, *counts], ["cue", "toxic", "other"])


def _hash_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and then its n-grams, including boundary markers. Return the hashes and per-word offsets."""
    data, offsets = unpack(words)
    is_letter = data != ord(" ")
    offsets = lengths_to_offsets(is_letter)[offsets]
    padded = np.insert(data[is_letter], np.repeat(offsets, 2)[1:-1], ord(" ")).astype(
        np.uint64
    )
    offsets = offsets + 2 * np.arange(len(offsets))
    positions = np.arange(len(padded)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys = padded.copy()
    for shift in range(1, _NGRAM_BYTES):
        keys[shift:] |= padded[:-shift] << (8 * shift)
    keys[offsets[:-1]] = segment_sum(
        mix64(padded | positions.view(np.uint64) << 8), offsets, np.uint64
    )
    is_feature = (positions == 0) | (positions >= _NGRAM_BYTES - 1)
    return (
        mix64(keys[is_feature]).view(np.int64),
        lengths_to_offsets(is_feature)[offsets],
    )


def _deduplicate_features_per_text(
    codes_per_word: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the per-word feature codes within each text. Return the codes and per-text offsets."""
    codes, word_offsets = unpack(codes_per_word, np.int32)
    pairs = np.sort(parent_indices(word_offsets[offsets]) << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs.astype(np.int32), np.searchsorted(pairs, np.arange(len(offsets)) << 32)


class _FeatureMatcher:
    """A callable that returns the indices of the selected features found in each text, with per-text offsets."""

    def __init__(self, features: np.ndarray):
        self._cues = pa.array(features)
        self._pretokenizer = Pretokenizer()
        self._cues_of_words = WordCache(self._look_up)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = self._pretokenizer.letter_words(texts)
        return _deduplicate_features_per_text(self._cues_of_words(words), offsets)

    def _look_up(self, words: pa.Array) -> pa.Array:
        hashes, offsets = _hash_word_features(words)
        feature_indices = pc.index_in(hashes, self._cues).fill_null(-1).to_numpy()
        return pack(
            feature_indices[feature_indices >= 0],
            lengths_to_offsets(feature_indices >= 0)[offsets],
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return float(np.log(probability / (1 - probability)))

"""Language identification with unigram models that marginalize over all segmentations of a text.

Each language is a probability distribution over the pieces of a fixed, public, byte-level vocabulary. The likelihood
of a text is the sum over all its segmentations, computed with the forward algorithm. Pieces never cross word
boundaries, so the likelihood factorizes by word and each distinct word is scored once. Training uses expectation
maximization (EM): tasks compute expected piece counts, and Spark aggregates them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, lit, xxhash64

from clausemill.llm.buffers import (
    blocks,
    lengths_to_offsets,
    parent_indices,
    pack,
    segment_sum,
    unpack,
)
from clausemill.llm.columns import apply_arrow_udf, whole_text, expand_struct
from clausemill.llm.words import Pretokenizer, WordCache
from clausemill.sources.tables import constant_table
from clausemill.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Rescaling interval: even the least likely path over this many bytes stays well clear of float64 underflow.
_RESCALED_BYTES = 16
_UNIFORM_SHARE = 1e-3

Batches = Iterator[pa.RecordBatch]
Weights = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models: a piece-by-language matrix of `probabilities`, plus the language `priors`."""

    pieces: PieceIndex
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each word in each language, marginalized over all segmentations."""
        lattice = _Lattice(self.pieces, words)
        sums, log_scales = lattice.forward(
            lambda arcs: self.probabilities[lattice.pieces[arcs]], len(self.languages)
        )
        return np.log(sums[lattice.ends]) + log_scales[lattice.ends]


def train_language_model(
    docs: DataFrame,
    pieces: Sequence[bytes],
    texts_per_language: int = 10_000,
    iterations: int = 3,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train on labelled rows whose text contains a letter. If there are none, the model has no languages.

    A language with more than `texts_per_language` distinct texts is downsampled by hash to about that many. Texts are
    read in full and deduplicated, including for the priors, which are computed before sampling. Only the model (one
    value per piece and language) is collected to the driver. To bound its size, a ValueError is raised if there are
    more than `MAX_LANGUAGES` languages.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        col(lang).cast("string").alias("lang"), whole_text(text).alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_counts = labelled.groupBy("lang").agg(
        count_distinct(xxhash64("text")).alias("n_texts")
    )
    languages = text_counts.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column {lang} has more than {MAX_LANGUAGES} languages")

    index = PieceIndex(pieces)
    class_sizes = np.array([row.n_texts for row in languages], float)
    uniform = np.full((len(index), len(languages)), 1 / len(index), np.float32)
    model = LanguageModel(
        index,
        [row.lang for row in languages],
        class_sizes / max(1, class_sizes.sum()),
        uniform,
    )
    if not languages:
        return model

    sampling_rates = [
        (row.lang, lang_id, texts_per_language / row.n_texts)
        for lang_id, row in enumerate(languages)
    ]
    with_rates = labelled.join(
        broadcast(
            constant_table(
                spark, sampling_rates, "lang string, language int, rate double"
            )
        ),
        "lang",
    )
    sample = (
        with_rates.filter(xxhash64("text") / 2.0**64 + 0.5 <= col("rate"))
        .select("language", "text")
        .distinct()
    )
    partial_word_counts = sample.mapInArrow(
        partial(_count_words, Pretokenizer()), "language int, word binary, n bigint"
    )
    word_counts = materialize(
        partial_word_counts.groupBy("language", "word").agg(F.sum("n").alias("n")),
        "language-words",
    )
    for _ in range(iterations):
        partial_piece_counts = word_counts.mapInArrow(
            partial(_compute_expected_counts, model), "cell bigint, uses double"
        )
        cells = (
            partial_piece_counts.groupBy("cell")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        piece_counts = np.bincount(cells["cell"], cells["uses"], uniform.size).reshape(
            uniform.shape
        )
        smoothed = (1 - _UNIFORM_SHARE) * piece_counts / piece_counts.sum(axis=0).clip(
            min=1
        ) + _UNIFORM_SHARE * uniform
        model = replace(model, probabilities=smoothed.astype(np.float32))
    return model


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    foreign_word_prob: float = 0.05,
    text: str = "text",
) -> DataFrame:
    """Add the most likely language of each full text as `lang_pred`, and its posterior probability as `score`.

    Case, digits and punctuation are ignored. Each word is treated as foreign with probability `foreign_word_prob`, so
    a name or a key cannot outweigh the surrounding prose. Ties go to the language that sorts first. The result is
    `und` with score 0 if the text is null or has no letters, or if the model has no languages. Duplicate rows get
    the same prediction, and empty input returns no rows. No shuffle is required.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    n_languages = len(model.languages)
    pretokenizer = Pretokenizer()

    def score_words(words: pa.Array) -> pa.Array:
        likelihoods = _relative_likelihoods(model.log_likelihoods(words))
        mixture = (
            1 - foreign_word_prob
        ) * likelihoods + foreign_word_prob * likelihoods.mean(axis=1, keepdims=True)
        log_scores = np.log(np.maximum(mixture, np.finfo(float).tiny)).astype(
            np.float32
        )
        return pack(log_scores.ravel(), np.arange(len(words) + 1) * n_languages)

    score_words_cached = WordCache(score_words)

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = pretokenizer.letter_words(texts)
        log_scores = unpack(score_words_cached(words), np.float32)[0].reshape(
            -1, n_languages
        )
        odds = _relative_likelihoods(
            segment_sum(log_scores, offsets, np.float64) + np.log(model.priors)
        )
        has_letter = np.diff(offsets) > 0
        predictions = np.array(model.languages, object)[odds.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, 1 / odds.sum(axis=1), 0
        )

    return expand_struct(
        docs,
        apply_arrow_udf(predict, "lang_pred string, score double", whole_text(text)),
    )


class PieceIndex:
    """An array-backed vocabulary trie. All single bytes are included as pieces, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.spellings = pa.array(
            sorted({*pieces, *(bytes([byte]) for byte in range(256))}), pa.binary()
        )
        vocabulary = self.spellings.to_pylist()
        prefixes = sorted(
            {piece[:size] for piece in vocabulary for size in range(len(piece) + 1)},
            key=_length_sort_key,
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        # This node order keeps the incoming edges sorted by (parent, byte).
        self._edges = np.array(
            [
                -1,
                *(nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]),
                1 << 62,
            ]
        )
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in vocabulary]] = np.arange(
            len(vocabulary)
        )

    def __len__(self) -> int:
        return len(self.spellings)

    def matches(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1, yield the offsets and IDs of pieces matching within the word's `remaining_bytes`."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = data.astype(np.int64) + 1
        for length in count(1):
            piece_ids = self._piece_at[nodes]
            yield starts[piece_ids >= 0], piece_ids[piece_ids >= 0]
            can_extend = remaining_bytes[starts] > length
            edges = nodes[can_extend] << 8 | data[starts[can_extend] + length]
            nodes = np.searchsorted(self._edges, edges)
            has_edge = self._edges[nodes] == edges
            starts = starts[can_extend][has_edge]
            nodes = nodes[has_edge]
            if not len(starts):
                return


class _Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an arc per matching piece.

    The forward and backward passes return each node's path sum as a scaled value and the log of its scale factor.
    Sums are rescaled periodically to prevent underflow, so words may be of any length.
    """

    def __init__(self, index: PieceIndex, words: pa.Array):
        data, offsets = unpack(words)
        word_indices = parent_indices(offsets)
        starts, piece_ids = zip(
            *index.matches(data, offsets[1:][word_indices] - np.arange(len(data))),
            strict=True,
        )
        lengths = np.repeat(
            np.arange(1, len(starts) + 1),
            [len(match_starts) for match_starts in starts],
        )
        self._sizes = np.diff(offsets)
        self._reach = np.arange(max(len(starts), _RESCALED_BYTES) + 1)
        starts, self.pieces = np.concatenate(starts), np.concatenate(piece_ids)
        self.words = word_indices[starts]
        self.tails = starts + self.words
        self.heads = self.tails + lengths
        self.beginnings = offsets[:-1] + np.arange(len(words))
        self.ends = offsets[1:] + np.arange(len(words))

    def forward(self, weight_fn: Weights, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Compute each node's forward probability: the sum over all paths from the start of its word to the node."""
        return self._sweep(self.beginnings, 1, self.tails, self.heads, weight_fn, width)

    def backward(self, weight_fn: Weights, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Compute each node's backward probability: the sum over all paths from the node to the end of its word."""
        return self._sweep(self.ends, -1, self.heads, self.tails, weight_fn, width)

    def _sweep(
        self,
        origins: np.ndarray,
        direction: int,
        sources: np.ndarray,
        targets: np.ndarray,
        weight_fn: Weights,
        width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Propagate path sums, vectorizing over arcs at the same offset in their words, which never share a target."""
        positions = direction * (sources - origins[self.words])
        order = np.argsort(
            positions.astype(np.min_scalar_type(positions.max())), stable=True
        )
        sums, log_scales = np.zeros((2, self.ends[-1] + 1, width))
        sums[origins] = 1
        for position, (start, end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(positions)).tolist())
        ):
            arcs = order[start:end]
            if position and position % _RESCALED_BYTES == 0:
                words = np.unique(self.words[arcs])[:, None]
                window = origins[words] + direction * np.minimum(
                    position + self._reach, self._sizes[words]
                )
                factors = sums[window].max(axis=1, keepdims=True)
                sums[window], log_scales[window] = sums[window] / factors, log_scales[
                    window[:, :1]
                ] + np.log(factors)
            sums[targets[arcs]] += sums[sources[arcs]] * weight_fn(arcs)
        return sums, log_scales


def _length_sort_key(prefix: bytes) -> tuple[int, bytes]:
    return len(prefix), prefix


def _relative_likelihoods(log_likelihoods: np.ndarray) -> np.ndarray:
    return np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))


def _count_words(pretokenizer: Pretokenizer, batches: Batches) -> Batches:
    for rows in (batch[block] for batch in batches for block in blocks(batch["text"])):
        words, offsets = pretokenizer.letter_words(rows["text"])
        table = pa.table(
            {
                "language": rows["language"].take(parent_indices(offsets)),
                "word": words.cast(pa.binary()),
            }
        )
        counts = table.group_by(["language", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns(["language", "word", "n"]).to_batches()


def _compute_expected_counts(model: LanguageModel, batches: Batches) -> Batches:
    """Compute expected piece counts per language with the forward-backward algorithm (the E-step of EM)."""
    counts = np.zeros(model.probabilities.size)
    for rows in (batch[block] for batch in batches for block in blocks(batch["word"])):
        lattice = _Lattice(model.pieces, rows["word"])
        cells = (
            lattice.pieces * len(model.languages)
            + rows["language"].to_numpy()[lattice.words]
        )
        weights = model.probabilities.reshape(-1, 1)[cells]
        alpha, alpha_log_scales = lattice.forward(weights.__getitem__, 1)
        beta, beta_log_scales = lattice.backward(weights.__getitem__, 1)
        tails = lattice.tails
        heads = lattice.heads
        ends = lattice.ends[lattice.words]
        scales = np.exp(
            alpha_log_scales[tails] + beta_log_scales[heads] - alpha_log_scales[ends]
        )
        posteriors = (alpha[tails] / alpha[ends] * weights * beta[heads] * scales)[:, 0]
        counts += np.bincount(
            cells, posteriors * rows["n"].to_numpy()[lattice.words], len(counts)
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "uses": counts[counts > 0]})

"""Distributed per-host suffix arrays for finding token runs (n-grams) repeated across pages.

Pages are concatenated into a token stream. Each text block is encoded as its slot, its words, and end sentinels that
pad it to at least one full run. The array is sampled by minimizers (Grabowski and Raniszewski, "Sampling the Suffix
Array with Minimizers", 2015): sampling depends only on nearby tokens, so identical passages yield the same suffixes.
For runs of 8 tokens this keeps about a fifth of the suffixes. Every repeat of 14 tokens or more is still found, missing
at most 6 tokens at an end that lies inside a block, as is every repeated run that starts or ends a block.

Suffixes are sorted only by their first run, which is enough to determine what longer repeats cover. Hosts of all sizes
use the same code path: the array is range-partitioned evenly, and boundaries may fall within a host or a run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    rand,
    when,
    xxhash64,
)

from clausemill.llm.buffers import lengths_to_offsets, parent_indices, mix64
from clausemill.llm.words import WhitespaceTokens

# Suffixes are sorted by host, suffix key and page content.
ORDER = ("host", "suffix", "content")

_END_SENTINEL = np.iinfo(np.uint64).max
_LEADING_BITS, _LAST_BITS = 28, 35
_SUFFIXES_PER_BOUNDARY = 100


def block_bounds(n_words: np.ndarray, run_tokens: int) -> np.ndarray:
    """Return each block's start offset in the token stream, followed by the end offset of the last block."""
    return lengths_to_offsets(np.maximum(n_words + 2, run_tokens))


def count_covered_words(
    n_words: np.ndarray, starts: np.ndarray, run_tokens: int
) -> np.ndarray:
    """Count the words in each block that are covered by the runs at the stream offsets `starts`."""
    bounds = block_bounds(n_words, run_tokens)
    starts = np.sort(starts)
    block_ids = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(starts + run_tokens, np.append(starts[1:], bounds[-1]))
    word_starts = bounds[block_ids] + 1
    lengths = np.minimum(ends, word_starts + n_words[block_ids]) - np.maximum(
        starts, word_starts
    )
    return np.bincount(block_ids, lengths.clip(min=0), len(n_words))


class TokenStream:
    """Text blocks encoded as one array of hashed `tokens`, with per-block `n_words` and offsets in `bounds`."""

    def __init__(self, texts: pa.Array, slots: np.ndarray, run_tokens: int):
        words = WhitespaceTokens.of(texts)
        self._run_tokens = run_tokens
        self.n_words = np.diff(words.offsets)
        self.bounds = block_bounds(self.n_words, run_tokens)
        self.tokens = np.full(self.bounds[-1], _END_SENTINEL, np.uint64)
        self.tokens[self.bounds[:-1]] = mix64(slots.astype(np.uint64) + 1)
        shifts = np.repeat(self.bounds[:-1] + 1 - words.offsets[:-1], self.n_words)
        self.tokens[np.arange(len(shifts)) + shifts] = words.hashes()

    def sampled_starts(self) -> np.ndarray:
        """Return the offsets of each block's first and last run, and of one run per window of `run_tokens - 1` runs.

        The run is selected by the position of the window's minimum token modulo the number of runs, so the selection
        rarely changes as the window slides.
        """
        n_runs = self._run_tokens - 1
        block_ids = parent_indices(self.bounds)
        is_sampled = np.zeros(len(self.tokens), bool)
        is_sampled[self.bounds[:-1]] = is_sampled[
            self.bounds[1:] - self._run_tokens
        ] = True
        window_starts = np.flatnonzero(
            block_ids[: 1 - 2 * n_runs] == block_ids[2 * n_runs - 1 :]
        )
        is_sampled[
            window_starts
            + (_sliding_argmin(self.tokens, 2 * n_runs)[window_starts] - window_starts)
            % n_runs
        ] = True
        return np.flatnonzero(is_sampled)

    def keys(self, starts: np.ndarray) -> np.ndarray:
        """Return each suffix's sort key: one bit field per token of its first run, most significant first.

        Each field hashes the prefix up to its token, and the last is wide to avoid collisions between distinct runs.
        """
        keys = np.zeros(len(starts), np.uint64)
        prefix_hashes = np.zeros(len(starts), np.uint64)
        bit_widths = [_LEADING_BITS // (self._run_tokens - 1)] * (
            self._run_tokens - 1
        ) + [_LAST_BITS]
        for depth, bits in enumerate(bit_widths):
            prefix_hashes = mix64(prefix_hashes + self.tokens[starts + depth])
            keys = keys << bits | prefix_hashes & ((1 << bits) - 1)
        return keys.view(np.int64)


@dataclass(frozen=True)
class SuffixRangePartitioner:
    """A range partitioner for the suffix arrays of all hosts, with partition boundaries in `cuts`."""

    cuts: np.ndarray

    @staticmethod
    def whole() -> SuffixRangePartitioner:
        """Return a partitioner with a single range."""
        return SuffixRangePartitioner(
            _encode_sort_keys(*np.zeros((len(ORDER), 0), np.int64))
        )

    @staticmethod
    def even_on(sample: DataFrame, n_ranges: int) -> SuffixRangePartitioner:
        """Build evenly sized ranges from a sample, collecting up to 100 suffixes per range to the driver."""
        collected = (
            sample.select(*ORDER)
            .orderBy(rand(0))
            .limit(_SUFFIXES_PER_BOUNDARY * n_ranges)
            .toArrow()
        )
        sorted_keys = np.sort(
            _encode_sort_keys(*(collected[name].to_numpy() for name in ORDER))
        )
        return SuffixRangePartitioner(
            np.unique(
                sorted_keys[np.arange(1, n_ranges) * len(sorted_keys) // n_ranges]
            )
            if len(collected)
            else sorted_keys
        )

    def place(
        self, hosts: np.ndarray, keys: np.ndarray, contents: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each suffix's partition (`range`) and whether its run spans a partition boundary (`is_cut`)."""
        run_keys = _encode_sort_keys(hosts, keys)
        boundary_keys = self.cuts.astype("S16")
        return {
            "range": np.searchsorted(
                self.cuts, _encode_sort_keys(hosts, keys, contents)
            ).astype(np.int32),
            "is_cut": np.searchsorted(boundary_keys, run_keys)
            < np.searchsorted(boundary_keys, run_keys, "right"),
        }

    def suffix_arrays(self, suffixes: DataFrame) -> DataFrame:
        """Repartition the suffixes by their assigned `range` and sort within each partition."""
        return suffixes.repartitionById(
            len(self.cuts) + 1, "range"
        ).sortWithinPartitions("range", *ORDER)


def repeats_within_ranges(suffix_arrays: DataFrame) -> DataFrame:
    """Keep suffixes whose run spans a boundary or is on multiple pages, with its distinct `n_pages` within the range.

    Rows without a suffix pass through. The suffix key is replaced by `cut_run`, which is set only for boundary runs.
    """
    run_window = Window.partitionBy("range", "host", "suffix")
    is_shared = F.min("content").over(run_window) != F.max("content").over(run_window)
    shared = suffix_arrays.withColumn("is_shared", is_shared).filter(
        "is_shared OR is_cut OR position IS NULL"
    )
    ranked = shared.withColumn(
        "n_pages", dense_rank().over(run_window.orderBy("content"))
    )
    run_columns = {
        "n_pages": F.max("n_pages").over(run_window),
        "cut_run": when(col("is_cut"), xxhash64("host", "suffix")),
    }
    return ranked.withColumns(run_columns).drop("suffix", "is_cut", "is_shared")


def merge_boundary_runs(repeats: DataFrame) -> DataFrame:
    """Sum `n_pages` for runs that span partition boundaries. There is at most one such run per boundary."""
    partial_counts = (
        repeats.filter("cut_run IS NOT NULL")
        .select("cut_run", "range", "n_pages")
        .distinct()
    )
    totals = broadcast(
        partial_counts.groupBy("cut_run").agg(F.sum("n_pages").alias("total"))
    )
    merged = repeats.join(totals, "cut_run", "left").withColumn(
        "n_pages", coalesce("total", "n_pages")
    )
    return merged.drop("cut_run", "range", "total")


def _sliding_argmin(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` tokens, comparing only the upper 32 bits."""
    minima = tokens >> 32 << 32 | np.arange(len(tokens), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _encode_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode rows of non-negative integers as order-preserving byte strings."""
    return np.column_stack(columns).astype(">i8").view(f"S{8 * len(columns)}").ravel()

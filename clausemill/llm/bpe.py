"""Streaming byte-pair encoding (BPE) with bounded lookahead, and incremental decoding.

Appending text can only change tokens within a fixed distance of the end of the input, and the merge list
determines that distance (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder emits
every token before that window, so its state does not grow with text or word length.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clausemill.llm.buffers import (
    BLOCK_BYTES,
    as_lists,
    lengths_to_offsets,
    pack,
    unpack,
)
from clausemill.llm.columns import apply_arrow_udf, whole_text, expand_struct
from clausemill.llm.vocabularies import BpeVocabulary
from clausemill.llm.words import Pretokenizer, WordCache

_WORD_STRIDE = 1024


def encode(
    docs: DataFrame, vocabulary: BpeVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add an `ids` column of token IDs that exactly match the tokenizers library. Does not shuffle.

    Null and empty texts produce no IDs. Special tokens present in the text are encoded, but none are added.
    Duplicate rows get the same result, and empty input returns no rows.
    """
    encoder = StreamEncoder(vocabulary)
    ids = apply_arrow_udf(
        lambda texts: [as_lists(*encoder.encode(texts))],
        "ids array<int>",
        whole_text(text_col),
    )
    return expand_struct(docs, ids)


def decode(docs: DataFrame, vocabulary: BpeVocabulary, ids: str = "ids") -> DataFrame:
    """Add a `decoded` text column from arrays of token IDs, including special tokens. Does not shuffle.

    A null array decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    Duplicate rows get the same result, and empty input returns no rows.
    """
    decoder = StreamDecoder(vocabulary)

    def decode_batch(id_lists: pa.Array) -> list[list[str]]:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        return [
            [
                decoder.feed(row) + decoder.finish()
                for row in np.split(flat_ids, ends[:-1])
            ]
        ]

    return expand_struct(
        docs, apply_arrow_udf(decode_batch, "decoded string", col(ids))
    )


def compute_lookahead(vocabulary: BpeVocabulary) -> int:
    """Return an upper bound on the bytes that must follow a token before further input cannot change it.

    The unstable region starts at the end of the input and grows left by one token whenever a merge could join that
    token to the unstable one on its right. Merges apply in rank order, so one pass finds the maximum size of the
    region. This requires that no merge uses a token before the merge that creates it.
    """
    lookaheads = {
        token_id: 0
        for token_id, token in enumerate(vocabulary.tokens)
        if len(token) == 1
    }
    for left, right, merged in vocabulary.merges:
        if left not in lookaheads or right not in lookaheads or merged in lookaheads:
            raise ValueError(
                f"The merge that forms {vocabulary.tokens[merged]!r} is out of order or repeated"
            )
        lookaheads[merged] = lookaheads[left] = max(
            lookaheads[left], lookaheads[right] + len(vocabulary.tokens[left])
        )
    return max(lookaheads.values())


class StreamEncoder:
    """Incremental encoder from UTF-8 text to token IDs. Buffers little more than `lookahead` bytes between calls."""

    def __init__(self, vocabulary: BpeVocabulary):
        self.lookahead = compute_lookahead(vocabulary)
        self._lengths = np.array([len(token) for token in vocabulary.tokens])
        self._pretokenizer = Pretokenizer()
        self._merge = WordCache(_Merger(vocabulary))
        specials = sorted(
            (vocabulary.tokens[token_id] for token_id in vocabulary.specials),
            key=len,
            reverse=True,
        )
        self._special = re.compile(b"|".join(map(re.escape, specials)) or b"(?!)")
        self._special_bytes = len(specials[0]) if specials else 0
        # Unencoded bytes start at `_resume`. Earlier bytes are context for detecting word boundaries.
        self._tail = b""
        self._resume = 0
        self._cuts = np.zeros(1, np.int64)

    @property
    def held_bytes(self) -> int:
        """The number of bytes buffered for the next call."""
        return len(self._tail)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode complete texts in fixed-size chunks and return the flat token IDs and per-text offsets."""
        data, offsets = unpack(texts)
        chunks, ends = [], offsets[1:]
        for start in range(0, len(data), BLOCK_BYTES):
            ends_in_chunk = ends[(ends > start) & (ends <= start + BLOCK_BYTES)]
            chunks.append(
                self.feed(
                    data[start : start + BLOCK_BYTES].tobytes(), ends_in_chunk - start
                )
            )
        ids = np.concatenate([np.zeros(0, np.int32), *chunks])
        return ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)

    def feed(self, chunk: bytes, text_ends: Sequence[int] = ()) -> np.ndarray:
        """Consume a chunk and return the newly finalized IDs. `text_ends` gives the offsets in it where texts end."""
        buffer = self._tail + chunk
        data = np.frombuffer(buffer, np.uint8)
        splits = np.union1d(
            self._cuts, np.asarray(text_ends, np.int64) + len(self._tail)
        )
        special_spans = list(self._find_specials(buffer, splits))
        splits = np.union1d(splits, np.array(special_spans, np.int64))
        is_word_start = self._pretokenizer.starts(data, splits)
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        safe_end = max(
            self._resume,
            splits.max(initial=0),
            len(data) - self._special_bytes - Pretokenizer.CONTEXT,
        )

        emitted = [np.zeros(0, np.int32)]
        for stop in self._stops(is_word_start, safe_end):
            word_starts = (
                self._resume
                + 1
                + np.flatnonzero(is_word_start[self._resume + 1 : stop])
            )
            ids, _ = unpack(
                self._merge(pack(data, np.r_[self._resume, word_starts, stop])),
                np.int32,
            )
            if not is_word_start[stop]:
                stable_end = max(word_starts.max(initial=0), stop - self.lookahead)
                ids = ids[self._resume + np.cumsum(self._lengths[ids]) <= stable_end]
                stop = self._resume + self._lengths[ids].sum()
            emitted.append(ids)
            self._resume = stop

        offset = max(0, self._resume - Pretokenizer.CONTEXT)
        self._tail, self._resume, self._cuts = (
            buffer[offset:],
            self._resume - offset,
            splits[splits >= offset] - offset,
        )
        return np.concatenate(emitted)

    def finish(self) -> np.ndarray:
        """End the current text and flush its remaining IDs."""
        return self.feed(b"", [0])

    def _find_specials(
        self, buffer: bytes, splits: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield special token spans, deferring any match that the next chunk could extend to a longer token."""
        start = self._resume
        for end in splits[splits > start].tolist():
            yield from (
                match.span() for match in self._special.finditer(buffer, start, end)
            )
            start = end
        max_start = len(buffer) - self._special_bytes
        yield from (
            match.span()
            for match in self._special.finditer(buffer, start)
            if match.start() <= max_start
        )

    def _stops(self, is_word_start: np.ndarray, safe_end: int) -> Iterator[int]:
        """Yield the end offset of each encoding step: every `_WORD_STRIDE` bytes in long words, then `safe_end`."""
        bounds = np.r_[
            self._resume,
            self._resume + np.flatnonzero(is_word_start[self._resume : safe_end]),
            safe_end,
        ]
        for word_index in np.flatnonzero(np.diff(bounds) > _WORD_STRIDE):
            yield from range(
                bounds[word_index] + _WORD_STRIDE, bounds[word_index + 1], _WORD_STRIDE
            )
        if safe_end > self._resume:
            yield safe_end


class StreamDecoder:
    """Incremental decoder from token IDs to text. Buffers at most three bytes of an incomplete UTF-8 sequence."""

    def __init__(self, vocabulary: BpeVocabulary):
        self._tokens = pa.array(vocabulary.tokens, pa.large_binary())
        self._unfinished = b""

    def feed(self, ids: np.ndarray) -> str:
        """Consume token IDs and return the newly completed characters."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._tokens))]
        data = self._unfinished + unpack(self._tokens.take(valid_ids))[0].tobytes()
        text, n_consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[n_consumed:]
        return text

    def finish(self) -> str:
        """End the current text, flushing any incomplete UTF-8 sequence as U+FFFD."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")


class _Merger:
    """Vectorized BPE merging over a batch of words. Each pass applies the lowest-rank merge in every word."""

    def __init__(self, vocabulary: BpeVocabulary):
        byte_to_id = {
            token[0]: token_id
            for token_id, token in enumerate(vocabulary.tokens)
            if len(token) == 1
        }
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        self._specials = {
            vocabulary.tokens[token_id]: token_id for token_id in vocabulary.specials
        }
        left, right, self._merged = (
            np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        )
        self._no_merge = len(self._merged)
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._pairs = np.sort(pairs)
        self._pair_ranks = np.argsort(pairs).astype(np.int32)
        self._byte_ranks = self._ranks(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        data, offsets = unpack(words)
        output_ids = np.full(len(data), -1, np.int32)
        ids = self._byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        sizes = np.diff(offsets)
        ranks = self._byte_ranks[data.astype(np.int32) << 8 | np.roll(data, -1)]
        while len(ids):
            bounds = lengths_to_offsets(sizes)
            ranks[bounds[1:] - 1] = self._no_merge
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            can_merge = min_ranks < self._no_merge
            is_active = np.repeat(can_merge, sizes)
            output_ids[positions[~is_active]] = ids[~is_active]

            pair_starts = np.flatnonzero(
                (ranks == np.repeat(min_ranks, sizes)) & is_active
            )
            # In a run of identical tokens, merge non-overlapping pairs from left to right.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
            )
            pair_starts = pair_starts[(pair_starts - run_starts) & 1 == 0]
            ids[pair_starts] = self._merged[ranks[pair_starts]]
            is_active[pair_starts + 1] = False
            ranks[pair_starts] = ranks[pair_starts - 1] = -1

            sizes = np.add.reduceat(is_active, bounds[:-1], dtype=np.int64)[can_merge]
            active_indices = np.flatnonzero(is_active)
            ids = ids[active_indices]
            positions = positions[active_indices]
            ranks = ranks[active_indices]
            stale_indices = np.flatnonzero(ranks[:-1] < 0)
            ranks[stale_indices] = self._ranks(
                ids[stale_indices], ids[stale_indices + 1]
            )

        for token, token_id in self._specials.items():
            if (word_index := words.index(token).as_py()) >= 0:
                output_ids[offsets[word_index] : offsets[word_index + 1]] = -1
                output_ids[offsets[word_index]] = token_id
        return pack(
            output_ids[output_ids >= 0], lengths_to_offsets(output_ids >= 0)[offsets]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self._no_merge
        )

"""Split batches of text into words, running expensive operations only once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import pre_tokenizers

from clausemill.llm.buffers import (
    objects,
    lengths_to_offsets,
    parent_indices,
    pack,
    mix64,
    unpack,
)

LETTER, NUMBER, OTHER, SPACE = range(4)

# Contraction suffixes that byte-level tokenizers treat as separate words.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 130


@dataclass(frozen=True)
class WhitespaceTokens:
    """A batch of texts split on ASCII whitespace, dictionary-encoded as `codes` into the `distinct` words."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WhitespaceTokens:
        """Tokenize `texts`, which must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_word],
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        word_bytes = objects(self.distinct.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of the `width`-word n-gram starting at each word, and a mask of complete n-grams.

        N-grams are truncated at the end of each text.
        """
        text_ids = parent_indices(self.offsets)
        positions = np.arange(len(text_ids)) + text_ids * (width - 1)
        padded = np.zeros(len(text_ids) + len(self.offsets) * (width - 1), np.uint64)
        padded[positions] = self.hashes()
        ngram_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            ngram_hashes *= 0x9E3779B97F4A7C15
            ngram_hashes += padded[shift : shift + len(ngram_hashes)]
        return (
            mix64(ngram_hashes[positions]),
            np.arange(len(text_ids)) + width <= self.offsets[1:][text_ids],
        )


class Pretokenizer:
    """Splits text into the words that byte-level tokenizers then encode as subword tokens.

    A word is a contraction, a run of whitespace, or a run of letters, of digits or of other characters with
    its leading space. A word boundary depends on at most `CONTEXT` bytes on either side.
    """

    CONTEXT = 8

    def __init__(self):
        self._classes: dict[int, int] = {}
        self._ascii = bytes(
            self._class_of(code_point) for code_point in range(128)
        ) + bytes([OTHER] * 128)

    def starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of word starts for positions 0 through `len(data)`. `text_offsets` delimits the texts."""
        return self._starts(data, self._classify(data), text_offsets)

    def letter_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the whole words that contain a letter, lowercased, and each text's offset into them."""
        data, text_offsets = unpack(pc.utf8_lower(texts))
        classes = self._classify(data)
        bounds = np.flatnonzero(self._starts(data, classes, text_offsets))
        has_letter = classes[bounds[1:] - 1] == LETTER
        return pack(data, bounds).filter(pa.array(has_letter)), np.searchsorted(
            bounds[:-1][has_letter], text_offsets
        )

    def _starts(
        self, data: np.ndarray, classes: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_word_start = is_text_boundary.copy()
        is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

        # Split off the last character (up to three bytes) of a whitespace run, unless the run ends the text.
        is_space = classes == SPACE
        is_continuation = (data[:-1] & 0xC0) == 0x80
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
        for _ in range(2):
            is_last_space[:-1] |= is_last_space[1:] & is_continuation[1:]
        is_word_start[:-2] |= is_last_space & ~is_continuation

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) <= len(data)]
            for shift in range(1, len(suffix)):
                matches = matches[
                    (data[matches + shift] == suffix[shift])
                    & ~is_text_boundary[matches + shift]
                ]
            is_word_start[matches + 1] = False
            is_word_start[matches + len(suffix)] = True
        return is_word_start

    def _classify(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = (
            2 + (data[lead_offsets] >= 0xE0).astype(int) + (data[lead_offsets] >= 0xF0)
        )
        for width in (2, 3, 4):
            char_offsets = lead_offsets[
                (widths == width) & (lead_offsets + width <= len(data))
            ]
            code_points = data[char_offsets].astype(np.int32) & (0x7F >> width)
            for shift in range(1, width):
                code_points = code_points << 6 | data[char_offsets + shift] & 0x3F
            distinct, codes = np.unique(code_points, return_inverse=True)
            distinct_classes = np.array(
                [self._class_of(code_point) for code_point in distinct.tolist()],
                np.uint8,
            )
            classes[char_offsets[:, None] + np.arange(width)] = distinct_classes[
                codes, None
            ]
        return classes

    def _class_of(self, code_point: int) -> int:
        # Python's Unicode version differs from the one the vocabularies are defined by. Instead, probe the
        # tokenizers library once per character to see which class it groups the character with.
        if code_point not in self._classes:
            split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
            samples = {LETTER: "a", NUMBER: "1", OTHER: "!"}
            matches = (
                char_class
                for char_class, sample in samples.items()
                if len(split(sample + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, SPACE)
        return self._classes[code_point]


class WordCache:
    """Per-word cache for a function that maps an array of words to an array of binary values. Cleared when full."""

    def __init__(self, function: Callable[[pa.Array], pa.Array]):
        self._function = function
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._size > _CACHE_BYTES:
            self._known, self._size = {}, 0
        encoded = words.dictionary_encode()
        values = pa.array(
            list(map(self._known.get, objects(encoded.dictionary))), pa.large_binary()
        )
        if values.null_count:
            new_words = encoded.dictionary.filter(values.is_null())
            new_values = self._function(new_words)
            self._known.update(
                zip(objects(new_words), objects(new_values), strict=True)
            )
            self._size += (
                new_words.nbytes
                + new_values.nbytes
                + _CACHE_ENTRY_BYTES * len(new_words)
            )
            values = pc.replace_with_mask(values, values.is_null(), new_values)
        return values.take(encoded.indices)

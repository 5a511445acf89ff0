"""PartEnum signatures of shingle sets (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Sets are bucketed into size bands, within which similar sets differ in at most k shingles. The shingle domain is
partitioned into enough groups that some group contains at most one of the differences, and each group is split into
three parts. A signature is a hash of a set's shingles in two parts of a group, computed for every pair of parts.
Similar sets therefore always share a signature, while unrelated sets rarely do.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clausemill.llm.buffers import (
    objects,
    lengths_to_offsets,
    parent_indices,
    pack,
    mix64,
    segment_sum,
)
from clausemill.llm.words import WhitespaceTokens

PARITY_WORDS = 16

_SMALLEST_BAND = 8
_BAND_RATIO = 1.5


@dataclass(frozen=True)
class ShingleSets:
    """The sorted 64-bit `hashes` of the distinct shingles of each text in a batch."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build shingles of `width` words from ASCII-lowercased texts. A text with fewer words is a single shingle."""
        words = WhitespaceTokens.of(pc.ascii_lower(texts))
        hashes, is_shingle = words.windows(width)
        is_shingle[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
        hashes = hashes[is_shingle]
        offsets = lengths_to_offsets(is_shingle)[words.offsets]
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[offsets[offsets < len(hashes)]] = True
        return cls(
            hashes[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each text."""
        return np.diff(self.offsets)

    def overlaps(self, other: ShingleSets) -> np.ndarray:
        """Return the size of the row-wise intersection with `other`."""
        pairs = zip(
            *(np.split(sets.hashes, sets.offsets[1:-1]) for sets in (self, other)),
            strict=True,
        )
        return np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
        )

    def differences(self, other: ShingleSets) -> ShingleSets:
        """Return the row-wise symmetric difference with `other`."""
        pairs = zip(
            *(np.split(sets.hashes, sets.offsets[1:-1]) for sets in (self, other)),
            strict=True,
        )
        rows = [np.setxor1d(a, b, assume_unique=True) for a, b in pairs]
        return ShingleSets(
            np.concatenate(rows), lengths_to_offsets(list(map(len, rows)))
        )

    def parities(self) -> np.ndarray:
        """Return a parity bitmap for each set, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the distance between their sets.
        """
        n_bits = 64 * PARITY_WORDS
        bit_indices = parent_indices(self.offsets) * n_bits + (
            self.hashes % n_bits
        ).view(np.int64)
        flip_counts = np.bincount(bit_indices, minlength=len(self.sizes) * n_bits)
        return (
            np.packbits(flip_counts.astype(np.uint8) & 1)
            .view(np.int64)
            .reshape(-1, PARITY_WORDS)
        )

    def wide_parities(self) -> pa.Array:
        """Return parity bitmaps as binary values with two to four bits per shingle, to stay selective on long texts."""
        n_bytes = 1 << np.ceil(np.log2(np.maximum(self.sizes / 4, 8))).astype(np.int64)
        offsets = lengths_to_offsets(n_bytes)
        rows = parent_indices(self.offsets)
        bit_indices = 8 * offsets[rows] + self.hashes.view(np.int64) % (
            8 * n_bytes[rows]
        )
        return pack(
            np.packbits(
                np.bincount(bit_indices, minlength=8 * offsets[-1]).astype(np.uint8) & 1
            ),
            offsets,
        )


def hamming_lower_bound(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return a lower bound on the number of differing shingles for each pair of wide parity bitmaps.

    Widths are powers of two, so the wider bitmap can be XOR-folded to the width of the narrower one.
    """
    distances = np.empty(len(left), np.int64)
    for row, (a, b) in enumerate(zip(objects(left), objects(right), strict=True)):
        chunks = np.frombuffer(a + b, np.uint64).reshape(-1, min(len(a), len(b)) // 8)
        distances[row] = np.bitwise_count(np.bitwise_xor.reduce(chunks)).sum()
    return distances


class PartEnum:
    """The signature scheme for a Jaccard similarity of at least `percent`.

    Each group has `parts` parts, and a signature omits `tolerated` of them. `headroom` multiplies the number of groups
    needed to guarantee one shared signature. Similar sets then share many, so each can drop overly frequent ones.

    A pair is matched in the band of its smaller set. Each set therefore gets signatures for its own band and, if it
    could match a set there, for the band below. A signature's lowest bit, its side, is the parity of its band.
    """

    def __init__(
        self, percent: int, parts: int = 3, tolerated: int = 1, headroom: float = 1.2
    ):
        if not (0 < percent <= 100 and 0 <= tolerated < parts and headroom >= 1):
            raise ValueError(
                "The similarity must be 1 to 100 percent, and a signature must cover a part"
            )
        self.percent, self._parts = percent, parts
        self._subsets = np.array(list(combinations(range(parts), parts - tolerated)))
        self._intact = np.array(
            [
                math.comb(parts - n_changed, parts - tolerated)
                for n_changed in range(parts + 1)
            ]
        )
        upper_bounds = [_SMALLEST_BAND]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                max(
                    math.ceil(upper_bounds[-1] * _BAND_RATIO),
                    -(-upper_bounds[-1] * 100 // percent),
                )
            )
        self._tops = np.array(upper_bounds)
        self._groups = (
            np.ceil(
                headroom * (self._most_differences(self._tops) + 1) / (tolerated + 1)
            ).astype(int)
            + 1
        )

    def signatures(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures for a batch of sets, and the row index of each signature."""
        results = [
            self._sign(sets, rows, bands)
            for rows, bands in self._placements(sets.sizes)
        ]
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def spare_signatures(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many signatures can be dropped without missing a match, for each set size and side.

        This is one less than the minimum number shared with a similar set. The worst case occurs when the differences
        are spread evenly across the groups.
        """
        n_spare = np.zeros((len(sizes), 2), np.int64)
        for rows, bands in self._placements(sizes):
            n_groups = self._groups[bands]
            per_group, remainder = np.divmod(
                self._most_differences(np.minimum(sizes[rows], self._tops[bands])),
                n_groups,
            )
            n_spare[rows, bands % 2] = (
                (n_groups - remainder) * self._intact[per_group]
                + remainder * self._intact[per_group + 1]
                - 1
            )
        return n_spare

    def _most_differences(self, overlap: np.ndarray) -> np.ndarray:
        return overlap * (100 - self.percent) // self.percent

    def _placements(self, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        own_bands, min_bands = np.searchsorted(
            self._tops, [sizes, -(-sizes * self.percent // 100)]
        )
        nonempty_rows = np.flatnonzero(sizes)
        cross_band_rows = np.flatnonzero(min_bands < own_bands)
        return [
            (nonempty_rows, own_bands[nonempty_rows]),
            (cross_band_rows, min_bands[cross_band_rows]),
        ]

    def _sign(
        self, sets: ShingleSets, rows: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = sets.hashes[
            np.repeat(np.isin(np.arange(len(sets.sizes)), rows), sets.sizes)
        ]
        group_offsets = lengths_to_offsets(self._groups[bands])
        sizes = sets.sizes[rows]
        # Parts are hash ranges, so a set's sorted shingles are already ordered by part.
        part_ids = (hashes >> 34).view(np.int64) * np.repeat(
            self._groups[bands] * self._parts, sizes
        ) >> 30
        part_ids += np.repeat(group_offsets[:-1] * self._parts, sizes)
        part_sums = segment_sum(
            hashes,
            lengths_to_offsets(
                np.bincount(part_ids, minlength=group_offsets[-1] * self._parts)
            ),
            np.uint64,
        )
        subset_sums = (
            part_sums.reshape(-1, self._parts)[:, self._subsets].sum(axis=2).ravel()
        )

        signature_offsets = group_offsets * len(self._subsets)
        set_indices = parent_indices(signature_offsets)
        salts = (
            bands[set_indices] << 40
            | np.arange(len(subset_sums)) - signature_offsets[set_indices]
        )
        signatures = mix64(subset_sums + mix64(salts.view(np.uint64))).view(np.int64)
        return signatures & ~1 | bands[set_indices] & 1, rows[set_indices]

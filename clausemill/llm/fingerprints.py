"""Homomorphic multiset fingerprints: the sum of per-paragraph hash vectors, modulo 2**16 in each lane.

This is the lattice hash of Bellare and Micciancio (1997). Fingerprints are independent of paragraph order and can
be updated incrementally for inserted or deleted paragraphs without reading the rest of the text. Half of the lanes
are uniformly distributed and determine equality. In the other half, each paragraph adds +1 or -1. This is a random
projection of the paragraph counts, so fingerprints can also be used to estimate text similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from clausemill.llm.buffers import objects, pack, unpack
from clausemill.llm.columns import apply_arrow_udf, whole_text, expand_struct

LANES = 1024
FINGERPRINT_BYTES = 2 * LANES

_SIGN_LANES = LANES // 2
_UNIFORM_BYTES = 2 * (LANES - _SIGN_LANES)
_PARAGRAPH_BATCH_SIZE = 2048


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", compared_with: Sequence[str] = ()
) -> DataFrame:
    """Add a 2,048-byte `fingerprint` of each text. Does not shuffle.

    A paragraph is a non-empty line, compared byte for byte, and every occurrence counts. Null and empty texts get
    an all-zero fingerprint, duplicate rows get the same fingerprint, and empty input returns no rows. For each text
    column in `compared_with`, the same pass adds `<column>_fingerprint` and `near_<column>`, its
    `fingerprint_similarity` to `text_col`.
    """

    def compute_fingerprints(texts: pa.Array, *other_texts: pa.Array) -> list:
        base_vectors = _sum_paragraph_vectors(texts)
        columns = [_as_binaries(base_vectors)]
        for vectors in map(_sum_paragraph_vectors, other_texts):
            columns += [
                _as_binaries(vectors),
                _cosine_similarities(base_vectors, vectors),
            ]
        return columns

    schema = "".join(
        f", `{name}_fingerprint` binary, `near_{name}` double" for name in compared_with
    )
    return expand_struct(
        docs,
        apply_arrow_udf(
            compute_fingerprints,
            f"fingerprint binary{schema}",
            *map(whole_text, [text_col, *compared_with]),
        ),
    )


def update_fingerprint(before: str, deleted: str, inserted: str) -> Column:
    """Update the fingerprints in column `before` by removing the `deleted` paragraphs and adding the `inserted` ones.

    Null is treated as empty text in all three columns. Deleting an absent paragraph is undone by inserting it.
    """

    def update(fingerprints: pa.Array, old: pa.Array, new: pa.Array) -> list[pa.Array]:
        return [
            _as_binaries(
                _as_vectors(fingerprints)
                - _sum_paragraph_vectors(old)
                + _sum_paragraph_vectors(new)
            )
        ]

    return apply_arrow_udf(
        update, "value binary", col(before), whole_text(deleted), whole_text(inserted)
    )["value"]


def fingerprint_similarity(left_col: str, right_col: str) -> Column:
    """Estimate the cosine similarity of paragraph counts, from 0 to 1, using two fingerprint columns.

    Equal fingerprints score 1, and an empty or null fingerprint scores 0 against a non-empty one. Other results
    have a standard error of at most 0.045, provided no paragraph occurs more than 32,000 times in a text.
    """

    def compare(left: pa.Array, right: pa.Array) -> list[np.ndarray]:
        return [_cosine_similarities(_as_vectors(left), _as_vectors(right))]

    return apply_arrow_udf(compare, "value double", col(left_col), col(right_col))[
        "value"
    ]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x, y = (
        vectors[:, -_SIGN_LANES:].view("<i2").astype(np.int64)
        for vectors in (left, right)
    )
    cosines = np.vecdot(x, y) / np.maximum(
        np.sqrt(np.vecdot(x, x)) * np.sqrt(np.vecdot(y, y)), 1
    )
    return np.where((left == right).all(axis=1), 1, cosines.clip(0, 1))


def _sum_paragraph_vectors(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.cast(pa.large_binary()), b"\n")
    is_paragraph = pc.greater(pc.binary_length(lines.flatten()), 0)
    paragraphs = lines.flatten().filter(is_paragraph)
    row_indices = pc.list_parent_indices(lines).filter(is_paragraph).to_numpy()
    sums = np.zeros((len(texts), LANES), "<u2")
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        chunk = slice(start, start + _PARAGRAPH_BATCH_SIZE)
        unique_rows, row_starts = np.unique(row_indices[chunk], return_index=True)
        for row, vectors in zip(
            unique_rows,
            np.split(_vectors(paragraphs[chunk]), row_starts[1:]),
            strict=True,
        ):
            sums[row] += vectors.sum(axis=0, dtype=np.uint16)
    return sums


def _vectors(paragraphs: pa.Array) -> np.ndarray:
    digest_size = _UNIFORM_BYTES + _SIGN_LANES // 8
    digests = b"".join(
        [
            hashlib.shake_128(paragraph).digest(digest_size)
            for paragraph in objects(paragraphs)
        ]
    )
    uniform, sign_bits = np.split(
        np.frombuffer(digests, np.uint8).reshape(-1, digest_size),
        [_UNIFORM_BYTES],
        axis=1,
    )
    return np.hstack(
        [uniform.view("<u2"), np.unpackbits(sign_bits, axis=1).astype("<u2") * 2 - 1]
    )


def _as_vectors(fingerprints: pa.Array) -> np.ndarray:
    lanes, offsets = unpack(fingerprints.fill_null(bytes(FINGERPRINT_BYTES)))
    if (np.diff(offsets) != FINGERPRINT_BYTES).any():
        raise ValueError(f"A fingerprint has {FINGERPRINT_BYTES} bytes")
    return lanes.view("<u2").reshape(-1, LANES)


def _as_binaries(vectors: np.ndarray) -> pa.Array:
    return pack(vectors.ravel(), np.arange(len(vectors) + 1) * LANES).cast(pa.binary())

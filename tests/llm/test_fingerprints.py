"""Tests for homomorphic multiset fingerprints."""

import hashlib
import struct

import numpy as np
import pytest

from clausemill.llm.fingerprints import (
    FINGERPRINT_BYTES,
    fingerprint_similarity,
    update_fingerprint,
    with_fingerprints,
)
from clausemill.sources.tables import constant_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
)
from tests.support import collect_sorted_rows


def test_fingerprints_are_additive_and_equal_iff_multisets_are_equal(spark):
    texts = [
        "a",
        "b",
        "a\nb",
        "b\n\na\n",
        "a\na\nb",
        "ab",
        "a \nb",
        "\n".join(LONG_TEXT.split("\n")[::-1]),
    ]
    result = with_fingerprints(
        documents(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS], clashing=True)
    ).toArrow()
    fingerprints = dict(collect_sorted_rows(result, "text", "fingerprint"))
    multisets = {
        text: sorted(filter(None, (text or "").split("\n"))) for text in fingerprints
    }
    assert all(
        (fingerprints[a] == fingerprints[b]) == (multisets[a] == multisets[b])
        for a in fingerprints
        for b in fingerprints
    )
    a, b = (np.frombuffer(fingerprints[text], "<u2") for text in "ab")
    assert (fingerprints["a\na\nb"], fingerprints[None]) == (
        (2 * a + b).tobytes(),
        bytes(FINGERPRINT_BYTES),
    )
    assert result.num_rows == len(texts) + len(EDGE_CASE_DOCUMENTS)
    assert_extra_columns_preserved(result, "fingerprint")
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_each_lane_is_modular_sum_over_paragraphs(spark):
    def compute_lanes(paragraph):
        digest = hashlib.shake_128(paragraph.encode()).digest(1088)
        signs = [
            1 if bit == "1" else -1 for byte in digest[1024:] for bit in f"{byte:08b}"
        ]
        return [*struct.unpack("<512H", digest[:1024]), *signs]

    texts = ["é", "a\nb\n\na", LONG_TEXT]
    for doc_id, fingerprint in collect_sorted_rows(
        with_fingerprints(documents(spark, list(enumerate(texts)))),
        "doc_id",
        "fingerprint",
    ):
        vectors = map(compute_lanes, filter(None, texts[doc_id].split("\n")))
        assert struct.unpack("<1024H", fingerprint) == tuple(
            sum(lane) % 2**16 for lane in zip(*vectors, strict=True)
        )


def test_incremental_update_matches_recomputed_fingerprint(spark):
    edits = [
        ("a\nb\nb", "b", "c\nd", "d\na\nb\nc"),
        (None, None, "a", "a"),
        ("a", "a", None, ""),
        ("a", "x", "x", "a"),
    ]
    edits_df = constant_table(
        spark, edits, "text string, deleted string, inserted string, after string"
    )
    updated_df = with_fingerprints(edits_df, compared_with=["after"]).withColumn(
        "updated", update_fingerprint("fingerprint", "deleted", "inserted")
    )
    rows = updated_df.withColumn(
        "near", fingerprint_similarity("fingerprint", "updated")
    ).collect()
    assert [(row.updated, row.near) for row in rows] == [
        (row.after_fingerprint, row.near_after) for row in rows
    ]


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    def make_paragraphs(start):
        return "\n".join(map(str, range(start, start + 20)))

    pairs = [
        (1 - start / 20, make_paragraphs(0), make_paragraphs(start))
        for start in range(21)
    ]
    pairs_df = constant_table(
        spark,
        [*pairs, (1.0, None, ""), (0.0, "", "a")],
        "share double, text string, other string",
    )
    rows = collect_sorted_rows(
        with_fingerprints(pairs_df, compared_with=["other"]), "share", "near_other"
    )
    assert all(
        0 <= similarity <= 1
        and similarity == pytest.approx(overlap, abs=0.15 * (overlap < 1))
        for overlap, similarity in rows
    )

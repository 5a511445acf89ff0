"""Tests for sequence packing with the sum-of-squares bin packing algorithm."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from clausemill.llm import jobs
from clausemill.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import collect_sorted_rows

ARTICLES = [(n, generate_text(n, 3 + n * 7 % 60)) for n in range(400)]


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(levels):
        return sum(n * n for level, n in Counter(levels).items() if 0 < level < 20)

    packer = SumOfSquaresPacker(20)
    fill_levels = Counter()
    rng = random.Random(1)
    for length in rng.choices(range(1, 21), k=400):
        candidates = [
            None,
            *(
                sequence_id
                for sequence_id, fill in fill_levels.items()
                if fill + length <= 20
            ),
        ]
        scores = (
            (
                sum_of_squares((fill_levels + Counter({candidate: length})).values()),
                -fill_levels[candidate],
            )
            for candidate in candidates
        )
        min_cost, neg_max_fill = min(scores)
        sequence_id, offset, placed_length = packer.place(length)
        assert (
            (offset, placed_length)
            == (fill_levels[sequence_id], length)
            == (-neg_max_fill, length)
        )
        fill_levels[sequence_id] += length
        assert sum_of_squares(fill_levels.values()) == min_cost
    assert packer.room == 20 * len(fill_levels) - fill_levels.total()


def test_packs_each_token_exactly_once_for_edge_case_documents(
    spark, vocabulary, true_ids
):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS + ARTICLES, clashing=True)
    pieces = pack_documents(docs_df, vocabulary, capacity=128).collect()
    expected = {
        doc_id: [*true_ids(text), 0]
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS + ARTICLES
    }
    coverage = {doc_id: np.zeros(len(ids), int) for doc_id, ids in expected.items()}
    fill_levels = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        span = slice(piece.start, piece.start + piece.length)
        assert np.frombuffer(piece.ids, "<u4").tolist() == expected[piece.doc_id][span]
        assert (piece.offset, piece.doc_tokens) == (
            fill_levels[piece.sequence_id],
            len(expected[piece.doc_id]),
        )
        fill_levels[piece.sequence_id] += piece.length
        coverage[piece.doc_id][span] += 1
    assert max(fill_levels.values()) == 128
    assert all(
        set(counts) == {2 if doc_id == 906 else 1}
        for doc_id, counts in coverage.items()
    )


@pytest.mark.parametrize("close_gaps", [True, False])
def test_packing_limits_padding_and_document_splits(spark, vocabulary, close_gaps):
    pieces = pack_documents(
        documents(spark, ARTICLES).coalesce(1), vocabulary, 256, close_gaps=close_gaps
    ).collect()
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 256)
    n_sequences = len({piece.sequence_id for piece in pieces})
    split_doc_ids = {piece.doc_id for piece in pieces if piece.start}
    assert (
        (n_sequences == min_sequences and len(split_doc_ids) < 40)
        if close_gaps
        else (n_sequences < 1.1 * min_sequences and not split_doc_ids)
    )


def test_packing_is_independent_of_row_order_within_partition(spark, vocabulary):
    forward_df, reversed_df = (
        documents(spark, rows).coalesce(1) for rows in (ARTICLES, ARTICLES[::-1])
    )
    assert collect_sorted_rows(
        pack_documents(forward_df, vocabulary)
    ) == collect_sorted_rows(pack_documents(reversed_df, vocabulary))


def test_sequences_are_assembled_with_padding(spark, vocabulary):
    pieces_df = pack_documents(
        documents(spark, ARTICLES[:20]), vocabulary, capacity=100
    )
    expected = defaultdict(list)
    for sequence_id, _, ids in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "ids"
    ):
        expected[sequence_id] += np.frombuffer(ids, "<u4").tolist()
    sequences = collect_sorted_rows(
        assemble_sequences(pieces_df, capacity=100, pad_id=50256)
    )
    assert len(sequences) == len(expected)
    for sequence_id, ids, lengths in sequences:
        assert np.frombuffer(ids, "<u4").tolist() == expected[sequence_id] + [50256] * (
            100 - sum(lengths)
        )


def test_empty_input_produces_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []


def test_packing_job_covers_all_documents_with_correct_checksums(
    spark, sample_dir, true_ids
):
    texts = collect_sorted_rows(
        jobs.read_input(spark, sample_dir, "documents"), "doc_id", "text"
    )
    ids_by_doc = {
        doc_id: np.array([*true_ids(text), 0], "<u4") for doc_id, text in texts
    }
    packed_counts = Counter()
    pieces = collect_sorted_rows(
        jobs.packed_sequences(spark, sample_dir),
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids_crc32",
    )
    for n, start, length, doc_tokens, checksum in pieces:
        assert (start, doc_tokens, checksum) == (
            packed_counts[n],
            len(ids_by_doc[n]),
            zlib.crc32(ids_by_doc[n][start : start + length]),
        )
        packed_counts[n] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }

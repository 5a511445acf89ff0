"""Tests for PartEnum signatures and the Jaccard similarity join, checked against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from clausemill.llm import similarity
from clausemill.llm.buffers import lengths_to_offsets
from clausemill.llm.partenum import PartEnum, ShingleSets, hamming_lower_bound
from clausemill.llm.similarity import drop_near_duplicates, similarity_components
from clausemill.sources.workspace import materialize
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows


def compute_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def reference_connected_components(rows, width, percent):
    shingles_by_id = {
        doc_id: compute_shingles(text, width)
        for doc_id, text, *_ in rows
        if doc_id is not None
    }
    component_ids = {doc_id: doc_id for doc_id in shingles_by_id}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles_by_id.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if (
            overlap
            and component_ids[a] != component_ids[b]
            and 100 * overlap >= percent * (len(shingles_a) + len(shingles_b) - overlap)
        ):
            merged = (component_ids[a], component_ids[b])
            component_ids = {
                doc_id: min(merged) if label in merged else label
                for doc_id, label in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingles_by_id[doc_id]), component_ids[doc_id])
        for doc_id, *_ in rows
        if doc_id is not None
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"edit{rng.randrange(99)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_duplicate_groups():
    """Generate star and chain clusters near the threshold, a large near-duplicate group, and texts sharing a passage."""
    rng, texts = random.Random(1), []
    for size in (1, 3, 4, 9, 12, 25, 40, 60, 90, 140, 300, 1500):
        variants = [generate_text(size, size)]
        for _ in range(14):
            variants.append(
                apply_random_edits(
                    rng.choice(variants[-3:]), rng.randint(0, 1 + size // 30), rng
                )
            )
        texts += [*variants, variants[0].upper().replace(" ", "\t\n")]
    texts += [
        apply_random_edits(generate_text("crowd", 80), rng.randint(1, 3), rng)
        for _ in range(600)
    ]
    texts += [
        f"{generate_text('passage', 40)} {generate_text(-n, n % 30)}"
        for n in range(150)
    ]
    rng.shuffle(texts)
    return [(1000 + 3 * n, text) for n, text in enumerate(texts)]


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(85),
        PartEnum(80),
        PartEnum(50),
        PartEnum(100),
        PartEnum(90, parts=4, tolerated=2, headroom=1),
    ],
)
def test_shared_signatures_exceed_spare_count_at_threshold(scheme):
    rng = np.random.default_rng(1)
    for overlap in [*range(1, 150), 700, 5000]:
        n_different = overlap * (100 - scheme.percent) // scheme.percent
        hashes = rng.integers(1 << 64, size=overlap + n_different, dtype=np.uint64)
        for n_left_only in {0, n_different // 2}:
            pair = np.sort(hashes[: overlap + n_left_only]), np.sort(
                hashes[n_left_only:]
            )
            sets = ShingleSets(
                np.concatenate(pair), lengths_to_offsets(list(map(len, pair)))
            )
            signatures, rows = scheme.signatures(sets)
            shared_counts = np.bincount(
                np.intersect1d(signatures[rows == 0], signatures[rows == 1]) & 1,
                minlength=2,
            )
            assert (
                shared_counts > scheme.spare_signatures(sets.sizes).max(axis=0)
            ).any()
            assert (
                np.bitwise_count(np.bitwise_xor(*sets.parities()).view(np.uint64)).sum()
                <= n_different
            )


@pytest.mark.parametrize("overlap", [0, 1, 30, 500, 4000, 4096, 60_000])
def test_wide_parities_give_tight_hamming_lower_bound(overlap):
    n_different = overlap // 6
    hashes = np.random.default_rng(1).integers(
        1 << 64, size=overlap + n_different, dtype=np.uint64
    )
    pair = hashes[:overlap], hashes
    parities = ShingleSets(
        np.concatenate(pair), lengths_to_offsets(list(map(len, pair)))
    ).wide_parities()
    forward_bound, reverse_bound = hamming_lower_bound(parities, parities[::-1])
    assert 0.8 * n_different - 2 <= forward_bound == reverse_bound <= n_different


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_components_match_brute_force(spark, width, percent):
    rows = [
        *generate_near_duplicate_groups(),
        *EDGE_CASE_DOCUMENTS,
        (-7, LONG_TEXT[5000:]),
        (1, ""),
        (2, "É b"),
        (3, "é b"),
    ]
    expected = reference_connected_components(rows, width, percent)
    assert 100 < len({row[2] for row in expected}) < len(expected) - 100
    assert (
        collect_sorted_rows(
            similarity_components(documents(spark, rows, clashing=True), width, percent)
        )
        == expected
    )


def test_long_text_groups_just_below_threshold_need_few_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    shared_text = generate_text("shared", 3580)
    rows = list(
        enumerate(
            apply_random_edits(f"{shared_text} {generate_text(group, 420)}", 6, rng)
            for group in "ab"
            for _ in range(30)
        )
    )
    original_verify = similarity._verified
    comparison_counts = []

    def count_and_verify(texts, width, percent, pairs):
        pairs = materialize(pairs)
        comparison_counts.append(pairs.count())
        return original_verify(texts, width, percent, pairs)

    monkeypatch.setattr(similarity, "_verified", count_and_verify)
    result = collect_sorted_rows(similarity_components(documents(spark, rows), 4, 85))
    assert result == reference_connected_components(rows, 4, 85)
    assert {row[2] for row in result} == {0, 30}
    assert sum(comparison_counts) < 2 * len(rows)


def generate_templated_texts(n_texts):
    """Generate texts from one template with a pairwise Jaccard similarity of about 0.78."""
    return [
        f"{generate_text('template', 530)} {generate_text(n, 72)}"
        for n in range(n_texts)
    ]


def test_candidate_count_scales_linearly_for_templated_texts(spark, monkeypatch):
    find_candidates = similarity._meetings
    candidate_counts = []

    def count_candidates(unresolved_df):
        candidate_counts.append(find_candidates(unresolved_df).count())
        return find_candidates(unresolved_df)

    monkeypatch.setattr(similarity, "_meetings", count_candidates)
    for n_texts in (2000, 4000):
        components_df = similarity_components(
            documents(spark, list(enumerate(generate_templated_texts(n_texts)))), 4, 85
        )
        assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
            (n, n) for n in range(n_texts)
        ]
    assert candidate_counts[1] < 2.2 * candidate_counts[0]


def test_components_match_brute_force_for_templated_texts(spark):
    rng, texts = random.Random(1), generate_templated_texts(200)
    texts += [apply_random_edits(texts[n], n % 16, rng) for n in range(60)]
    texts += [
        f"{generate_text('template', 530)} {generate_text(n, 15 + n % 20)} {generate_text(n, 55 - n % 20, 'xy')}"
        for n in range(60, 120)
    ]
    rows = list(enumerate(texts))
    expected = reference_connected_components(rows, 4, 85)
    assert 210 < len({row[2] for row in expected}) < 300
    assert (
        collect_sorted_rows(similarity_components(documents(spark, rows), 4, 85))
        == expected
    )


def replace_random_words(text, n_words, rng, n_choices=10**9):
    words = text.split()
    for position in rng.sample(range(len(words)), n_words):
        words[position] = f"edit{rng.randrange(n_choices)}"
    return " ".join(words)


def test_texts_just_below_threshold_are_not_paired_with_all_group_members(
    spark, monkeypatch
):
    find_candidates = similarity._meetings
    candidate_counts = []

    def count_candidates(unresolved_df):
        candidate_counts.append(find_candidates(unresolved_df).count())
        return find_candidates(unresolved_df)

    monkeypatch.setattr(similarity, "_meetings", count_candidates)
    rng = random.Random(1)
    original = generate_text("original", 400)
    for n_texts in (200, 800):
        rows = list(
            enumerate(
                [
                    original,
                    *(
                        replace_random_words(original, 11 if n % 2 else 4, rng)
                        for n in range(n_texts)
                    ),
                ]
            )
        )
        expected = reference_connected_components(rows, 5, 80)
        assert 0.4 * n_texts < len({row[2] for row in expected}) < 0.6 * n_texts
        assert (
            collect_sorted_rows(similarity_components(documents(spark, rows), 5, 80))
            == expected
        )
    assert candidate_counts[1] <= 4 * candidate_counts[0]


def test_components_linked_by_shared_edits_match_brute_force(spark):
    rng, texts = random.Random(1), []
    for size in (40, 120, 400):
        variants = [
            replace_random_words(
                generate_text(size, size), rng.randint(1, size // 30 + 1), rng, 2
            )
            for _ in range(120)
        ]
        texts += [
            *variants,
            *(
                apply_random_edits(
                    rng.choice(variants), rng.randint(1, size // 25 + 1), rng
                )
                for _ in range(120)
            ),
        ]
        texts += [
            variant[: len(variant) * rng.randint(80, 99) // 100]
            for variant in variants[:40]
        ]
    rows = list(enumerate(texts))
    expected = reference_connected_components(rows, 5, 80)
    assert 100 < len({row[2] for row in expected}) < len(expected) - 100
    # Add rows with duplicate IDs whose texts differ but produce the same shingles.
    duplicate_rows = [(doc_id, text.upper()) for doc_id, text in rows[::7]]
    assert collect_sorted_rows(
        similarity_components(documents(spark, rows + duplicate_rows), 5, 80)
    ) == sorted(expected + expected[::7])


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_component(spark):
    words = [f"w{n}" for n in range(24)]
    at_threshold = [(2, " ".join(words)), (1, " ".join(words[:20]))]
    below_threshold = [(3, "x ".join(words)), (4, "x ".join(words[:20]))]
    docs = documents(
        spark,
        [*at_threshold, *below_threshold, (5, None), *EDGE_CASE_DOCUMENTS],
        clashing=True,
    )
    result = drop_near_duplicates(docs).toArrow()
    assert collect_sorted_rows(result, "doc_id") == [
        (n,) for n in (None, 1, 3, 4, 5, *range(901, 908))
    ]
    assert result.column_names == docs.columns
    assert_extra_columns_preserved(result)


def test_duplicate_ids_keep_first_text_in_sort_order(spark):
    docs = documents(
        spark,
        [
            (1, None),
            (1, "second"),
            (1, "first"),
            (2, "one"),
            (2, "two"),
            (3, None),
            (3, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs.selectExpr("*", "map('a', 1) AS tags"))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "first"),
        (2, "one"),
        (3, None),
    ]


def test_empty_input_returns_no_components(spark):
    assert similarity_components(documents(spark, [])).collect() == []

"""Tests for document quality metrics and frequent-line removal."""

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from clausemill.llm.quality import QualityRules, check_quality
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
BOILERPLATE_TEMPLATE = "All rights reserved by the house of letters in the year {}, and so it shall remain."


def test_metrics_match_hand_computed_values(spark):
    fillers = [f"w{n}" for n in range(10, 50)]
    expected = {
        "a\x0bé\xa0b #*\n\n \na\x0bé\xa0b #*\n \n<x>": (7, 15, 6, 1, 0, True),
        "a b c d e f g h i j": (10, 10, 0, 0, 0, False),
        "x x x x x x a b c d": (10, 10, 0, 0, 6, True),
        " ".join(["a b c d e", *fillers, "a b c d e"]): (50, 130, 0, 0, 10, False),
        " ".join(["a b c d e", *fillers[1:], "a b c d e"]): (49, 127, 0, 0, 10, True),
        "a b c d e A b c d e a b c d": (14, 14, 0, 0, 0, False),
    }
    rows = collect_sorted_rows(
        check_quality(documents(spark, list(enumerate(expected)))),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert [row[1:] for row in rows] == list(expected.values())


@pytest.mark.parametrize("max_shipped_lines", [1000, 0])
def test_removes_lines_above_host_thresholds_and_rejects_mostly_boilerplate_documents(
    spark, max_shipped_lines
):
    def make_boilerplate_rows(ids, host):
        return [
            (
                n,
                f"{generate_text(n, 20)}\n--\n{BOILERPLATE_TEMPLATE.format(2000 + n)}",
                None,
                host,
            )
            for n in ids
        ]

    above_limit = make_boilerplate_rows(range(3), "a")
    at_limit = make_boilerplate_rows(range(10, 13), "b")
    without_host = make_boilerplate_rows(range(20, 24), None)
    below_share_limit = make_boilerplate_rows(range(30, 34), "large") + [
        (n, generate_text(n, 20), None, "large") for n in range(100, 140)
    ]
    duplicates = [(n, generate_text("copied", 20), None, "a") for n in range(40, 50)]
    mostly_boilerplate = (
        50,
        f"Hello\n  {BOILERPLATE_TEMPLATE.format(1999).upper().replace(',', '')}",
        None,
        "a",
    )
    unchanged = at_limit + below_share_limit + duplicates + EDGE_CASE_DOCUMENTS
    docs = documents(
        spark,
        [*above_limit, *without_host, mostly_boilerplate, *unchanged],
        clashing=True,
    )
    rules = QualityRules(line_documents=3, line_share=0.1)
    result = check_quality(docs, rules, max_shipped_lines=max_shipped_lines).toArrow()

    expected = {
        n: (f"{generate_text(n, 20)}\n--", 1, True)
        for n, *_ in above_limit + without_host
    } | {50: ("Hello", 1, False)}
    expected |= {
        n: (text or "", 0, len((text or "").split()) >= 10) for n, text, *_ in unchanged
    }
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            result, "doc_id", "clean_text", "n_removed_lines", "kept"
        )
    } == expected
    assert result.num_rows == len(expected) + 1
    assert (905, len(LONG_TEXT.split())) in collect_sorted_rows(
        result, "doc_id", "n_words"
    )
    assert_extra_columns_preserved(
        result, *METRIC_COLUMNS, "kept", "n_removed_lines", "clean_text"
    )


def test_removes_same_lines_from_large_and_small_hosts(spark):
    passage = generate_text("passage", 80)
    rows_with_passage = [
        (n, f"{generate_text(n, 18)}\n{passage}", None, "small" if n < 11 else "large")
        for n in range(22)
    ]
    filler_df = spark.range(100, 12_100).selectExpr(
        "id", "translate(id, '0123456789', 'abcdefghij')", "null", "'large'"
    )
    result_df = check_quality(
        documents(spark, rows_with_passage).union(filler_df)
    ).filter("doc_id < 100")
    assert collect_sorted_rows(result_df, "doc_id", "clean_text", "kept") == [
        (n, generate_text(n, 18), False) for n in range(22)
    ]


def test_counts_near_duplicates_once_and_removes_only_shared_boilerplate(spark):
    def make_near_duplicate(n):
        return "\n".join(
            generate_text(line, 40) + f" {generate_text(-n, 2)}" * (line == n % 5)
            for line in range(5)
        )

    texts = [
        make_near_duplicate(n) if n < 30 else generate_text(n, 40) for n in range(40)
    ]
    docs = documents(
        spark,
        [
            (n, f"{text}\n{BOILERPLATE_TEMPLATE.format(2000)}")
            for n, text in enumerate(texts)
        ],
    )
    assert collect_sorted_rows(
        check_quality(docs).filter("kept"), "doc_id", "clean_text"
    ) == list(enumerate(texts))


def test_preserves_all_lines_of_many_near_duplicates_with_scattered_edits(spark):
    def make_near_duplicate(seed):
        rng = random.Random(seed)
        lines = [generate_text(line, 60).split() for line in range(8)]
        return "\n".join(
            " ".join("edited" if rng.random() < 0.012 else word for word in line)
            for line in lines
        )

    docs = documents(spark, [(n, make_near_duplicate(n)) for n in range(300)])
    assert set(collect_sorted_rows(check_quality(docs), "n_removed_lines", "kept")) == {
        (0, True)
    }


def test_preserves_distinct_numeric_rows_and_removes_repeated_header(spark):
    def make_numeric_table(seed):
        rng = random.Random(seed)
        rows = (
            " | ".join(str(rng.randrange(1000, 9999)) for _ in range(4))
            for _ in range(20)
        )
        return "\n".join(
            f"{'Sales ' * (index % 2)}{row} €" for index, row in enumerate(rows)
        )

    docs = documents(
        spark,
        [(n, f"2019 | 2020 | 2021 | 2022\n{make_numeric_table(n)}") for n in range(12)],
    )
    assert collect_sorted_rows(check_quality(docs), "doc_id", "clean_text", "kept") == [
        (n, make_numeric_table(n), True) for n in range(12)
    ]


def reference_remove_frequent_lines(texts, rules):
    """Return a single host's texts with frequent lines removed."""

    def normalize(line):
        normalized = re.sub(
            "[0-9]",
            "0",
            re.sub(f"[{re.escape(string.punctuation)} ]", "", line.lower()),
        )
        return (
            " ".join(line.lower().split())
            if 2 * normalized.count("0") > len(normalized)
            else normalized
        )

    def get_affix_keys(line):
        return {("start", line[:32]), ("end", line[-32:])} if len(line) > 32 else {line}

    line_sets = {
        frozenset(filter(None, map(normalize, text.split("\n")))) for text in texts
    }
    counts = Counter(
        key for lines in line_sets for key in lines.union(*map(get_affix_keys, lines))
    )
    groups = defaultdict(list)
    sources_by_line = defaultdict(set)
    for lines in line_sets:
        frequent_lines = [line for line in lines if counts[line] > rules.line_documents]
        shared_chars = sum(
            len(line)
            for line in lines
            if max(map(counts.get, get_affix_keys(line))) > rules.line_documents
        )
        total_chars = sum(map(len, lines))
        is_duplicate = 100 * shared_chars >= rules.copy_percent * (
            2 * total_chars - shared_chars
        )
        groups[max(frequent_lines, key=len, default=None)].append(
            (is_duplicate, 2 * shared_chars >= total_chars, lines)
        )
    for group_key, members in groups.items():
        is_duplicate_group = 2 * sum(
            is_duplicate for is_duplicate, *_ in members
        ) > len(members)
        for is_duplicate, is_half_shared, lines in members:
            for line in lines:
                sources_by_line[line].add(
                    group_key
                    if is_duplicate or (is_duplicate_group and is_half_shared)
                    else lines
                )
    split_texts = (text.split("\n") for text in texts)
    return [
        "\n".join(
            line
            for line in lines
            if len(sources_by_line[normalize(line)]) <= rules.line_documents
        )
        for lines in split_texts
    ]


def test_matches_brute_force_on_random_documents(spark):
    rng = random.Random(0)
    rules = QualityRules(line_documents=4)
    line_pool = [
        generate_text(f"stock {n}", 99).replace(" ", "")[: 5 + 3 * n] for n in range(40)
    ] + ["", "* * *", "12 34", "123 4"]

    def generate_line():
        base_line = rng.choice(line_pool)
        return rng.choice(
            [
                base_line,
                f" {base_line.upper()}!",
                f"{base_line} {generate_text(rng.random(), 5)}",
                generate_text(rng.random(), 9),
            ]
        )

    texts_by_host = {
        host: [
            "\n".join(generate_line() for _ in range(rng.randint(1, 6)))
            for _ in range(120)
        ]
        for host in "ab"
    }
    expected = [
        clean
        for texts in texts_by_host.values()
        for clean in reference_remove_frequent_lines(texts, rules)
    ]
    rows = [
        (text, None, host) for host, texts in texts_by_host.items() for text in texts
    ]
    result_df = check_quality(
        documents(spark, [(n, *row) for n, row in enumerate(rows)]), rules
    )
    result = collect_sorted_rows(
        result_df, "doc_id", "text", "clean_text", "base_failed", "kept"
    )
    assert [row[2] for row in result] == expected and 20 < sum(
        text != clean for _, text, clean, *_ in result
    ) < 200
    assert all(
        kept == (not failed and 4 * len(clean) >= len(text))
        for _, text, clean, failed, kept in result
    )


def test_empty_input_returns_no_rows(spark):
    assert check_quality(documents(spark, [])).collect() == []

"""Tests for the conversation prefix trie against an in-memory reference. All chat turns are synthetic."""

import heapq
import random
from collections import defaultdict
from hashlib import sha256

import pytest

from clausemill.llm.grouping import with_row_numbers
from clausemill.llm.prefix_trie import build_prefix_trie
from clausemill.llm.spilling_queue import SpillingQueue
from clausemill.sources.tables import constant_table
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import configured, collect_sorted_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie_rows(conversations):
    """Return the expected trie rows for a mapping of conversation IDs to lists of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    subtree_totals = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_totals = ids_by_prefix[node], [
            subtree_totals[child] for child in children[node]
        ]
        saved_chars = (len(ids) - 1) * len(node[-1][1]) if node else 0
        subtree_totals[node] = sum(
            leaves for leaves, _ in child_totals
        ) or 1, saved_chars + sum(saved for _, saved in child_totals)
        children[node[:-1]].append(node)
        end_digest = sha256(
            ",".join(str(n) for n in ids if len(conversations[n]) == len(node)).encode()
        ).hexdigest()
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                len(child_totals),
                *subtree_totals[node],
                end_digest,
            )
        )
    return sorted(rows)


def table(spark, rows):
    return with_conflicting_columns(constant_table(spark, rows, SCHEMA)).selectExpr(
        "*", "1 member", "2 depth"
    )


def conversations_to_rows(conversations):
    return [
        (conv_id, 10 * position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]


def generate_conversations(n_conversations):
    """Generate skewed conversations: most start with the same greeting, and a third are identical."""
    rng = random.Random(0)
    greeting = [("system", "Héllo 😀")]

    def generate_turns():
        return [
            (rng.choice("uv"), "x" * rng.randrange(3)) for _ in range(rng.randint(1, 6))
        ]

    duplicate_turns = greeting + generate_turns()
    return {
        (n - 50)
        * 1009: duplicate_turns if n % 3 == 0 else greeting[: n % 7] + generate_turns()
        for n in range(n_conversations)
    }


def test_trie_matches_hand_computed_example(spark):
    hi = ("user", "hi")
    ask = ("bot", "what?")
    yes = ("user", "yes")
    no = ("user", "no")
    conversations = {
        5: [hi, ask, yes],
        3: [hi, ask, no],
        4: [hi, ask],
        9: [("bot", "hi")],
    }
    trie = build_prefix_trie(table(spark, conversations_to_rows(conversations)))
    assert collect_sorted_rows(trie.nodes) == [
        (3, 0, None, 4, 2, 3, 14),
        (3, 1, 3, 3, 1, 2, 14),
        (3, 2, 3, 3, 2, 2, 10),
        (3, 3, 3, 1, 0, 1, 0),
        (5, 3, 3, 1, 0, 1, 0),
        (9, 1, 3, 1, 0, 1, 0),
    ]
    assert collect_sorted_rows(trie.ends) == [
        (3, 3, 3),
        (4, 3, 2),
        (5, 5, 3),
        (9, 9, 1),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"piece_branches": 3}, {"piece_branches": 10_000, "queue_entries": 2}],
)
def test_trie_matches_reference_regardless_of_partitioning_and_spilling(spark, options):
    conversations = generate_conversations(900)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        nodes_df = build_prefix_trie(
            table(spark, conversations_to_rows(conversations)[::-1]), **options
        ).with_end_digests()
        assert collect_sorted_rows(nodes_df) == reference_trie_rows(conversations)


def test_common_prefix_does_not_cause_partition_skew(spark):
    trie = build_prefix_trie(
        table(spark, conversations_to_rows(generate_conversations(900))),
        piece_branches=8,
    )
    nodes_df = spark.read.parquet(*trie.ends.inputFiles()).filter("member = conv_id")
    assert (
        max(size for _, size in collect_sorted_rows(nodes_df.groupBy("piece").count()))
        < 8 * 7
        < nodes_df.count() / 10
    )


def test_long_conversations_are_partitioned_by_depth_and_match_reference(spark):
    # Conversations end and branch just before, at and just after depth band boundaries, with identical turns after diverging.
    long_turns = [("u", "x" * (n % 5)) for n in range(400)]
    conversations = generate_conversations(60) | {
        7: long_turns,
        8: long_turns,
        9: [("v", "other"), *long_turns[1:]],
    }
    conversations |= {-n: long_turns[:n] for n in (3, 4, 5, 11, 12)}
    conversations |= {
        100 + n: [*long_turns[:n], ("v", "aside"), *long_turns[n + 1 : 30]]
        for n in (2, 3, 4, 7, 8, 9)
    }
    trie = build_prefix_trie(
        table(spark, conversations_to_rows(conversations)[::-1]),
        piece_branches=9,
        band_levels=4,
    )
    assert collect_sorted_rows(trie.with_end_digests()) == reference_trie_rows(
        conversations
    )
    nodes_df = spark.read.parquet(*trie.ends.inputFiles()).filter("member = conv_id")
    assert (
        max(size for _, size in collect_sorted_rows(nodes_df.groupBy("piece").count()))
        < 9 * 4
    )


def test_row_numbering_distributes_duplicate_rows_across_tasks(spark):
    turns_df = constant_table(
        spark,
        [(1, 0, "u", "x")] * 2000 + [(2, 5, "u", "b"), (2, None, "u", "a")],
        SCHEMA,
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_numbers(turns_df, "conv_id", ["turn"], task_rows=100)
    expected = [(1, n + 1, "x") for n in range(2000)] + [(2, 1, "a"), (2, 2, "b")]
    assert collect_sorted_rows(numbered_df, "conv_id", "number", "text") == expected
    partitioned_df = spark.read.parquet(
        *(path for path in numbered_df.inputFiles() if "/numbered-" in path)
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(partitioned_df.groupBy("share").count())
        )
        < 500
    )


def test_handles_edge_case_conversations(spark):
    rows = [
        (1, 0, "a", "b"),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 6, "a", "b"),
        (2, 6, "a", "b"),
    ]
    rows += [
        (3, 0, "a:", "b"),
        (4, 0, "a", ":b"),
        (5, 0, "u", LONG_TEXT),
        (6, 0, "u", LONG_TEXT),
        (None, 0, "u", "x"),
    ]
    long_conversation = {2**63 - 1: [("u", str(n % 2)) for n in range(1500)]}
    conv_ids_df = constant_table(spark, [(1,), (0,), (0,), (None,)], "conv_id bigint")
    expected = {
        0: [],
        1: [("", ""), ("a", "b")],
        2: [("", ""), ("a", "b"), ("a", "b")],
        3: [("a:", "b")],
    }
    expected |= {
        4: [("a", ":b")],
        5: [("u", LONG_TEXT)],
        6: [("u", LONG_TEXT)],
        **long_conversation,
    }
    trie = build_prefix_trie(
        table(spark, rows + conversations_to_rows(long_conversation)), conv_ids_df
    )
    assert collect_sorted_rows(trie.with_end_digests()) == reference_trie_rows(expected)


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [(1, 0, "u", "a"), (1, 0, "u", "b"), (2, 0, "u", "b"), (2, 0, "u", "a")]
    assert collect_sorted_rows(
        build_prefix_trie(table(spark, rows)).nodes, "depth", "n_convs"
    ) == [(0, 2), (1, 2), (2, 2)]


def test_empty_input_produces_no_nodes(spark):
    assert (
        collect_sorted_rows(build_prefix_trie(table(spark, [])).with_end_digests())
        == []
    )


@pytest.mark.parametrize("capacity", [1, 50, 3000])
def test_spilling_queue_matches_in_memory_heap_and_cleans_up_files(tmp_path, capacity):
    rng = random.Random(capacity)
    queue = SpillingQueue(f"file:{tmp_path}", 2, capacity)
    heap = []
    for limit in (-40, 0, 10, 100):
        for _ in range(4000):
            heapq.heappush(heap, entry := (rng.randrange(-50, 50), rng.randrange(20)))
            queue.push(entry)
        assert 0 < len(list(tmp_path.iterdir())) <= 64
        expected = [
            heapq.heappop(heap) for _ in range(sum(entry < (limit,) for entry in heap))
        ]
        assert list(queue.pop_below((limit,))) == expected
    assert list(tmp_path.iterdir()) == []

"""Tests comparing graph and timeline operators, and the jobs that use them, with brute-force implementations."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from clausemill.operators import graph, network
from clausemill.operators.timeline import count_events_in_range
from clausemill.sources.tables import constant_table
from tests.support import (
    BASE_TIMESTAMP,
    DATA_DIR_FIXTURES,
    SqlResults,
    collect_sorted_rows,
    read_table_rows,
)

RUN_AHEAD = ["supplier_centrality", "disruption_reach", "cofiler_groups"]


def compute_hop_distances(origin, adjacency):
    distances, queue = {origin: 0}, [origin]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def get_supply_edges(data_dir):
    mentions = collect_sorted_rows(
        SqlResults(data_dir)["named_counterparties"],
        "firm_id",
        "counterparty_id",
        "role",
    )
    return {
        (counterparty, firm) if role == "supplier" else (firm, counterparty)
        for firm, counterparty, role in mentions
        if role != "unclear"
    }


def solve_exact_scores(edges):
    """Compute exact PageRank scores by solving the linear system directly."""
    firms = sorted({firm for edge in edges for firm in edge})
    if not firms:
        return []
    adjacency = np.array(
        [[(seller, buyer) in edges for buyer in firms] for seller in firms]
    )
    transition_weights = np.where(adjacency.any(axis=0), adjacency, 1.0)
    coefficients = np.eye(
        len(firms)
    ) - 0.85 * transition_weights / transition_weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(firms), 0.15) / len(firms))
    approx_scores = (pytest.approx(score, rel=1e-3) for score in scores)
    return list(
        zip(
            firms,
            adjacency.sum(axis=1),
            adjacency.sum(axis=0),
            approx_scores,
            strict=True,
        )
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = random.Random(3).sample(range(400), 400)
    edges = [
        *zip(nodes[:249], nodes[1:250], strict=True),
        *((nodes[399], n) for n in nodes[250:390]),
        (7, 7),
        (7, 7),
    ]
    adjacency = build_adjacency_list(edges + [edge[::-1] for edge in edges])
    component_ids = {
        node: min(compute_hop_distances(node, adjacency)) for node in adjacency
    }
    components_df = graph.connected_components(
        constant_table(spark, edges, "a int, b int")
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("depth", [0, 4, 37])
def test_find_tree_roots_at_any_depth(spark, depth):
    parents = [(0, None), *((n + 1, n) for n in range(depth)), (-1, None)]
    roots_df = graph.find_tree_roots(
        constant_table(spark, parents, "node int, parent int")
    )
    assert collect_sorted_rows(roots_df) == [
        (-1, -1, 0),
        *((n, 0, n) for n in range(depth + 1)),
    ]


def test_shortest_path_lengths_traverses_long_cycle_once(spark):
    edges_df = constant_table(
        spark, [*((n, (n + 1) % 15) for n in range(15)), (0, 2)], "tail int, head int"
    )
    distances_df = graph.shortest_path_lengths(
        edges_df, constant_table(spark, [(0,)], "origin int")
    )
    assert collect_sorted_rows(distances_df) == [
        (0, 1, 1),
        *((0, n, n - 1) for n in range(2, 15)),
    ]


def test_supplier_scores_converge_with_rank_sink_cycle(spark):
    edges = {
        ("a", "b"),
        ("b", "a"),
        ("lone", "c0"),
        *(("a", f"c{n}") for n in range(20)),
    }
    scores_df = network.supplier_scores(
        constant_table(spark, edges, "seller string, buyer string")
    )
    assert collect_sorted_rows(scores_df) == solve_exact_scores(edges)


@pytest.mark.parametrize("source", DATA_DIR_FIXTURES)
def test_supplier_centrality(result_of, request, source):
    data_dir = request.getfixturevalue(source)
    assert collect_sorted_rows(
        result_of("supplier_centrality", source)
    ) == solve_exact_scores(get_supply_edges(data_dir))


@pytest.mark.parametrize("source", DATA_DIR_FIXTURES)
def test_disruption_reach(result_of, request, source):
    data_dir = request.getfixturevalue(source)
    buyers_by_seller = build_adjacency_list(get_supply_edges(data_dir))
    top_sellers = sorted(
        buyers_by_seller, key=lambda seller: (-len(buyers_by_seller[seller]), seller)
    )[:5]
    expected = [
        (seller, firm, tier)
        for seller in top_sellers
        for firm, tier in compute_hop_distances(seller, buyers_by_seller).items()
        if tier
    ]
    assert collect_sorted_rows(result_of("disruption_reach", source)) == sorted(
        expected
    )


@pytest.mark.parametrize("source", DATA_DIR_FIXTURES)
def test_cofiler_groups(result_of, request, source):
    data_dir = request.getfixturevalue(source)
    sql_results = SqlResults(data_dir)
    accession_by_path = dict(
        collect_sorted_rows(sql_results["envelope_headers"], "path", "accession")
    )
    attachments = read_table_rows(data_dir, "attachments")
    firm_filings = [
        (folder_cik.lstrip("0"), filing)
        for folder_cik, filing, *_ in attachments
        if folder_cik.isdigit()
    ]
    firm_filings += [
        (cik, accession_by_path[path])
        for path, cik in collect_sorted_rows(
            sql_results["envelope_filers"], "path", "cik"
        )
        if cik
    ]
    edges = [
        (firm, ("filing", filing.replace("-", "")))
        for firm, filing in firm_filings
        if filing
    ]
    adjacency = build_adjacency_list(edges + [edge[::-1] for edge in edges])
    groups = {
        firm: [
            node
            for node in compute_hop_distances(firm, adjacency)
            if isinstance(node, str)
        ]
        for firm, _ in firm_filings
    }
    expected = sorted((firm, min(group), len(group)) for firm, group in groups.items())
    assert collect_sorted_rows(result_of("cofiler_groups", source)) == expected


def test_count_events_in_range_uses_inclusive_bounds(spark):
    rng = random.Random(4)
    radius = timedelta(seconds=90)

    def generate_events(count):
        offsets = (
            timedelta(microseconds=15_000_000 * rng.randrange(30) + rng.randint(-1, 1))
            for _ in range(count)
        )
        return [(rng.choice("aab"), BASE_TIMESTAMP + offset) for offset in offsets]

    rows = [*generate_events(60), ("c", BASE_TIMESTAMP)]
    events = generate_events(300)
    input_dfs = (
        constant_table(spark, data, "key string, at timestamp")
        for data in (rows, events)
    )
    expected = [
        (
            key,
            ts,
            sum(
                key == event_key and abs(ts - event_ts) <= radius
                for event_key, event_ts in events
            ),
        )
        for key, ts in rows
    ]
    assert collect_sorted_rows(
        count_events_in_range(*input_dfs, ["key"], "at", radius, "n")
    ) == sorted(expected)

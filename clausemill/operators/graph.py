"""Graph algorithms implemented as iterative joins. They run to convergence and never collect adjacency lists.

State is checkpointed to the shared scratch directory, so losing an executor costs at most a few iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from clausemill.operators.relational import lookup
from clausemill.sources.workspace import (
    rebalance_for_write,
    materialize,
    materialize_with_metric,
)

_STEPS_PER_CHECKPOINT = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (a, b) with the minimum node of its component, as `lowest`.

    The minimum nodes themselves are omitted. Uses the alternating large-star/small-star algorithm
    (Kiveris et al., 2014), which converges quickly even on long chains and never increases the edge count.
    """
    oriented_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lower"
    )
    stars = materialize(rebalance_for_write(oriented_edges.distinct()), "components")
    while not _is_star_forest(stars):
        stars = materialize(
            rebalance_for_write(_small_star(_large_star(stars))), "components"
        )
    return stars.withColumnRenamed("lower", "lowest")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return lookup(edges, min_neighbours, "lower").selectExpr(
        "node", "coalesce(lowest, lower) AS lower"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    joined = lookup(edges, _min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(lower = lowest, node, lower) AS node", "lowest AS lower"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lower, false) AS (node, is_upper)"
    )
    node_checks = endpoints.groupBy("node").agg(
        expr("bool_or(is_upper) AND count(*) > 1 AS is_tangled")
    )
    return node_checks.filter("is_tangled").isEmpty()


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Return each node's `root` and `depth` in a forest of (node, parent) rows, where roots have a null parent.

    Uses pointer jumping: each iteration doubles the distance covered, so depth d takes about log2(d) joins.
    """
    initial_paths = parents.selectExpr(
        "node", "coalesce(parent, node) AS root", "int(parent IS NOT NULL) AS depth"
    )
    paths, max_depth = materialize_with_metric(
        rebalance_for_write(initial_paths), F.max("depth"), "roots"
    )
    jump_distance = 1
    while max_depth == jump_distance:
        jumps = paths.selectExpr(
            "node AS root", "root AS next_root", "depth AS next_depth"
        )
        extended = lookup(paths, jumps, "root").selectExpr(
            "node", "next_root AS root", "depth + next_depth AS depth"
        )
        paths, max_depth = materialize_with_metric(
            rebalance_for_write(extended), F.max("depth"), "roots"
        )
        jump_distance *= 2
    return paths


def shortest_path_lengths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the shortest distance, as `steps`, from each `origin` to every other reachable `node`.

    Runs a breadth-first search over the directed edges (tail, head).
    """
    frontier = visited = materialize(
        origins.selectExpr("origin", "origin AS node", "0 AS steps"), "frontier"
    )
    for steps in count(1):
        hops = lookup(
            edges, frontier.selectExpr("origin", "node AS tail"), "tail", "inner"
        )
        unvisited = (
            hops.selectExpr("origin", "head AS node")
            .distinct()
            .join(visited, ["origin", "node"], "left_anti")
        )
        frontier, size = materialize_with_metric(
            unvisited.withColumn("steps", lit(steps)), F.count("*"), "frontier"
        )
        if size == 0:
            break
        visited = visited.unionByName(frontier)
        if steps % _STEPS_PER_CHECKPOINT == 0:
            visited = materialize(visited, "reached")
    return visited.filter("steps > 0")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from distinct directed edges (tail, head). Scores sum to 1.

    Dangling nodes distribute their score across all nodes. That only scales the solution, so the iteration
    solves weight = 1 + damping * inflow and normalizes once at the end. The maximum gain in the last iteration
    bounds the relative error of every node, and iteration stops once it is within `tolerance`.
    """
    nodes = edges.selectExpr("explode(array(tail, head)) AS node").distinct()
    shares = edges.groupBy("tail").agg((lit(damping) / F.count("*")).alias("share"))
    # Zero-weight self-loops keep nodes without incoming edges in the result.
    self_loops = nodes.selectExpr("node", "node AS head", "0d AS share")
    transitions = materialize(
        lookup(edges, shares, "tail")
        .withColumnRenamed("tail", "node")
        .unionByName(self_loops),
        "flows",
    )

    ranks = transitions.filter("share = 0").selectExpr(
        "node", "1d AS weight", "1d AS gain"
    )
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            contribs = lookup(transitions, ranks, "node", "inner").groupBy(
                col("head").alias("node")
            )
            ranks = contribs.agg(
                expr("1 + sum(share * weight) AS weight"),
                expr("sum(share * gain) AS gain"),
            )
        metrics_expr = expr(
            "struct(coalesce(max(gain), 0) AS gain, coalesce(sum(weight), 1) AS total)"
        )
        ranks, metrics = materialize_with_metric(ranks, metrics_expr, "ranks")
        if metrics["gain"] <= tolerance:
            return ranks.select(
                "node", (col("weight") / metrics["total"]).alias("score")
            )

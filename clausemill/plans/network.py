"""Jobs for graph analysis of relationships between firms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clausemill.operators import network
from clausemill.operators.firms import clean_names
from clausemill.plans.inputs import read_headers, read_records
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.tables import read_table


def named_counterparties(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract each firm's counterparties by matching its records against the company names in the name file.

    `role` is 'supplier' or 'customer' if the sentence has counterparty terms for only that role, otherwise 'unclear'.
    """
    names = clean_names(read_table(spark, data_dir, "firm_map"))
    return network.extract_counterparties(
        read_records(spark, data_dir, rules), names, rules
    )


def disruption_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    n_sources: int = 5,
) -> DataFrame:
    """Find the firms affected if one of the `n_sources` suppliers with the most customers fails.

    Returns one row per supplier and downstream firm. `tier` is 1 for direct customers, 2 for theirs, and so on.
    """
    return network.find_downstream_firms(
        network.build_trade_edges(named_counterparties(spark, data_dir, rules=rules)),
        n_sources,
    )


def supplier_centrality(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank firms by how much of the trade network depends on them, directly or transitively.

    `score` is PageRank over customer-to-supplier edges; the scores sum to 1.
    """
    return network.supplier_scores(
        network.build_trade_edges(named_counterparties(spark, data_dir, rules=rules))
    )


def cofiler_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corporate groups as connected components of the joint filing graph, returning one row per firm.

    Edges come from shared filing folders and from the filers in submission headers. `group_id` is the group's
    lexicographically smallest CIK.
    """
    return network.group_joint_filers(
        read_table(spark, data_dir, "attachments"), read_headers(spark, data_dir)
    )

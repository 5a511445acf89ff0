"""Link amendments to the contracts they amend.

An amendment cites the effective date of its parent. If a firm has several contracts with that date, the first in
archive order is chosen as the parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    isnotnull,
    struct,
    transform,
    when,
)

from clausemill.functions.identifiers import FILE_KEY, archive_order, contract_id
from clausemill.functions.keywords import kept_sentences
from clausemill.functions.text import clause_form
from clausemill.operators.graph import find_tree_roots
from clausemill.operators.relational import first_per_key, lookup
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.workspace import materialize

_CITATION_KEY = ["folder_cik", "cited_on"]


def build_amendment_chains(contracts: DataFrame) -> DataFrame:
    """Return the parent, root agreement and chain depth of each contract from `documents.dated_contracts`."""
    dated = materialize(
        contracts.select(*FILE_KEY, "effective_on", "cited_on"), "contracts"
    )
    node_key = struct("folder_cik", "filing_id", "file_name")
    parents = _get_parent_candidates(dated).select(
        "folder_cik", col("effective_on").alias("cited_on"), node_key.alias("parent")
    )
    edges = lookup(dated, parents, _CITATION_KEY).withColumn("node", node_key)
    return edges.join(find_tree_roots(edges.select("node", "parent")), "node").select(
        *FILE_KEY,
        "effective_on",
        when(
            isnotnull("parent"), contract_id("parent.filing_id", "parent.file_name")
        ).alias("parent_contract_id"),
        contract_id("root.filing_id", "root.file_name").alias("root_contract_id"),
        "depth",
    )


def clause_changes(contracts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Label clauses as 'new', 'repeated' or 'omitted' for each amendment from `documents.dated_contracts`."""
    clauses = array_distinct(
        transform(kept_sentences(rules.splitter(col("text")), rules), clause_form)
    )
    dated = materialize(
        contracts.select(
            *FILE_KEY, "effective_on", "cited_on", clauses.alias("clauses")
        ),
        "contracts",
    )
    parents = _get_parent_candidates(dated).select(
        "folder_cik",
        col("effective_on").alias("cited_on"),
        contract_id().alias("parent_contract_id"),
        col("clauses").alias("parent_clauses"),
    )
    stack_expr = """stack(3,
        'new', array_except(clauses, parent_clauses),
        'repeated', array_intersect(clauses, parent_clauses),
        'omitted', array_except(parent_clauses, clauses)) AS (status, affected)"""
    changes = lookup(dated, parents, _CITATION_KEY, "inner").selectExpr(
        *FILE_KEY, "parent_contract_id", stack_expr
    )
    return changes.select(
        *FILE_KEY, explode("affected").alias("clause"), "parent_contract_id", "status"
    )


def _get_parent_candidates(contracts: DataFrame) -> DataFrame:
    return first_per_key(
        contracts.drop("cited_on"), ["folder_cik", "effective_on"], archive_order()
    )

"""Firm relationship graphs built from counterparties mentioned in contracts and from joint filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    md5,
    size,
    unhex,
    when,
)

from clausemill.functions import identifiers as ids
from clausemill.functions.keywords import has_term
from clausemill.functions.text import words
from clausemill.operators import graph
from clausemill.operators.relational import broadcast_if_small, lookup
from clausemill.operators.sentences import explode_words, word_at
from clausemill.operators.submissions import explode_filers
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.workspace import materialize, materialize_with_metric


def extract_counterparties(
    records: DataFrame, names: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find mentions of `names` (cik, company_name) in each firm's sentences, as supplier, customer or unclear.

    A name matches if it has at least two words and they occur consecutively, ignoring case and
    punctuation. Sentences are aggregated per name before joining to firm IDs, so a name shared by many
    firms fans out only in the final join.
    """
    tokenized = names.select(
        col("cik").alias("counterparty_id"),
        words("company_name", with_digits=True).alias("name"),
    )
    tokenized, max_words = materialize_with_metric(
        tokenized.filter("size(name) >= 2"), F.max(size("name")), "names"
    )
    sentences = records.groupBy(
        ids.strip_leading_zeros().alias("firm_id"), "sentence"
    ).agg(F.min(ids.filing_year()).alias("year"))
    classified = sentences.withColumns(
        {"digest": unhex(md5("sentence")), "role": _classify_role(rules)}
    )
    mentions = (
        _find_names(classified, tokenized.select("name").distinct(), max_words or 2)
        .groupBy("firm_id", "name", "role")
        .agg(
            count_distinct("digest").alias("n_sentences"),
            F.min("year").alias("first_year"),
        )
    )
    pairs = lookup(mentions, tokenized, "name", "inner").filter(
        "firm_id != counterparty_id"
    )
    return pairs.select(
        "firm_id", "counterparty_id", "role", "n_sentences", "first_year"
    )


def _classify_role(rules: Rules) -> Column:
    upstream, downstream = (
        has_term("sentence", rules.party_on(side))
        for side in ("upstream", "downstream")
    )
    return when(upstream, when(downstream, "unclear").otherwise("supplier")).otherwise(
        when(downstream, "customer").otherwise("unclear")
    )


def _find_names(sentences: DataFrame, names: DataFrame, max_words: int) -> DataFrame:
    """Return one row per `name` occurrence in each sentence, dropping the `sentence` column.

    Each bigram is joined to the distinct lengths of the names with that prefix, and one candidate is
    generated per length. Many names sharing a prefix therefore cost no more than a few.
    """
    prefixes = names.groupBy(expr("name[0] AS word"), expr("name[1] AS next_word")).agg(
        collect_set(size("name")).alias("lengths")
    )
    other_cols = [column for column in sentences.columns if column != "sentence"]
    bigrams = explode_words(sentences, with_digits=True).select(
        *other_cols,
        "word",
        word_at(1).alias("next_word"),
        F.slice("words", col("i") + 1, max_words).alias("ahead"),
    )
    candidates = lookup(
        bigrams, broadcast_if_small(prefixes), ["word", "next_word"], "inner"
    ).selectExpr(
        *other_cols, "explode(transform(lengths, n -> slice(ahead, 1, n))) AS name"
    )
    return lookup(candidates, names, "name", "left_semi")


def build_trade_edges(counterparties: DataFrame) -> DataFrame:
    """Build distinct (seller, buyer) edges from counterparties with a known role."""
    with_known_role = counterparties.filter("role != 'unclear'")
    return with_known_role.selectExpr(
        "if(role = 'supplier', counterparty_id, firm_id) AS seller",
        "if(role = 'supplier', firm_id, counterparty_id) AS buyer",
    ).distinct()


def find_downstream_firms(trade_edges: DataFrame, n_sources: int = 5) -> DataFrame:
    """Return every firm downstream of the sellers with the most buyers, with its `tier` (1 for direct buyers)."""
    edges = materialize(
        trade_edges.selectExpr("seller AS tail", "buyer AS head"), "links"
    )
    sources = (
        edges.groupBy("tail").count().orderBy(desc("count"), "tail").limit(n_sources)
    )
    distances = graph.shortest_path_lengths(edges, sources.selectExpr("tail AS origin"))
    return distances.selectExpr(
        "origin AS source_id", "node AS firm_id", "steps AS tier"
    )


def supplier_scores(trade_edges: DataFrame) -> DataFrame:
    """Compute each firm's buyer count, seller count and PageRank over buyer-to-seller edges."""
    edges = materialize(
        trade_edges.selectExpr("buyer AS tail", "seller AS head"), "links"
    )
    degrees = (
        edges.selectExpr("stack(2, head, true, tail, false) AS (node, sells)")
        .groupBy("node")
        .agg(
            count_if("sells").alias("n_buyers"),
            expr("count_if(NOT sells) AS n_sellers"),
        )
    )
    return degrees.join(graph.page_rank(edges), "node").withColumnRenamed(
        "node", "firm_id"
    )


def group_joint_filers(files: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Group firms into connected components of joint filings, using the lowest `firm_id` as the group ID."""
    from_folders = files.filter(ids.is_firm_folder()).select(
        ids.strip_leading_zeros(), ids.strip_hyphens("filing_id")
    )
    from_headers = (
        explode_filers(envelopes)
        .filter("cik IS NOT NULL")
        .select("cik", ids.strip_hyphens("accession"))
    )
    filers = materialize(
        from_folders.union(from_headers).toDF("firm_id", "filing").distinct(), "filers"
    )

    # Link each filer to the filing's lowest firm_id, which connects them all without generating every pair.
    hubs = (
        filers.groupBy("filing")
        .agg(F.min("firm_id").alias("b"), count("*").alias("n"))
        .filter("n > 1")
    )
    edges = lookup(filers, hubs, "filing", "inner").selectExpr("firm_id AS a", "b")
    members = graph.connected_components(edges).selectExpr(
        "node AS firm_id", "lowest AS group_id"
    )
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    firm_groups = filers.select("firm_id").distinct().join(members, "firm_id", "left")
    with_sizes = lookup(
        firm_groups.withColumn("group_id", coalesce("group_id", "firm_id")),
        group_sizes,
        "group_id",
    )
    return with_sizes.select("firm_id", "group_id", "group_size").fillna(
        {"group_size": 1}
    )

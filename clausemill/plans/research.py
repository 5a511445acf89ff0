"""Jobs that build research tables on firms, industries and contracts over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clausemill.operators import amendments, research
from clausemill.operators.firms import get_primary_industries
from clausemill.plans.inputs import read_dated_contracts, read_headers, read_records
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.tables import read_corpus, read_table


def firm_year_panel(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a firm-year panel spanning each firm's first to last filing, for joining with financial data.

    Counts loan exhibits, all records, and records about suppliers, customers and the supply chain itself. `n_new`
    counts the sentences that the firm filed for the first time. Years without files are zero-filled.
    """
    return research.build_yearly_panel(read_corpus(spark, data_dir), rules)


def industry_trends(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the `share` of loan exhibits that have a supply-chain record, by industry and year.

    Subtotals are labelled 'all'. A firm's industry is the most frequent code in its submissions.
    """
    industries = get_primary_industries(read_headers(spark, data_dir))
    return research.trends_by_industry(read_corpus(spark, data_dir), industries, rules)


def boilerplate_clauses(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find boilerplate clauses, defined as those shared by at least three firms and three filings.

    Sentences are compared after lowercasing and collapsing whitespace. Each row includes the clause's counts and years.
    """
    return research.standard_clauses(read_records(spark, data_dir, rules))


def clause_history(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each dataset row, return the count and date range of the firm's contracts that contain the sentence.

    Dates come from the filing index because accession numbers are not chronological, so `earliest_contract_id`
    can differ from the dataset's contract.
    """
    return research.sentence_history(
        read_records(spark, data_dir, rules),
        read_table(spark, data_dir, "filing_index"),
    )


def disclosure_lag(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the number of days from each dated contract's effective date to its filing date.

    `lag_days` is negative for a contract filed in advance, and null if the index has no date for the filing.
    """
    contracts = read_dated_contracts(spark, data_dir, rules)
    return research.filing_lags(contracts, read_table(spark, data_dir, "filing_index"))


def name_at_effective_date(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Look up the firm's name as of each dated contract's effective date, since the name file may lack former names.

    Uses the firm's latest index entry on or before the effective date, falling back to the earliest entry after it.
    `name_date` is that entry's date.
    """
    contracts = read_dated_contracts(spark, data_dir, rules)
    return research.historical_names(
        contracts, read_table(spark, data_dir, "filing_index")
    )


def amendment_chains(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group each firm's dated contracts into amendment chains, so that a loan and its amendments can count as one.

    A contract's parent is the one whose effective date it cites. `root_contract_id` is the original agreement and
    `depth` is the number of amendments from the root. A contract without a parent is its own root.
    """
    return amendments.build_amendment_chains(
        read_dated_contracts(spark, data_dir, rules)
    )


def amendment_changes(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each amendment with its parent, returning one row per clause: 'new', 'repeated' or 'omitted'.

    Clauses are the sentences that match the rules, lowercased and with whitespace collapsed.
    """
    return amendments.clause_changes(
        read_dated_contracts(spark, data_dir, rules), rules
    )

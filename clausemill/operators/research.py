"""Research tables derived from the records: panels, trends, standard clauses and filing timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    exists,
    explode,
    isnull,
    lead,
    least,
    min_by,
    sequence,
    struct,
    when,
)

from clausemill.functions import identifiers as ids
from clausemill.functions.identifiers import FILE_KEY
from clausemill.functions.keywords import has_core, has_term, is_kept
from clausemill.functions.text import clause_form
from clausemill.operators.archive import filter_listed_files
from clausemill.operators.documents import loan_exhibits
from clausemill.operators.downloads import with_date_filed
from clausemill.operators.relational import lookup
from clausemill.operators.sentences import with_findings
from clausemill.operators.timeline import join_as_of
from clausemill.rules import DEFAULT_RULES, Rules
from clausemill.sources.workspace import materialize
from clausemill.vocabulary import UNKNOWN


def build_yearly_panel(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a firm-year panel of supply-chain language counts, zero-filled from each firm's first to last filing."""
    dated_files = (
        filter_listed_files(files)
        .withColumn("filing_year", ids.filing_year())
        .filter("filing_year IS NOT NULL")
    )
    # Explode each file into one row per record, plus a null-sentence sentinel row that preserves its year.
    exploded = with_findings(dated_files, rules).selectExpr(
        "folder_cik",
        "filing_year",
        "is_loan_exhibit",
        "explode(array_prepend(kept, NULL)) AS sentence",
    )
    # Both windows run over distinct years, so no window partition exceeds 100 rows.
    per_sentence = (
        exploded.groupBy("folder_cik", "sentence", "filing_year")
        .agg(
            count("sentence").alias("n"),
            F.expr("count_if(is_loan_exhibit AND sentence IS NULL) AS n_files"),
        )
        .withColumn(
            "first_year",
            F.min("filing_year").over(Window.partitionBy("folder_cik", "sentence")),
        )
    )
    categories = {
        "n_upstream": has_term("sentence", rules.party_on("upstream")),
        "n_downstream": has_term("sentence", rules.party_on("downstream")),
        "n_core": has_core("sentence", rules),
    }
    counts = {
        "n_loan_exhibits": F.sum("n_files"),
        "n_records": F.sum("n"),
        **{
            name: F.sum(when(condition, col("n")).otherwise(0))
            for name, condition in categories.items()
        },
        "n_new": F.expr("count_if(sentence IS NOT NULL AND filing_year = first_year)"),
    }
    firm_years = per_sentence.groupBy(
        "folder_cik", col("filing_year").alias("year")
    ).agg(*(expr.alias(name) for name, expr in counts.items()))
    end_year = coalesce(
        lead("year").over(Window.partitionBy("folder_cik").orderBy("year")) - 1, "year"
    )
    panel = firm_years.withColumn("until", end_year).withColumn(
        "filing_year", explode(sequence("year", "until"))
    )
    return panel.selectExpr(
        "folder_cik",
        "filing_year",
        *(f"if(filing_year = year, {n}, 0) AS {n}" for n in counts),
    )


def trends_by_industry(
    files: DataFrame, industries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of loan exhibits with a record by industry and year, with subtotals labelled 'all'."""
    has_record = exists(
        rules.splitter(col("text")), lambda sentence: is_kept(sentence, rules)
    )
    per_firm = (
        loan_exhibits(files, rules)
        .select(
            "folder_cik",
            ids.filing_period().alias("period"),
            has_record.alias("has_record"),
        )
        .groupBy("folder_cik", "period")
        .agg(count("*").alias("n"), count_if("has_record").alias("n_with"))
    )
    return (
        lookup(per_firm.withColumn("cik", ids.strip_leading_zeros()), industries, "cik")
        .fillna({"industry": UNKNOWN})
        .cube("industry", "period")
        .agg(
            count_distinct("folder_cik").alias("n_firms"),
            F.sum("n").alias("n_loan_exhibits"),
            F.sum("n_with").alias("n_with_records"),
        )
        .fillna("all")
        .withColumn("share", F.expr("n_with_records / n_loan_exhibits"))
    )


def standard_clauses(records: DataFrame, min_count: int = 3) -> DataFrame:
    """Return clauses used by at least `min_count` firms and `min_count` filings, ignoring case and whitespace."""
    return (
        records.withColumns(
            {"clause": clause_form("sentence"), "year": ids.filing_year()}
        )
        .groupBy("clause")
        .agg(
            count_distinct("folder_cik").alias("n_firms"),
            count_distinct("filing_id").alias("n_filings"),
            count("*").alias("n_records"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .filter(least("n_firms", "n_filings") >= min_count)
    )


def sentence_history(records: DataFrame, filing_index: DataFrame) -> DataFrame:
    """Return the contract count, first and last filing dates, and earliest contract for each firm and sentence."""
    earliest_first = struct(isnull("date_filed"), "date_filed", ids.archive_order())
    return (
        with_date_filed(records.select(*FILE_KEY, "sentence"), filing_index)
        .groupBy("folder_cik", "sentence")
        .agg(
            count("*").alias("n_contracts"),
            F.min("date_filed").alias("first_filed"),
            F.max("date_filed").alias("last_filed"),
            min_by(ids.contract_id(), earliest_first).alias("earliest_contract_id"),
        )
    )


def filing_lags(contracts: DataFrame, filing_index: DataFrame) -> DataFrame:
    """For each of `documents.dated_contracts`, the days from its effective date to its filing."""
    with_dates = with_date_filed(
        contracts.select(*FILE_KEY, "effective_on"), filing_index
    )
    lag_days = datediff("date_filed", "effective_on")
    return with_dates.select(
        *FILE_KEY, "effective_on", "date_filed", lag_days.alias("lag_days")
    )


def historical_names(contracts: DataFrame, filing_index: DataFrame) -> DataFrame:
    """Look up the firm's filing name as of the effective date for each row of `documents.dated_contracts`."""
    contract_dates = materialize(
        contracts.select(*FILE_KEY, "effective_on"), "contracts"
    )
    name_history = (
        filing_index.dropna(subset=["company_name", "date_filed"])
        .groupBy(col("cik").alias("folder_cik"), col("date_filed").alias("name_date"))
        .agg(F.min("company_name").alias("firm_name"))
    )
    with_names = join_as_of(
        contract_dates,
        name_history,
        key="folder_cik",
        on="effective_on",
        since="name_date",
    )
    return with_names.select(
        *FILE_KEY, "effective_on", "firm_name", "name_date"
    ).fillna({"firm_name": UNKNOWN})

"""Readers for the derived tables that most jobs use as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clausemill.operators.documents import dated_contracts
from clausemill.operators.sentences import extract_records, loan_sentences
from clausemill.rules import Rules
from clausemill.sources import ingested
from clausemill.sources.tables import read_corpus, table_path


def read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelopes without document bodies. For an ingested table, the bodies are never scanned."""
    return ingested.read_headers(spark, table_path(data_dir, "envelopes"))


def read_sentences(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Return all sentences in the archive's loan exhibits."""
    return loan_sentences(read_corpus(spark, data_dir), rules)


def read_records(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Return one record per loan exhibit and distinct sentence that matches the rules."""
    return extract_records(read_corpus(spark, data_dir), rules)


def read_dated_contracts(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """The archive's loan exhibits that state a real effective date."""
    return dated_contracts(read_corpus(spark, data_dir), rules)

"""Labels derived from human reviews, which may be duplicated, missing or conflicting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, md5, struct, when

from clausemill.functions.identifiers import FILE_KEY


def majority_labels(
    reviews: DataFrame, key_cols: Sequence[str], vote_col: str
) -> DataFrame:
    """Assign each key a `label` by strict majority vote. Reviews are deduplicated and tied keys are dropped."""
    votes = reviews.select("review_id", *key_cols, vote_col).dropna().distinct()
    margins = votes.groupBy(*key_cols).agg(
        F.sum(when(col(vote_col), 1).otherwise(-1)).alias("margin")
    )
    return margins.filter("margin != 0").selectExpr(*key_cols, "margin > 0 AS label")


def sentence_labels(reviews: DataFrame) -> DataFrame:
    """Label each reviewed sentence for supply-chain relevance by majority vote."""
    return majority_labels(reviews, ["sentence"], "is_relevant")


def contract_labels(reviews: DataFrame) -> DataFrame:
    """Label whether each reviewed file is a loan contract by majority vote."""
    return majority_labels(reviews, FILE_KEY, "is_loan")


def latest_reviewed_dates(reviews: DataFrame) -> DataFrame:
    """Return the effective date from each file's latest review as `checked_on`, or null if that review found none."""
    latest_date = max_by(struct("effective_on"), struct("reviewed_at", "review_id"))[
        "effective_on"
    ]
    return reviews.groupBy(*FILE_KEY).agg(latest_date.alias("checked_on"))


def is_held_out(key: Column | str) -> Column:
    """Return whether the key is in the 25% test split. The split is hash-based, so assignments are stable."""
    return md5(key) < "4"

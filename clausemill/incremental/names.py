"""A persisted company name lookup table, backfilled from submission headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clausemill.operators.firms import clean_names, get_latest_header_names
from clausemill.operators.relational import first_per_key
from clausemill.sources.stored_table import BucketedTable
from clausemill.sources.workspace import materialize


class StoredNames:
    """A lookup table with one company name per unpadded CIK and its `name_source` ('map' or 'header')."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BucketedTable(
            spark, path, "cik string, company_name string, name_source string", ["cik"]
        )

    def read(self) -> DataFrame:
        """Return the current lookup table."""
        return self.table.read()

    def load(self, name_lines: DataFrame) -> None:
        """Overwrite the lookup table with the valid rows of the name file."""
        self.table.replace(
            clean_names(name_lines).withColumn("name_source", lit("map"))
        )

    def backfill(self, envelopes: DataFrame) -> None:
        """Insert filers missing from the lookup table. Existing names are never updated."""
        missing_names = get_latest_header_names(envelopes).join(
            self.read(), "cik", "left_anti"
        )
        self.table.apply(missing_names.withColumn("name_source", lit("header")))

    def update(self, name_lines: DataFrame, envelopes: DataFrame) -> None:
        """Load and backfill atomically, skipping the commit if the table is already up to date.

        Names previously backfilled from headers are retained unless the name file now lists the firm.
        """
        existing = self.read()
        candidates = (
            clean_names(name_lines)
            .selectExpr(
                "cik", "company_name", "'map' AS name_source", "1 AS precedence"
            )
            .union(
                existing.filter("name_source = 'header'").withColumn(
                    "precedence", lit(2)
                )
            )
            .union(get_latest_header_names(envelopes).selectExpr("*", "'header'", "3"))
        )
        merged = first_per_key(candidates, ["cik"], "precedence").select(
            *existing.columns
        )
        if self.table.exists():
            merged = materialize(merged, "names")
            if merged.exceptAll(existing).union(existing.exceptAll(merged)).isEmpty():
                return
        self.table.replace(merged)

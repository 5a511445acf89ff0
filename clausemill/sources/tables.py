"""Schemas and readers for the input tables at `<data_dir>/<name>.parquet`, and Parquet output helpers."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clausemill.sources.filesystem import SparkPath

SCHEMAS = {
    "attachments": "folder_cik string, filing_id string, file_name string, content binary, fetched_at timestamp",
    "redownloads": (
        "fetch_id bigint, folder_cik string, filing_id string, file_name string, content binary, fetched_at timestamp"
    ),
    "envelopes": "path string, folder_cik string, raw string, fetched_at timestamp",
    "filing_index": "file_path string, cik string, company_name string, form_type string, date_filed date",
    "firm_map": "line_no bigint, cik string, company_name string, ticker string",
    "exhibit_links": "url string, noted_at timestamp",
    "sentence_reviews": (
        "review_id bigint, folder_cik string, sentence string, is_relevant boolean, reviewed_at timestamp"
    ),
    "contract_reviews": (
        "review_id bigint, folder_cik string, filing_id string, file_name string, is_loan boolean, "
        "reviewed_at timestamp"
    ),
    "date_reviews": (
        "review_id bigint, folder_cik string, filing_id string, file_name string, effective_on date, "
        "reviewed_at timestamp"
    ),
    "keyword_terms": "rule_set string, category string, term string",
    "marked_texts": "text_id bigint, text string, sentence_ends array<int>",
}

_SPARK_OUTPUT_NAME = re.compile(
    r"\.?(?:part-|_SUCCESS|_temporary|_committed|_started|spark-staging)|\w+="
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "attachments"
) -> DataFrame:
    """Read a table of full documents with enough partitions for text processing."""
    return ensure_parallelism(read_table(spark, data_dir, name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half of the cores. Larger scans are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so using it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), is_input: bool = False
) -> DataFrame:
    """Write the rows as Parquet, overwriting any previous output, and return the written table.

    Writing to a path named like an input table requires `is_input`.
    """
    spark = rows.sparkSession
    check_replaceable(spark, path, is_input)
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def check_replaceable(spark: SparkSession, path: str, is_input: bool = False) -> None:
    """Raise unless the path is unused or contains only Spark output, so a mistyped path cannot cause data loss."""
    if not is_input and any(f"{name}.parquet" in path.split("/") for name in SCHEMAS):
        raise ValueError(
            f"The output {path} would be written over or into an input table"
        )
    if unexpected_names := [
        name
        for name in SparkPath(spark, path).names()
        if not _SPARK_OUTPUT_NAME.match(name)
    ]:
        raise FileExistsError(
            f"{path} is not the output of an earlier run: it holds {unexpected_names[0]!r}"
        )


def check_no_path_overlap(
    spark: SparkSession, output: str, *inputs: str | None
) -> None:
    """Raise if the output path equals, contains or is nested under an input path."""

    def resolve_path(path: str) -> str:
        scheme, _, rest = SparkPath(spark, path).uri().partition(":")
        return (
            f"{scheme}:{os.path.realpath(rest) if scheme == 'file' else rest}".rstrip(
                "/"
            )
            + "/"
        )

    target = resolve_path(output)
    for path in filter(None, inputs):
        if target.startswith(source := resolve_path(path)) or source.startswith(target):
            raise ValueError(f"The output {output} overlaps the input {path}")

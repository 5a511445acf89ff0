"""Helpers for adding columns computed with NumPy while all other columns stay in the JVM."""

from collections.abc import Callable, Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clausemill.llm.buffers import blocks
from clausemill.operators.relational import lookup


def whole_text(name: str) -> Column:
    """Normalize a text column for all operators: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def apply_arrow_udf(
    function: Callable[..., Sequence], schema: str, *inputs: Column
) -> Column:
    """Apply `function` to the inputs as Arrow arrays, one block of rows at a time, and return a struct column.

    Blocks are sized by the first input. Each task gets its own copy of the function, which may keep a cache.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for block in blocks(columns[0]):
                results = zip(
                    function(*(column[block] for column in columns)),
                    fields,
                    strict=True,
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(x, field.type) for x, field in results], fields=fields
                )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in filters on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(*inputs)


def with_lookup_value(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left-join `value` from a lookup table with unique `key`s as column `name`. Tolerates skewed join keys."""
    joined = lookup(
        df.select(F.struct("*").alias("row"), key.alias("key")), lookup_df, "key"
    )
    return joined.select("row.*", col("value").alias(name))

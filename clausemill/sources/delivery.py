"""CSV export of the dataset, in a format that spreadsheet programs open without an import dialog.

Files are UTF-8 with a byte order mark (BOM) and a header. Records end in CRLF, and fields are quoted only
where needed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    rlike,
    when,
)

from clausemill.functions.text import replace
from clausemill.sources.filesystem import SparkPath
from clausemill.sources.tables import check_replaceable
from clausemill.sources.workspace import scratch_path

# Exported columns in output order, mapped to their CSV headers.
HEADINGS = {
    "firm_id": "公司ID",
    "firm_name": "公司名称",
    "contract_id": "贷款合同ID",
    "effective_date": "贷款起效日期",
    "sentence": "含供应链信息句子",
}

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_RECORD_END = "\r\n"
_ROW_IN_PARTITION_MASK = 2**33 - 1


def write_csv(
    dataset: DataFrame,
    path: str,
    single_file: bool = False,
    headings: Mapping[str, str] = HEADINGS,
) -> None:
    """Write the dataset as CSV, overwriting any previous export. The header is written even if there are no rows.

    By default `path` is a directory of part files written in parallel, each with its own BOM and header.
    With `single_file` it is one file, which must be written by a single task.
    """
    spark = dataset.sparkSession
    header = _BYTE_ORDER_MARK + ",".join(headings.values()) + _RECORD_END
    # Serialize records manually because Spark's CSV writer would convert line feeds inside quoted fields to CRLF.
    records_df = dataset.select(
        concat_ws(",", *map(_escape_csv_field, headings)).alias("record")
    )
    if single_file:
        if SparkPath(spark, path).is_folder():
            raise FileExistsError(
                f"{path} is a folder, but a single file was asked for"
            )
        part_file = _write_parts(
            records_df.repartition(1), header, scratch_path(spark, "delivery")
        )
        part_file.copy_to(SparkPath(spark, path))
    else:
        check_replaceable(spark, path)
        _write_parts(records_df, header, path)


def read_csv(
    spark: SparkSession, path: str, headings: Mapping[str, str] = HEADINGS
) -> DataFrame:
    """Read a CSV export using the dataset's original column names. Empty fields are returned as ''."""
    schema = ", ".join(f"{column} string" for column in headings)
    return spark.read.csv(
        path, schema, header=True, multiLine=True, escape='"', lineSep=_RECORD_END
    ).fillna("")


def _escape_csv_field(column: str) -> Column:
    quoted = concat(lit('"'), replace(column, '"', '""'), lit('"'))
    return coalesce(when(rlike(column, lit(r'[",\r\n]')), quoted), col(column), lit(""))


def _write_parts(records_df: DataFrame, header: str, output_dir: str) -> SparkPath:
    """Write one part file per partition and return the path of the first."""
    spark = records_df.sparkSession
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK) == 0
    lines_df = records_df.select(
        concat(when(is_first_row, header).otherwise(""), "record")
    )
    lines_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        output_dir, "none", lineSep=_RECORD_END
    )
    # Spark skips empty partitions, except that it always writes the first.
    first_part = SparkPath(
        spark, f"{output_dir}/{SparkPath(spark, output_dir).names('part-00000*')[0]}"
    )
    if first_part.size() == 0:
        first_part.write_text(header)
    return first_part

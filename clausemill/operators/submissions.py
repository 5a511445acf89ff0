"""Parse headers, filers and documents from full submission files (envelopes), given as (path, folder_cik, raw) rows.

Functions that only need the header also accept envelopes with `header` and `error` columns instead of `raw`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    translate,
    when,
)

from clausemill.functions import envelopes as parse
from clausemill.functions.expressions import first_true
from clausemill.functions.identifiers import FILE_KEY, strip_hyphens
from clausemill.operators.relational import compute_once, first_per_key
from clausemill.sources.ingested import NO_CONTENT_ERROR


@dataclass(frozen=True)
class FilingSelection:
    """A filter on form type and filing date. `start` and `end` are inclusive; None means unbounded."""

    form_types: tuple[str, ...] = ("8-K",)
    start: date | None = date(2004, 1, 1)
    end: date | None = None

    @classmethod
    def quarter(
        cls, year: int, quarter: int, form_types: tuple[str, ...] = ("8-K",)
    ) -> FilingSelection:
        """Create a selection covering one calendar quarter."""
        return cls(
            form_types,
            date(year, 3 * quarter - 2, 1),
            date(year, 3 * quarter, 30 if quarter in (2, 3) else 31),
        )

    @property
    def name(self) -> str:
        """The form types and date range, formatted for use as a directory name."""
        parts = (
            *sorted(self.form_types),
            "from",
            self.start or "any",
            "to",
            self.end or "any",
        )
        return "_".join(map(str, parts)).replace("/", "-")

    def includes(self, form_type_col: str, filed_date_col: str) -> Column:
        """Return this selection's filter predicate over the given form type and filing date columns."""
        predicate = col(form_type_col).isin(*self.form_types)
        if self.start is not None:
            predicate &= col(filed_date_col) >= lit(self.start)
        if self.end is not None:
            predicate &= col(filed_date_col) <= lit(self.end)
        return predicate


ALL_8K_FILINGS = FilingSelection()


def get_header_column(envelopes: DataFrame) -> Column:
    """Return the `header` column if present; otherwise extract the header text from `raw`."""
    return (
        col("header")
        if "header" in envelopes.columns
        else parse.header_text("raw").alias("header")
    )


def get_error_column(envelopes: DataFrame) -> Column:
    """Return each envelope's read `error`, or null if it was read successfully."""
    return (
        col("error")
        if "error" in envelopes.columns
        else when(isnull("raw"), NO_CONTENT_ERROR).alias("error")
    )


def with_header(envelopes: DataFrame) -> DataFrame:
    """Add `has_header`, `accession`, `form_type`, `document_count`, `filed_date`, `n_filers` and the `filers` array."""
    extracted = compute_once(envelopes, cut_header=get_header_column(envelopes))
    return parse_header(
        extracted.drop("header").withColumnRenamed("cut_header", "header")
    )


def parse_header(headers: DataFrame) -> DataFrame:
    """Replace the `header` text with the parsed columns listed in `with_header`."""
    blocks = parse.filer_blocks("header")
    fields = {
        "has_header": isnotnull("header"),
        **parse.header_fields("header"),
        "n_filers": size(blocks),
        "filers": transform(blocks, parse.filer_fields),
    }
    return headers.withColumns(fields).drop("header")


def header_validation_error() -> Column:
    """Return the first validation error for a `with_header` row, or null if it is valid."""
    return first_true(
        {
            "unreadable": isnull("raw"),
            "no_header": ~col("has_header"),
            "no_accession": isnull("accession"),
            "no_form_type": isnull("form_type"),
            "no_filed_date": isnull("filed_date"),
        }
    )


def explode_filers(envelopes: DataFrame) -> DataFrame:
    """Return one row per envelope and filer: path, accession, filed_date, filer_no, cik, company_name and sic_code."""
    headers = with_header(envelopes).select("path", "accession", "filed_date", "filers")
    numbered_filers = transform(
        "filers", lambda filer, index: filer.withField("filer_no", index + 1)
    )
    return headers.select("path", "accession", "filed_date", inline(numbered_filers))


def explode_documents(envelopes: DataFrame, outer: bool = False) -> DataFrame:
    """Replace `raw` with one row per document: position, doc_type, sequence, original_name, description, body.

    If `outer` is set, an envelope with no documents yields one row with null document fields.
    """
    explode = posexplode_outer if outer else posexplode
    blocks = envelopes.select(
        "*", explode(parse.document_blocks("raw")).alias("position", "block")
    )
    fields = {"position": col("position") + 1, **parse.document_fields(col("block"))}
    return blocks.withColumns(fields).drop("raw", "block")


def extract_enclosed_files(
    envelopes: DataFrame, selection: FilingSelection = ALL_8K_FILINGS
) -> DataFrame:
    """Extract the selected envelopes' documents as archive files, with source path, position and `filing_quarter`.

    `defect` holds the reason a document cannot be converted to a file, and is null for valid documents. An envelope
    whose header is too malformed to be selected, or that has no documents, yields one row with a defect and a null
    position. Duplicate envelopes yield duplicate files; use `deduplicate_enclosed_files` to remove them.
    """
    is_selected = isnotnull("accession") & selection.includes("form_type", "filed_date")
    envelope_defect = when(is_selected, "no_documents").otherwise(
        header_validation_error()
    )
    validated = with_header(envelopes).withColumns(
        {"raw": when(is_selected, col("raw")), "if_empty": envelope_defect}
    )
    fields = ("doc_type", "sequence", "original_name", "description", "body")
    parsed = compute_once(
        explode_documents(validated.dropna(subset="if_empty"), outer=True),
        document=struct(*fields),
    )
    document_defect = first_true(
        {f"no_{name}": isnull(name) for name in fields if name != "description"}
    )
    documents = parsed.drop(*fields).select("*", "document.*")
    name_prefix = format_string("%04d-(%s)", "sequence", "doc_type")
    return documents.select(
        "folder_cik",
        strip_hyphens("accession").alias("filing_id"),
        translate(
            concat_ws("_", name_prefix, "description", "original_name"), " /", "__"
        ).alias("file_name"),
        col("body").cast("binary").alias("content"),
        format_string("%dQ%d", F.year("filed_date"), F.quarter("filed_date")).alias(
            "filing_quarter"
        ),
        "path",
        "position",
        when(isnull("position"), col("if_empty"))
        .otherwise(document_defect)
        .alias("defect"),
    )


def deduplicate_enclosed_files(files: DataFrame) -> DataFrame:
    """Deduplicate by file key, keeping the first row ordered by envelope path and then position."""
    return first_per_key(files, FILE_KEY, struct("path", "position"))

"""Parse full submission files ("envelopes"): a labelled header followed by <DOCUMENT> blocks.

Malformed input produces nulls or empty arrays and never raises an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    instr,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from clausemill.functions.dates import parse_numeric_date
from clausemill.functions.expressions import bind, null_if_empty
from clausemill.functions.identifiers import parse_cik
from clausemill.functions.text import strip

_INDENT = r"[^\S\n]*+"
_FILER_LINE = rf"(?mdU)^{_INDENT}FILER:{_INDENT}$"


def header_text(raw_text: Column | str) -> Column:
    """Extract the text between the first pair of header tags, or null if either tag is missing."""
    header_with_end_tag = regexp_extract(
        raw_text, r"(?s)\A(?>.*?<SEC-HEADER>)(.*?</SEC-HEADER>)", 1
    )
    return substring_index(null_if_empty(header_with_end_tag), "</SEC-HEADER>", 1)


def header_fields(header: Column | str) -> dict[str, Column]:
    """Parse a header into typed accession, form_type, document_count and filed_date columns."""
    filed_date_str = regexp_extract(
        _header_field(header, "FILED AS OF DATE:"), r"\A[0-9]{8}\z", 0
    )
    return {
        "accession": _header_field(header, "ACCESSION NUMBER:"),
        "form_type": _header_field(header, "CONFORMED SUBMISSION TYPE:"),
        "document_count": _parse_count(_header_field(header, "PUBLIC DOCUMENT COUNT:")),
        "filed_date": parse_numeric_date(
            regexp_replace(filed_date_str, "(....)(..)(..)", "$1-$2-$3")
        ),
    }


def filer_blocks(header: Column | str) -> Column:
    """Split a header on 'FILER:' lines, dropping the text before the first one."""
    return F.filter(split(coalesce(header, lit("")), _FILER_LINE), lambda _, i: i > 0)


def filer_fields(block: Column) -> Column:
    """Parse a filer block into a struct of cik (unpadded), company_name and sic_code."""
    industry = _header_field(block, "STANDARD INDUSTRIAL CLASSIFICATION:")
    return struct(
        parse_cik(_header_field(block, "CENTRAL INDEX KEY:")).alias("cik"),
        _header_field(block, "COMPANY CONFORMED NAME:").alias("company_name"),
        null_if_empty(regexp_extract(industry, r"\[([0-9]{4})\]", 1)).alias("sic_code"),
    )


def document_blocks(raw_text: Column | str) -> Column:
    """Extract the text from each <DOCUMENT> to the next </DOCUMENT>, dropping truncated blocks."""
    segments = split(coalesce(raw_text, lit("")), "</DOCUMENT>")
    complete_segments = bind(segments, lambda items: F.slice(items, 1, size(items) - 1))
    return array_compact(
        transform(
            complete_segments, lambda segment: _after_first(segment, "<DOCUMENT>")
        )
    )


def document_fields(block: Column) -> dict[str, Column]:
    """Parse a document block into doc_type, sequence, original_name, description and body columns."""
    tags = substring_index(block, "<TEXT>", 1)
    return {
        "doc_type": _rest_of_line(tags, "<TYPE>"),
        "sequence": _parse_count(_rest_of_line(tags, "<SEQUENCE>")),
        "original_name": _rest_of_line(tags, "<FILENAME>"),
        "description": _rest_of_line(tags, "<DESCRIPTION>"),
        "body": _extract_body(block),
    }


def _extract_body(block: Column) -> Column:
    """Extract the text from the first <TEXT> to the last </TEXT>, trimming up to one line feed from each end."""

    def strip_closing_tag(body: Column) -> Column:
        tag_length = when(body.endswith("\n</TEXT>"), len("\n</TEXT>")).otherwise(
            len("</TEXT>")
        )
        return when(body != "", left(body, length(body) - tag_length))

    return bind(
        regexp_extract(block, r"(?s)\A(?>.*?<TEXT>)\n?+(.*</TEXT>)", 1),
        strip_closing_tag,
    )


def _after_first(text: Column, tag: str) -> Column:
    return bind(
        instr(text, tag), lambda start: when(start > 0, substr(text, start + len(tag)))
    )


def _header_field(text: Column | str, label: str) -> Column:
    return _rest_of_line(text, _INDENT + label)


def _rest_of_line(text: Column | str, prefix_regex: str) -> Column:
    return null_if_empty(strip(regexp_extract(text, rf"(?mdU)^{prefix_regex}(.*)", 1)))


def _parse_count(text: Column) -> Column:
    return regexp_extract(text, r"\A[0-9]{1,9}\z", 0).try_cast("int")

"""Text decoding, whitespace normalization and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    decode,
    get,
    is_valid_utf8,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    trim,
    try_validate_utf8,
    when,
)

from clausemill.functions.expressions import bind

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_REPLACEMENT = "\ufffd"


def replace(text: Column | str, old: str, new: str) -> Column:
    """Replace every literal occurrence of `old` with `new`."""
    return F.replace(text, lit(old), lit(new))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_spaces(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace into a single space."""
    # The regex skips single spaces, which are by far the most common case.
    return regexp_replace(text, r"(?U)\s(?:\s+|(?<! ))", " ")


def clause_form(text: Column | str) -> Column:
    """Lowercase the text and collapse whitespace, for comparisons that ignore case and spacing."""
    return lower(collapse_spaces(text))


def letters_and_digits(text: Column | str) -> Column:
    """Lowercase the text and keep only alphanumerics, for comparisons that also ignore punctuation."""
    return replace(regexp_replace(lower(text), r"[^ \p{L}\p{N}]+", ""), " ", "")


def normalize(text: Column | str) -> Column:
    """Remove byte order marks, control characters and extra whitespace."""
    return trim(collapse_spaces(regexp_replace(text, r"(?U)[\p{Cc}\ufeff&&\S]", "")))


def count_unusual_characters(text: Column | str) -> Column:
    """Count characters other than printable ASCII, tabs and line breaks."""
    return length(regexp_replace(text, r"[ -~\t\n\r]+", ""))


def is_utf8(content: Column) -> Column:
    """Check whether the bytes are valid UTF-8. Null input returns null."""
    return is_valid_utf8(content.cast("string"))


def decode_utf8(content: Column) -> Column:
    """Decode as UTF-8, dropping invalid bytes and normalizing line breaks to LF. Null input returns ''."""
    text = content.cast("string")
    return _normalize_line_breaks(
        coalesce(try_validate_utf8(text), _drop_invalid_bytes(text), lit(""))
    )


def decode_utf8_or_latin1(content: Column) -> Column:
    """Decode as UTF-8, falling back to Latin-1, and normalize line breaks to LF. Null input returns ''."""
    utf8_text = try_validate_utf8(content.cast("string"))
    return _normalize_line_breaks(
        coalesce(utf8_text, decode(content, "ISO-8859-1"), lit(""))
    )


def _drop_invalid_bytes(text: Column) -> Column:
    # Spark replaces invalid bytes with U+FFFD, so temporarily escape existing U+FFFD characters to preserve them.
    escaped = replace(replace(text, "~", "~0"), _REPLACEMENT, "~1")
    valid = replace(make_valid_utf8(escaped), _REPLACEMENT, "")
    return replace(replace(valid, "~1", _REPLACEMENT), "~0", "~")


def _normalize_line_breaks(text: Column) -> Column:
    return bind(
        text,
        lambda t: when(
            t.contains("\r"), replace(replace(t, "\r\n", "\n"), "\r", "\n")
        ).otherwise(t),
    )


def words(text: Column | str, with_digits: bool = False) -> Column:
    """Tokenize the lowercased text into runs of letters, or of letters and digits if `with_digits` is set."""
    return regexp_extract_all(
        lower(text), lit(r"[\p{L}\p{N}]+" if with_digits else r"\p{L}+"), 0
    )


def with_bigrams(tokens: Column | str) -> Column:
    """Return the tokens followed by their space-joined bigrams."""

    def append_bigrams(items: Column) -> Column:
        next_tokens = F.slice(items, 2, size(items))
        return concat(
            items,
            transform(
                next_tokens, lambda token, i: concat_ws(" ", get(items, i), token)
            ),
        )

    return bind(tokens, append_bigrams)

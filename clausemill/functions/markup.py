"""Extract plain text from HTML and XML."""

from __future__ import annotations

import sys
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    instr,
    length,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    rlike,
    substring,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
)

from clausemill.functions.expressions import bind, constant_map
from clausemill.functions.text import strip

_STRICT_MARKER = r"<(?i:html>|\?xml)"
_LENIENT_MARKER = r"<(?i:html(?U:[>\s])|\?xml|!doctype html)"


def _enclosed_regex(opening: str, closing: str) -> str:
    """Build a regex matching from an opening delimiter (after '<') to the first closing delimiter."""
    return rf"(?i:{opening}(?:[^<-]+|(?!{closing}).)*+{closing})"


def _reopened_regex(opening: str, closing: str) -> str:
    """Build a regex matching from an opening delimiter (after '<') to the next, with no closing one in between."""
    return rf"(?i:{opening}(?:[^<-]+|(?!<{opening}|{closing}).)*+<{opening})"


# Match a comment, a whole script or style element, or a tag. Unclosed comments and elements are treated as tags.
_DELIMITER_PAIRS = (
    ("!--", "-->"),
    (r"script\b", r"</script\s*>"),
    (r"style\b", r"</style\s*>"),
)
_REOPENED = rf"(?s)<(?=[!Ss])(?:{'|'.join(_reopened_regex(*pair) for pair in _DELIMITER_PAIRS)})"
_MARKUP = rf"<(?:(?=[!Ss])(?:{'|'.join(_enclosed_regex(*pair) for pair in _DELIMITER_PAIRS)})|[A-Za-z/!?][^>]*>)"
# A '<' that does not start markup is literal text. If it looks like a tag, no '>' remains, so the rest is text too.
_LONE_BRACKET = rf"(?U:\s*+)(?!{_MARKUP})<(?:(?=[A-Za-z/!?])(?U:.*\S))?"
# Skip markup and whitespace, then capture the text up to the next markup, excluding trailing whitespace.
_STRIPPED_PIECE = (
    rf"(?s)(?:{_MARKUP}|(?U:\s+))*+((?:(?U:[^<]*[^<\s])|{_LONE_BRACKET})*+)"
)
_REFERENCE_OR_TEXT = (
    r"&(?:#[0-9]+|#[xX]0*[0-9A-Fa-f]{1,8}|[A-Za-z][A-Za-z0-9]*);|[^&]+|&"
)

# Lookup table of named character references, HTML 4 first, each followed by its one or two characters and a
# terminator. A single string is far cheaper to plan and serialize to tasks than a map of two thousand entries.
_ENTRY_END = "\N{SYMBOL FOR UNIT SEPARATOR}"
_NAMED_REFERENCES = "".join(
    f"&{name}{html5[name]}{_ENTRY_END}"
    for name in sorted(
        html5, key=lambda name: name2codepoint.get(name[:-1], sys.maxunicode)
    )
    if name.endswith(";")
)
# Fast path: nearly all character references in filings decode to one of these, so they are looked up first.
_COMMON_NAMES = (
    "nbsp",
    "ldquo",
    "rdquo",
    "amp",
    "rsquo",
    "quot",
    "mdash",
    "lt",
    "gt",
    "ndash",
    "lsquo",
    "sect",
    "reg",
)
_COMMON_REFERENCES = {
    reference: character
    for name in _COMMON_NAMES
    for character in html5[f"{name};"]
    for reference in (
        f"&{name};",
        f"&#{ord(character)};",
        f"&#{ord(character.encode('cp1252'))};",
    )
}
# Browsers decode numeric references 128 to 159 as Windows-1252, and filings rely on this for quotes and dashes.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def is_markup(decoded: Column | str, lenient: bool = False) -> Column:
    """Check for '<html>' or '<?xml' in the text. If `lenient`, also accept a doctype or '<html' with attributes."""
    return rlike(decoded, lit(_LENIENT_MARKER if lenient else _STRICT_MARKER))


def remove_markup(decoded: Column | str) -> Column:
    """Remove tags, comments, scripts and styles, then unescape, trim and join the text nodes with single spaces."""
    page = bind(decoded, _rewrite_unclosed_tags)
    text_nodes = transform(
        regexp_extract_all(page, lit(_STRIPPED_PIECE), 1), _decode_references
    )
    return array_join(array_remove(text_nodes, ""), " ")


def plain_text(decoded: Column | str, lenient: bool = False) -> Column:
    """Remove markup if `is_markup` detects any; otherwise return the text unchanged."""
    return bind(
        decoded,
        lambda text: when(is_markup(text, lenient), remove_markup(text)).otherwise(
            text
        ),
    )


def _rewrite_unclosed_tags(page: Column) -> Column:
    """Rewrite opening delimiters after the last closing delimiter of the same type as plain tags.

    Otherwise each would trigger a failed scan of the rest of the page. Pages that do not match `_REOPENED`
    have at most one per type and are left unchanged.
    """
    rewritten = page
    for opening, closing in _DELIMITER_PAIRS:
        unclosed_regex = rf"(?is)\G((?:\A.*{closing})?+(?>.*?<(?={opening})))([^>]*+>)"
        rewritten = regexp_replace(rewritten, unclosed_regex, "$1?$2")
    return when(page.rlike(_REOPENED), rewritten).otherwise(page)


def _decode_references(piece: Column) -> Column:
    tokens = transform(
        regexp_extract_all(piece, lit(_REFERENCE_OR_TEXT), 0), _decode_token
    )
    return when(piece.contains("&"), strip(array_join(tokens, ""))).otherwise(piece)


def _decode_token(token: Column) -> Column:
    digits = btrim(token, lit("&#xX;"))
    code_point = when(
        substring(token, 3, 1).isin("x", "X"), conv(digits, 16, 10)
    ).otherwise(digits)
    decoded = when(
        token.startswith("&#"), bind(code_point.try_cast("int"), _decode_code_point)
    ).otherwise(_decode_named_reference(token))
    common_char = try_element_at(constant_map(_COMMON_REFERENCES), token)
    return when(
        token.startswith("&") & token.endswith(";"), coalesce(common_char, decoded)
    ).otherwise(token)


def _decode_named_reference(reference: Column) -> Column:
    def look_up(table: Column) -> Column:
        start = instr(table, reference)
        entry = substring(table, start + length(reference), 2)
        return when(start > 0, substring_index(entry, _ENTRY_END, 1)).otherwise(
            reference
        )

    return bind(lit(_NAMED_REFERENCES), look_up)


def _decode_code_point(code: Column) -> Column:
    # Spark's `char` only supports values up to 255. Prepend a BOM so a literal U+FEFF is not consumed as one.
    from_utf32 = decode(
        unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0"))), "UTF-32"
    )
    return (
        when(code.between(128, 159), substring(lit(_WINDOWS_1252), code - 127, 1))
        .when(code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF), from_utf32)
        .otherwise("\ufffd")
    )

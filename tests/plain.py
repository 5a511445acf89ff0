"""Simple, unoptimized Python reference implementations of the text functions, used to verify the Spark expressions."""

import html
import re
import unicodedata
from html.parser import HTMLParser
from itertools import groupby

from clausemill.vocabulary import ABBREVIATIONS

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def is_word_character(character: str) -> bool:
    return character == "_" or unicodedata.category(character)[0] in "LN"


def words(text: str) -> list[str]:
    return [
        "".join(run)
        for is_letter, run in groupby(text.lower(), str.isalpha)
        if is_letter
    ]


def decode(content: bytes) -> str:
    return re.sub("\r\n?", "\n", content.decode("utf-8", "ignore"))


def strip_markup(markup: str) -> str:
    segments = re.split(
        r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!?][^>]*>",
        markup,
    )
    decoded = (
        re.sub(r"&#?\w+;", lambda match: html.unescape(match[0]), segment)
        for segment in segments
    )
    return " ".join(filter(None, (segment.strip(WHITESPACE) for segment in decoded)))


class _TextNodeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = []

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.nodes.append(data.strip(WHITESPACE))


def parse_visible_text(markup: str) -> str:
    """Extract the visible text using the standard library's HTML parser."""
    parser = _TextNodeParser()
    parser.feed(markup)
    parser.close()
    return " ".join(filter(None, parser.nodes))


def split_sentences(text: str) -> list[str]:
    boundaries = [
        index
        for index, character in enumerate(text)
        if character in WHITESPACE and _ends_sentence(text[:index])
    ]
    segments = (
        text[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(text)], strict=True)
    )
    return [
        segment.strip(WHITESPACE).replace("\n", " ")
        for segment in segments
        if segment.strip(WHITESPACE)
    ]


def _ends_sentence(prefix: str) -> bool:
    if not prefix.endswith("."):
        return prefix.rstrip("\"'”’)]").endswith((".", "?", "!"))
    start = len(prefix) - 1
    while start > 0 and is_word_character(prefix[start - 1]):
        start -= 1
    word = prefix[start:-1]
    return not (
        word.lower() in ABBREVIATIONS
        or (len(word) == 1 and word.isascii() and word.isalpha())
    )

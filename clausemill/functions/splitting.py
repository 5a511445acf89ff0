"""Sentence splitters: callables that map a text column to an array of cleaned sentences.

A cleaned sentence is non-empty and trimmed, with each line feed replaced by a space. Other internal
whitespace is preserved.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    regexp_extract_all,
    split,
    transform,
)

from clausemill.functions.patterns import WORD_END, WORD_START, any_of
from clausemill.functions.text import replace, strip
from clausemill.vocabulary import ABBREVIATIONS

Splitter = Callable[[Column], Column]

_CLOSERS = r"""["'”’)\]]*+"""


@dataclass(frozen=True)
class PunctuationSplitter:
    """Split sentences after '.', '?' or '!' and any closing quotes or brackets, when followed by whitespace.

    A period after a single letter or one of `abbreviations` (case-insensitive) is not a sentence boundary
    unless the next word is in `sentence_starters` (case-sensitive). `number_prefixes`, such as 'no', are
    treated as abbreviations only before a digit.
    """

    abbreviations: tuple[str, ...] = ABBREVIATIONS
    sentence_starters: tuple[str, ...] = ()
    number_prefixes: tuple[str, ...] = ()

    def __call__(self, text: Column) -> Column:
        return self.cut(replace(text, "\n", " "))

    def cut(self, text: Column) -> Column:
        """Split the text into trimmed sentences, preserving internal line feeds."""
        abbreviation_regex = (
            f"[A-Za-z]|(?i:{any_of(self.abbreviations)})"
            if self.abbreviations
            else "[A-Za-z]"
        )
        non_terminal_period = rf"\.(?=\s)(?<={WORD_START}(?:{abbreviation_regex})\.)"
        if self.sentence_starters:
            non_terminal_period += (
                rf"(?!\s++(?:{any_of(self.sentence_starters)}){WORD_END})"
            )
        if self.number_prefixes:
            non_terminal_period += (
                rf"|\.(?=\s++\d)(?<={WORD_START}(?i:{any_of(self.number_prefixes)})\.)"
            )
        # Use a possessive quantifier, which the JVM runs as a loop; a greedy one would overflow the stack.
        body_regex = rf"(?:[^.?!]*[^.?!\s]|[.?!]+(?!{_CLOSERS}\s)|{non_terminal_period}|\s++(?!\z))*+"
        return regexp_extract_all(
            text, lit(rf"(?U)(?=\S){body_regex}(?:[.?!]{_CLOSERS})?"), 0
        )


@dataclass(frozen=True)
class LiteralSplitter:
    """Split at every period followed by a space, consuming both and ignoring abbreviations."""

    def __call__(self, text: Column) -> Column:
        return transform(self.cut(text), lambda sentence: replace(sentence, "\n", " "))

    def cut(self, text: Column) -> Column:
        """Split the text into trimmed sentences, preserving internal line feeds."""
        return array_remove(transform(split(text, r"\. "), strip), "")


split_literal = LiteralSplitter()


def fragments(text: Column | str) -> Column:
    """Split the text at every candidate `PunctuationSplitter` boundary, keeping trailing whitespace."""
    fragment_regex = (
        rf"(?U)(?=\S)(?:[^.?!]+|[.?!](?!{_CLOSERS}\s))*+(?:[.?!]{_CLOSERS}\s++)?"
    )
    return regexp_extract_all(text, lit(fragment_regex), 0)


def clean_sentence(sentence: Column) -> Column:
    """Trim the sentence and replace each line feed with a space."""
    return replace(strip(sentence), "\n", " ")

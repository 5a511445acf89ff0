r"""Case-insensitive, Unicode-aware search patterns.

Keyword search dominates the CPU time of a run. By default, the JVM's regex engine tries every
alternative in a word list at every position. A `Pattern` therefore declares the literal prefixes of
its matches. These are compiled into a character-class prefilter that rejects nearly all positions
before the full pattern is evaluated.

In every pattern, `\w`, `\W` and `\b` define a word character as a Unicode letter, a Unicode digit or
an underscore. `\s` matches Unicode whitespace, including no-break spaces, and `.` also matches line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_extract_all, rlike

# JVM lookbehind counts UTF-16 code units, and a surrogate pair takes two.
WORD_START = r"(?<![\p{L}\p{N}_]{1,2})"
WORD_END = r"(?![\p{L}\p{N}_])"

_WORD_ESCAPES = {
    r"\w": r"[\p{L}\p{N}_]",
    r"\W": r"[^\p{L}\p{N}_]",
    r"\b": rf"(?:{WORD_START}(?!{WORD_END})|{WORD_END}(?!{WORD_START}))",
}
_LOOKUP_WIDTH = 4


@dataclass(frozen=True)
class Pattern:
    """A Java regular expression with optional performance hints that do not change what it matches.

    `starts` lists literal prefixes, one of which must begin every match; a trailing space matches any whitespace.
    `anchored` declares that the regex can only match at the start of the text. `skip` matches text that can be
    skipped after a failed attempt because no match can start in it; when set, only the first match is found.
    """

    regex: str
    starts: tuple[str, ...] = ()
    anchored: bool = False
    skip: str = ""

    def for_spark(self) -> str:
        """Build the regex passed to Spark. Group 1 is the full match, followed by the pattern's own groups."""
        regex, skip = (
            re.sub(r"(\\b(?=[a-z]{2}))|\\.", _translate_word_escape, part)
            for part in (self.regex, self.skip)
        )
        if skip:
            return f"^(?isU)(?>{skip}|.)*?({regex})"
        if not self.starts:
            # The JVM only optimizes for an anchor that is outside all groups.
            return f"{'^' if self.anchored else ''}(?isU)({regex})"
        width = min(_LOOKUP_WIDTH, *map(len, self.starts))
        prefilter = "".join(
            _case_insensitive_class(prefix[i] for prefix in self.starts)
            for i in range(width)
        )
        return f"{prefilter}(?isU)(?<=(?=({regex})).{{{width}}})"


def _translate_word_escape(escape: re.Match[str]) -> str:
    return WORD_START if escape[1] else _WORD_ESCAPES.get(escape[0], escape[0])


def _case_insensitive_class(characters: Iterable[str]) -> str:
    variants = {
        variant
        for c in characters
        for variant in (c, c.lower(), c.upper())
        if len(variant) == 1
    }
    return (
        "["
        + "".join(
            r"\p{IsWhite_Space}" if c == " " else re.escape(c) for c in sorted(variants)
        )
        + "]"
    )


def any_of(phrases: Iterable[str]) -> str:
    """Build a regex matching any of the literal phrases, longest first. A space matches any run of whitespace.

    Common prefixes are factored out, so matching cost barely grows with the number of phrases.
    """
    sorted_phrases = sorted(set(phrases), reverse=True)
    prefix = commonprefix(sorted_phrases)
    prefix_regex = r"\s+".join(map(re.escape, prefix.split(" ")))
    if len(sorted_phrases) == 1:
        return prefix_regex
    suffix_groups = groupby(
        (phrase[len(prefix) :] for phrase in sorted_phrases),
        key=lambda suffix: suffix[:1],
    )
    return f"{prefix_regex}(?:{'|'.join(any_of(group) for _, group in suffix_groups)})"


def whole_words(phrases: Iterable[str]) -> Pattern:
    """Build a pattern matching any of the literal phrases as whole words, preferring the longest.

    A space in a phrase matches any run of whitespace. With no phrases, the pattern never matches.
    """
    normalized = sorted({" ".join(phrase.lower().split()) for phrase in phrases} - {""})
    if not normalized:
        return Pattern(r"^(?!)")
    prefixes = tuple("".join(phrase.partition(" ")[:2]) for phrase in normalized)
    return Pattern(WORD_START + any_of(normalized) + WORD_END, prefixes)


def matches(text: Column | str, *patterns: Pattern) -> Column:
    """Check whether any pattern matches anywhere in the text. Patterns that declare prefixes share one pass."""
    searches = [
        pattern for pattern in patterns if not (pattern.starts or pattern.anchored)
    ]
    if prefixed := [pattern for pattern in patterns if pattern.starts]:
        searches.insert(
            0,
            Pattern(
                _union(prefixed),
                tuple(prefix for pattern in prefixed for prefix in pattern.starts),
            ),
        )
    if anchored := [pattern for pattern in patterns if pattern.anchored]:
        searches.insert(0, Pattern(f"^(?:{_union(anchored)})", anchored=True))
    if not searches:
        return lit(False)
    return reduce(or_, (rlike(text, lit(search.for_spark())) for search in searches))


def _union(patterns: Iterable[Pattern]) -> str:
    return "|".join(f"(?:{pattern.regex})" for pattern in patterns)


def first_match(text: Column | str, pattern: Pattern, group: int = 0) -> Column:
    """Extract the leftmost match or one of its capture groups, or '' if there is no match."""
    return regexp_extract(text, pattern.for_spark(), group + 1)


def all_matches(text: Column | str, pattern: Pattern, group: int = 0) -> Column:
    """Extract all matches in text order. Matches may overlap if the pattern declares prefixes."""
    return regexp_extract_all(text, lit(pattern.for_spark()), group + 1)

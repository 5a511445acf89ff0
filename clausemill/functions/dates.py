"""Effective dates of contracts, as the raw phrase and as real dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat_ws,
    find_in_set,
    get,
    instr,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    substring,
    transform,
    when,
)

from clausemill.functions.expressions import bind
from clausemill.functions.patterns import Pattern, all_matches, first_match, matches
from clausemill.functions.text import strip, words
from clausemill.rules import Rules
from clausemill.vocabulary import UNKNOWN

_MONTHS = "january february march april may june july august september october november december".split()
_WRITTEN_DATE = rf"(?:{'|'.join(_MONTHS)})\s+[0-9]{{1,2}},\s+[0-9]{{4}}"
_EFFECTIVE_DATE_PATTERN = Pattern(
    rf"\b(?:effective\s+date|as\s+of)[\s:=]++({_WRITTEN_DATE}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?!\d)",
    starts=("effective", "as"),
)


def opening_text(text: Column | str, rules: Rules) -> Column:
    """Return the contract prefix to search for its date. Later dates mostly refer to other documents."""
    return substring(text, 1, rules.date_window)


def extract_date_phrase(text: Column | str, rules: Rules) -> Column:
    """Extract the first raw, unvalidated effective-date phrase from the opening text, or '' if there is none."""
    return strip(first_match(opening_text(text, rules), rules.date_pattern, group=1))


def has_date_phrase(text: Column | str, rules: Rules) -> Column:
    """Check whether an effective-date phrase occurs anywhere in the text."""
    return matches(text, rules.date_pattern)


def date_phrase_end(text: Column | str, rules: Rules) -> Column:
    """Return the 1-based end position of the first effective-date phrase, or null if there is none."""
    phrase = first_match(text, rules.date_pattern)
    return bind(
        phrase, lambda match: when(match != "", instr(text, match) + length(match) - 1)
    )


def extract_effective_dates(text: Column | str, rules: Rules) -> Column:
    """The real dates that follow 'effective date' or 'as of' in the opening, in order.

    They are written 'Month D, YYYY' or 'YYYY-MM-DD'. Impossible dates are left out.
    """
    date_strings = all_matches(
        opening_text(text, rules), _EFFECTIVE_DATE_PATTERN, group=1
    )
    return array_compact(
        transform(
            date_strings,
            lambda s: parse_numeric_date(
                when(s.contains("-"), s).otherwise(_to_numeric_date(s))
            ),
        )
    )


def iso_effective_date(text: Column | str, rules: Rules) -> Column:
    """Return the first effective date as YYYY-MM-DD, or 'unknown' if there is none."""
    return coalesce(
        get(extract_effective_dates(text, rules), 0).cast("string"), lit(UNKNOWN)
    )


def words_before_date(text: Column | str, rules: Rules, n_words: int) -> Column:
    """Return up to `n_words` lowercased words before the first 'Month D, YYYY' in the opening text, or null."""

    def get_preceding_words(match: Column) -> Column:
        reversed_words = reverse(words(left(text, instr(text, match) - 1)))
        return when(
            match != "", array_join(reverse(F.slice(reversed_words, 1, n_words)), " ")
        )

    return bind(
        first_match(opening_text(text, rules), Pattern(_WRITTEN_DATE, tuple(_MONTHS))),
        get_preceding_words,
    )


def parse_written_date(phrase: Column | str) -> Column:
    """Parse the entire phrase as a 'Month D, YYYY' date, returning null if invalid."""
    return when(
        matches(phrase, Pattern(rf"^{_WRITTEN_DATE}\z")),
        parse_numeric_date(_to_numeric_date(phrase)),
    )


def parse_numeric_date(date_str: Column) -> Column:
    """Parse a 'YYYY-M-D' string, returning null for invalid dates, including those in year 0000."""
    return regexp_replace(date_str, "^0000.*", "").try_cast("date")


def _to_numeric_date(date_str: Column | str) -> Column:
    month = find_in_set(
        lower(substring(date_str, 1, 3)), lit(",".join(name[:3] for name in _MONTHS))
    )
    return concat_ws(
        "-",
        substring(date_str, -4, 4),
        month.cast("string"),
        regexp_extract(date_str, "[0-9]+", 0),
    )

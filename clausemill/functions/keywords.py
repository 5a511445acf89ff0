"""Column expressions for keyword matching and noise filtering."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    equal_null,
    flatten,
    get,
    length,
    sort_array,
    struct,
    transform,
)

from clausemill.functions.expressions import bind, constant_map
from clausemill.functions.patterns import Pattern, all_matches, matches, whole_words
from clausemill.functions.text import clause_form
from clausemill.rules import Rules, Term


def has_loan_keyword(text: Column | str, rules: Rules) -> Column:
    """Check whether the text contains a loan keyword as a whole word."""
    return matches(text, whole_words(rules.loan_words))


def extract_loan_keywords(text: Column | str, rules: Rules) -> Column:
    """Extract the distinct loan keywords, lowercased and sorted alphabetically."""
    keywords = array_distinct(all_matches(text, whole_words(rules.loan_words)))
    return sort_array(array_distinct(transform(keywords, clause_form)))


def has_core(sentence: Column | str, rules: Rules) -> Column:
    """Check whether the sentence contains a core phrase, which alone satisfies the keyword rule."""
    return matches(sentence, *rules.core)


def has_term(sentence: Column | str, terms: Sequence[Term]) -> Column:
    """Check whether the sentence contains any of the terms."""
    return matches(sentence, _terms_pattern(terms))


def term_mentions(sentence: Column | str, terms: Sequence[Term]) -> Column:
    """Return one term name per mention in the sentence. Overlapping terms are counted independently."""
    variants = [
        (" ".join(spelling.lower().split()), term.name)
        for term in terms
        for spelling in term.spellings
    ]
    # The regex returns only the longest phrase at each position, so also map it to the terms that prefix it.
    names_by_phrase = {
        phrase: sorted(
            {
                name
                for spelling, name in variants
                if re.match(re.escape(spelling) + r"(?!\w)", phrase)
            }
        )
        for phrase, _ in variants
    }
    lookup = constant_map(names_by_phrase, "array<string>")
    mentions = transform(
        all_matches(sentence, _terms_pattern(terms)),
        lambda phrase: lookup[clause_form(phrase)],
    )
    return flatten(array_compact(mentions))


def extract_terms(sentence: Column | str, terms: Sequence[Term]) -> Column:
    """Return the distinct names of the terms in the sentence."""
    return array_distinct(term_mentions(sentence, terms))


def is_long_enough(sentence: Column | str, rules: Rules) -> Column:
    """Check whether the sentence meets the minimum length."""
    return length(sentence) >= rules.min_length


def has_keywords(sentence: Column | str, rules: Rules) -> Column:
    """Check whether the sentence contains a core phrase, or both a counterparty term and an operational term."""
    if not (rules.party and rules.operational):
        return has_core(sentence, rules)
    # Distribute the OR over the AND so that most sentences short-circuit after one search.
    core_or_party = matches(sentence, *rules.core, _terms_pattern(rules.party))
    return core_or_party & matches(
        sentence, *rules.core, _terms_pattern(rules.operational)
    )


def is_relevant(sentence: Column | str, rules: Rules) -> Column:
    """Check whether the sentence meets both the minimum length and the keyword rule."""
    return is_long_enough(sentence, rules) & has_keywords(sentence, rules)


def noise_flags(sentence: Column | str, rules: Rules) -> dict[str, Column]:
    """Return a boolean match column for each noise rule, in rule order."""
    return {
        name: matches(sentence, *patterns) for name, patterns in rules.noise.items()
    }


def is_noise(sentence: Column | str, rules: Rules) -> Column:
    """Check whether any noise rule matches the sentence."""
    return matches(
        sentence,
        *(pattern for patterns in rules.noise.values() for pattern in patterns),
    )


def is_kept(sentence: Column | str, rules: Rules) -> Column:
    """Check whether the sentence is relevant and not noise, evaluating the cheapest predicates first."""
    return is_relevant(sentence, rules) & ~is_noise(sentence, rules)


def kept_sentences(sentences: Column | str, rules: Rules) -> Column:
    """Filter a sentence array with `is_kept` and deduplicate it, preserving first-occurrence order."""
    return array_distinct(
        F.filter(sentences, lambda sentence: is_kept(sentence, rules))
    )


def numbered_kept_sentences(sentences: Column | str, rules: Rules) -> Column:
    """Return (sentence, sentence_no) structs for the first occurrence of each sentence that passes `is_kept`."""
    numbered = transform(
        sentences,
        lambda s, i: struct(s.alias("sentence"), (i + 1).alias("sentence_no")),
    )
    filtered = F.filter(numbered, lambda entry: is_kept(entry["sentence"], rules))

    def deduplicate_sorted(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~equal_null(
                entry["sentence"], get(entries, i - 1)["sentence"]
            ),
        )

    return bind(sort_array(filtered), deduplicate_sorted)


def _terms_pattern(terms: Sequence[Term]) -> Pattern:
    return whole_words(spelling for term in terms for spelling in term.spellings)

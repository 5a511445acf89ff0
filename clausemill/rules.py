"""Configurable rules for filtering exhibits and sentences."""

from __future__ import annotations

import itertools
import re
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from clausemill import vocabulary
from clausemill.functions.patterns import Pattern, whole_words
from clausemill.functions.splitting import PunctuationSplitter, Splitter, split_literal

SPLITTERS: Mapping[str, Splitter] = {
    "punctuation": PunctuationSplitter(),
    "literal": split_literal,
}
TERM_CATEGORIES = ("core", "party", "operational", "noise")


@dataclass(frozen=True)
class Term:
    """A keyword with its canonical name, side or category, and accepted spellings."""

    name: str
    group: str
    spellings: tuple[str, ...]

    @classmethod
    def parse(cls, notation: str, group: str) -> Term:
        """Parse a term such as 'sub(-)contractor(s)', where text in parentheses is optional."""
        parts = re.split(r"\(([^)]*)\)", notation)
        choices = [
            ("", part) if index % 2 else (part,) for index, part in enumerate(parts)
        ]
        spellings = tuple(
            "".join(combination) for combination in itertools.product(*choices)
        )
        return cls(spellings[0], group, spellings)


def parse_terms(groups: Mapping[str, Iterable[str]]) -> tuple[Term, ...]:
    """Parse terms from a mapping of side or category to term notations."""
    return tuple(
        Term.parse(notation, group)
        for group, notations in groups.items()
        for notation in notations
    )


@dataclass(frozen=True)
class Rules:
    """Extraction settings for a run. Derive variants with `dataclasses.replace` or the helper methods.

    An exhibit is processed if it contains one of `loan_words`. A sentence is retained if it has at least
    `min_length` characters, matches a `core` pattern or contains both a `party` and an `operational` term,
    and matches no `noise` rule. The effective date is the first capture group of `date_pattern` within the
    first `date_window` characters. With `lenient_markup`, tags are also stripped from pages that start with
    a doctype or '<html lang=...>'.
    """

    loan_words: tuple[str, ...] = vocabulary.LOAN_WORDS
    core: tuple[Pattern, ...] = (vocabulary.SUPPLY_CHAIN,)
    party: tuple[Term, ...] = parse_terms(vocabulary.PARTY_TERMS)
    operational: tuple[Term, ...] = parse_terms(vocabulary.OPERATIONAL_TERMS)
    noise: Mapping[str, tuple[Pattern, ...]] = field(
        default_factory=lambda: dict(vocabulary.NOISE_PATTERNS)
    )
    min_length: int = vocabulary.MIN_SENTENCE_LENGTH
    date_pattern: Pattern = vocabulary.DATE_PHRASE_PATTERN
    date_window: int = vocabulary.DATE_WINDOW
    splitter: Splitter = SPLITTERS["punctuation"]
    lenient_markup: bool = False

    def party_on(self, side: str) -> tuple[Term, ...]:
        """Return the counterparty terms for one side, 'upstream' or 'downstream'."""
        return tuple(term for term in self.party if term.group == side)

    def with_terms(
        self,
        core: Iterable[str] = (),
        party: Iterable[str] = (),
        operational: Iterable[str] = (),
        noise: Iterable[str] = (),
    ) -> Rules:
        """Return a copy with literal terms added. They match as whole words, case-insensitively, without plurals."""
        core, noise = tuple(core), tuple(noise)
        extended = replace(
            self,
            core=(*self.core, whole_words(core)) if core else self.core,
            party=(*self.party, *(Term(term, "added", (term,)) for term in party)),
            operational=(
                *self.operational,
                *(Term(term, "added", (term,)) for term in operational),
            ),
        )
        return (
            extended.with_noise(
                "added", *self.noise.get("added", ()), whole_words(noise)
            )
            if noise
            else extended
        )

    def with_noise(self, name: str, *patterns: Pattern | str) -> Rules:
        """Return a copy with a noise rule added or replaced. A replaced rule keeps its position."""
        rule = tuple(
            Pattern(pattern) if isinstance(pattern, str) else pattern
            for pattern in patterns
        )
        return replace(self, noise={**self.noise, name: rule})

    def without_noise(self, *names: str) -> Rules:
        """Return a copy with the named noise rules removed."""
        _validate_names("noise rule", names, self.noise)
        return replace(
            self,
            noise={
                name: rule for name, rule in self.noise.items() if name not in names
            },
        )

    @classmethod
    def from_toml(cls, document: str) -> Rules:
        """Apply TOML overrides to the default rules. See `examples/rules.toml` for all settings."""
        settings = tomllib.loads(document)
        extra_terms = _parse_word_lists(settings.pop("add", {}))
        noise = _expect(dict, settings.pop("noise", {}))
        parsers = {
            "loan_words": _word_list,
            "core": lambda regexes: tuple(map(Pattern, _word_list(regexes))),
            "party": lambda groups: parse_terms(_parse_word_lists(groups)),
            "operational": lambda groups: parse_terms(_parse_word_lists(groups)),
            "min_length": partial(_expect, int),
            "date_pattern": lambda regex: Pattern(_expect(str, regex)),
            "date_window": partial(_expect, int),
            "splitter": _read_splitter,
            "lenient_markup": partial(_expect, bool),
        }
        _validate_names("setting", settings, parsers)
        _validate_names("category", extra_terms, TERM_CATEGORIES)
        rules = cls(**{name: parsers[name](value) for name, value in settings.items()})
        for name, regex in noise.items():
            if regex is not True:
                rules = (
                    rules.with_noise(name, _expect(str, regex))
                    if regex
                    else rules.without_noise(name)
                )
        return rules.with_terms(**extra_terms)


def _read_splitter(setting: object) -> Splitter:
    if isinstance(setting, str):
        _validate_names("splitter", [setting], SPLITTERS)
        return SPLITTERS[setting]
    options = _parse_word_lists(setting)
    _validate_names("splitter setting", options, vars(PunctuationSplitter()))
    return PunctuationSplitter(**options)


def _validate_names(
    label: str, names: Iterable[str], valid_names: Iterable[str]
) -> None:
    if unknown := set(names) - set(valid_names):
        raise ValueError(f"No such {label}: {', '.join(sorted(unknown))}")


def _expect(kind: type, value: Any) -> Any:
    if not isinstance(value, kind):
        raise ValueError(
            f"Expected a value of type {kind.__name__} in the rules, not {value!r}"
        )
    return value


def _word_list(value: object) -> tuple[str, ...]:
    return tuple(_expect(str, word) for word in _expect(list, value))


def _parse_word_lists(value: object) -> dict[str, tuple[str, ...]]:
    return {name: _word_list(words) for name, words in _expect(dict, value).items()}


DEFAULT_RULES = Rules()

# Permissive baseline: match any of the three basic keywords, with no length or noise filter.
BASIC_RULES = Rules(
    core=tuple(vocabulary.BASIC_KEYWORDS.values()),
    party=(),
    operational=(),
    noise={},
    min_length=0,
)

"""Tests for the keyword, noise and date rules and their configuration, using hand-labeled cases."""

import random
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import array, concat_ws, when

from clausemill import BASIC_RULES, DEFAULT_RULES, Rules, find_sentences
from clausemill.functions import dates, keywords
from clausemill.functions.patterns import Pattern, all_matches, matches, whole_words
from clausemill.functions.splitting import split_literal
from clausemill.rules import Term, parse_terms
from clausemill.sources.tables import constant_table
from clausemill.vocabulary import NOISE_PATTERNS
from tests.support import NBSP, make_matching_sentence, collect_sorted_rows

# Each case is (sentence, matching rules, whether the sentence passes the filter).
CASES = [
    (
        "The Borrower shall keep its supply chain free from any interruption.",
        "core operational",
        True,
    ),
    (
        "Any disruption of global Supply-Chains must be reported to the Lender.",
        "core operational",
        True,
    ),
    (
        "Any disruption of the global supply  chain must be reported to the Lender.",
        "operational",
        False,
    ),
    (
        "The Borrower shall maintain good relationships with its principal suppliers.",
        "party operational",
        True,
    ),
    (
        "Each service provider must be approved in writing by the Agent.",
        "party operational",
        True,
    ),
    (
        "The Borrower purchases supplies that were delivered by its vendors.",
        "party",
        False,
    ),
    (
        "A microsupplier may deliver goods to the Borrower from time to time.",
        "operational",
        False,
    ),
    ("The supply chain of the Borrower is quite stable.", "core operational", False),
    ("The supply chain of the Borrower is rather stable.", "core operational", True),
    (
        "The Debtors filed a Motion for Order approving payments to critical vendors.",
        "party operational legal",
        False,
    ),
    (
        "The Debtors may reject any vendor contract under 11 U.S.C.",
        "party operational legal",
        False,
    ),
    (
        "In 2004, the largest supplier shipped all products on time.",
        "party operational table",
        False,
    ),
    (
        "The customer contracts are listed on page 18 of the annex hereto.",
        "party operational table",
        False,
    ),
    (
        f"The AP{NBSP}AGING report lists each vendor and the goods it sold.",
        "party operational table",
        False,
    ),
    (
        "The subtotal 18 of the webpage 4 lists each vendor and its goods.",
        "party operational",
        True,
    ),
    (
        "Relationships with Customers and Suppliers.......see the annex.",
        "party operational dots",
        False,
    ),
    (
        "“Eligible Vendor” shall mean any vendor that sells goods to the Bank.",
        "party operational definition",
        False,
    ),
    (
        "(b) For purposes of this Section, a licensee of software is a client.",
        "party operational definition",
        False,
    ),
    (
        "For purposes of this Section, each licensee of software is a customer.",
        "party operational",
        True,
    ),
    (
        '"Key Vendor", as used herein, means any vendor of goods to the Borrower.',
        "party operational",
        True,
    ),
    (
        "(c) The Borrower shall honor all contracts with each distributor.",
        "party operational",
        True,
    ),
    (
        "(a) all contracts with any supplier or distributor of the Borrower;",
        "party operational list",
        False,
    ),
    (
        "Contracts with Principal Customers and Suppliers of the Borrower 42",
        "party operational page_number",
        False,
    ),
    ("*** 12345 67890 *** 12345 67890 *** 12345 67890 ###", "garbage", False),
]
SENTENCES = [sentence for sentence, _, _ in CASES]


def evaluate_keyword_filter(evaluate, rules, sentences):
    return evaluate(lambda sentence: keywords.is_kept(sentence, rules), sentences)


def test_sentences_match_expected_rules(evaluate):
    def get_matching_rules(sentence):
        flags = {
            "core": keywords.has_core(sentence, DEFAULT_RULES),
            "party": keywords.has_term(sentence, DEFAULT_RULES.party),
            "operational": keywords.has_term(sentence, DEFAULT_RULES.operational),
            **keywords.noise_flags(sentence, DEFAULT_RULES),
        }
        return concat_ws(" ", *(when(flag, name) for name, flag in flags.items()))

    assert evaluate(get_matching_rules, SENTENCES) == [
        rule_names for _, rule_names, _ in CASES
    ]


def test_filter_keeps_expected_sentences(evaluate):
    assert evaluate_keyword_filter(evaluate, DEFAULT_RULES, SENTENCES) == [
        passes_filter for _, _, passes_filter in CASES
    ]


def test_rules_do_not_hang_on_long_whitespace_runs(evaluate):
    assert evaluate_keyword_filter(
        evaluate,
        DEFAULT_RULES,
        [(" " * 200_000).join(['"Its"', "supplier", "of", "1", "part"])],
    ) == [True]


def test_basic_rules_keep_any_sentence_with_keyword(evaluate):
    sentences = ["Customers...", "a supply-chain", "a vendor of goods"]
    assert evaluate_keyword_filter(evaluate, BASIC_RULES, sentences) == [
        True,
        True,
        False,
    ]


def test_word_boundaries_are_unicode_aware(evaluate):
    without_boundary = [
        "éloan",
        "loanß",
        "_loan",
        "loan²",
        "贷loan",
        "\N{MATHEMATICAL BOLD CAPITAL A}loan",
        "loans",
    ]
    with_boundary = [
        "LOAN",
        "loan-to-value",
        "“loan”",
        f"a{NBSP}loan",
        "\N{GRINNING FACE}loan",
    ]
    actual = evaluate(
        lambda text: keywords.has_loan_keyword(text, DEFAULT_RULES),
        without_boundary + with_boundary,
    )
    assert actual == [False] * len(without_boundary) + [True] * len(with_boundary)


def test_whole_words_escapes_regex_metacharacters(evaluate):
    pattern = whole_words(
        ["R&D", "f.o.b", "c++", "[x]", "a", "Über  alles", r"\w", "^"]
    )
    passage = r"r&d fxoxb F.O.B. C++ [x] a ab ÜBER" + "\n" + r"ALLES \w ^"
    expected = ["r&d", "F.O.B", "C++", "[x]", "a", "ÜBER\nALLES", r"\w", "^"]
    assert evaluate(lambda text: all_matches(text, pattern), [passage]) == [expected]


def test_prefix_hints_do_not_change_pattern_matches(evaluate):
    tokens = "motion motions for order under 11 u.s.c. page vendor ID AP aging Total , ----- ... .. x".split()
    rng = random.Random(2)
    texts = [
        "".join(rng.choice(tokens) + rng.choice(["", " ", NBSP]) for _ in range(5))
        for _ in range(5000)
    ]
    hinted_patterns = [
        pattern
        for rule in NOISE_PATTERNS.values()
        for pattern in rule
        if pattern.starts
    ]
    pattern_groups = [*([pattern] for pattern in hinted_patterns), hinted_patterns]
    actual = evaluate(
        lambda text: array(*(matches(text, *patterns) for patterns in pattern_groups)),
        texts,
    )
    expected = [
        [
            bool(re.search(pattern.regex, text, re.IGNORECASE))
            for pattern in hinted_patterns
        ]
        for text in texts
    ]
    assert actual == [[*flags, any(flags)] for flags in expected]


def test_overlapping_terms_count_independently(evaluate):
    terms = parse_terms({"any": ["service(s)", "service level", "provide services"]})
    mentions = evaluate(
        lambda sentence: keywords.term_mentions(sentence, terms),
        ["We provide  services at a SERVICE level."],
    )
    assert mentions == [["provide services", "service", "service", "service level"]]


def test_term_parse_expands_optional_parts():
    assert Term.parse("sub(-)let(s)", "any").spellings == (
        "sublet",
        "sublets",
        "sub-let",
        "sub-lets",
    )


def test_date_phrases_are_extracted_verbatim(evaluate):
    expected = {
        "dated as of December 21, 2004 (this Amendment), dated as of May 12, 2004": "December 21, 2004",
        f"DATED AS OF DECEMBER{NBSP}15,\n2004": f"DECEMBER{NBSP}15,\n2004",
        "The effective date of this Plan is January 1, 2005": "of this Plan is January 1, 2005",
        "effective as of May 1, 2004 and ending June 30, 2009": "May 1, 2004 and ending June 30, 2009",
        "Effective Date: 2008-08-08": "2008",
        "Effective Date:2008": "",
        "entered into as of December 9, 2004": "",
        "dated as of Dec. 7, 2004": "",
        "." * 4977 + "dated as of May 1, 2004": "May 1, 2004",
        "." * 4978 + "dated as of May 1, 2004": "",
        "Effective Date" + " " * 4900: "",
    }
    assert evaluate(
        lambda text: dates.extract_date_phrase(text, DEFAULT_RULES), expected
    ) == list(expected.values())


def test_extract_effective_dates_returns_only_valid_dates(evaluate):
    passage = (
        f"as of February 30, 2005; has of May 1, 2001; AS{NBSP}OF\nmay  2,\n2004; as of Oct. 4, 2015; "
        "Effective Date := 2008-02-29; as of 2009-02-29; as of June 1, 20045; as of January 1, 0000"
    )
    actual = evaluate(
        lambda text: dates.extract_effective_dates(text, DEFAULT_RULES), [passage]
    )
    assert actual == [[date(2004, 5, 2), date(2008, 2, 29)]]


def test_noise_rules_can_be_disabled_or_overridden(evaluate):
    sentences = [
        "In 2004, the largest supplier shipped all products on time.",
        make_matching_sentence("steel"),
    ]
    assert evaluate_keyword_filter(
        evaluate, DEFAULT_RULES.without_noise("table"), sentences
    ) == [True, True]
    assert evaluate_keyword_filter(
        evaluate, DEFAULT_RULES.with_noise("table", r"nothing|\bSTEEL\b"), sentences
    ) == [True, False]
    assert evaluate_keyword_filter(evaluate, DEFAULT_RULES, sentences) == [False, True]


def test_example_rules_file_overrides_defaults(evaluate):
    rules = Rules.from_toml(
        (Path(__file__).parent.parent / "examples" / "rules.toml").read_text()
    )
    expected = {
        "All plants run Just-In-Time all the year.": True,
        "(a) all purchases from any wholesaler of the Borrower;": True,
        "The attorney-client privilege covers each contract.": False,
        "/s/ Signed for the supplier of the goods and parts.": False,
    }
    assert evaluate_keyword_filter(evaluate, rules, expected) == list(expected.values())
    assert evaluate(
        lambda text: dates.extract_date_phrase(text, rules),
        ["." * 6000 + "Made as of May 2004."],
    ) == ["May 2004"]
    assert rules.lenient_markup


@pytest.mark.parametrize(
    "document",
    [
        "min_lenght = 3",
        "splitter = 'other'",
        "loan_words = 'loan'",
        "lenient_markup = 'no'",
        "[noise]\nmissing = false",
        "[add]\nother = ['a']",
        "[add]\nparty = 'dealer'",
    ],
)
def test_from_toml_rejects_invalid_config(document):
    with pytest.raises(ValueError):
        Rules.from_toml(document)


def test_find_sentences_accepts_custom_column_and_rules(spark):
    notes_df = constant_table(
        spark,
        [(1, "Ships sail. No rain. Ships sail. A ship"), (2, None)],
        "id int, note string",
    )
    rules = replace(BASIC_RULES, core=(Pattern(r"\bships?\b"),), splitter=split_literal)
    assert collect_sorted_rows(find_sentences(notes_df, "note", rules)) == [
        (1, 1, "Ships sail"),
        (1, 2, "A ship"),
    ]

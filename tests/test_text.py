"""Tests for decoding, markup removal and sentence splitting. The corrupt inputs are synthetic."""

import random
import re
from html.entities import html5

from pyspark.sql.functions import size, struct

from clausemill import DEFAULT_RULES
from clausemill.functions import dates, markup, text
from clausemill.functions.splitting import PunctuationSplitter, split_literal
from tests import plain
from tests.support import NBSP, read_table_rows


def generate_random_texts(fragments, count=3000, max_fragments=14):
    rng = random.Random(1)
    return [
        fragments[0][:0].join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def test_whitespace_matches_unicode_definition():
    assert sorted(text.WHITE_SPACE) == sorted(plain.WHITESPACE)


def test_decode_utf8_drops_only_invalid_bytes(evaluate):
    fragments = [
        b"a",
        b"~",
        b"0",
        b"1",
        b"\r",
        b"\n",
        b"\xff",
        b"\xc3",
        b"\xa9",
        b"\xe2\x80",
        b"\xed\xa0\x80",
        b"\xf0\x9f",
    ]
    contents = generate_random_texts(
        [
            *fragments,
            b"\x98\x80",
            b"\xc0\xaf",
            b"\xf4\x90",
            b"\xef\xbf\xbd",
            b"\xef\xbb\xbf",
            b"\x00",
        ]
    )
    assert evaluate(text.decode_utf8, [None, *contents], "binary") == [
        "",
        *map(plain.decode, contents),
    ]


def test_invalid_utf8_falls_back_to_latin1_for_whole_file(evaluate):
    contents = ["é\r\n".encode(), "é".encode() + b"\x93\r", b"", None]
    assert evaluate(text.decode_utf8_or_latin1, contents, "binary") == [
        "é\n",
        "Ã©\x93\n",
        "",
        "",
    ]


def test_markup_is_removed_only_from_recognized_pages(evaluate):
    expected = {
        "<html><p>a</p><p> b </p></html>": "a b",
        "<HTML>sup<b>plier</b></HTML>": "sup plier",
        "<HTML>&#147;<u>Term</u>&#148;<p>&nbsp;</p>means</HTML>": "“ Term ” means",
        '<HTML><!-- c --><script>x="</p>"</script><td>a &amp;lt; b</td></HTML>': "a &lt; b",
        '<?xml version="1.0"?><d>a < b\nc</d>': "a < b\nc",
        "<html>R&D &nothing; &#xZZ; <cut": "R&D &nothing; &#xZZ; <cut",
        '<html lang="en"><p>a</p></html>': '<html lang="en"><p>a</p></html>',
        " plain &amp; <b>bold</b> ": " plain &amp; <b>bold</b> ",
    }
    assert evaluate(markup.plain_text, expected) == list(expected.values())


def test_lenient_markup_detection_recognizes_doctypes_and_attributes(evaluate):
    pages = ['<html lang="en"><p>a</p>', "<!DOCTYPE html><p>a</p>", "<htmlx><p>a</p>"]
    assert evaluate(lambda page: markup.plain_text(page, lenient=True), pages) == [
        "a",
        "a",
        "<htmlx><p>a</p>",
    ]


def test_decodes_all_html5_named_entities(evaluate):
    entity_names = [name for name in html5 if name.endswith(";")]
    assert evaluate(markup.remove_markup, [f"a&{name}b" for name in entity_names]) == [
        f"a{html5[name]}b" for name in entity_names
    ]


def test_invalid_numeric_character_references_do_not_raise(evaluate):
    references = [
        "&#0;",
        "&#xD800;",
        "&#1114112;",
        "&#99999999999999999999999;",
        "&#xFFFFFFFF;",
    ]
    assert set(evaluate(markup.remove_markup, references)) == {
        "\N{REPLACEMENT CHARACTER}"
    }
    assert evaluate(markup.remove_markup, ["a&#65279;b&#129;"]) == [
        "a\N{ZERO WIDTH NO-BREAK SPACE}b\x81"
    ]


def test_remove_markup_matches_reference_on_random_input(evaluate):
    tags = [
        "<p>",
        "</P >",
        "<",
        ">",
        "<!--",
        "-->",
        "<script x>",
        "</SCRIPT >",
        "<style>",
        "</style>",
        "<?x?>",
        "<3",
    ]
    pages = generate_random_texts(
        [
            *tags,
            " ",
            "\n",
            NBSP,
            "é",
            "Q",
            "& ",
            "&amp;",
            "&nbsp;",
            "&#32;",
            "&#x1F600;",
            "&#150;",
            "&lt;",
        ]
    )
    assert evaluate(markup.remove_markup, pages) == [
        plain.strip_markup(page) for page in pages
    ]


def test_removes_closed_comment_script_and_style_blocks_with_repeated_openers(evaluate):
    delimiters = [("<!-- ", "-->"), ("<script ", "</script>"), ("<STYLE ", "</style >")]
    pages = [
        f"a{opening * n}>hidden{closing}b{opening * n}>c"
        for opening, closing in delimiters
        for n in (34, 10_001)
    ]
    assert evaluate(markup.remove_markup, pages) == ["a b c"] * 6


def test_date_phrases_match_reference_regex(evaluate):
    pattern = re.compile(
        r"(?i)(?:effective\s+(?:as\s+of|date)\s*[:=\s]?|dated\s+as\s+of)\s*([\w\s,]+\d{4})"
    )
    prefixes = [
        "effective date",
        "Effective\nas of",
        "DATED as of",
        "ffective date",
        "d as of",
    ]
    passages = generate_random_texts(
        [*prefixes, " ", ":", "=", ",", ".", "é", "e", "20", "2004"], count=20_000
    )
    expected_matches = [pattern.search(passage) for passage in passages]

    def extract_phrase_and_end(passage):
        return struct(
            dates.extract_date_phrase(passage, DEFAULT_RULES),
            dates.date_phrase_end(passage, DEFAULT_RULES),
        )

    assert evaluate(extract_phrase_and_end, passages) == [
        (match[1].strip(), match.end()) if match else ("", None)
        for match in expected_matches
    ]


def test_date_search_does_not_hang_on_repeated_prefixes_without_year(evaluate):
    passages = ["effective date " * 140_000 + suffix for suffix in ("", ": May 2004")]
    assert evaluate(
        lambda passage: dates.date_phrase_end(passage, DEFAULT_RULES), passages
    ) == [None, len(passages[1])]


def test_remove_markup_matches_html_parser_on_complete_pages(evaluate, sample_dir):
    decoded_files = (
        plain.decode(content)
        for *_, content, _ in read_table_rows(sample_dir, "attachments")
        if content
    )
    pages = [page for page in decoded_files if "</html>" in page.lower()]
    assert len(pages) > 100
    assert evaluate(markup.remove_markup, pages) == [
        plain.parse_visible_text(page) for page in pages
    ]


def test_normalize_is_idempotent(evaluate):
    raw = f"\N{ZERO WIDTH NO-BREAK SPACE} A\x00b \x1f\t{NBSP}c\x85d\x9f\n"
    assert evaluate(text.normalize, [raw, "Ab c d"]) == ["Ab c d", "Ab c d"]


def test_abbreviations_do_not_end_sentences(evaluate):
    passage = 'Acme Inc. sells in the U.S.A. today.\nIs it "so?") Yes!\n\nA zinc. Heading\n\nand text  '
    expected = [
        "Acme Inc. sells in the U.S.A. today.",
        'Is it "so?")',
        "Yes!",
        "A zinc.",
        "Heading  and text",
    ]
    assert evaluate(PunctuationSplitter(), [passage, "", " \n"]) == [expected, [], []]


def test_splitter_matches_reference_on_random_input(evaluate):
    separators = [
        ".",
        ". ",
        ".\n",
        "?",
        "!",
        '"',
        ")",
        "”",
        " ",
        "\n",
        NBSP,
        "\x1c",
        "-",
        "_",
    ]
    passages = generate_random_texts(
        [
            *separators,
            "a",
            "Inc",
            "SEPT",
            "no",
            "word",
            "é",
            "7",
            "\N{MATHEMATICAL BOLD CAPITAL A}",
        ]
    )
    assert evaluate(PunctuationSplitter(), passages) == [
        plain.split_sentences(passage) for passage in passages
    ]


def test_splits_after_abbreviation_followed_by_sentence_starter(evaluate):
    splitter = PunctuationSplitter(
        abbreviations=("inc", "approx"), sentence_starters=("The",)
    )
    passage = "Pay approx. ten to Acme Inc. The rest to Bolt Inc. Theatres. See No. 4"
    expected = [
        "Pay approx. ten to Acme Inc.",
        "The rest to Bolt Inc. Theatres.",
        "See No.",
        "4",
    ]
    assert evaluate(splitter, [passage]) == [expected]


def test_split_literal_requires_ascii_space_after_period(evaluate):
    assert evaluate(split_literal, [f"Acme Inc. sells.\nMore.{NBSP}Yes. . End."]) == [
        ["Acme Inc", f"sells. More.{NBSP}Yes", "End."]
    ]


def test_large_pathological_inputs_do_not_overflow_or_hang(evaluate):
    blank_fragments = ["<b> ", " ", "<!-- x>", "<script>"]
    sentence_fragments = ["a.", "A. ", "x < ", "<a ", "&nbsp;x", '.")']
    pages = [
        "<html>" + fragment * 100_000
        for fragment in blank_fragments + sentence_fragments
    ]
    sentence_counts = evaluate(
        lambda page: size(PunctuationSplitter()(markup.plain_text(page))), pages
    )
    assert sentence_counts == [0] * len(blank_fragments) + [1] * len(sentence_fragments)


def test_with_bigrams_appends_consecutive_word_pairs(evaluate):
    actual = evaluate(
        lambda sentence: text.with_bigrams(text.words(sentence)),
        ["One, 2 TWO-thrée", "one", ""],
    )
    assert actual == [["one", "two", "thrée", "one two", "two thrée"], ["one"], []]

"""Tests for main-text extraction: suffix array correctness, template detection and markup-based filtering."""

import html
import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from clausemill.llm import extraction, jobs, suffixes
from clausemill.llm.extraction import TemplateRules, extract_main_text
from clausemill.llm.page_blocks import FURNITURE, page_blocks
from clausemill.llm.suffixes import TokenStream
from clausemill.operators import relational
from clausemill.sources.tables import constant_table
from tests.llm.support import (
    LONG_TEXT,
    PAGE_SCHEMA,
    generate_text,
    with_conflicting_columns,
)
from tests.support import configured, collect_sorted_rows


def make_non_semantic_page(n, paragraphs):
    """Build a page with no semantic markup to distinguish the menu, rotating ad and footer from the article."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<div class="q1"><ul><li>Home<li>About us<li>Contact</ul></div><div class="zz">{generate_text(n % 5 - 9, 12)}</div>'
        f"<div>{body}<p>Tell a friend</p></div><div>{generate_text('footer', 20)} page {n}</div>"
    )


def extract_page_texts(spark, pages, n_ranges=None, **rules):
    pages_df = with_conflicting_columns(constant_table(spark, pages, PAGE_SCHEMA))
    return collect_sorted_rows(
        extract_main_text(pages_df, TemplateRules(**rules), n_ranges), "page_id", "text"
    )


@pytest.mark.parametrize("depth", [2, 3, 5, 8])
def test_suffix_keys_uniquely_identify_ngrams_and_sort_by_first_token(depth):
    stream = TokenStream(
        pa.array([generate_text(depth, 2000, ("a",))]), np.zeros(1), depth
    )
    starts = np.arange(len(stream.tokens) - depth + 1)
    ngrams = [tuple(stream.tokens[start : start + depth]) for start in starts]
    keys = stream.keys(starts).tolist()
    assert (
        len(set(ngrams)) == len(set(keys)) == len(set(zip(ngrams, keys, strict=True)))
    )
    assert len(
        {(ngram[0], key >> 59) for ngram, key in zip(ngrams, keys, strict=True)}
    ) == len({ngram[0] for ngram in ngrams})


@pytest.mark.parametrize("length", [14, 15, 40])
def test_sampled_suffixes_cover_interior_of_repeated_passage_at_any_offset(length):
    for seed in range(200):
        passage = generate_text(seed, length)
        texts = [
            f"{generate_text(side, 1 + seed % 9, side)} {passage} {generate_text(side, 1 + seed % 7, side)}"
            for side in "xy"
        ]
        stream = TokenStream(pa.array(texts), np.zeros(2), 8)
        starts = stream.sampled_starts()
        keys = stream.keys(starts)
        is_first = starts < stream.bounds[1]
        shared_starts = starts[
            np.isin(keys, np.intersect1d(keys[is_first], keys[~is_first]))
        ]
        assert all(
            max(8, length - 12) <= n <= length
            for n in suffixes.count_covered_words(stream.n_words, shared_starts, 8)
        )
        assert (
            suffixes.count_covered_words(stream.n_words, starts, 8).tolist()
            == stream.n_words.tolist()
        )


def test_host_suffix_array_is_sorted_and_evenly_partitioned_despite_skew(spark):
    pages = [
        (n, "http://a.example", f"<p>{generate_text(n, 5)}" + "<li>Home" * 3)
        for n in range(400)
    ]
    with patch.object(
        extraction, "repeats_within_ranges", wraps=suffixes.repeats_within_ranges
    ) as repeats_spy:
        assert extract_page_texts(spark, pages, n_ranges=8) == [
            (n, generate_text(n, 5)) for n in range(400)
        ]
    suffix_array = (
        repeats_spy.call_args.args[0]
        .filter("position IS NOT NULL")
        .select("range", *suffixes.ORDER)
        .collect()
    )
    assert [row[1:] for row in suffix_array] == sorted(row[1:] for row in suffix_array)
    assert (
        len(suffix_array) == 1600
        and max(Counter(row[0] for row in suffix_array).values()) < 400
    )


def test_repetitive_page_does_not_dominate_partitioner_sample(spark):
    sample_df = spark.range(60_000).selectExpr(
        "1L AS host", "id % 60 AS suffix", "2L AS content"
    )
    assert len(suffixes.SuffixRangePartitioner.even_on(sample_df, 8).cuts) == 7


def reference_remove_boilerplate(pages, rules=TemplateRules()):
    """Remove boilerplate from one host's pages of (slot, text) blocks, using the page frequency of every n-gram."""

    def get_ngrams(slot, text):
        tokens = [
            (slot,),
            *text.split(),
            *[None] * max(1, rules.run_tokens - 1 - len(text.split())),
        ]
        return [
            tuple(tokens[n : n + rules.run_tokens])
            for n in range(len(tokens) - rules.run_tokens + 1)
        ]

    def is_covered(block, min_pages):
        frequent_starts = [
            start
            for start, ngram in enumerate(get_ngrams(*block))
            if page_counts[ngram] >= min_pages
        ]
        positions = set(range(1, len(block[1].split()) + 1))
        return len(
            positions
            & {n + k for n in frequent_starts for k in range(rules.run_tokens)}
        ) >= rules.block_share * len(positions)

    def is_template(block):
        slot = block[0]
        is_common = len(slot_pages[slot]) >= rules.slot_page_share * len(distinct_pages)
        is_rotating = (
            is_common
            and repeated_words[slot] >= rules.slot_share * total_words[slot]
            and is_covered(block, 2)
        )
        return is_rotating or is_covered(block, rules.page_share * len(distinct_pages))

    distinct_pages = set(pages)
    slot_pages = defaultdict(set)
    repeated_words = Counter()
    total_words = Counter()
    page_counts = Counter(
        ngram
        for page in distinct_pages
        for ngram in {ngram for block in page for ngram in get_ngrams(*block)}
    )
    for page in distinct_pages:
        for slot, text in page:
            slot_pages[slot].add(page)
            total_words[slot] += len(text.split())
            repeated_words[slot] += len(text.split()) * is_covered((slot, text), 2)
    return [
        "\n\n".join(block[1] for block in page if not is_template(block))
        for page in pages
    ]


def test_large_host_matches_reference_with_broadcast_joins_disabled(spark):
    def make_page(n):
        rng = random.Random(n)
        blocks = [
            ("top", "Home and away"),
            (
                "side",
                f"{n} {generate_text(rng.randrange(70), 40)} {generate_text(-n, 2)}",
            ),
        ]
        blocks += [
            ("text", generate_text(f"{n} {k}", rng.randint(1, 60)))
            for k in range(rng.randint(1, 4))
        ]
        blocks += [("text", generate_text("quoted", 25))] * (n % 4 == 0) + [
            ("text", f"{generate_text('plea', 30)} {n}")
        ] * (n % 4 > 0)
        return (*blocks, *[("rare", "Seldom seen")] * (n % 20 == 0))

    pages = [make_page(n) for n in range(1, 401)] + [make_page(4)] * 300
    markup = (
        "".join(f'<div class="{slot}">{text}</div>' for slot, text in blocks)
        for blocks in pages
    )
    expected = reference_remove_boilerplate(pages)
    assert (
        generate_text("quoted", 25) in expected[3]
        and "Seldom seen" in expected[19]
        and generate_text("plea", 9) not in expected[0]
    )
    no_broadcasts = configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, patch.object(relational, "_BROADCAST_BYTES", -1):
        assert extract_page_texts(
            spark, [(n, "//a.example", page) for n, page in enumerate(markup)]
        ) == list(enumerate(expected))


def test_keeps_content_and_removes_boilerplate_in_common_layouts(spark):
    layouts = [
        '<div class="content-sidebar-wrap"><article><h2>{0}</h2><p>{1}<p>{2}</article><div class="sidebar">{3}</div>',
        "<form><div><h2>{0}</h2><p>{1}<p>{2}</div><footer>{3}</footer></form>",
        '<div class="ad-free fixed-header"><h2>{0}</h2><p>{1}<p>{2}<div class="ad"><p>{3}</div></div>',
        '<article><h1>{0}</h1><p>{1}<section id="market-share"><p>{2}</section></article>',
        '<div><h1>{0}</h1><p>{1}<table class="market-share"><tr><td>{2}</table></div>',
        '<article><h1>{0}</h1><h2><a href="#more">{1}</a></h2><p>{2}</article>',
        "<article><header><h1>{0}</h1><p>{1}</header><p>{2}</article>",
        '<article><h1>{0}</h1><p>{1} <span class="ad">{3}</span><p>{2}</article>',
        "<article><h1>{0}</h1><p>{1}<p>{2}<section><article><p>{3}</article></section></article>",
        '<div><h2>{0}</h2><p>{1}<p>{2}<div class="comments"><h3>Replies</h3>'
        + "<p>{3}" * 40,
    ]
    page_parts = [
        [generate_text(f"{n} {size}", size) for size in (5, 30, 40, 15)]
        for n in range(12 * len(layouts))
    ]
    menu = "<nav><a>Home</a></nav><div>The daily paper</div>"
    pages = [
        (n, f"//{n // 12}.example", menu + layouts[n // 12].format(*parts))
        for n, parts in enumerate(page_parts)
    ]
    assert extract_page_texts(spark, pages) == [
        (n, "\n\n".join(parts[:3])) for n, parts in enumerate(page_parts)
    ]


@pytest.mark.parametrize("n_ranges", [1, 3])
def test_detects_template_from_repetition_but_keeps_quotes_and_duplicate_articles(
    spark, n_ranges
):
    articles = [
        [generate_text(n, 30), "Yes." if n < 9 else generate_text(n + 0.5, 4)]
        for n in range(200)
    ]
    for n in range(20):
        articles[n].append(generate_text("quoted", 60))
        articles[20 + n] = [generate_text("copied", 50)]
        articles[40 + n] = [generate_text("republished", 50), f"Edition {n}"]
    pages = [
        (n, f"https://News.example:{n % 2}/{n}", make_non_semantic_page(n, article))
        for n, article in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages, n_ranges) == list(
        enumerate(map("\n\n".join, articles))
    )


@pytest.mark.parametrize("n_ranges", [1, 9, 60])
def test_detects_blocks_shared_by_two_pages_for_any_partition_count(spark, n_ranges):
    """Each ad appears on two distinct pages of the first host. On the second host, ads appear once and count as content."""
    ads = [generate_text(f"advert {n}", 30) for n in range(60)]

    def make_page(n):
        return f'<div class="zz">{ads[n % 60]}</div><div><p>{generate_text(n, 10)}<p>Tell a friend</div>'

    pages = [(n, "http://a.example", make_page(n)) for n in range(120)]
    duplicate_pages = [(n, "http://a.example", make_page(0)) for n in range(120, 180)]
    other_host_pages = [(n, "http://b.example", make_page(n)) for n in range(180, 220)]
    expected = [generate_text(n, 10) for n in range(120)] + [generate_text(0, 10)] * 60
    expected += [f"{ads[n % 60]}\n\n{generate_text(n, 10)}" for n in range(180, 220)]
    assert extract_page_texts(
        spark, pages + duplicate_pages + other_host_pages, n_ranges
    ) == list(enumerate(expected))


@pytest.mark.parametrize("n_ranges", [1, 30])
def test_counts_partial_block_repeats_across_host(spark, n_ranges):
    def make_page(n):
        return f'<div><p>{generate_text(n, 40)}</p><div class="zz">{generate_text(f"advert {n % 40}", 30)} {n}</div></div>'

    pages = [(n, "http://a.example", make_page(n)) for n in range(120)]
    assert extract_page_texts(spark, pages, n_ranges) == [
        (n, generate_text(n, 40)) for n in range(120)
    ]


def test_selects_main_content_using_all_pages_of_host(spark):
    """In isolation, the first page's long comment would be misclassified as its main content."""

    def make_page(n):
        comment = generate_text(f"comment {n}", 5 if n else 100)
        return (
            f'<div class="c"><p>{generate_text(n, 40)}</div><div class="k"><p>{comment}</div>'
            if n < 12
            else None
        )

    pages = [(n, "http://a.example", make_page(n)) for n in range(20)]
    assert extract_page_texts(spark, pages, n_ranges=20) == [
        (n, generate_text(n, 40) if n < 12 else "") for n in range(20)
    ]


def test_duplicate_pages_do_not_cause_quote_to_be_classified_as_template(spark):
    articles = [
        [generate_text(n, 60), *[generate_text("quoted", 20)] * (n < 40)]
        for n in range(80)
    ] + [[generate_text("copied", 60)]] * 800
    pages = [
        (n, "http://a.example", f"<article><p>{'<p>'.join(texts)}</article>")
        for n, texts in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages, n_ranges=16) == list(
        enumerate(map("\n\n".join, articles))
    )


@pytest.mark.parametrize(
    ("heading", "last_url"), [("h1", None), ("h3", "http://a.example")]
)
def test_excludes_unmarked_teasers_and_comments_from_main_content(
    spark, heading, last_url
):
    def make_page(n, title, first, item, last):
        comments = "".join(
            f'<div class="k"><p>{generate_text(1000 + 10 * n + k, 25)}</div>'
            for k in range(n % 4)
        )
        return (
            f'<div class="t"><h1>The site</h1></div><div class="w"><div class="s"><p>{generate_text(-n - 1, 15)}</div>'
            f'<div class="c"><{heading}>{title}</{heading}><p>{first}<ul><li>{item}</ul></div><div>Offer {n}</div>'
            f'<div class="c"><p>{last}</div><div class="r">{comments}</div></div>'
        )

    articles = [
        [generate_text(f"{n} {size}", size) for size in (5, 3 + 20 * n, 6, 8)]
        for n in range(12)
    ]
    pages = [
        (n, "http://a.example" if n < 11 else last_url, make_page(n, *article))
        for n, article in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == list(
        enumerate(map("\n\n".join, articles))
    )


def test_counts_repeats_per_host(spark):
    urls = [
        "//a.example",
        "http://user@A.example?x",
        "http://b.example",
        None,
        "no host",
    ]
    texts = dict(
        extract_page_texts(
            spark,
            [
                (n, url, make_non_semantic_page(0, [generate_text(n, 30)]))
                for n, url in enumerate(urls)
            ],
        )
    )
    assert [texts[n] == generate_text(n, 30) for n in range(5)] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert (
        texts[2]
        == f"{generate_text(2, 30)}\n\nTell a friend\n\n{generate_text('footer', 20)} page 0"
    )


def test_removes_only_template_text_inside_article_tag(spark):
    pages = [
        (
            n,
            "http://a.example",
            f"<article><p>{generate_text(n, 30)}<p>Tell a friend</article>",
        )
        for n in range(6)
    ]
    pages += [
        (
            n,
            "http://b.example",
            f"<article><p>{generate_text(0, 30)}<p>Version {n}</article>",
        )
        for n in range(6, 12)
    ]
    expected = [
        generate_text(n, 30) if n < 6 else f"{generate_text(0, 30)}\n\nVersion {n}"
        for n in range(12)
    ]
    assert extract_page_texts(spark, pages) == list(enumerate(expected))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<title>T</title><style>p{}</style><script>'</p>x'</script><!-- <p>c -->a<noscript>n</noscript>",
            ["a"],
        ),
        ("<p> a\n&amp;lt; &#x41;&nbsp;&eacute; <p>z &copy", ["a &lt; A é", "z ©"]),
        ("<b>bo</b>ld<br>x<br> <br>y", ["bold x", "y"]),
        (
            "<header><h1>Site</h1></header><nav>n</nav><p>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<div id="cookieBar">c</div><div class="x ad">d</div><p class="lead">a<ol class="comment-list"><li>c',
            ["a"],
        ),
        (
            "x<article><header><h1>T</h1>By me</header>a<footer>f</footer></article><article>reply</article>",
            ["T", "a"],
        ),
        (
            '<form><div class="sidebar-layout"><main>a<p hidden>h<p style="display: none">h<p>b</main>x',
            ["a", "b"],
        ),
        ("<ul><li><a>Link</a><li>See <a>this</a> too</ul>", ["See this too"]),
        ('<div class="tag-social">a<h2 id="menu">M', ["a", "M"]),
        (
            "<table><tr><td>a<td>b<tr><td><i>c</table></div></i>d < e",
            ["a", "b", "c", "d < e"],
        ),
        ("<div><span>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
        (
            """<P TITLE="a > b" CLASS='x'>a<![x b]><?c?><!--><svg/>d<DIV Class=ad>e</div><p""",
            ["ad"],
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \N{REPLACEMENT CHARACTER}"]),
        (
            '<p>a<section id="related-work"><h2>Related work</h2></section><div id="replies">c',
            ["a", "Related work"],
        ),
        (
            '<pre>a <span class="comment"># b</span></pre><i class="ad">c<p>d</p></i>',
            ["a # b"],
        ),
        ('<article><h1></h1></article><div class="ad"><p>Buy now', []),
    ],
    ids=range(16),
)
def test_extracts_content_blocks_from_single_page_markup(page, expected):
    assert [
        block.text for block in page_blocks(page) if block.role != FURNITURE
    ] == expected


@pytest.mark.parametrize(
    "unclosed", ["<a ", "<!--", "<![", "</", "<p a='", '<p a="x', "<script>"]
)
def test_unclosed_markup_does_not_crash_or_hang(unclosed):
    # Synthetic input with intentionally malformed markup.
    assert [block.text for block in page_blocks("text" + unclosed * 200_001)] == [
        "text"
    ]


def test_handles_edge_case_pages(spark):
    url = "http://a.example/"
    pages = [
        (1, None, None),
        (2, url, ""),
        (3, url, "<p> </p>"),
        (None, url, "x"),
        (4, url, LONG_TEXT),
    ]
    other_host_pages = [(5, "http://b.example/", "<p>twice")] * 2 + [
        (6, "http://c.example/", None)
    ]
    expected = [
        (None, "x"),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, LONG_TEXT.replace("\n", " ")),
        *[(5, "twice")] * 2,
        (6, ""),
    ]
    assert extract_page_texts(spark, pages + other_host_pages) == expected
    assert extract_page_texts(spark, []) == []


def test_page_texts_job_returns_article_text(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = collect_sorted_rows(
        jobs.read_input(spark, sample_dir, "pages"), "page_id", "url", "html"
    )
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert (
        collect_sorted_rows(
            jobs.page_texts(spark, sample_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )

"""Test data and helpers for the training-data operators. All texts, insults and pages are synthetic."""

import random

from clausemill.sources.tables import constant_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGE_SCHEMA = "page_id bigint, url string, html string"
# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "SCORE kept ids shard fingerprint fields_0 block_0 id key key_hash row host size document a.b".split()


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "de", "pu"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_text(f"long {n}", 100) for n in range(2200))
EDGE_CASE_DOCUMENTS = [
    (901, None, None, None),
    (902, "", "en", "a"),
    (903, " \n\t\n", "en", None),
    (904, "12 + 34 = 46 !", None, "a"),
    (905, LONG_TEXT, None, "a"),
    (906, generate_text("twice", 30), None, "a"),
    (906, generate_text("twice", 30), None, "a"),
    (None, generate_text("nameless", 30), None, None),
    (907, "x" * 5000 + " é\x00😀\N{NO-BREAK SPACE}日本語", None, "b"),
]


def documents(spark, rows, clashing=False):
    """Builds a documents DataFrame from (doc_id, text, ...) rows, adding conflicting columns if `clashing` is set."""
    df = constant_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(result, *added_columns):
    """Asserts that each extra column appears exactly once and, unless it is in `added_columns`, is unchanged."""
    names = [name.lower() for name in result.column_names]
    assert sorted(names) == sorted(
        {
            "doc_id",
            "text",
            "lang",
            "source",
            *map(str.lower, CONFLICTING_COLUMNS),
            *added_columns,
        }
    )
    assert all(
        set(result[name].to_pylist()) == {"mine"}
        for name in CONFLICTING_COLUMNS
        if name.lower() not in added_columns
    )

"""Unsupervised sentence boundary detection, based on Kiss and Strunk (2006).

A single pass counts each word with its trailing period and the token after it. All other statistics are
derived from these counts, which scale with the vocabulary rather than the corpus:

- A sentence starter is a capitalized word that usually follows a period and has many distinct preceding words.
- An abbreviation is a short word that usually has a trailing period, where either the sentence clearly continues
  after the period or the next word is rarely a sentence starter, as with 'Mr.'.
- A number prefix is a short non-abbreviation whose period is almost always followed by a number, as in 'No. 4'.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    format_string,
    get,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    transform,
    unhex,
    when,
)

from clausemill.functions.expressions import bind
from clausemill.functions.patterns import WORD_END, WORD_START
from clausemill.functions.splitting import (
    PunctuationSplitter,
    clean_sentence,
    fragments,
)
from clausemill.operators.relational import compute_once, lookup
from clausemill.sources.filesystem import SparkPath
from clausemill.sources.tables import constant_table, write_table
from clausemill.sources.workspace import materialize, scratch_path

INLINE_WORDS = 5000

# Captures a word and, if it has a trailing period, the period and the next word or single non-letter character.
_WORD_AND_NEXT_TOKEN = r"(?sU)(?=(\p{L}++(?:\.(?:\s*+(?:\p{L}++|.))?)?))\p{L}++"
_PARTS = r"(?sU)\A(\p{L}+)(\.?)(\s*)(.*)"

# Thresholds are stricter for longer words and for single letters, which the splitter never splits on anyway.
_IS_ABBREVIATION = """
    period_share >= 0.5 AND (
        (length(word) <= 6 AND period_share >= 0.95 AND run_on_share >= 0.5)
        OR (length(word) BETWEEN 2 AND 4 AND run_on_share >= 0.2)
        OR (length(word) BETWEEN 2 AND 3 AND period_share >= 0.9 AND starter_share <= 0.1 AND spaced_share >= 0.5))"""
_IS_NUMBER_PREFIX = "length(word) <= 4 AND number_share >= 0.9"
_IS_STARTER = "n_predecessors >= 5 AND 2 * n_after_period >= n_total"


@dataclass(frozen=True)
class BoundaryModel:
    """A boundary model of three (word, n_total) tables. `abbreviations` also has n_with_period and a 0-1 score."""

    abbreviations: DataFrame
    sentence_starters: DataFrame
    number_prefixes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoundaryModel:
        """Load a model from a directory written by `save`."""
        words = spark.read.parquet(f"{path}/words")
        return cls(
            *(
                words.filter(col("kind") == field.name).drop("kind")
                for field in fields(cls)
            )
        )

    def save(self, path: str) -> None:
        """Write the full model to the `words` table in parallel."""
        write_table(self._words(), f"{path}/words")

    def save_rules(self, path: str) -> None:
        """Export the full model as a rules file usable by any job. It is a single file, so one task writes it."""
        words = self._words()
        spark = words.sparkSession
        brackets = [
            (kind, order, line)
            for kind in vars(self)
            for order, line in ((0, f"{kind} = ["), (2, "]"))
        ]
        template = constant_table(
            spark,
            [("", 0, "[splitter]"), *brackets],
            "kind string, place int, line string",
        )
        lines = template.union(
            words.select("kind", lit(1), format_string('    "%s",', "word"))
        )
        staging_dir = scratch_path(spark, "splitter")
        lines.repartition(1).sortWithinPartitions(*lines.columns).select(
            "line"
        ).write.text(staging_dir, "none")
        part_file = SparkPath(
            spark, f"{staging_dir}/{SparkPath(spark, staging_dir).names('part-*')[0]}"
        )
        part_file.copy_to(SparkPath(spark, path))

    def splitter(self, max_words: int = INLINE_WORDS) -> PunctuationSplitter | None:
        """Return the model as a single-expression splitter, or None if it exceeds `max_words` (use `split` instead)."""
        rows = self._words().take(max_words + 1)
        words_by_kind = {
            kind: tuple(sorted(row.word for row in rows if row.kind == kind))
            for kind in vars(self)
        }
        return PunctuationSplitter(**words_by_kind) if len(rows) <= max_words else None

    def split(
        self,
        documents: DataFrame,
        text_column: str = "text",
        max_inline_words: int = INLINE_WORDS,
    ) -> DataFrame:
        """Split each document's text and add the result as a `sentences` array column.

        A small model is inlined as an expression to avoid a shuffle. A larger one is joined on the words before
        and after each candidate boundary. Both paths produce the same result.
        """
        if splitter := self.splitter(max_inline_words):
            return documents.withColumn("sentences", splitter(col(text_column)))

        def merge_fragments(parts: Column) -> Column:
            def build_sentence(end: Column, index: Column) -> Column:
                start = coalesce(get("ends", index - 1), lit(0))
                return clean_sentence(
                    array_join(F.slice(parts, start + 1, end - start), "")
                )

            return coalesce(transform("ends", build_sentence), parts)

        keyed_docs = documents.withColumn("text_key", unhex(md5(text_column)))
        joined = lookup(
            keyed_docs, self._sentence_ends(keyed_docs, text_column), "text_key"
        )
        return joined.select(
            *documents.columns,
            bind(fragments(text_column), merge_fragments).alias("sentences"),
        )

    def _sentence_ends(self, keyed_docs: DataFrame, text_column: str) -> DataFrame:
        """Return the 1-based indices of the sentence-ending fragments in each text."""
        exploded = compute_once(keyed_docs, parts=fragments(text_column)).select(
            "*", posexplode("parts").alias("i", "part")
        )
        next_fragment = get("parts", col("i") + 1)
        candidates = exploded.select(
            "text_key",
            (col("i") + 1).alias("end"),
            regexp_extract("part", rf"(?U){WORD_START}(\p{{L}}++)\.\s++\z", 1).alias(
                "word"
            ),
            regexp_extract(next_fragment, rf"\A\p{{L}}++{WORD_END}", 0).alias("sequel"),
            next_fragment.rlike(r"(?U)\A\d").alias("before_digit"),
        ).withColumn("lowered", lower("word"))
        join_keys = {
            "abbreviations": "lowered",
            "number_prefixes": "lowered",
            "sentence_starters": "sequel",
        }
        for kind, key in join_keys.items():
            candidates = lookup(
                candidates,
                getattr(self, kind).selectExpr(f"word AS {key}", f"true AS in_{kind}"),
                key,
            )
        is_continuation = """(in_abbreviations OR word RLIKE '^[A-Za-z]$') AND in_sentence_starters IS NULL
                     OR in_number_prefixes AND before_digit"""
        boundaries = candidates.filter(
            f"sequel IS NULL OR ({is_continuation}) IS NOT TRUE"
        )
        return boundaries.groupBy("text_key").agg(
            sort_array(collect_set("end")).alias("ends")
        )

    def _words(self) -> DataFrame:
        tables = (
            table.select(lit(kind).alias("kind"), "word", "n_total")
            for kind, table in vars(self).items()
        )
        return reduce(DataFrame.union, tables)


def learn_boundaries(documents: DataFrame, text_column: str = "text") -> BoundaryModel:
    """Learn abbreviations, sentence starters and number prefixes from a corpus."""
    counts = materialize(_count_words(documents, text_column), "words")
    starters = materialize(_sentence_starters(counts), "starters")
    period_stats = materialize(_compute_period_stats(counts, starters), "periods")
    # Fraction of occurrences with a period that does not look like a sentence boundary, smoothed for rare words.
    score_expr = "double(n_with_period - n_before_starter) / (n_total + 5) AS score"
    abbreviations = period_stats.filter(_IS_ABBREVIATION).selectExpr(
        "word", "n_total", "n_with_period", score_expr
    )
    prefixes = period_stats.filter(
        f"{_IS_NUMBER_PREFIX} AND NOT ({_IS_ABBREVIATION})"
    ).select("word", "n_total")
    return BoundaryModel(abbreviations, starters, prefixes)


def _count_words(documents: DataFrame, text_column: str) -> DataFrame:
    tokens = documents.select(
        explode(regexp_extract_all(text_column, lit(_WORD_AND_NEXT_TOKEN), 1)).alias(
            "token"
        )
    )
    word, period, gap, next_token = (
        regexp_extract("token", _PARTS, group) for group in range(1, 5)
    )
    is_continuation = when(gap == "", next_token.rlike(r"\A[,;:]")).otherwise(
        next_token.rlike(r"(?U)\A[\p{Lower}\p{N}$]")
    )
    return (
        tokens.groupBy("token")
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "word": word,
                "has_period": period != "",
                "gap": gap,
                "sequel": next_token,
                "runs_on": is_continuation,
            }
        )
        .drop("token")
    )


def _sentence_starters(counts: DataFrame) -> DataFrame:
    # Only count longer words as predecessors, since they are rarely abbreviations.
    after_period = (
        counts.filter("NOT runs_on AND length(word) > 4")
        .filter(col("sequel").rlike(r"\A\p{Lu}\p{Ll}"))
        .groupBy("sequel")
        .agg(
            F.sum("n").alias("n_after_period"),
            count_distinct("word").alias("n_predecessors"),
        )
    )
    totals = counts.groupBy("word").agg(F.sum("n").alias("n_total"))
    return (
        totals.join(after_period, col("word") == col("sequel"))
        .filter(_IS_STARTER)
        .select("word", "n_total")
    )


def _compute_period_stats(counts: DataFrame, starters: DataFrame) -> DataFrame:
    flagged = lookup(
        counts,
        starters.selectExpr("word AS sequel", "true AS before_starter"),
        "sequel",
    )
    word_stats = flagged.groupBy(lower("word").alias("word")).agg(
        F.sum("n").alias("n_total"),
        expr("sum(if(has_period, n, 0)) AS n_with_period"),
        expr("sum(if(gap != '', n, 0)) AS n_spaced"),
        expr("sum(if(runs_on, n, 0)) AS n_running_on"),
        expr("sum(if(before_starter, n, 0)) AS n_before_starter"),
        expr("sum(if(sequel RLIKE '^[0-9]', n, 0)) AS n_before_number"),
    )
    return word_stats.filter("n_with_period >= 5").selectExpr(
        "*",
        "n_with_period / n_total AS period_share",
        "try_divide(n_spaced, n_with_period) AS spaced_share",
        "try_divide(n_running_on, n_with_period) AS run_on_share",
        "try_divide(n_before_starter, n_with_period) AS starter_share",
        "try_divide(n_before_number, n_with_period) AS number_share",
    )

"""Jobs that train models on the corpus or on manual review labels."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, length, lit

from clausemill.functions import keywords
from clausemill.functions.expressions import first_true
from clausemill.functions.identifiers import FILE_KEY
from clausemill.learning.boundaries import BoundaryModel, learn_boundaries
from clausemill.learning.classifier import TextClassifier, area_under_roc, with_features
from clausemill.learning.similarity import nearest_words, word_vectors
from clausemill.learning.topics import assign_topics
from clausemill.operators import tuning
from clausemill.operators.archive import filter_exhibits
from clausemill.operators.documents import loan_exhibits, with_text
from clausemill.operators.labels import contract_labels, is_held_out, sentence_labels
from clausemill.operators.sentences import explode_sentences
from clausemill.plans.inputs import read_records, read_sentences
from clausemill.rules import DEFAULT_RULES, SPLITTERS, Rules, Term
from clausemill.sources.tables import (
    constant_table,
    read_corpus,
    read_table,
    write_table,
)
from clausemill.sources.workspace import materialize, scratch_path
from clausemill.vocabulary import SUPPLY_CHAIN, SUPPLY_CHAIN_SPELLINGS

logger = logging.getLogger(__name__)


def relevance_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train a relevance classifier on labelled sentences and return its scores on a 25% holdout set.

    Saves the model to `<output>/model`, and holdout metrics for both the model and the rules to `<output>/quality`.
    """
    output = output or scratch_path(spark, "relevance")
    labelled = _labelled_sentences(spark, data_dir)
    classifier = TextClassifier.fit(labelled.filter("NOT held_out"), f"{output}/model")
    scored = materialize(
        classifier.score(labelled.filter("held_out")).drop("held_out"), "scores"
    )
    _report_quality(scored, tuning.rule_predictions(rules), f"{output}/quality")
    return scored


def score_sentences(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    model: str | None = None,
) -> DataFrame:
    """Cross-check the rules by computing a relevance `score` for each distinct sentence that meets the minimum length.

    `finding` is 'possible_miss' or 'possible_false_hit' where the model and the rules disagree. `model` is an optional
    path to a model saved by `relevance_classifier`; if omitted, the same model is retrained.
    """
    if model is None:
        classifier = TextClassifier.fit(
            _labelled_sentences(spark, data_dir).filter("NOT held_out")
        )
    else:
        classifier = TextClassifier.load(model)
    sentences = _count_firms(
        read_sentences(spark, data_dir, rules).filter(
            keywords.is_long_enough("sentence", rules)
        )
    )
    flagged = sentences.withColumn("is_kept", keywords.is_kept("sentence", rules))
    scored = classifier.score(with_features(flagged, "sentence"))
    findings = {
        "possible_miss": expr("predicted > is_kept"),
        "possible_false_hit": expr("predicted < is_kept"),
    }
    return scored.withColumn("finding", first_true(findings, otherwise="agree")).drop(
        "predicted"
    )


def loan_contract_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score how likely each loan exhibit is to be a loan contract, since press releases can also match loan keywords.

    The holdout split is by filing, so copies of a joint filing cannot leak between the training and test sets.
    Holdout metrics for the model and the loan keyword baseline are saved to `<output>/quality`.
    """
    texts = loan_exhibits(read_corpus(spark, data_dir), rules)
    documents = materialize(
        with_features(texts, "text", word_pairs=False).select(*FILE_KEY, "features"),
        "features",
    )
    labels = contract_labels(read_table(spark, data_dir, "contract_reviews"))
    held_out = is_held_out("filing_id")
    classifier = TextClassifier.fit(
        documents.join(labels.filter(~held_out), list(FILE_KEY))
    )
    scored = classifier.score(documents).join(labels, list(FILE_KEY), "left")
    scored = materialize(
        scored.select(
            *FILE_KEY, "label", held_out.alias("held_out"), "score", "predicted"
        ),
        "scores",
    )
    quality_path = f"{output or scratch_path(spark, 'loans')}/quality"
    _report_quality(
        scored.filter("held_out AND label IS NOT NULL"),
        {"loan_gate": lit(True)},
        quality_path,
    )
    return scored


def learn_abbreviations(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    rules_file: str | None = None,
) -> DataFrame:
    """Detect abbreviations from period usage in the corpus. A higher `score` means higher confidence.

    Saves them with the rest of the boundary model as a table under `output`, which `split_sentences_learned` can load.
    If `rules_file` is set, they are also written there for use by other jobs.
    """
    model = learn_boundaries(loan_exhibits(read_corpus(spark, data_dir), rules))
    model.save(output or scratch_path(spark, "boundaries"))
    if rules_file:
        model.save_rules(rules_file)
    return model.abbreviations


def split_sentences_learned(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    model: str | None = None,
) -> DataFrame:
    """Split text like `split_sentences`, but with a boundary model trained on the loan exhibits.

    The model recognizes corpus-specific abbreviations, such as 'approx.', and can still end a sentence at 'Inc.'
    before a common sentence starter such as 'The'. Set `model` to the output of `learn_abbreviations` to skip training.
    """
    texts = loan_exhibits(read_corpus(spark, data_dir), rules).select(*FILE_KEY, "text")
    segmented = (
        BoundaryModel.load(spark, model) if model else learn_boundaries(texts)
    ).split(texts)
    sentences = explode_sentences(
        segmented, rules=replace(rules, splitter=_split_presegmented)
    ).drop("sentences")
    return sentences.withColumn("n_chars", length("sentence"))


def splitter_accuracy(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the fixed, literal and learned splitters against manually extracted or annotated sentences.

    `recall` is the share of manually extracted sentences that a splitter reproduces exactly from the archive.
    `end_precision` and `end_recall` score sentence ends in the annotated texts, which are not used for training.
    All downstream rules depend on the boundaries, so use these metrics to choose `Rules.splitter`.
    """
    files = read_corpus(spark, data_dir)
    model = learn_boundaries(loan_exhibits(files, rules))
    splitters = {**SPLITTERS, "learned": _split_presegmented}
    texts = model.split(with_text(filter_exhibits(files), rules).select("text"))
    annotated = model.split(
        read_table(spark, data_dir, "marked_texts").dropDuplicates(["text_id"])
    )
    recall = tuning.splitter_recall(
        texts, read_table(spark, data_dir, "sentence_reviews"), splitters
    )
    return recall.join(tuning.boundary_accuracy(annotated, splitters), "splitter")


def sentence_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    n_topics: int = 8,
) -> DataFrame:
    """Assign each distinct sentence in the records to one of `n_topics` topics.

    Topics are learned from the text alone. `top_words` lists each topic's most representative words.
    """
    return assign_topics(_count_firms(read_records(spark, data_dir, rules)), n_topics)


def keyword_synonyms(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES, top: int = 10
) -> DataFrame:
    """Find the `top` nearest words in the contracts for each keyword or key phrase, by cosine `similarity`.

    Neighbours with `is_listed` false are candidate synonyms missing from the rules. A keyword that is too rare to have
    neighbours gets one placeholder row with position 0, an empty word and `has_evidence` set to false.
    """
    core = (
        (Term(SUPPLY_CHAIN_SPELLINGS[0], "core", SUPPLY_CHAIN_SPELLINGS),)
        if SUPPLY_CHAIN in rules.core
        else ()
    )
    terms = core + rules.party + rules.operational
    names = sorted({term.name.lower() for term in terms})
    nearest = nearest_words(
        word_vectors(read_sentences(spark, data_dir, rules), terms=terms), names, top
    )
    joined = constant_table(spark, [(name,) for name in names], "keyword string").join(
        nearest, "keyword", "left"
    )
    flags = col("word").isin(*names).alias("is_listed"), expr(
        "position > 0 AS has_evidence"
    )
    filled = joined.fillna({"position": 0, "word": "", "similarity": 0.0})
    return filled.select("keyword", "position", "word", "similarity", *flags)


def _split_presegmented(_text: Column) -> Column:
    """Return the `sentences` column for texts already segmented by `BoundaryModel.split`."""
    return col("sentences")


def _count_firms(sentences: DataFrame) -> DataFrame:
    return sentences.groupBy("sentence").agg(
        count_distinct("folder_cik").alias("n_firms")
    )


def _labelled_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = materialize(
        sentence_labels(read_table(spark, data_dir, "sentence_reviews")), "labels"
    )
    return with_features(
        labels.withColumn("held_out", is_held_out("sentence")), "sentence"
    )


def _report_quality(
    scored: DataFrame, baselines: Mapping[str, Column], path: str
) -> None:
    """Write and log one row of evaluation metrics for the model and one for each baseline."""
    metrics = tuning.evaluate_predictions(
        scored, {"model": col("predicted"), **baselines}
    )
    auc = area_under_roc(scored).selectExpr(
        "explode(map('model', area_under_roc)) AS (rule_name, area_under_roc)"
    )
    for row in write_table(metrics.join(auc, "rule_name", "left"), path).take(
        len(baselines) + 1
    ):
        logger.info("Held-out quality: %s", row.asDict())

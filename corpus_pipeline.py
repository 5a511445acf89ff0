"""Turns raw documents into training sequences: toxicity filter, quality filter, near-duplicate removal, packing.

Each stage reads the previous stage's output and is materialized as a Parquet table, so losing an executor
recomputes at most part of one stage. The filters preserve their input columns, regardless of column names, and
an empty input produces an empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, struct, when

from clausemill.llm.jobs import BPE_FILE, read_input, train_toxicity_model_from_labels
from clausemill.llm.packing import pack_documents
from clausemill.llm.quality import check_quality
from clausemill.llm.similarity import drop_near_duplicates
from clausemill.llm.toxicity import score_toxicity
from clausemill.llm.vocabularies import read_bpe, vocabulary_path
from clausemill.sources.tables import ensure_parallelism
from clausemill.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents predicted to be toxic by a classifier trained on the confirmed toxic examples in `labels`.

    Null text is scored as an empty string, and duplicate rows get the same prediction. If there are no toxic
    labels, all documents are kept.
    """
    model = train_toxicity_model_from_labels(docs, read_input(spark, sf_dir, "labels"))
    scored = score_toxicity(
        ensure_parallelism(docs).select(struct("*").alias("document"), "text"), model
    )
    return scored.filter("predicted = 0").select("document.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes each source's frequent lines and drops documents that are boilerplate-heavy, repetitive or too short.

    Null and empty texts count as too short. Duplicate documents do not inflate line frequencies. If present,
    `n_chars` is updated when lines are removed.
    """
    checked = check_quality(
        ensure_parallelism(docs).select(struct("*").alias("document"), "text", "source")
    )
    cleaned = col("document").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withField(
            "n_chars", length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    document = when(col("n_removed_lines") > 0, cleaned).otherwise(col("document"))
    return checked.filter("kept").select(inline(array(document)))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes near duplicates, using an 80% similarity threshold on five-word shingles.

    Keeps one row with the lowest ID per group. Rows with a null ID are always kept.
    """
    return drop_near_duplicates(ensure_parallelism(docs), shingle_words=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs documents into 1,024-token sequences and returns their chunks with token IDs. Null text counts as empty."""
    chunks = pack_documents(
        ensure_parallelism(docs), read_bpe(spark, vocabulary_path(BPE_FILE))
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages on the `documents` table in `sf_dir` and returns the last stage's materialized output."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

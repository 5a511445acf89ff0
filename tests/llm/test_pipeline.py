"""End-to-end pipeline tests, from synthetic raw documents to packed sequences. The toxic terms are made-up words."""

from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from clausemill.sources.tables import constant_table, table_path
from clausemill.sources.workspace import materialize
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import collect_sorted_rows

BOILERPLATE_LINE = (
    "Follow us on all of our channels so that you never miss a single story again."
)
CLEAN_DOCS = [(n, generate_text(n, 100), "en", "a") for n in range(150)]
BOILERPLATE_DOCS = [
    (n, f"{generate_text(n, 100)}\n{BOILERPLATE_LINE}", "en", "b")
    for n in range(200, 215)
]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 50)} blorfy wexgrub {generate_text(-n, 50)}", "en", "a")
    for n in range(300, 340)
]
LOW_QUALITY_DOCS = [
    (400, "spam " * 50, "en", "a"),
    (401, f"Hi\n{BOILERPLATE_LINE}", "en", "b"),
]
DUPLICATE_DOCS = [
    (500, f"{generate_text(2, 100)} more", "en", "c"),
    *((n, generate_text(1, 100), "en", "a") for n in range(501, 520)),
]


def write_inputs(spark, input_dir, rows):
    docs_df = documents(spark, rows, clashing=True).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(table_path(str(input_dir), "documents"))
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in rows[::2]]
    constant_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        table_path(str(input_dir), "labels")
    )
    return spark.read.parquet(table_path(str(input_dir), "documents"))


def test_each_stage_removes_only_expected_documents(spark, tmp_path, true_ids):
    docs_df = write_inputs(
        spark,
        tmp_path,
        CLEAN_DOCS
        + BOILERPLATE_DOCS
        + TOXIC_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + EDGE_CASE_DOCUMENTS,
    )
    short_docs = [
        row for row in EDGE_CASE_DOCUMENTS if row[0] in (901, 902, 903, 904, 907)
    ]
    removed_by_stage = {
        "toxicity": TOXIC_DOCS,
        "quality": LOW_QUALITY_DOCS + short_docs,
        "near_duplicates": [*DUPLICATE_DOCS, (906,)],
    }
    remaining_ids = collect_sorted_rows(docs_df, "doc_id")
    expected_dtypes = docs_df.dtypes
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        for row in removed_by_stage[name]:
            remaining_ids.remove(row[:1])
        assert (docs_df.dtypes, collect_sorted_rows(docs_df, "doc_id")) == (
            expected_dtypes,
            remaining_ids,
        )

    rows = collect_sorted_rows(docs_df, "doc_id", "text", "n_chars", "kept", "a.b")
    assert all(
        (n_chars, *extras) == (len(text), "mine", "mine")
        for _, text, n_chars, *extras in rows
    )
    assert [row[:2] for row in rows[1:166]] == [
        (row[0], generate_text(row[0], 100)) for row in CLEAN_DOCS + BOILERPLATE_DOCS
    ]
    token_counts_df = (
        pack(spark, docs_df, str(tmp_path)).groupBy("doc_id").agg(F.sum("length"))
    )
    assert collect_sorted_rows(token_counts_df) == [
        (doc_id, len(true_ids(text)) + 1) for doc_id, text, *_ in rows
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

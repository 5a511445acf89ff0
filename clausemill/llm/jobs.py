"""Jobs that run the operators on a directory's `documents`, `labels`, `pages`, `embeddings` and `conversations`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from clausemill.llm.bpe import decode, encode
from clausemill.llm.extraction import extract_main_text
from clausemill.llm.language import identify_languages, train_language_model
from clausemill.llm.manifest import build_manifest
from clausemill.llm.packing import pack_documents
from clausemill.llm.prefix_trie import build_prefix_trie
from clausemill.llm.quality import check_quality
from clausemill.llm.search import build_index, quantize
from clausemill.llm.sharding import shuffle_into_shards
from clausemill.llm.similarity import similarity_components
from clausemill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from clausemill.llm.vocabularies import read_bpe, read_pieces, vocabulary_path
from clausemill.llm.warc import read_warc, write_warc
from clausemill.sources.tables import ensure_parallelism, table_path
from clausemill.sources.workspace import scratch_path

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "byte_bpe_multi_50k.tiktoken"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def train_toxicity_model_from_labels(
    docs: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train on the documents labelled toxic. The other labels are only used to estimate the class prior."""
    is_toxic = col("toxic").cast("int") == 1
    prior = labels.select(avg(is_toxic.cast("double"))).first()[0] or 0
    return train_toxicity_model(docs, labels.filter(is_toxic), prior)


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and flagging the rest as `held_out`."""
    docs = ensure_parallelism(read_input(spark, data_dir, "documents")).withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    pieces = read_pieces(spark, vocabulary_path(PIECE_FILE, tokenizer_dir))
    model = train_language_model(docs.filter("NOT held_out"), pieces)
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 8, seed: int = 0
) -> DataFrame:
    """Return each document's shard, slot, size and text checksum after a uniform shuffle."""
    text = coalesce(col("text").cast("binary"), lit(b""))
    return shuffle_into_shards(
        read_input(spark, data_dir, "documents"), n_shards, seed
    ).select(
        "doc_id",
        (length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 80% of the documents and flagging the rest as `held_out`."""
    held_out = _is_in_fold(0, of=5)
    docs = read_input(spark, data_dir, "documents")
    labels = read_input(spark, data_dir, "labels")
    model = train_toxicity_model_from_labels(
        docs.filter(~held_out), labels.filter(~held_out)
    )
    return score_toxicity(ensure_parallelism(docs), model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    vocabulary = read_bpe(spark, vocabulary_path(BPE_FILE, tokenizer_dir))
    return decode(
        encode(
            ensure_parallelism(read_input(spark, data_dir, "documents")), vocabulary
        ),
        vocabulary,
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each chunk with a checksum of its token IDs."""
    vocabulary = read_bpe(spark, vocabulary_path(BPE_FILE, tokenizer_dir))
    chunks = pack_documents(
        ensure_parallelism(read_input(spark, data_dir, "documents")), vocabulary
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after removing its source's frequent lines."""
    docs = ensure_parallelism(read_input(spark, data_dir, "documents")).select(
        "doc_id", "text", "source"
    )
    return check_quality(docs).drop("text", "source", "clean_text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share at least 85% of their four-word shingles."""
    return similarity_components(
        ensure_parallelism(read_input(spark, data_dir, "documents")),
        shingle_words=4,
        percent=85,
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read back and verify each page's record."""
    output_dir = output or scratch_path(spark, "warc")
    records = read_warc(
        write_warc(
            ensure_parallelism(read_input(spark, data_dir, "pages")), output_dir
        ),
        output_dir,
        payloads=False,
    )
    return records.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to_page AS refers_to",
        "error",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing its host's template and other boilerplate."""
    return extract_main_text(ensure_parallelism(read_input(spark, data_dir, "pages")))


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Run an exact top-k inner product search for every `query_every`-th embedding, quantized to steps of 1/256."""
    vectors = read_input(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("embedding")
    )
    return build_index(vectors).search(
        vectors.filter(col("vec_id") % query_every == 0), k
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's digest and its inclusion proof in the table's Merkle tree."""
    return build_manifest(read_input(spark, data_dir, "documents")).proofs()


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with the storage saved by deduplicating shared turns."""
    return build_prefix_trie(
        read_input(spark, data_dir, "conversations")
    ).with_end_digests()


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

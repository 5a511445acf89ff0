"""Topic clustering of sentences using k-means with cosine distance on binary TF-IDF vectors."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
    split,
    struct,
)

from clausemill.functions.text import words
from clausemill.operators.relational import top_per_group
from clausemill.sources.workspace import materialize, materialize_with_metric

_N_FEATURES = 2**13


def assign_topics(
    sentences: DataFrame,
    n_topics: int = 8,
    n_top_words: int = 5,
    seed: int = 0,
    min_sentences: int = 10,
) -> DataFrame:
    """Cluster distinct sentences, adding a zero-based `topic` and that topic's `top_words`.

    Words in fewer than `min_sentences` sentences, mostly names, are down-weighted proportionally rather than dropped.
    """
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    tokenized = sentences.withColumn(
        "words", array_except(words("sentence"), stop_words)
    )
    tokenized, n_sentences = materialize_with_metric(tokenized, count("*"), "sentences")
    if n_sentences == 0:
        return tokenized.drop("words").withColumns(
            {"topic": lit(0), "top_words": lit("")}
        )

    features = _with_features(tokenized, min_sentences)
    kmeans = KMeans(
        k=n_topics,
        distanceMeasure="cosine",
        seed=seed,
        maxIter=12,
        predictionCol="topic",
    )
    clustered = materialize(
        kmeans.fit(features).transform(features).select(*tokenized.columns, "topic"),
        "topics",
    )
    topic_words = broadcast(_top_words(clustered, n_top_words))
    joined = clustered.join(topic_words, "topic", "left").fillna({"top_words": ""})
    return joined.select(*sentences.columns, "topic", "top_words")


def _with_features(tokenized: DataFrame, min_sentences: int) -> DataFrame:
    # Cosine distance is undefined for zero vectors, so append a sentinel token. Smoothing gives it a tiny weight.
    hasher = HashingTF(
        numFeatures=_N_FEATURES, binary=True, inputCol="terms", outputCol="hashed"
    )
    hashed = hasher.transform(tokenized.withColumn("terms", array_append("words", "")))
    idf_model = IDF(inputCol="hashed").fit(hashed)
    doc_freqs = (idf_model.numDocs + 1) / np.exp(idf_model.idf.toArray()) - 1
    weights = np.log((idf_model.numDocs + 2) / (doc_freqs + 1)) * np.minimum(
        doc_freqs / min_sentences, 1
    )
    return ElementwiseProduct(
        scalingVec=weights, inputCol="hashed", outputCol="features"
    ).transform(hashed)


def _top_words(clustered: DataFrame, n: int) -> DataFrame:
    """Return the top `n` words per topic, weighted by both frequency in the topic and exclusivity to it."""
    counts = (
        clustered.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    weight = (
        col("count")
        * (col("count") / F.sum("count").over(Window.partitionBy("word"))) ** 2
    )
    ranked = top_per_group(
        counts.withColumn("weight", weight),
        ["topic"],
        [desc("weight"), col("word")],
        n,
        "rank",
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return ranked.groupBy("topic").agg(array_join(sorted_words, " ").alias("top_words"))

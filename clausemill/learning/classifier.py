"""A logistic regression text classifier on hashed unigrams and bigrams.

Feature hashing keeps the model size independent of the vocabulary and lets each row be scored independently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, expr, floor

from clausemill.functions.text import with_bigrams, words
from clausemill.sources.filesystem import SparkPath
from clausemill.sources.tables import constant_table
from clausemill.sources.workspace import scratch_path

THRESHOLD = 0.5

_N_FEATURES = 2**15
_SCORE_STEPS = 10_000


def with_features(
    df: DataFrame, text_column: str, word_pairs: bool = True
) -> DataFrame:
    """Add `features`: normalized presence of the full text's unigrams and optional bigrams (useful for short texts)."""
    terms = df.withColumn(
        "terms",
        array_distinct(
            with_bigrams(words(text_column)) if word_pairs else words(text_column)
        ),
    )
    hashed = HashingTF(
        numFeatures=_N_FEATURES, binary=True, inputCol="terms", outputCol="hashed"
    ).transform(terms)
    return (
        Normalizer(inputCol="hashed", outputCol="features")
        .transform(hashed)
        .drop("terms", "hashed")
    )


@dataclass(frozen=True)
class TextClassifier:
    """A trained classifier for DataFrames featurized by `with_features`."""

    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        path: str | None = None,
        regularization: float = 1e-4,
        max_iter: int = 30,
    ) -> TextClassifier:
        """Train on rows with `features` and a boolean `label`, and save the model, overwriting any existing one."""
        path = path or scratch_path(examples.sparkSession, "model")
        if SparkPath(examples.sparkSession, path).names() not in (
            [],
            ["data", "metadata"],
        ):
            raise FileExistsError(f"{path} holds something other than a saved model")
        # Add one empty example per class so training still works when a class is missing or the input is empty.
        dummies = constant_table(
            examples.sparkSession,
            [("", True), ("", False)],
            "text string, label boolean",
        )
        training = examples.select("label", "features").union(
            with_features(dummies.coalesce(1), "text").drop("text")
        )
        estimator = LogisticRegression(
            regParam=regularization, maxIter=max_iter, tol=1e-3, standardization=False
        )
        estimator.fit(
            training.withColumn("label", col("label").cast("double"))
        ).write().overwrite().save(path)
        # Reload the saved model: a newly fitted one references its SparkSession, which can break task serialization.
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> TextClassifier:
        """Load a saved classifier."""
        return cls(LogisticRegressionModel.load(path))

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `features` with `score`, the positive class probability, and the boolean label `predicted`."""
        score = vector_to_array(col("probability"))[1]
        scored = self.model.transform(df).select(
            *df.drop("features").columns, score.alias("score")
        )
        return scored.withColumn("predicted", col("score") >= THRESHOLD)


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Return one row with the `area_under_roc` of `score` against `label`, which is null unless both classes occur.

    Scores are aggregated into 10,000 bins, which bounds the number of rows to sort.
    """
    bins = scored.groupBy(floor(col("score") * _SCORE_STEPS).alias("step")).agg(
        expr("double(count_if(label)) AS n_true"),
        expr("double(count_if(NOT label)) AS n_false"),
    )
    negatives_below = F.sum("n_false").over(Window.orderBy("step")) - col("n_false") / 2
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "try_divide(sum(n_true * outranked), sum(n_true) * sum(n_false)) AS area_under_roc"
    )

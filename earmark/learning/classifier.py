"""A lightweight text classifier that can be trained on the full table.

Naive Bayes with feature hashing needs no vocabulary and only one aggregation pass, and the
model size is independent of the data. Its scores are overconfident, so they are calibrated
with temperature scaling on held-out texts (Guo et al., ICML 2017).
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.text import tokenise_words
from earmark.sources.files import Folder

NUM_FEATURES = 2**15
_SMOOTHING = 0.3
_CALIBRATION_FRACTION = 0.1
_TEMPERATURES = [1.25**exponent for exponent in range(16)]


def with_features(df: DataFrame, use_source: bool = False) -> DataFrame:
    """Add a ``features`` column built from the full ``text`` and, optionally, ``source``."""
    source_terms = (
        [F.array(F.concat_ws("=", F.lit("source"), "source"))] if use_source else []
    )
    terms = F.concat(tokenise_words("text"), *source_terms)
    return _hash_terms(df.withColumn("_terms", terms)).drop("_terms")


def build_training_set(df: DataFrame, use_source: bool = False) -> DataFrame:
    """Replace ``text`` with its features and hold out 10% of the texts for calibration.

    Duplicate rows are collapsed into one example weighted by the square root of their count,
    so that a heavily duplicated text cannot dominate the other examples of its label.
    """
    examples = df.groupBy(*df.columns).agg(F.sqrt(F.count("*")).alias("weight"))
    is_held_out = F.xxhash64("text") / 2.0**64 + 0.5 < _CALIBRATION_FRACTION
    return (
        with_features(examples, use_source)
        .withColumn("held_out", is_held_out)
        .drop("text")
    )


@dataclass(frozen=True)
class TextClassifier:
    """Predicts one of ``labels`` from the output of :func:`with_features`."""

    labels: tuple[str, ...]
    model: NaiveBayesModel
    temperature: float

    @classmethod
    def train(
        cls, examples: DataFrame, label_col: str, labels: Sequence[str]
    ) -> "TextClassifier":
        """Train on the output of :func:`build_training_set` to predict ``label_col``.

        Rows whose label is not in ``labels`` are ignored.
        """
        label_index = F.array_position(F.lit(list(labels)), F.col(label_col)) - 1
        examples = examples.withColumn("label", label_index).filter("label >= 0")
        # One empty example per label smooths the prior and keeps unseen labels in the model.
        empty_examples = examples.sparkSession.range(
            len(labels), numPartitions=1
        ).select(
            F.col("id").alias("label"), F.array().cast("array<string>").alias("_terms")
        )
        train_df = examples.filter("NOT held_out").unionByName(
            _hash_terms(empty_examples).withColumn("weight", F.lit(1.0)),
            allowMissingColumns=True,
        )
        model = NaiveBayes(
            smoothing=_SMOOTHING,
            weightCol="weight",
            predictionCol="",
            probabilityCol="",
        ).fit(train_df)
        temperature = _fit_temperature(
            _with_scores(model, examples.filter("held_out")), len(labels)
        )
        return cls(tuple(labels), model, temperature)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as a struct column named ``output_col``.

        It holds the top ``label``, its ``confidence`` and all class probabilities (``chances``).
        """
        probs = _softmax(len(self.labels), F.lit(self.temperature))
        best_index = F.array_position("scores", F.array_max("scores")).cast("int")
        prediction = F.struct(
            F.element_at(F.lit(list(self.labels)), best_index).alias("label"),
            F.greatest(*probs).alias("confidence"),
            F.struct(*(p.alias(label) for p, label in zip(probs, self.labels))).alias(
                "chances"
            ),
        )
        return _with_scores(self.model, df).select(
            *df.columns, prediction.alias(output_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to ``path``, which must not already exist."""
        folder = Folder(spark, path)
        self.model.write().session(spark).save(folder.child("model"))
        metadata = {"labels": self.labels, "temperature": self.temperature}
        folder.write_text("classifier.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a classifier written by :meth:`save`."""
        folder = Folder(spark, path)
        metadata = json.loads(folder.read_text("classifier.json"))
        model = NaiveBayesModel.load(folder.child("model"))
        return cls(tuple(metadata["labels"]), model, metadata["temperature"])


def _hash_terms(df: DataFrame) -> DataFrame:
    hasher = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="_terms", outputCol="features"
    )
    return hasher.transform(df)


def _with_scores(model: NaiveBayesModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("scores", vector_to_array("rawPrediction"))


def _softmax(num_labels: int, temperature: Column) -> list[Column]:
    """Return the temperature-scaled softmax of ``scores``, one column per label."""
    scores = F.col("scores")
    exp_scores = [
        F.exp((scores[i] - F.array_max(scores)) / temperature)
        for i in range(num_labels)
    ]
    exp_sum = sum(exp_scores)
    return [exp_score / exp_sum for exp_score in exp_scores]


def _fit_temperature(scored: DataFrame, num_labels: int) -> float:
    """Find the temperature that maximises the log-likelihood, using a single-pass grid search."""
    true_label_prob = F.array(*_softmax(num_labels, F.col("temperature")))[
        F.col("label")
    ]
    (best_temperature,) = (
        scored.withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .groupBy("temperature")
        .agg(
            F.sum(F.col("weight") * F.log(true_label_prob + 1e-12)).alias("likelihood")
        )
        .agg(F.max_by("temperature", F.struct("likelihood", "temperature")))
        .first()
    )
    return best_temperature or 1.0

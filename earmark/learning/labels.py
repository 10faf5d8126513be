"""Local surrogate classifiers trained on the labels produced by the hosted model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.labels import is_failed, is_processed
from earmark.learning.classifier import (
    TextClassifier,
    build_training_set,
    with_features,
)
from earmark.operators.rows import repartition_if_small
from earmark.schema import LABELS
from earmark.sources.scratch import Scratch


def train_classifiers(
    feedback: DataFrame, fields: Sequence[str] = tuple(LABELS), use_source: bool = False
) -> dict[str, TextClassifier]:
    """Train one classifier per field on the processed rows, tokenising the texts only once."""
    input_cols = ("text", "source") if use_source else ("text",)
    labelled = feedback.filter(is_processed()).select(*input_cols, *fields)
    with Scratch(feedback.sparkSession) as scratch:
        examples = scratch.stage(build_training_set(labelled, use_source))
        return {
            field: TextClassifier.train(examples, field, LABELS[field])
            for field in fields
        }


def save_classifiers(
    spark: SparkSession, classifiers: Mapping[str, TextClassifier], output_dir: str
) -> None:
    """Save each classifier to ``<output_dir>/<field>``, readable by ``TextClassifier.load``."""
    for field, classifier in classifiers.items():
        classifier.save(spark, f"{output_dir}/{field}")


def predict_labels(
    df: DataFrame, classifiers: Mapping[str, TextClassifier]
) -> DataFrame:
    """Add a ``predicted`` struct with one label per field. Requires ``id`` and ``text`` columns."""
    scored = with_features(repartition_if_small(df))
    for field, classifier in classifiers.items():
        scored = classifier.predict(scored, f"_{field}")
    label_cols = (F.col(f"_{field}.label").alias(field) for field in classifiers)
    return scored.select(*df.columns, F.struct(*label_cols).alias("predicted"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of ``predicted`` per field, over rows with a valid stored label."""
    match_flags = [
        F.when(
            F.col(field).isin(*LABELS[field]), F.col(field) == F.col("predicted")[field]
        )
        .cast("int")
        .alias(field)
        for field in predictions.schema["predicted"].dataType.names
    ]
    return (
        predictions.select(*match_flags)
        .unpivot([], None, "field", "hit")
        .groupBy("field")
        .agg(F.count("hit").alias("judged_rows"), F.avg("hit").alias("accuracy"))
    )


def predict_high_urgency(new_rows: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Return ``(id, p_high)``, the probability of high urgency for each row.

    ``classifier`` must be an urgency classifier trained with ``use_source``.
    """
    scored = classifier.predict(with_features(new_rows, use_source=True), "urgency")
    return scored.select("id", F.col("urgency.chances.high").alias("p_high"))


def suggest_categories(feedback: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Return a ``suggested_category`` and its ``confidence`` for every failed row."""
    failed = feedback.filter(is_failed()).select("id", "text")
    return classifier.predict(
        with_features(repartition_if_small(failed)), "guess"
    ).select("id", F.col("guess.label").alias("suggested_category"), "guess.confidence")

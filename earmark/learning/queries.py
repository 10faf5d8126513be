"""Queries that train and apply the models on a dataset directory."""

import logging
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.labels import is_processed, is_urgent
from earmark.functions.times import timestamp_literal
from earmark.labelling.call_log import get_logged_insights
from earmark.labelling.reviews import get_latest_valid_reviews
from earmark.learning import forecast, labels
from earmark.schema import LABELS
from earmark.sources.dataset import Dataset
from earmark.sources.exports import export_json
from earmark.sources.messages import new_feedback
from earmark.sources.scratch import get_scratch_root, stage

log = logging.getLogger(__name__)

TEST_PERIOD_START = datetime(2023, 12, 1)
FORECAST_START = date(2024, 1, 4)


def learn_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the three label classifiers on a time-based split and predict the test period.

    The classifiers and their held-out ``accuracy`` are saved to ``output_dir``, which defaults
    to a new directory under the shared scratch root.
    """
    output_dir = output_dir or _create_model_dir(spark)
    feedback = Dataset(spark, data_dir).feedback
    is_train = F.col("created_at") < timestamp_literal(TEST_PERIOD_START)
    classifiers = labels.train_classifiers(feedback.filter(is_train))
    labels.save_classifiers(spark, classifiers, output_dir)
    test_df = feedback.filter(is_processed() & ~is_train).select("id", "text", *LABELS)
    predictions = stage(labels.predict_labels(test_df, classifiers).drop("text"))
    report = export_json({"accuracy": labels.accuracy(predictions)}, output_dir)[
        "accuracy"
    ]
    log.info(
        "held-out accuracy of the classifiers in %s: %s",
        output_dir,
        report.take(len(LABELS)),
    )
    return predictions.select("id", "predicted.*")


def learn_urgent_priority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of high urgency for new queued feedback.

    Predictions are joined with the label that the hosted model later assigned. The classifier is
    saved to ``output_dir``, which defaults to a new directory under the shared scratch root.
    """
    dataset = Dataset(spark, data_dir)
    classifiers = labels.train_classifiers(
        dataset.feedback, ["urgency"], use_source=True
    )
    labels.save_classifiers(spark, classifiers, output_dir or _create_model_dir(spark))
    new_rows = new_feedback(dataset.messages, dataset.feedback)
    actual = get_logged_insights(dataset.calls).select(
        "id", is_urgent().alias("was_high")
    )
    return labels.predict_high_urgency(new_rows, classifiers["urgency"]).join(
        actual, "id", "left"
    )


def suggest_failed_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every failed row, joined with the manually reviewed category."""
    dataset = Dataset(spark, data_dir)
    classifier = labels.train_classifiers(dataset.feedback, ["category"])["category"]
    actual = (
        get_latest_valid_reviews(dataset.reviews)
        .select("id", "category")
        .toDF("id", "reviewed_category")
    )
    return labels.suggest_categories(dataset.feedback, classifier).join(
        actual, "id", "left"
    )


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a one-week volume forecast per source against actuals and a naive baseline."""
    return forecast.backtest(Dataset(spark, data_dir).feedback, FORECAST_START)


def _create_model_dir(spark: SparkSession) -> str:
    model_dir = f"{get_scratch_root(spark)}/earmark-models/{uuid.uuid4().hex}"
    log.info("saving models in %s", model_dir)
    return model_dir

"""Tests for the trained models, evaluated on held-out data."""

import math
from collections import Counter
from datetime import date, timedelta
from statistics import mean

import pandas as pd
import pytest

from earmark.learning import forecast, labels, queries
from earmark.learning.classifier import TextClassifier
from earmark.schema import CATEGORIES, LABELS
from tests.support import (
    parse_ts,
    make_df,
    read_table,
    record,
    collect_tuples,
    write_dataset,
)


def test_holdout_accuracy_and_saved_model_predictions(spark, sample_dir, tmp_path):
    result = queries.learn_labels(spark, sample_dir, str(tmp_path))
    predictions = {row.id: row for row in result.collect()}
    holdout_rows = [
        row
        for row in read_table(sample_dir, "feedback")
        if row["processing_failed"] == 0 and row["created_at"] >= parse_ts("2023-12-01")
    ]
    assert predictions.keys() == {row["id"] for row in holdout_rows}
    reported_accuracy = dict(
        collect_tuples(spark.read.json(str(tmp_path / "accuracy")), "field", "accuracy")
    )
    for field, min_accuracy in {
        "sentiment": 0.78,
        "category": 0.8,
        "urgency": 0.68,
    }.items():
        labelled_rows = [row for row in holdout_rows if row[field] in LABELS[field]]
        accuracy = mean(
            predictions[row["id"]][field] == row[field] for row in labelled_rows
        )
        assert accuracy >= min_accuracy and reported_accuracy[field] == pytest.approx(
            accuracy
        )

    saved_models = {"category": TextClassifier.load(spark, str(tmp_path / "category"))}
    rescored_df = labels.predict_labels(
        make_df(spark, holdout_rows).select("id", "text"), saved_models
    )
    expected = {id: row.category for id, row in predictions.items()}
    assert dict(collect_tuples(rescored_df, "id", "predicted.category")) == expected


def test_training_excludes_holdout_and_tolerates_unseen_labels(spark, tmp_path):
    train_examples = {"love it": "praise", "wrong charge": "billing"}
    rows = [
        record(
            id,
            text=f"{text} {id}",
            category=category,
            created_at=parse_ts("2023-01-01"),
        )
        for id, (text, category) in enumerate([*train_examples.items()] * 20)
    ]
    rows += [
        record(100 + n, text=text, category="bug")
        for n, text in enumerate([*train_examples] * 50)
    ]
    result = queries.learn_labels(spark, write_dataset(tmp_path, feedback=rows))
    assert (
        collect_tuples(result.orderBy("id"), "category")
        == [("praise",), ("billing",)] * 50
    )


def test_classifier_is_robust_to_duplicate_training_rows(spark, sample_dir):
    rows = [
        row
        for row in read_table(sample_dir, "feedback")
        if row["processing_failed"] == 0
    ]
    duplicates = [
        record(0, text="the service is down again and nobody seems to care at all")
    ] * 5000
    classifiers = labels.train_classifiers(
        make_df(spark, rows[1000:] + duplicates), ["sentiment"]
    )
    predictions_df = labels.predict_labels(make_df(spark, rows[:1000]), classifiers)
    assert labels.accuracy(predictions_df).first().accuracy >= 0.78


def test_urgent_rows_score_higher_and_probabilities_are_calibrated(spark, sample_dir):
    scores_pdf = pd.DataFrame(
        collect_tuples(queries.learn_urgent_priority(spark, sample_dir))
    )
    assert scores_pdf[0].is_unique and scores_pdf[1].between(0, 1).all()
    probabilities = scores_pdf.dropna()[1]
    is_urgent = scores_pdf.dropna()[2].astype(bool)
    roc_auc = (probabilities.rank()[is_urgent].mean() - (is_urgent.sum() + 1) / 2) / (
        ~is_urgent
    ).sum()
    assert roc_auc >= 0.8 and abs(probabilities.mean() - is_urgent.mean()) <= 0.1


def test_suggestions_agree_with_manual_reviews(spark, sample_dir):
    rows = queries.suggest_failed_category(spark, sample_dir).dropna().collect()
    correct_scores = [
        row.confidence
        for row in rows
        if row.suggested_category == row.reviewed_category
    ]
    incorrect_scores = [
        row.confidence
        for row in rows
        if row.suggested_category != row.reviewed_category
    ]
    assert len(correct_scores) >= 0.7 * len(rows) and mean(correct_scores) > mean(
        incorrect_scores
    )


def test_suggests_category_for_every_failed_row_without_training_data(spark, tmp_path):
    texts = ["", "👍", "невозможно", "word " * 20_000]
    rows = [record(id, text=text, processing_failed=1) for id, text in enumerate(texts)]
    data_dir = write_dataset(tmp_path, feedback=rows)
    result = queries.suggest_failed_category(spark, data_dir).collect()
    assert len(result) == len(texts)
    assert all(
        row.suggested_category in CATEGORIES and 0 < row.confidence <= 1
        for row in result
    )


def test_forecast_outperforms_trailing_mean_baseline(spark, sample_dir):
    rows = read_table(sample_dir, "feedback")
    volume = Counter((row["source"], row["created_at"].date()) for row in rows)
    start = date(2024, 1, 4)
    recent_counts = Counter(
        source for source, day in volume.elements() if 0 < (start - day).days <= 28
    )
    result = queries.forecast_daily_volume(spark, sample_dir).collect()
    week = [start + timedelta(n) for n in range(7)]
    assert sorted((r.source, r.day, r.actual, r.baseline) for r in result) == sorted(
        (source, day, volume[source, day], recent_counts[source] / 28)
        for source in recent_counts
        for day in week
    )
    assert (
        sum((r.forecast - r.actual) ** 2 - (r.baseline - r.actual) ** 2 for r in result)
        < 0
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    start = parse_ts("2024-01-01")
    volume = {
        lag: 4 if (start - timedelta(lag)).weekday() > 4 else 10
        for lag in range(1, 120)
    }
    volume |= {3: 300, 9: 0, 0: 500}
    rows = [
        record(0, created_at=start - timedelta(lag))
        for lag in Counter(volume).elements()
    ]
    result = forecast.forecast_volume(make_df(spark, rows), start.date()).orderBy("day")
    assert [row.forecast for row in result.collect()] == pytest.approx(
        [10] * 5 + [4] * 2
    )


@pytest.mark.parametrize("days", [3, 21])
def test_forecast_handles_short_history(spark, days):
    start = parse_ts("2024-01-01")
    rows = [
        record(0, created_at=start - timedelta(lag))
        for lag in [*range(1, days + 1)] * 6
    ]
    result = forecast.forecast_volume(make_df(spark, rows), start.date())
    assert [row.forecast for row in result.collect()] == pytest.approx([6] * 7)


@pytest.mark.parametrize("dataset", ["awkward_dir", "empty_dir"])
def test_sparse_history_gives_finite_forecasts(spark, request, dataset):
    result = queries.forecast_daily_volume(
        spark, request.getfixturevalue(dataset)
    ).collect()
    assert all(0 <= row.forecast < math.inf for row in result)


def test_forecast_weights_full_history_with_exponential_decay(spark):
    start = parse_ts("2024-01-01")
    sources = {lag: "old" if lag > 150 or lag == 1 else "new" for lag in range(1, 300)}
    rows = [
        record(0, source=s, created_at=start - timedelta(lag))
        for lag, s in sources.items()
    ]
    result = forecast.forecast_volume(make_df(spark, rows), start.date(), horizon=1)
    weights = {lag: 0.5 ** (lag / forecast.SHARE_HALF_LIFE_DAYS) for lag in sources}
    expected_share = sum(
        weights[lag] for lag in sources if sources[lag] == "old"
    ) / sum(weights.values())
    assert dict(collect_tuples(result, "source", "forecast"))["old"] == pytest.approx(
        expected_share
    )

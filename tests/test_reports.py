"""Tests for reports on hand-written data, with expected results computed manually or by brute force."""

import math
import random
from datetime import date, timedelta
from fractions import Fraction

import pytest

from earmark.reports import queries, shifts
from tests.support import parse_ts, make_df, read_table, record, collect_tuples

AS_OF = parse_ts("2024-02-01")
GOLDEN = [
    ("2023-12-31 23:59:59", "positive", "praise", "low", 0),
    ("2024-01-01 00:00:00", "negative", "bug", "high", 0),
    ("2024-01-01 06:00:00", "negative", "billing", "high", 0),
    ("2024-01-01 12:00:00", "mixed", "praise", "medium", 0),
    ("2024-01-02 09:00:00", None, None, None, 1),
    ("2024-01-07 00:00:00", "negative", "bug", "high", 0),
    ("2024-01-07 23:59:59", "neutral", "billing", "low", 0),
    ("2024-01-08 00:00:00", "positive", "praise", "low", 0),
    ("2024-01-18 18:00:00", "negative", "bug", "high", 0),
    ("2024-01-19 00:00:00", "negative", "other", "high", None),
]


@pytest.fixture(scope="module")
def golden(spark):
    fields = ("sentiment", "category", "urgency", "processing_failed")
    rows = [
        record(id, created_at=parse_ts(timestamp), **dict(zip(fields, values)))
        for id, (timestamp, *values) in enumerate(GOLDEN, 1)
    ]
    return make_df(spark, rows)


def make_history(
    daily_counts: list[tuple[int, int]], source: str = "web"
) -> list[dict]:
    """Build feedback records from daily (negative, total) counts, spaced two days apart."""
    return [
        record(
            0,
            source=source,
            created_at=parse_ts("2024-01-01") + timedelta(2 * day),
            sentiment=label,
        )
        for day, (negative, total) in enumerate(daily_counts)
        for label in ["negative"] * negative + ["mixed"] * (total - negative)
    ]


def reference_segments(days: list[tuple]) -> list[list[tuple]]:
    """Split a (day, negative, total) series using brute-force binary segmentation."""

    def cost(segment):
        k = sum(day[1] for day in segment)
        n = sum(day[2] for day in segment)
        return Fraction(k * (n - k), n)

    splits = range(7, len(days) - 6)
    gains = {
        split: cost(days) - cost(days[:split]) - cost(days[split:]) for split in splits
    }
    best = max(gains, key=gains.get, default=None)
    return (
        reference_segments(days[:best]) + reference_segments(days[best:])
        if best and gains[best] > 2
        else [days]
    )


def test_change_points_match_brute_force(spark):
    rng = random.Random(3)
    series = {
        "too short": [(0, 5)] * 6 + [(5, 5)] * 7,
        "tied cuts": [(0, 2)] * 7 + [(1, 2)] + [(2, 2)] * 7,
        "gain of exactly two": [(0, 2)] * 8 + [(1, 2)] * 8,
    }
    for series_id in range(12):
        negative_rates = [
            rate for _ in range(4) for rate in [rng.random()] * rng.randint(3, 20)
        ]
        series[str(series_id)] = [
            (sum(rng.random() < rate for _ in range(4)), 4) for rate in negative_rates
        ]
    start_date = date(2024, 1, 1)
    expected = [
        (
            source,
            segment[0][0],
            segment[-1][0],
            sum(d[2] for d in segment),
            sum(d[1] for d in segment),
        )
        for source, days in series.items()
        for segment in reference_segments(
            [(start_date + timedelta(2 * i), *d) for i, d in enumerate(days)]
        )
    ]
    rows = [
        row for source, days in series.items() for row in make_history(days, source)
    ]
    assert len(expected) > 2 * len(series)
    assert sorted(
        collect_tuples(shifts.sentiment_change_points(make_df(spark, rows)))
    ) == sorted(expected)

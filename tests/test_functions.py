"""Tests that compare column expressions with Python reference implementations."""

import sys
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earmark.functions import times
from earmark.functions.numbers import floor_div, rounded_fraction
from earmark.functions.text import clean_text, has_words, issue_of, strip
from tests.support import parse_ts, make_df, collect_tuples


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [
        result for (result,) in collect_tuples(df.select(column_fn(F.col("value"))))
    ]


def test_whitespace_handling_matches_python(spark):
    characters = [chr(n) for n in [*range(0x3100), 0xFEFF, sys.maxunicode]]
    texts = [f"{c}a{c}{c}b{c}" for c in characters] + [f"a{c}b" for c in characters]
    cleaned = [" ".join(text.split()) for text in texts]
    assert evaluate(spark, clean_text, texts) == cleaned
    assert evaluate(spark, strip, texts) == [text.strip() for text in texts]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(" \t\n\x1c\x85\xa0\u200b\u3000aÉ👍", max_size=8), min_size=30))
def test_cleaning_matches_python_and_is_idempotent(spark, texts):
    expected = [" ".join(text.split()) for text in texts]
    assert evaluate(spark, clean_text, texts) == expected
    assert evaluate(spark, clean_text, expected) == expected


def test_cleaning_maps_null_to_empty_and_does_not_truncate(spark):
    assert evaluate(spark, clean_text, [None, "ab  " * 50_000]) == [
        "",
        " ".join(["ab"] * 50_000),
    ]


def test_issue_ignores_case_punctuation_and_spacing(spark):
    summaries = ["App  SLOW!", "Über_naïve 4.2", "...", None]
    assert evaluate(spark, issue_of, summaries) == [
        "app slow",
        "über naïve 4 2",
        "",
        "",
    ]
    assert evaluate(spark, has_words, summaries) == [True, True, False, None]


def test_truncation_and_epoch_conversion_ignore_session_time_zone(spark):
    timestamps = [
        parse_ts("2023-03-12 02:30:00.000001"),
        parse_ts("2023-12-31 23:59:59"),
        parse_ts("1969-12-29 00:30"),
    ]
    weeks = [parse_ts("2023-03-06"), parse_ts("2023-12-25"), parse_ts("1969-12-29")]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    assert evaluate(spark, times.week_of, timestamps, "timestamp_ntz") == weeks
    assert evaluate(spark, times.hour_of, timestamps, "timestamp_ntz") == hours
    assert evaluate(spark, times.epoch_micros, timestamps, "timestamp_ntz") == micros
    assert evaluate(spark, times.from_epoch_micros, micros, "bigint") == timestamps


def test_utc_converts_aware_timestamps_and_defaults_to_now():
    assert times.utc(parse_ts("2024-01-01 02:00+02:00")) == parse_ts("2024-01-01")
    assert abs(times.utc() - datetime.now(UTC).replace(tzinfo=None)) < timedelta(
        minutes=1
    )


def test_fractions_are_exact(spark):
    pairs = [(k, n) for n in (1, 3, 8, 40, 200) for k in range(-n, n + 1)]
    k, n = F.col("k"), F.col("n")
    df = make_df(spark, pairs, "k bigint, n bigint")
    assert collect_tuples(df.select(rounded_fraction(k, n, 2), floor_div(k, n))) == [
        (float((Decimal(k) / n).quantize(Decimal("0.01"), ROUND_HALF_UP)), k // n)
        for k, n in pairs
    ]

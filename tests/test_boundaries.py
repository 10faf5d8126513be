"""Boundary tests for each report, using synthetic rows and hand-computed expected results."""

from datetime import date, timedelta

import pytest

from earmark import schema
from earmark.labelling.reuse import find_reusable_labels
from earmark.mining import issues, words
from earmark.monitoring import calls, health, labels
from earmark.plans import corrections
from tests.support import (
    parse_ts,
    call,
    make_df,
    make_message,
    record,
    reply,
    make_review,
    collect_tuples,
)

NOW = parse_ts("2024-02-01")
MONDAY = parse_ts("2024-01-08")
TICK = timedelta(microseconds=1)


@pytest.fixture
def feedback(spark):
    """Return a factory that builds a feedback DataFrame from per-row overrides, with IDs from 1."""
    return lambda *rows: make_df(
        spark, [record(id, **row) for id, row in enumerate(rows, 1)]
    )


@pytest.fixture
def log(spark):
    """Return a call log factory. Call IDs start at 1 and ``feedback_id`` defaults to the call ID."""

    def make_call_log(*rows):
        call_rows = [
            call(n, **{"feedback_id": n} | row) for n, row in enumerate(rows, 1)
        ]
        return make_df(spark, call_rows, schema.CALLS_SCHEMA)

    return make_call_log


def in_week(week_offset: int, **changes) -> dict:
    return {"created_at": MONDAY + timedelta(weeks=week_offset), **changes}


def test_emerging_issues_require_growth_and_break_ties_alphabetically(feedback):
    summaries = [(0, "same"), (1, "Same!"), (1, "b"), (1, "a"), (1, "c"), (1, "c")]
    result = issues.emerging_issues(
        feedback(*(in_week(n, issue_summary=s) for n, s in summaries))
    )
    actual = collect_tuples(
        result.orderBy("week", "rank_in_week"), "rank_in_week", "issue"
    )
    assert actual == [(1, "same"), (1, "c"), (2, "a"), (3, "b")]


def test_keyword_requires_five_negative_rows_and_counts_once_per_row(feedback):
    rows = [{"text": "a b c rare rare"}] * 4 + [
        {"text": "a b c"},
        {"text": "a", "sentiment": None},
    ]
    result = words.complaint_keywords(feedback(*rows)).orderBy("position")
    expected = [("b", 5, 0), ("c", 5, 0), ("a", 5, 1)]
    assert collect_tuples(result, "word", "negative_rows", "other_rows") == expected


def test_edit_detection_is_case_sensitive_and_ignores_text_whitespace_and_nulls(
    spark, feedback
):
    edits = [{"text": " text\t1"}, {"text": "Text 1"}, {"text": None, "source": None}]
    edits += [{"source": "web ", "created_at": parse_ts("2024-01-10") + TICK}]
    messages = make_df(
        spark,
        [make_message(n, 1, **row) for n, row in enumerate(edits)],
        schema.MESSAGES_SCHEMA,
    )
    result = corrections.find_ignored_edits(messages, feedback({}))
    assert sorted(collect_tuples(result)) == [
        (1, 1, True, False, False),
        (3, 1, False, True, True),
    ]


def test_reuses_labels_from_first_fully_labelled_exact_text_match(spark, feedback):
    overrides = [{"urgency": None}, {"processing_failed": 1}, {}, {}]
    existing_df = feedback(
        *({"text": "a", **override} for override in overrides), {"text": ""}
    )
    new_df = make_df(spark, [(7, "a"), (8, "A"), (9, "")], "id bigint, text string")
    assert dict(
        collect_tuples(find_reusable_labels(new_df, existing_df), "id", "donor_id")
    ) == {7: 3, 8: None, 9: 5}


def test_counts_reply_faults_by_type(log):
    replies = [
        None,
        "prose",
        reply(urgency="HIGH"),
        reply(),
        f"{reply()}```",
        "```x```",
    ]
    result = calls.reply_faults_by_day(
        log({"error": "timeout"}, *({"reply": r} for r in replies))
    )
    assert collect_tuples(result) == [("m", date(2024, 1, 10), 7, 2, 2, 1, 2, 1)]


def test_counts_only_first_call_per_attempt_until_success(log):
    calls_df = log(
        {}, {"reply": ""}, {"feedback_id": 2}, {"feedback_id": 1, "attempt": 2}
    )
    funnel = calls.retry_funnel(calls_df).orderBy("attempt")
    assert collect_tuples(funnel, "tried", "no_reply", "bad_json", "valid") == [
        (2, 0, 1, 1),
        (1, 1, 0, 0),
        (1, 1, 0, 0),
    ]
    usage = dict(collect_tuples(calls.token_usage(calls_df), "outcome", "calls"))
    assert usage == {"kept": 1, "unusable": 1, "surplus": 2}


def test_outage_hour_requires_three_calls_and_error_rate_above_half(log):
    hourly_counts = [(2, 1), (3, 0), (2, 2), (2, 0), (3, 2)]
    rows = [
        {"called_at": MONDAY + timedelta(hours=hour), "error": error}
        for hour, (failures, successes) in enumerate(hourly_counts)
        for error in ["timeout"] * failures + [None] * successes
    ]
    periods = collect_tuples(
        calls.outage_periods(log(*rows)), "started_at", "ended_at", "errors"
    )
    assert sorted((start.hour, end.hour, n) for start, end, n in periods) == [
        (0, 2, 5),
        (4, 5, 3),
    ]


@pytest.mark.parametrize("latency_ms, peak", [(1_500, 2), (1_501, 3)])
def test_in_flight_interval_excludes_end_time(log, latency_ms, peak):
    earlier_call = {
        "called_at": MONDAY - timedelta(seconds=1.5),
        "latency_ms": latency_ms,
    }
    calls_df = log(
        earlier_call, *({"called_at": MONDAY, "latency_ms": ms} for ms in (0, 1, 1))
    )
    result = calls.peak_calls_in_flight(calls_df).orderBy("hour_start")
    assert collect_tuples(result, "calls", "peak_in_flight") == [(1, 1), (2, peak)]


def test_label_consistency_ignores_null_labels(feedback):
    rows = [
        ("a", "high"),
        ("a", None),
        ("b", "high"),
        ("b", "low"),
        ("b", "low"),
        ("B", "medium"),
    ]
    result = labels.label_consistency(
        feedback(*({"text": t, "urgency": u} for t, u in rows))
    )
    assert collect_tuples(result) == [(3, 3, 1, 1, 2, 2)]


def test_drift_and_agreement_with_matching_mismatched_and_null_labels(
    spark, feedback, log
):
    feedback_df = feedback({}, {}, {"urgency": None})
    drift = labels.relabel_drift(
        feedback_df, log({}, {"reply": reply(urgency="low")}, {})
    )
    transitions = collect_tuples(
        drift.filter("field = 'urgency'"), "old_label", "new_label", "share"
    )
    assert sorted(transitions) == [("high", "high", 0.5), ("high", "low", 0.5)]
    review_rows = [
        make_review(1, 1),
        make_review(2, 2, urgency="low"),
        make_review(3, 3),
    ]
    reviews_df = make_df(spark, review_rows, schema.REVIEWS_SCHEMA)
    agreement = labels.review_agreement(feedback_df, reviews_df).filter(
        "field = 'urgency'"
    )
    scores = set(collect_tuples(agreement, "label", "label_precision", "label_recall"))
    assert scores == {("high", 0.5, 0.5), ("low", None, 0), ("medium", None, None)}


def test_audit_enforces_summary_length_limit_and_binary_failure_flag(feedback):
    summaries = ({"issue_summary": "😀" * length} for length in (200, 201))
    feedback_df = feedback(
        *summaries, *({"processing_failed": flag} for flag in (1, 2, None))
    )
    violations = {
        2: "bad_summary",
        3: "failed_with_insight",
        4: "bad_flag",
        5: "bad_flag",
    }
    assert sorted(collect_tuples(health.audit_table(feedback_df))) == list(
        violations.items()
    )
    assert collect_tuples(health.failure_rate_by_source(feedback_df)) == [
        ("web", MONDAY, 2, 1, 2, 1 / 3)
    ]


def test_backlog_exit_never_precedes_entry(spark, feedback):
    review_rows = [
        make_review(1, 1, reviewed_at=MONDAY),
        make_review(2, 2),
        make_review(3, 3, urgency=None),
    ]
    failed_df = feedback(*[{"processing_failed": 1}] * 3)
    result = health.review_backlog(
        failed_df, make_df(spark, review_rows, schema.REVIEWS_SCHEMA)
    )
    assert sorted(collect_tuples(result)) == [
        (date(2024, 1, 10), 3, 1, 2),
        (date(2024, 1, 12), 0, 1, 1),
    ]

"""Tests for streaming jobs with crashes and late or out-of-order data."""

import os
import shutil
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from earmark import schema
from earmark.plans.ingest import rejected_messages, rejected_records
from earmark.sources.table import Table, feedback_table
from earmark.streaming import bursts, ingest, intake, reports, tracking, unanswered
from tests.support import (
    RecordingBackend,
    parse_ts,
    call,
    make_df,
    make_message,
    record,
    make_review,
    collect_tuples,
    write_dataset,
)


class StreamInput(Table):
    """A streaming source table that tests append to incrementally."""

    def send(self, *rows: dict) -> None:
        self.append(make_df(self.spark, rows, self.columns))


@pytest.fixture
def feed(spark, tmp_path_factory):
    return lambda input_schema: StreamInput(
        spark, str(tmp_path_factory.mktemp("feed")), input_schema
    )


def read_output_rows(job, *columns: str) -> list[tuple]:
    job.catch_up()
    return sorted(collect_tuples(job.table.read(), *columns))


def crash_after_writing(job) -> None:
    """Fail the job between the write and the checkpoint commit so Spark replays the batch."""

    def apply_then_fail(batch_df):
        job.apply(batch_df)
        raise ConnectionError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replace(job, apply=apply_then_fail).catch_up()


def test_replayed_batch_does_not_duplicate_model_calls_or_rows(spark, feed, tmp_path):
    queue = feed(schema.MESSAGES_SCHEMA)
    backend = RecordingBackend(spark, [call(1, 1)])
    table = feedback_table(spark, str(tmp_path))
    job = ingest.ingest_queue(queue.stream("job"), table, backend.labeller())
    queue.send(make_message(1, 1), make_message(2, None))
    crash_after_writing(job)
    queue.send(
        make_message(2, None), make_message(3, 1, text="edited"), make_message(4, 2)
    )
    assert read_output_rows(job, "id", "text", "processing_failed") == [
        (1, "text 1", 0),
        (2, "text 2", 1),
    ]
    assert (
        backend.asked == [[1], [2]] and rejected_messages(job.table).read().count() == 1
    )


def test_folder_ingest_continues_after_invalid_file(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    table = feedback_table(spark, str(tmp_path / "table"))
    landing_dir.mkdir()
    job = ingest.ingest_folder(
        str(landing_dir), table, RecordingBackend(spark, []).labeller()
    )
    (landing_dir / "a b.csv").write_text("not,the,columns\n1,2,3\n")
    assert read_output_rows(job) == [] and table.exists()
    (landing_dir / "c.csv").write_text(
        "id,source,text,created_at\n1,web,fine,2024-01-01\n"
    )
    assert read_output_rows(job, "id", "text") == [(1, "fine")]
    assert collect_tuples(rejected_records(table).read(), "reject_reason") == [
        ("missing_columns",)
    ]


def test_folder_ingest_loads_file_with_old_mtime_added_between_runs(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    table = feedback_table(spark, str(tmp_path / "table"))
    landing_dir.mkdir()
    job = ingest.ingest_folder(
        str(landing_dir), table, RecordingBackend(spark, []).labeller()
    )
    for id, days_old in ((1, 0), (2, 30)):
        (landing_dir / f"{id}.csv").write_text(
            f"id,source,text,created_at\n{id},web,a,2024-01-01\n"
        )
        os.utime(landing_dir / f"{id}.csv", (time.time() - days_old * 86_400,) * 2)
        assert len(read_output_rows(job)) == id


def test_late_rows_update_top_category_while_job_runs(spark, feed, tmp_path):
    feedback = feed(schema.FEEDBACK_SCHEMA)
    feedback.adopt(f"{write_dataset(tmp_path, feedback=[record(1)])}/feedback.parquet")
    job = reports.live_top_categories(feedback.stream("job"), str(tmp_path / "winners"))
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_tuples(job.table.read()) == [(parse_ts("2024-01-08"), "bug", 1)]
        feedback.send(record(2, category="praise"), record(3, category="praise"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_output_rows(job) == [(parse_ts("2024-01-08"), "praise", 2)]


def test_late_row_merges_two_bursts(feed, tmp_path):
    feedback = feed(schema.FEEDBACK_SCHEMA)
    job = bursts.urgent_bursts(feedback.stream("job"), str(tmp_path))
    feedback.send(
        *(
            record(day, created_at=parse_ts(f"2024-01-0{day}"))
            for day in (1, 2, 4, 5, 9)
        )
    )
    assert read_output_rows(job, "first_id", "urgent_count") == [(1, 2), (4, 2)]
    feedback.send(record(3, created_at=parse_ts("2024-01-03")))
    crash_after_writing(job)
    assert read_output_rows(job) == [
        ("web", "bug", parse_ts("2024-01-01"), parse_ts("2024-01-05"), 5, 1)
    ]


def test_intake_deduplicates_redelivered_messages(feed, tmp_path):
    queue = feed(schema.MESSAGES_SCHEMA)
    job = intake.intake_windows(queue.stream("job"), str(tmp_path))
    queue.send(make_message(1, 1))
    crash_after_writing(job)
    queue.send(make_message(1, 1), make_message(2, None))
    window_starts = [parse_ts("2024-01-10 11:30"), parse_ts("2024-01-10 12:00")]
    assert read_output_rows(job) == [(start, "web", 2, 1, 0) for start in window_starts]


def test_out_of_order_call_reverts_labelled_state_to_pending(feed, tmp_path):
    calls = feed(schema.CALLS_SCHEMA)
    job = tracking.retry_tracker(calls.stream("job"), str(tmp_path))
    calls.send(call(5, 1))
    assert read_output_rows(job, "state", "attempt", "calls") == [("labelled", 1, 1)]
    calls.send(call(4, 1, error="timeout"))
    assert read_output_rows(job, "state", "attempt", "calls") == [("pending", 2, 2)]


def test_reviews_match_failed_records_in_either_arrival_order(feed, tmp_path):
    feedback = feed(schema.FEEDBACK_SCHEMA)
    reviews = feed(schema.REVIEWS_SCHEMA)
    job = tracking.review_queue(
        feedback.stream("job"), reviews.stream("job"), str(tmp_path)
    )
    feedback.send(record(1, processing_failed=1))
    reviews.send(make_review(1, 2), make_review(2, 3, urgency=None))
    assert read_output_rows(job, "id", "unusable_reviews") == [(1, 0)]
    feedback.send(record(2, processing_failed=1), record(3, processing_failed=1))
    reviews.send(make_review(3, 1))
    assert read_output_rows(job, "id", "unusable_reviews") == [(3, 1)]


def test_replies_match_messages_in_either_arrival_order(spark, feed, tmp_path):
    queue = feed(schema.MESSAGES_SCHEMA)
    calls = feed(schema.CALLS_SCHEMA)
    existing_df = make_df(spark, [record(9)])
    streams = (queue.stream("job"), calls.stream("job"))
    job = unanswered.unanswered_messages(*streams, existing_df, str(tmp_path))
    queue.send(make_message(1, 1), make_message(3, 3), make_message(9, 9))
    calls.send(call(1, 2))
    assert read_output_rows(job, "id", "calls") == [(1, 0), (3, 0)]
    queue.send(make_message(2, 2), make_message(3, 3))
    calls.send(
        call(2, 1, called_at=parse_ts("2024-01-10 12:10")),
        call(3, 3, called_at=parse_ts("2024-01-10 12:10:00.000001")),
        call(4, 3, error="timeout"),
    )
    crash_after_writing(job)
    assert read_output_rows(job, "id", "calls") == [(3, 1)]

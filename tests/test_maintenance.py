"""Tests for the output and idempotency of corrections, layout optimization, rollups and publishing."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earmark import schema
from earmark.plans import corrections, history, upkeep
from earmark.sources.table import feedback_table
from tests.support import (
    RecordingBackend,
    parse_ts,
    call,
    make_df,
    make_message,
    record,
    reply,
    make_review,
    collect_tuples,
)


@pytest.fixture
def table(spark, tmp_path):
    table = feedback_table(spark, str(tmp_path / "table"))
    flags = {1: 0, 2: 1, 3: 1, 4: None}
    table.append(
        make_df(
            spark, [record(id, processing_failed=flag) for id, flag in flags.items()]
        )
    )
    return table


def list_commit_dirs(table) -> list[Path]:
    return sorted(Path(table.location).glob("[0-9]*"))


def test_only_failed_rows_are_retried(spark, table):
    model = RecordingBackend(spark, [call(id, id) for id in (1, 2, 4)])
    assert corrections.retry_failed(table, model.labeller()) == 1
    commits_before = list_commit_dirs(table)
    assert corrections.retry_failed(table, model.labeller()) == 0
    assert model.asked == [[2, 3], [3]] and list_commit_dirs(table) == commits_before


def test_reviews_are_merged_and_quarantined_once(spark, table):
    rows = [
        make_review(1, 2),
        make_review(2, 2, urgency="low"),
        make_review(3, 2, category="?"),
        make_review(4, 99),
    ]
    reviews_df = make_df(spark, rows, schema.REVIEWS_SCHEMA)
    merged_df = corrections.merge_reviews(reviews_df, table)
    assert dict(collect_tuples(merged_df, "id", "review_id")) == {
        1: None,
        2: 2,
        3: None,
        4: None,
    }
    commits_before = list_commit_dirs(table)
    assert set(collect_tuples(corrections.merge_reviews(reviews_df, table))) == set(
        collect_tuples(merged_df)
    )
    assert list_commit_dirs(table) == commits_before
    quarantined = collect_tuples(
        corrections.rejected_reviews_table(table).read(), "review_id", "reject_reason"
    )
    assert sorted(quarantined) == [(3, "bad_category"), (4, "unknown_id")]


def test_only_new_and_edited_rows_are_relabelled(spark, table):
    rows = [
        make_message(1, 1, text=" text\t1"),
        make_message(2, 2, text="edited"),
        make_message(3, 5),
    ]
    messages_df = make_df(spark, rows, schema.MESSAGES_SCHEMA)
    model = RecordingBackend(spark, [])
    upserted_df = corrections.upsert_edited(messages_df, table, model.labeller())
    actions = [row.action for row in upserted_df.orderBy("id").collect()]
    assert actions == ["kept", "updated", "kept", "kept", "inserted"]
    commits_before = list_commit_dirs(table)
    rerun_df = corrections.upsert_edited(messages_df, table, model.labeller())
    assert set(collect_tuples(rerun_df, "action")) == {("kept",)}
    assert set(collect_tuples(rerun_df.drop("action"))) == set(
        collect_tuples(upserted_df.drop("action"))
    )
    assert model.asked == [[2, 5]] and list_commit_dirs(table) == commits_before


def rows_scanned(df) -> int:
    """Run a shuffle-free query and return the number of rows output by its file scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_optimize_layout_enables_data_skipping(spark, sample_dir, tmp_path):
    table = feedback_table(spark, str(tmp_path))
    table.adopt(f"{sample_dir}/feedback.parquet")
    original_df = table.read()
    upkeep.optimize_layout(table)
    assert table.read().orderBy("id").toArrow() == original_df.orderBy("id").toArrow()
    week_df = table.read_period(parse_ts("2023-06-12"), parse_ts("2023-06-19"))
    total_rows = original_df.count()
    expected_df = original_df.filter(
        "to_date(created_at) BETWEEN '2023-06-12' AND '2023-06-18'"
    )
    assert sorted(collect_tuples(week_df, "id")) == sorted(
        collect_tuples(expected_df, "id")
    )
    assert 0 < rows_scanned(week_df) < 0.1 * total_rows
    assert rows_scanned(table.read().filter("category = 'billing'")) < 0.3 * total_rows
    assert rows_scanned(table.read().filter("urgency = 'high'")) < 0.5 * total_rows


def test_read_period_skips_appends_outside_date_range(spark, table):
    table.append(make_df(spark, [record(5, created_at=parse_ts("2024-01-20"))]))
    assert (
        rows_scanned(table.read_period(parse_ts("2024-01-15"), parse_ts("2024-01-25")))
        == 1
    )


def test_compaction_and_layout_optimization_preserve_review_id(spark, table):
    corrections.merge_reviews(
        make_df(spark, [make_review(7, 2)], schema.REVIEWS_SCHEMA), table
    )
    table.compact()
    upkeep.optimize_layout(table)
    assert collect_tuples(
        table.read(notes=True).dropna(subset="review_id"), "id", "review_id"
    ) == [(2, 7)]


def test_rollup_applies_loads_and_corrections_exactly_once(spark, table, tmp_path):
    rollup = upkeep.rollup_table(spark, str(tmp_path / "rollup"))

    def refresh_totals() -> dict:
        upkeep.refresh_rollup(table, rollup)
        return dict(collect_tuples(rollup.read(), "category", "total"))

    assert refresh_totals() == {"bug": 1}
    # Simulate an in-progress load: the commit directory exists but has no files yet.
    pending_dir = Path(table.location) / "0000000002.append.untagged"
    pending_dir.mkdir()
    assert refresh_totals() == {"bug": 1}
    late_record = record(5, category=None, processed_at=parse_ts("2020-01-01"))
    make_df(spark, [late_record]).write.parquet(str(pending_dir), mode="append")
    corrections.retry_failed(table, RecordingBackend(spark, [call(1, 2)]).labeller())
    assert refresh_totals() == {"bug": 2, None: 1}
    corrections.merge_reviews(
        make_df(spark, [make_review(1, 5, category="other")], schema.REVIEWS_SCHEMA),
        table,
    )
    upkeep.optimize_layout(table)
    edit_df = make_df(
        spark, [make_message(1, 1, text="edited")], schema.MESSAGES_SCHEMA
    )
    corrections.upsert_edited(edit_df, table, RecordingBackend(spark, []).labeller())
    assert refresh_totals() == refresh_totals() == {"bug": 1, "other": 1}
    assert [commit.name.split(".")[1] for commit in list_commit_dirs(rollup)] == [
        "replace",
        "upsert",
        "upsert",
    ]


def test_interrupted_backfill_resumes_and_skips_reviewed_rows(spark, table):
    corrections.merge_reviews(
        make_df(spark, [make_review(1, 2)], schema.REVIEWS_SCHEMA), table
    )
    calls = [call(id, id, reply=reply(urgency="low")) for id in (2, 3, 4)]
    crashing_model = RecordingBackend(spark, calls, crash_after=1)
    model = RecordingBackend(spark, calls)
    with pytest.raises(ConnectionError):
        corrections.relabel(table, crashing_model.labeller(), "v2", parts=2)
    for _ in range(2):
        result = corrections.relabel(table, model.labeller(), "v2").orderBy("id")
    assert crashing_model.asked + model.asked == [[1, 3], [4]]
    unchanged = [("kept", "high", 0), ("reviewed", "high", 0)]
    outcomes = collect_tuples(result, "outcome", "urgency", "processing_failed")
    assert outcomes == unchanged + [("relabelled", "low", 0)] * 2


def test_history_adds_version_only_when_review_changes_labels(spark, table):
    reviews = [
        make_review(1, 1),
        make_review(2, 1, urgency="low", reviewed_at=parse_ts("2020-01-01")),
        make_review(3, 1),
    ]
    history_table = history.history_table(table)
    for batch in (reviews[:1], reviews, reviews):
        result = history.record_history(
            table.read(), make_df(spark, batch, schema.REVIEWS_SCHEMA), history_table
        )
    labelled_at = parse_ts("2024-01-10 01:00")
    reviewed_at = parse_ts("2024-01-12")
    assert collect_tuples(
        result.orderBy("version"), "review_id", "valid_from", "valid_to"
    ) == [
        (None, labelled_at, labelled_at),
        (2, labelled_at, reviewed_at),
        (1, reviewed_at, None),
    ]
    assert len(list_commit_dirs(history_table)) == 2

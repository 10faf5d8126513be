"""Tests for ingestion: model requests, stored rows and quarantine, including reruns and crashes."""

import pytest

from earmark import schema
from earmark.plans import ingest, scheduled
from earmark.plans.ingest import LoadOptions
from earmark.sources.table import Table, feedback_table, queue_table
from tests.support import (
    RecordingBackend,
    parse_ts,
    call,
    make_df,
    make_message,
    record,
    reply,
    collect_tuples,
)

# Synthetic uploads with one example of each outcome.
FILES = {
    "1.csv": "id,source,text,created_at\n"
    "1,web,stored before,not a date\n"
    "2,web,bad date,2024-13-01\n"
    "2, web ,  second   try ,2024-01-02T01:00+01:00\n"
    "x,web,bad id,2024-01-01\n"
    "3,,,2024-01-03\n",
    "2.csv": "text,id,created_at,source\nrepeat,002,2024-01-05,web\nfourth,4,2024-01-04,web\n",
    "3.csv": "id,text\n5,no source or date\n",
}


@pytest.fixture
def uploads(tmp_path):
    (tmp_path / "uploads").mkdir()
    for name, content in FILES.items():
        (tmp_path / "uploads" / name).write_text(content)
    return str(tmp_path / "uploads")


@pytest.fixture
def absent(spark, tmp_path):
    return feedback_table(spark, str(tmp_path / "table"))


@pytest.fixture
def table(spark, absent):
    absent.append(make_df(spark, [record(1, processing_failed=1)]))
    return absent


@pytest.fixture
def model(spark):
    return RecordingBackend(spark, [call(id, id) for id in (1, 2, 4)])


def load_counts(result) -> tuple:
    return (
        result.processed,
        result.failed,
        result.skipped,
        result.rejected,
        result.rejected_files,
    )


def test_csv_ingest_loads_rows_and_is_idempotent(uploads, table, model):
    result = ingest.ingest_csv(uploads, table, model.labeller(max_attempts=3))
    assert load_counts(result) == (2, 1, 2, 2, 1)
    assert model.asked == [[2, 3, 4], [3], [3]]
    assert collect_tuples(result.added.orderBy("id"))[:2] == [
        (
            2,
            " web ",
            "second try",
            parse_ts("2024-01-02"),
            "negative",
            "bug",
            "s",
            "high",
            model.now,
            0,
        ),
        (3, "", "", parse_ts("2024-01-03"), None, None, None, None, None, 1),
    ]

    rerun = ingest.ingest_csv(uploads, table, model.labeller())
    assert load_counts(rerun) == (0, 0, 6, 1, 1) and rerun.added.isEmpty()
    assert len(model.asked) == 3 and table.read().count() == 4
    quarantined_df = ingest.rejected_records(table).read()
    assert sorted(
        collect_tuples(
            quarantined_df, "reject_reason", "row_no", "text", "missing_columns"
        )
    ) == [
        ("bad_created_at", 2, "bad date", None),
        ("bad_id", 4, "bad id", None),
        ("missing_columns", 0, None, "source,created_at"),
    ]


def test_strict_mode_fails_before_any_model_call_or_write(
    uploads, absent, model, tmp_path
):
    with pytest.raises(
        ingest.RejectedInputError, match="3 bad records and 1 bad files"
    ):
        ingest.ingest_csv(uploads, absent, model.labeller(), LoadOptions(strict=True))
    assert not model.asked and not (tmp_path / "table").exists()
    ingest.ingest_csv(
        f"{uploads}/2.csv", absent, model.labeller(), LoadOptions(strict=True)
    )
    assert absent.read().count() == 2


def test_ingest_resumes_from_last_commit_after_crash(
    spark, absent, tmp_path, monkeypatch
):
    csv_rows = "".join(f"{id},web,text,2024-01-01\n" for id in [*range(40), "x"])
    (tmp_path / "big.csv").write_text(f"id,source,text,created_at\n{csv_rows}")
    monkeypatch.setattr(ingest, "ROWS_PER_COMMIT", 25)
    calls = [call(id, id) for id in range(20)]
    with pytest.raises(ConnectionError):
        crashing_model = RecordingBackend(spark, calls, crash_after=1)
        ingest.ingest_csv(str(tmp_path / "big.csv"), absent, crashing_model.labeller())
    stored_ids = {id for (id,) in collect_tuples(absent.read(), "id")}
    assert 0 < len(stored_ids) < 40

    model = RecordingBackend(spark, calls)
    ingest.ingest_csv(str(tmp_path / "big.csv"), absent, model.labeller())
    assert sorted(sum(model.asked, [])) == sorted(set(range(40)) - stored_ids)
    flags = collect_tuples(absent.read().orderBy("id"), "id", "processing_failed")
    assert flags == [(id, int(id >= 20)) for id in range(40)]
    assert ingest.rejected_records(absent).read().count() == 1


def test_seeding_requires_existing_seed_path(uploads, absent, model):
    assert (
        ingest.seed_if_empty(f"{uploads}/missing.csv", absent, model.labeller()) is None
    )
    assert absent.exists() and not model.asked
    assert load_counts(ingest.seed_if_empty(uploads, absent, model.labeller()))[:2] == (
        2,
        1,
    )


def test_failed_rows_prevent_seeding(uploads, table, model):
    assert ingest.seed_if_empty(uploads, table, model.labeller()) is None
    assert table.read().count() == 1 and not model.asked


def test_scheduled_ingest_preserves_watermark_after_crash(
    spark, table, model, monkeypatch
):
    first_cutoff = parse_ts("2024-01-11")
    second_cutoff = parse_ts("2024-01-12")
    early_rows = [
        make_message(9, 2),
        make_message(9, 2),
        make_message(8, None),
        make_message(7, 1),
    ]
    later_rows = [
        make_message(1, 2, received_at=first_cutoff),
        make_message(2, 3, received_at=first_cutoff),
    ]
    messages_df = make_df(
        spark,
        [*early_rows, *later_rows, make_message(3, 4, received_at=second_cutoff)],
        schema.MESSAGES_SCHEMA,
    )
    queue = queue_table(spark, f"{table.location}-queue")
    queue.append(messages_df)
    original_append = Table.append

    def fail_on_run_log_append(self, *args, **kwargs):
        if self.location.endswith("run_log"):
            raise ConnectionError
        return original_append(self, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", fail_on_run_log_append)
        scheduled.ingest_until(first_cutoff, queue, table, model.labeller())
    for cutoff in (first_cutoff, first_cutoff, second_cutoff, first_cutoff):
        scheduled.ingest_until(cutoff, queue, table, model.labeller())
    assert sorted(collect_tuples(scheduled.run_log(table).read())) == [
        (1, first_cutoff, 3, 1, 1, 1, 0, 2),
        (2, second_cutoff, 2, 0, 1, 0, 1, 3),
    ]
    assert model.asked == [[2], [3]]
    quarantined_df = ingest.rejected_messages(table).read()
    assert collect_tuples(quarantined_df, "message_id", "reject_reason") == [
        (8, "bad_id")
    ]


def test_quarantines_files_spark_treats_as_hidden(absent, model, tmp_path):
    (tmp_path / "in" / "deep").mkdir(parents=True)
    for name in ("a.csv", "_export.csv", "deep/_more.csv", "_SUCCESS"):
        (tmp_path / "in" / name).write_text(FILES["2.csv"])
    with pytest.raises(ingest.RejectedInputError, match="2 bad files"):
        ingest.ingest_csv(
            str(tmp_path / "in"), absent, model.labeller(), LoadOptions(strict=True)
        )
    assert (
        ingest.ingest_csv(str(tmp_path / "in"), absent, model.labeller()).rejected_files
        == 2
    )
    assert (
        collect_tuples(ingest.rejected_records(absent).read(), "reject_reason")
        == [("hidden_name",)] * 2
    )


def test_records_reason_for_each_failed_attempt(spark, uploads, table):
    invalid_reply = reply(sentiment=None, issue_summary=7)
    calls = [
        call(1, 2, reply=invalid_reply),
        call(2, 2, 2),
        call(3, 3, 2, error="HTTP 401"),
        call(4, 4),
    ]
    labeller = RecordingBackend(spark, calls).labeller(max_attempts=2)
    assert ingest.ingest_csv(uploads, table, labeller).errors == {
        "no_reply: HTTP 401": 1
    }
    assert ingest.ingest_csv(uploads, table, labeller).errors == {}
    assert sorted(collect_tuples(ingest.failed_attempts(table).read())) == [
        (2, 1, "bad_fields", None, "sentiment,issue_summary"),
        (3, 1, "no_reply", None, None),
        (3, 2, "no_reply", "HTTP 401", None),
    ]

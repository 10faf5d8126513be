"""Tests for prompts, backends and the retry loop. Chat messages and the API key are fake."""

import io
import json
import threading
import uuid
from collections import Counter
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from earmark import schema
from earmark.labelling import extraction, queries
from earmark.labelling.backends import (
    ChatBackend,
    HttpChat,
    LoggingBackend,
    ReplayBackend,
)
from earmark.labelling.extraction import Labeller
from earmark.labelling.prompts import PROMPT_SUFFIX, PROMPT_PREFIX
from earmark.monitoring.calls import token_usage
from earmark.operators import joins
from earmark.session import session_settings
from earmark.sources.scratch import Scratch
from earmark.sources.table import Table
from earmark.statements import load_statement
from tests.support import (
    RecordingBackend,
    call,
    make_df,
    make_message,
    record,
    reply,
    run_sql,
    collect_tuples,
    write_dataset,
)


def test_prompts_include_full_text_and_all_allowed_values(spark, awkward_dir):
    new_rows = run_sql(load_statement("new_queued_feedback"), awkward_dir).to_pylist()
    expected = [
        (row["id"], row["text"], f'{PROMPT_PREFIX}"""{row["text"]}"""{PROMPT_SUFFIX}')
        for row in new_rows
    ]
    assert sorted(collect_tuples(queries.render_prompts(spark, awkward_dir))) == sorted(
        expected
    )
    allowed_values = [value for values in schema.LABELS.values() for value in values]
    assert all(
        word in PROMPT_PREFIX
        for word in [*schema.INSIGHT_COLUMNS, *allowed_values, "200", "JSON"]
    )


def test_inference_sends_each_text_once_and_isolates_row_errors(spark, tmp_path):
    log_path = tmp_path / "calls.log"

    def client(request):
        with log_path.open("a") as file:
            file.write("call\n")
        text = request["messages"][0]["content"]
        if not text:
            raise TimeoutError
        choices = [] if text == "no choices" else [json.dumps(request), "unused"]
        return {"choices": [{"message": {"content": choice}} for choice in choices]}

    texts = [" a\tb ", None, "no choices"]
    messages = [make_message(n, n, text=text) for n, text in enumerate(texts)]
    data_dir = write_dataset(tmp_path, feedback_inbox=messages * 2)
    result = queries.model_inference(
        spark, data_dir, ChatBackend(lambda: client, "some-model")
    )
    success_row, empty_row, no_choices_row = result.orderBy("message_id").collect()
    assert json.loads(success_row.reply) == {
        "model": "some-model",
        "messages": [{"role": "user", "content": " a\tb "}],
        "max_tokens": 300,
        "temperature": 0.2,
    }
    assert (success_row.failed, success_row.error) == (False, None)
    assert (empty_row.reply, empty_row.failed, empty_row.error) == (
        None,
        True,
        "TimeoutError: ",
    )
    assert no_choices_row.failed
    assert result.count() == 3 and log_path.read_text().count("call") == 3


def test_calls_within_a_task_run_concurrently(spark):
    def connect():
        barrier = threading.Barrier(4, timeout=20)
        return lambda request: {
            "choices": [{"message": {"content": str(barrier.wait())}}]
        }

    requests_df = make_df(spark, [("p",)] * 8, "prompt string")
    replies_df = ChatBackend(connect, "m", tasks=1, calls_per_task=4).answer(
        requests_df
    )
    assert sorted(collect_tuples(replies_df)) == [(str(n // 2), None) for n in range(8)]


def test_http_client_posts_json_with_api_key_from_env(monkeypatch):
    monkeypatch.setenv("MODEL_KEY", "made-up-key")

    def echo_request(request, timeout):
        request_info = [
            request.get_method(),
            request.full_url,
            request.get_header("Authorization"),
        ]
        return io.BytesIO(
            json.dumps([*request_info, timeout, json.loads(request.data)]).encode()
        )

    url = "https://model.invalid/chat"
    client = HttpChat(url, "MODEL_KEY", 5, open_url=echo_request)()
    assert client({"a": 1}) == ["POST", url, "Bearer made-up-key", 5, {"a": 1}]


def test_labels_new_feedback_with_chat_backend(spark, tmp_path):
    valid_reply = reply()

    def client(request):
        content = (
            "I cannot say."
            if "hopeless" in request["messages"][0]["content"]
            else valid_reply
        )
        return {"choices": [{"message": {"content": content}}]}

    messages = [
        make_message(1, 1),
        make_message(2, 2),
        make_message(3, 3, text="hopeless"),
    ]
    data_dir = write_dataset(tmp_path, feedback=[record(1)], feedback_inbox=messages)
    labeller = Labeller(ChatBackend(lambda: client, "m"), backoff_seconds=0)
    result = queries.live_model_labels(spark, data_dir, labeller)
    outcomes = collect_tuples(
        result.orderBy("id"), "id", "attempts", "last_verdict", "category"
    )
    assert outcomes == [(2, 1, "valid", "bug"), (3, 3, "bad_json", None)]


def test_call_log_supports_replay_and_token_usage_report(spark, tmp_path):
    valid_reply = reply()

    def client(request):
        if "hopeless" in request["messages"][0]["content"]:
            raise TimeoutError
        usage = {"prompt_tokens": 100, "completion_tokens": 30}
        return {"choices": [{"message": {"content": valid_reply}}], "usage": usage}

    call_log = Table(spark, str(tmp_path), schema.CALLS_SCHEMA)
    df = make_df(
        spark, [(1, "fine"), (2, "fine"), (3, "hopeless")], "id bigint, text string"
    )

    def extract(backend):
        return sorted(
            collect_tuples(
                Labeller(backend, backoff_seconds=0).extract(df, Scratch(spark))
            )
        )

    live_results = extract(LoggingBackend(ChatBackend(lambda: client, "m"), call_log))
    assert live_results == extract(ReplayBackend(call_log.read()))
    calls = call_log.read().orderBy("call_id").collect()
    assert [row.attempt for row in calls] == [1, 1, 1, 2, 3]
    assert len({row.call_id for row in calls}) == 5 and all(
        row.called_at for row in calls
    )
    usage = [row[:5] for row in sorted(collect_tuples(token_usage(call_log.read())))]
    assert usage == [("m", "kept", 2, 200, 60), ("m", "unusable", 3, 0, 0)]


def test_retries_only_unlabelled_rows_with_backoff(spark, monkeypatch):
    delays = []
    monkeypatch.setattr(extraction, "sleep", delays.append)
    calls = [
        call(1, 1),
        call(2, 2, error="timeout"),
        call(3, 2, 2),
        call(4, 3, 3),
        call(5, 4, 4),
    ]
    backend = RecordingBackend(spark, calls)
    df = make_df(spark, [(id, "text") for id in (1, 2, 3, 4)], "id bigint, text string")
    with Scratch(spark) as scratch:
        result = Labeller(backend, backoff_seconds=1.5).extract(df, scratch)
        outcomes = collect_tuples(result.orderBy("id"), "attempts", "last_verdict")
        assert outcomes == [(1, "valid"), (2, "valid"), (3, "valid"), (3, "no_reply")]
        assert backend.asked == [[1, 2, 3, 4], [2, 3, 4], [3, 4]] and delays == [
            1.5,
            3.0,
        ]
        Labeller(backend).extract(df.filter("id = 1"), scratch)
        assert backend.asked[3:] == [[1]] and len(delays) == 2


def test_retries_transient_http_errors_and_reports_auth_errors(spark):
    valid_reply = reply()

    def connect():
        transient_statuses = [429, 503]

        def client(request):
            if "locked" in request["messages"][0]["content"]:
                raise HTTPError("https://model.invalid", 401, "Unauthorized", {}, None)
            if transient_statuses:
                raise HTTPError(
                    "https://model.invalid", transient_statuses.pop(), "", {}, None
                )
            return {"choices": [{"message": {"content": valid_reply}}]}

        return client

    df = make_df(spark, [(1, "fine"), (2, "locked")], "id bigint, text string")
    labeller = Labeller(ChatBackend(connect, "m", busy_waits=(0, 0)), max_attempts=1)
    errors = dict(
        collect_tuples(labeller.extract(df, Scratch(spark)), "id", "last_error")
    )
    assert errors == {1: None, 2: "no_reply: HTTPError: HTTP Error 401: Unauthorized"}


@pytest.mark.parametrize("tasks", [None, 4])
def test_rows_per_task_is_capped_regardless_of_rate_limit(spark, tasks):
    def connect():
        task_id = uuid.uuid4().hex
        return lambda request: {"choices": [{"message": {"content": task_id}}]}

    requests_df = spark.range(120, numPartitions=1).selectExpr("id", "'p' AS prompt")
    replies = (
        ChatBackend(connect, "m", tasks=tasks, rows_per_task=10)
        .answer(requests_df)
        .collect()
    )
    assert sorted(row.id for row in replies) == list(range(120))
    assert max(Counter(row.reply for row in replies).values()) <= 10


def test_task_count_scales_with_input_size(spark):
    single_partition_conf = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    df = spark.range(400_000).withColumn("text", F.lit(""))
    labeller = Labeller(
        ReplayBackend(make_df(spark, [call(1, 7)], schema.CALLS_SCHEMA)), max_attempts=1
    )
    with session_settings(spark, single_partition_conf):
        attempts = labeller.ask(df, Scratch(spark))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1)
    assert attempts.failed == 399_999
    assert all(
        size < 250_000
        for _, size in collect_tuples(attempts.log.groupBy(task_id).count())
    )


def test_replay_returns_only_requested_ids_when_prefilter_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 1)
    calls = [call(n, id, reply=str(id)) for n, id in enumerate([None, *range(1000)])]
    requests_df = make_df(
        spark, [(id, "") for id in [None, *range(500)]], "id int, prompt string"
    )
    replies_df = ReplayBackend(make_df(spark, calls, schema.CALLS_SCHEMA)).answer(
        requests_df, 1
    )
    expected = [(None, None), *((id, str(id)) for id in range(500))]
    assert Counter(collect_tuples(replies_df, "id", "reply")) == Counter(expected)

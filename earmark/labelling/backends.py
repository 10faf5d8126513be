"""Model backends for batch inference over a DataFrame of prompts."""

import json
import math
import os
import random
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Protocol
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from earmark.functions.times import utc
from earmark.operators.joins import prefilter_by_keys
from earmark.sources.scratch import Scratch
from earmark.sources.table import Table

# Takes a chat-completions request body and returns the response body; may raise.
ChatClient = Callable[[dict], dict]

# HTTP status codes that tell the client to back off and retry.
_RETRYABLE_STATUS_CODES = (429, 503)
_MAX_WAIT_SECONDS = 300

_USAGE_FIELD_MAP = {
    "prompt_tokens": "prompt_tokens",
    "completion_tokens": "reply_tokens",
}
_OUTCOME_SCHEMA = pa.schema(
    {
        "reply": pa.string(),
        "error": pa.string(),
        "called_at": pa.timestamp("us"),
        "latency_ms": pa.int32(),
        "prompt_tokens": pa.int32(),
        "reply_tokens": pa.int32(),
    }
)


class Backend(Protocol):
    """Interface for batch inference backends."""

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Return ``requests`` with ``reply`` and ``error`` in place of ``prompt``."""


@dataclass(frozen=True)
class ChatBackend:
    """Sends each prompt to a chat model as one user message and keeps the first choice.

    ``connect`` is called once per task and returns a thread-safe client. Each task handles at
    most about ``rows_per_task`` prompts, which bounds the work lost if it fails. If set,
    ``tasks`` caps the number of concurrent tasks, so at most ``tasks * calls_per_task`` calls
    are in flight; use it to stay within a rate limit.

    HTTP 429 and 503 responses are retried with the backoff delays in ``busy_waits`` (seconds),
    or after ``Retry-After`` if that is longer. Any other exception is recorded in that row's
    ``error`` and affects no other row. A ``connect`` failure is a configuration error and fails
    the job.
    """

    connect: Callable[[], ChatClient]
    model: str
    max_tokens: int = 300
    temperature: float = 0.2
    tasks: int | None = None
    calls_per_task: int = 8
    rows_per_task: int = 10_000
    busy_waits: tuple[float, ...] = (1, 2, 4, 8, 16, 32)

    def answer(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        """Return the replies. Recomputing them may repeat the calls, so stage them before reuse."""
        return self.call(requests).select(
            *requests.drop("prompt").columns, "reply", "error"
        )

    def call(self, requests: DataFrame) -> DataFrame:
        """Like :meth:`answer`, but also return each call's start time, latency and token usage."""
        spark = requests.sparkSession
        required_tasks = math.ceil(requests.count() / self.rows_per_task)
        num_tasks = self.tasks or max(
            required_tasks, spark.sparkContext.defaultParallelism
        )
        if required_tasks <= num_tasks:
            return self._call_in_tasks(requests, num_tasks)
        num_waves = math.ceil(required_tasks / num_tasks)
        scratch = Scratch(spark)
        partitioned = requests.repartition(num_waves).withColumn(
            "_wave", F.spark_partition_id()
        )
        partitioned = scratch.stage(partitioned)
        for wave in range(num_waves):
            replies = self._call_in_tasks(
                partitioned.where(F.col("_wave") == wave).drop("_wave"), num_tasks
            )
            replies.write.parquet(scratch.child("answers"), mode="append")
        return spark.read.parquet(scratch.child("answers"))

    def _call_in_tasks(self, requests: DataFrame, num_tasks: int) -> DataFrame:
        outcome_schema = from_arrow_schema(_OUTCOME_SCHEMA, prefer_timestamp_ntz=True)
        result_schema = StructType([*requests.drop("prompt").schema, *outcome_schema])
        return requests.repartition(num_tasks).mapInArrow(
            self._call_batches, result_schema
        )

    def _call_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        send_prompt = partial(self._ask, self.connect())
        with ThreadPoolExecutor(self.calls_per_task) as pool:
            for batch in batches:
                outcomes = list(pool.map(send_prompt, batch["prompt"].to_pylist()))
                passthrough = batch.drop_columns(["prompt"])
                columns = (
                    passthrough.columns
                    + pa.RecordBatch.from_pylist(outcomes, _OUTCOME_SCHEMA).columns
                )
                yield pa.record_batch(
                    columns, passthrough.schema.names + _OUTCOME_SCHEMA.names
                )

    def _ask(self, client: ChatClient, prompt: str) -> dict:
        request = {
            "model": self.model,
            "messages": [{"role": "user", "content": prompt}],
            "max_tokens": self.max_tokens,
            "temperature": self.temperature,
        }
        called_at, start_time = utc(), time.monotonic()
        try:
            outcome = _parse_response(self._send_patiently(client, request))
        except Exception as error:
            outcome = {
                "error": f"{type(error).__name__}: {error}".encode(errors="replace")
            }
        latency_ms = int((time.monotonic() - start_time) * 1000)
        return outcome | {"called_at": called_at, "latency_ms": latency_ms}

    def _send_patiently(self, client: ChatClient, request: dict) -> dict:
        for delay in self.busy_waits:
            try:
                return client(request)
            except HTTPError as error:
                if error.code not in _RETRYABLE_STATUS_CODES:
                    raise
                retry_after = (error.headers or {}).get("Retry-After", "")
                delay = (
                    max(delay, int(retry_after)) if retry_after.isdecimal() else delay
                )
                # Add jitter so that clients do not all retry at the same time.
                time.sleep(min(delay, _MAX_WAIT_SECONDS) * random.uniform(1, 1.5))
        return client(request)


@dataclass(frozen=True)
class LoggingBackend:
    """Wraps a chat backend and appends every call to ``log``, a ``schema.CALLS_SCHEMA`` table.

    The log is read by :class:`ReplayBackend` and the reports in ``earmark.monitoring``.
    """

    backend: ChatBackend
    log: Table

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Eagerly execute and log the calls, then return the replies from the log."""
        next_id = self.log.read().agg(F.zeroifnull(F.max("call_id")) + 1).scalar()
        metadata_columns = {
            "call_id": next_id + F.monotonically_increasing_id(),
            "feedback_id": F.col("id"),
            "attempt": F.lit(attempt),
            "model_name": F.lit(self.backend.model),
        }
        calls = self.backend.call(requests.select("id", "prompt")).withColumns(
            metadata_columns
        )
        return ReplayBackend(self.log.append(calls)).answer(requests, attempt)


@dataclass(frozen=True)
class HttpChat:
    """Client factory (``connect``) for any HTTP service with a chat-completions endpoint.

    The API key is read on each executor from the environment variable ``key_variable``,
    so that it never appears in a query plan or an event log.
    """

    url: str
    key_variable: str | None = None
    timeout_seconds: float = 60.0
    open_url: Callable = urllib.request.urlopen

    def __call__(self) -> ChatClient:
        api_key = os.environ[self.key_variable] if self.key_variable else None

        def post(body: dict) -> dict:
            request = urllib.request.Request(self.url, json.dumps(body).encode())
            request.add_header("Content-Type", "application/json")
            if api_key:
                request.add_unredirected_header("Authorization", f"Bearer {api_key}")
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                return json.load(response)

        return post


@dataclass(frozen=True)
class ReplayBackend:
    """Replays replies from a call log, to rebuild a table without paying for inference again.

    Each request gets the logged call with the lowest ``call_id`` for its ``id`` and attempt,
    or a null reply if there is no match.
    """

    calls: DataFrame

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Look up requests in the log by their unique ids; the prompts are never rendered."""
        requests = requests.drop("prompt").select("id", F.struct("*").alias("request"))
        logged_calls = (
            self.calls.where(F.col("attempt") == attempt)
            .selectExpr(
                "feedback_id AS id", "call_id", "struct(reply, error) AS answer"
            )
            .dropna(subset="id")
        )
        request_ids = requests.select(
            F.col("id").try_cast(logged_calls.schema["id"].dataType)
        )
        return (
            requests.unionByName(
                prefilter_by_keys(logged_calls, request_ids, "id"),
                allowMissingColumns=True,
            )
            .groupBy("id")
            .agg(
                F.first("request", ignorenulls=True).alias("request"),
                F.min_by("answer", "call_id").alias("answer"),
            )
            .where(F.col("request").isNotNull())
            .select("request.*", "answer.*")
        )


def _parse_response(response: dict) -> dict:
    """Extract the first choice and any reported token counts from a response."""
    usage = response.get("usage") or {}
    token_counts = {
        name: usage[key]
        for key, name in _USAGE_FIELD_MAP.items()
        if isinstance(usage.get(key), int)
    }
    return token_counts | {
        "reply": response["choices"][0]["message"]["content"].encode(errors="replace")
    }

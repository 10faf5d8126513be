"""Extract an insight for each row, with retries, and build the feedback records to store."""

import itertools
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.times import timestamp_literal
from earmark.labelling.backends import Backend
from earmark.labelling.prompts import build_prompt
from earmark.labelling.replies import is_valid, validate_replies
from earmark.operators.rows import observe_counts, first_per_key
from earmark.schema import INSIGHT_COLUMNS
from earmark.session import limit_task_size
from earmark.sources.scratch import Scratch, stage

MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class AttemptResults:
    """The log of all labelling attempts for a batch, and the number of rows that still failed.

    ``log`` has ``id, attempt, verdict, error, invalid_fields``, the insight, and ``is_last``.
    """

    log: DataFrame
    failed: int

    def outcomes(self) -> DataFrame:
        """Return each id's ``attempts``, ``last_verdict``, and its ``last_error`` or insight."""
        error_message = F.concat_ws(
            ": ", "verdict", F.coalesce("error", "invalid_fields")
        )
        return self.log.filter("is_last").select(
            "id",
            F.col("attempt").alias("attempts"),
            F.col("verdict").alias("last_verdict"),
            F.when(~is_valid(), error_message).alias("last_error"),
            *INSIGHT_COLUMNS,
        )

    def failures(self) -> DataFrame:
        """Return all failed attempts, including those followed by a successful retry."""
        return self.log.filter(~is_valid()).withColumnRenamed(
            "error", "transport_error"
        )


@dataclass(frozen=True)
class Labeller:
    """Labels rows using a model backend and a retry policy.

    After attempt *n* it waits ``backoff_seconds * n`` before retrying. ``run_time``
    is stored as ``processed_at`` and defaults to the time of each write.
    """

    backend: Backend
    max_attempts: int = MAX_ATTEMPTS
    backoff_seconds: float = 1.0
    run_time: datetime | None = None

    def ask(self, rows: DataFrame, scratch: Scratch) -> AttemptResults:
        """Request an insight for the ``text`` of each unique ``id``, up to ``max_attempts`` times.

        Each attempt is one Spark job over the rows that still lack a valid reply. Its outcome
        is staged, without the texts, so neither reading the result nor losing an executor
        afterwards repeats a call. ``rows`` is counted, and then read for each attempt.
        """
        pending = texts = rows.select("id", "text")
        attempt_logs, row_count = [], rows.count()
        for attempt in itertools.count(1):
            results, observation = observe_counts(
                self._attempt(pending, attempt), failed=~is_valid()
            )
            with limit_task_size(results.sparkSession, row_count):
                attempt_logs.append(results := scratch.stage(results))
            failed_count = observation.get["failed"]
            if attempt >= self.max_attempts or not failed_count:
                return AttemptResults(
                    reduce(DataFrame.union, attempt_logs), failed_count
                )
            pending = _join_texts(results.filter(~is_valid()).select("id"), texts)
            sleep(self.backoff_seconds * attempt)

    def extract(self, rows: DataFrame, scratch: Scratch) -> DataFrame:
        """Add the :meth:`AttemptResults.outcomes` columns to rows with ``id`` and ``text``."""
        return rows.join(self.ask(rows, scratch).outcomes(), "id")

    def label(self, rows: DataFrame, scratch: Scratch) -> DataFrame:
        """Convert cleaned input rows to feedback records, flagged as processed or failed."""
        return self.records(rows, self.ask(rows, scratch))

    def records(self, rows: DataFrame, attempts: AttemptResults) -> DataFrame:
        """Build feedback records by joining ``rows`` to the final outcomes of ``attempts``."""
        insights = attempts.outcomes().select("id", *INSIGHT_COLUMNS)
        return assemble_records(rows.join(insights, "id"), self.run_time)

    def _attempt(self, rows: DataFrame, attempt: int) -> DataFrame:
        requests = rows.select("id", build_prompt("text").alias("prompt"))
        return validate_replies(self.backend.answer(requests, attempt)).select(
            "id",
            F.lit(attempt).alias("attempt"),
            "verdict",
            "error",
            "invalid_fields",
            *INSIGHT_COLUMNS,
            (is_valid() | F.lit(attempt >= self.max_attempts)).alias("is_last"),
        )


def assemble_records(
    extracted: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Set ``processed_at`` on rows that have an insight, and flag the others as failed."""
    is_failed = F.col("sentiment").isNull()
    return extracted.withColumns(
        {
            "processed_at": F.when(~is_failed, timestamp_literal(run_time)),
            "processing_failed": is_failed.cast("int"),
        }
    )


def run_inference(requests: DataFrame, backend: Backend) -> DataFrame:
    """Send each ``prompt`` once and return the raw result as ``reply``, ``error`` and ``failed``.

    The result is staged, so reading it again makes no further calls.
    """
    return stage(backend.answer(requests, 1)).withColumn(
        "failed", F.col("error").isNotNull()
    )


def _join_texts(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Left join texts on a unique key, so Spark prunes the join if the backend ignores prompts."""
    return ids.join(
        first_per_key(texts.join(ids, "id", "left_semi"), "id", "id"), "id", "left"
    )

"""Streaming jobs that track the model retry and manual review status of each feedback id.

Both jobs hold one fixed-size aggregate per id, which does not depend on arrival order, and
upsert only the ids that a batch changed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.labels import is_failed
from earmark.labelling.call_log import ATTEMPTS, first_value_for_attempt
from earmark.labelling.replies import is_valid, validate_replies
from earmark.labelling.reviews import is_valid_review
from earmark.sources.table import Table
from earmark.streaming.job import StreamJob

_REVIEW_QUEUE_SCHEMA = "id bigint, text string, source string, unusable_reviews bigint"


def retry_tracker(calls: DataFrame, location: str) -> StreamJob:
    """Track each id's retry ``state`` from a stream of model calls.

    The state is ``labelled`` with the ``attempt`` that succeeded, ``pending`` with the attempt
    to send next, or ``given_up``.
    """

    def find_first_attempt(predicate) -> Column:
        return F.coalesce(
            *(F.when(predicate(F.col(f"valid_{n}")), n) for n in ATTEMPTS)
        )

    successful_attempt = find_first_attempt(lambda valid: valid)
    next_attempt = find_first_attempt(F.isnull)
    state = (
        F.when(successful_attempt.isNotNull(), "labelled")
        .when(next_attempt.isNotNull(), "pending")
        .otherwise("given_up")
    )
    states = (
        validate_replies(calls)
        .groupBy("feedback_id")
        .agg(
            *(
                first_value_for_attempt(n, is_valid()).alias(f"valid_{n}")
                for n in ATTEMPTS
            ),
            F.count("*").alias("calls"),
            F.max("called_at").alias("last_called_at"),
        )
        .select(
            "feedback_id",
            state.alias("state"),
            F.coalesce(successful_attempt, next_attempt).alias("attempt"),
            "calls",
            "last_called_at",
        )
    )
    table = Table(calls.sparkSession, location, states.schema.toDDL(), ("feedback_id",))
    return StreamJob("retries", states, "update", table.upsert, table)


def review_queue(feedback: DataFrame, reviews: DataFrame, location: str) -> StreamJob:
    """Maintain the queue of failed rows with no valid review yet. Both inputs are streams."""
    failures = feedback.filter(is_failed()).select(
        "id", F.struct("text", "source").alias("failure")
    )
    review_validity = reviews.select(
        F.col("feedback_id").alias("id"), is_valid_review().alias("usable")
    )
    entries = (
        failures.unionByName(review_validity, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("failure").alias("failure"),
            F.count_if(~F.col("usable")).alias("unusable_reviews"),
            F.bool_or("usable").alias("reviewed"),
        )
        .filter(F.col("failure").isNotNull())
        .select("id", "failure.*", "unusable_reviews", "reviewed")
    )
    table = Table(feedback.sparkSession, location, _REVIEW_QUEUE_SCHEMA, ("id",))

    def upsert_batch(batch: DataFrame) -> None:
        table.upsert(batch, remove=F.col("reviewed"))

    return StreamJob("queue", entries, "update", upsert_batch, table)

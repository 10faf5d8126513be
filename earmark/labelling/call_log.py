"""Reconstruct retry outcomes from a call log in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.labelling.extraction import MAX_ATTEMPTS
from earmark.labelling.replies import is_valid, validate_replies
from earmark.operators.rows import repartition_if_small
from earmark.schema import INSIGHT_COLUMNS

ATTEMPTS = range(1, MAX_ATTEMPTS + 1)


def validate_calls(calls: DataFrame) -> DataFrame:
    """Add a validation verdict and the insight, if valid, to each logged call."""
    return validate_replies(repartition_if_small(calls, "call_id"))


def first_value_for_attempt(attempt: int, value: Column | str) -> Column:
    """Aggregate to the ``value`` of the attempt's call with the lowest ``call_id``, or null."""
    return F.min_by(value, F.when(F.col("attempt") == attempt, F.col("call_id")))


def get_accepted_calls(validated_calls: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the accepted call of each ``feedback_id`` that has one.

    ``validated_calls`` is a call log with verdicts. The first valid reply within the attempt
    limit is accepted, regardless of later calls.
    """
    valid_call = F.when(is_valid(), F.struct(*columns))
    return (
        validated_calls.filter(F.col("attempt").between(1, MAX_ATTEMPTS))
        .groupBy("feedback_id")
        .agg(
            F.coalesce(
                *(first_value_for_attempt(attempt, valid_call) for attempt in ATTEMPTS)
            ).alias("kept")
        )
        .filter(F.col("kept").isNotNull())
        .select("feedback_id", "kept.*")
    )


def get_logged_insights(calls: DataFrame) -> DataFrame:
    """Return ``id``, ``model_name`` and the insight columns for each id with an accepted call."""
    accepted_calls = get_accepted_calls(
        validate_calls(calls), "model_name", *INSIGHT_COLUMNS
    )
    return accepted_calls.withColumnRenamed("feedback_id", "id")

"""Feedback that arrives as typed messages on a queue with at-least-once delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.text import clean_text
from earmark.operators.joins import filter_new_rows
from earmark.operators.rows import first_per_key


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``; redelivered messages are exact duplicates."""
    return messages.dropDuplicates(["message_id"])


def reject_reason() -> Column:
    """Return the reason a message fails validation, or null if it is valid."""
    return F.when(F.col("id").isNull(), "bad_id").when(
        F.col("created_at").isNull(), "bad_created_at"
    )


def to_input_rows(messages: DataFrame) -> DataFrame:
    """Select the four input columns, cleaning the text and replacing null strings."""
    return messages.select(
        "id",
        F.coalesce("source", F.lit("")).alias("source"),
        clean_text("text").alias("text"),
        "created_at",
    )


def earliest_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the earliest valid message for each feedback id."""
    return first_per_key(messages.filter(reject_reason().isNull()), "id", "message_id")


def new_feedback(messages: DataFrame, existing_feedback: DataFrame) -> DataFrame:
    """Return one input row per id not in ``existing_feedback``, from its earliest valid message."""
    return to_input_rows(
        filter_new_rows(earliest_valid_messages(messages), existing_feedback)
    )

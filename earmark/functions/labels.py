"""Predicates on the labels and the processing flag of a feedback row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from earmark.schema import INSIGHT_COLUMNS, LABELS, MAX_SUMMARY_LENGTH


def is_processed() -> Column:
    """Return whether the row has been labelled. A null flag is neither processed nor failed."""
    return F.col("processing_failed") == 0


def is_failed() -> Column:
    """Return whether the row failed every labelling attempt and needs manual review."""
    return F.col("processing_failed") == 1


def is_negative() -> Column:
    """Return whether the sentiment is negative; ``mixed`` does not count."""
    return F.col("sentiment") == "negative"


def is_urgent() -> Column:
    """Return whether the urgency is high."""
    return F.col("urgency") == "high"


def insight_error_conditions() -> dict[str, Column]:
    """Map each validation error of the four insight columns to a null-safe condition."""
    valid_conditions = {
        f"bad_{field}": F.col(field).isin(*values) for field, values in LABELS.items()
    }
    valid_conditions["bad_summary"] = F.length("issue_summary") <= MAX_SUMMARY_LENGTH
    return {
        name: ~condition.eqNullSafe(True)
        for name, condition in valid_conditions.items()
    }


def first_insight_error() -> Column:
    """Return the name of the insight's first validation error, or null if it is valid."""
    return F.coalesce(
        *(
            F.when(condition, name)
            for name, condition in insight_error_conditions().items()
        )
    )


def invalid_fields() -> Column:
    """Return the names of missing or invalid insight columns, comma-separated in schema order."""
    errors = insight_error_conditions()
    conditions = {
        name: errors.get(f"bad_{name}", errors["bad_summary"])
        for name in INSIGHT_COLUMNS
    }
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )

"""Manual reviews, validated against the same insight schema as model output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.labels import first_insight_error
from earmark.operators.rows import last_per_key
from earmark.schema import INSIGHT_COLUMNS


def is_valid_review() -> Column:
    """Return whether the review's four fields form a valid insight."""
    return first_insight_error().isNull()


def get_latest_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest valid review per feedback ``id``, breaking ties by highest ``review_id``."""
    valid_reviews = reviews.filter(is_valid_review()).select(
        F.col("feedback_id").alias("id"), "review_id", "reviewed_at", *INSIGHT_COLUMNS
    )
    return last_per_key(valid_reviews, "id", F.struct("reviewed_at", "review_id"))

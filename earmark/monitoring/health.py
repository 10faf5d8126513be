"""Table health reports: schema violations, failure rates and the review backlog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earmark.functions.labels import insight_error_conditions, is_failed, is_processed
from earmark.functions.text import clean_text
from earmark.functions.times import day_of, week_of
from earmark.labelling.reviews import is_valid_review
from earmark.operators.rows import explode_matches
from earmark.schema import INSIGHT_COLUMNS


def audit_table(feedback: DataFrame) -> DataFrame:
    """Validate stored rows against the record schema and return one ``(id, rule)`` per violation."""
    processed_at = F.col("processed_at")
    has_insight = F.coalesce(*INSIGHT_COLUMNS).isNotNull() | processed_at.isNotNull()
    rules = {
        "bad_flag": ~(is_processed() | is_failed()).eqNullSafe(True),
        "unclean_text": clean_text("text") != F.col("text"),
        **{
            name: is_processed() & condition
            for name, condition in insight_error_conditions().items()
        },
        "no_processed_at": is_processed() & processed_at.isNull(),
        "failed_with_insight": is_failed() & has_insight,
    }
    return explode_matches(feedback, "rule", rules).select("id", "rule")


def failure_rate_by_source(feedback: DataFrame) -> DataFrame:
    """Compute the weekly rate of failed feedback, which the reports exclude, for each source."""
    processed_count = F.count_if(is_processed())
    failed_count = F.count_if(is_failed())
    return feedback.groupBy("source", week_of("created_at").alias("week")).agg(
        processed_count.alias("processed"),
        failed_count.alias("failed"),
        (F.count("*") - processed_count - failed_count).alias("unflagged"),
        F.try_divide(failed_count, processed_count + failed_count).alias(
            "failure_rate"
        ),
    )


def review_backlog(feedback: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count the failed rows opened, closed and still waiting in the review queue each day.

    A row is closed by its first valid review, but no earlier than the day it was opened.
    """
    first_reviews = (
        reviews.filter(is_valid_review())
        .groupBy(F.col("feedback_id").alias("id"))
        .agg(day_of(F.min("reviewed_at")).alias("reviewed"))
    )
    opened_date = day_of("created_at")
    closed_date = F.when(
        F.col("reviewed").isNotNull(), F.greatest(opened_date, "reviewed")
    )
    return (
        feedback.filter(is_failed())
        .join(first_reviews, "id", "left")
        .select(F.posexplode(F.array(opened_date, closed_date)).alias("leaves", "day"))
        .dropna(subset="day")
        .groupBy("day")
        .agg(
            F.sum(1 - F.col("leaves")).alias("opened"), F.sum("leaves").alias("closed")
        )
        .withColumn(
            "waiting",
            F.sum(F.col("opened") - F.col("closed")).over(Window.orderBy("day")),
        )
    )

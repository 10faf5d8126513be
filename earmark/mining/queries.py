"""Text mining queries over the feedback table in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from earmark.mining import issues, neighbours, sketches, threads, words
from earmark.sources.dataset import Dataset
from earmark.sources.scratch import Scratch

SEARCHES = ("route planner freezes", "charged cancelled", "battery")


def recurring_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues reported more than once, with their recurrence counts."""
    return issues.recurring_issues(Dataset(spark, data_dir).feedback)


def emerging_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 10 issues by week-over-week growth."""
    return issues.emerging_issues(Dataset(spark, data_dir).feedback)


def issue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each issue to a group of similarly worded issues."""
    return issues.issue_groups(Dataset(spark, data_dir).feedback)


def approx_distinct_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct issue counts per day and week."""
    sketch_table = sketches.sketch_table(spark, Scratch(spark).child("issue_sketches"))
    sketch_table.replace(
        sketches.build_daily_issue_sketches(Dataset(spark, data_dir).feedback)
    )
    return sketches.estimate_distinct_issues(sketch_table.read())


def approx_frequent_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which issues account for at least 0.2% of all reports, using bounded memory."""
    return sketches.estimate_frequent_issues(Dataset(spark, data_dir).feedback)


def feedback_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches for each query in ``SEARCHES``."""
    return words.search(Dataset(spark, data_dir).feedback, SEARCHES)


def complaint_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 words most associated with negative feedback in each category."""
    return words.complaint_keywords(Dataset(spark, data_dir).feedback)


def followup_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickets that reference one another into threads."""
    return threads.followup_threads(Dataset(spark, data_dir).feedback)


def similar_labelled_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed row to a similar row that is already labelled."""
    return neighbours.similar_labelled_feedback(Dataset(spark, data_dir).feedback)

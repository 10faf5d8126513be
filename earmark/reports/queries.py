"""Report queries over the feedback table of a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions import times
from earmark.functions.labels import is_processed
from earmark.reports import shifts
from earmark.schema import SENTIMENTS
from earmark.sources.dataset import SNAPSHOT_TIME, Dataset

LOOK_BACK_DAYS = (1, 7, 30)
ISSUE_REQUESTS = {}


def processed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully processed records that the reports are based on."""
    return Dataset(spark, data_dir).feedback.filter(is_processed())


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting week and day for each row."""
    return Dataset(spark, data_dir).feedback.select(
        "id",
        times.week_of("created_at").alias("week"),
        times.day_of("created_at").alias("day"),
    )


def source_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly negative ratio, adjusted for changes in the source mix."""
    return shifts.source_adjusted_trend(Dataset(spark, data_dir).feedback)


def sentiment_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each source's history at the change points in its negative ratio."""
    return shifts.sentiment_change_points(Dataset(spark, data_dir).feedback)


def age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of each row in days, to one decimal place."""
    age = times.age_days(F.col("created_at"), times.timestamp_literal(SNAPSHOT_TIME))
    return Dataset(spark, data_dir).feedback.select("id", age.alias("age_days"))

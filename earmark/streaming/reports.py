"""The standard reports, updated incrementally from a stream of feedback rows.

The state is a running count per category, day or week, so it stays small without a
watermark, and an arbitrarily late row still updates its period. The final transformation
of the matching batch report turns that state into the published table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from earmark.reports.categories import weekly_category_counts, weekly_winners
from earmark.reports.sentiment import daily_sentiment, with_moving_average
from earmark.reports.summary import category_tallies, summarize
from earmark.sources.table import Table
from earmark.streaming.job import StreamJob

# Rows are partially aggregated before the shuffle, so a few state stores handle any volume.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": 4}


def live_summary(feedback: DataFrame, location: str) -> StreamJob:
    """Publish the overall summary at ``location`` after every batch."""
    return _build_report_job(category_tallies(feedback), summarize, location)


def live_sentiment_trend(feedback: DataFrame, location: str) -> StreamJob:
    """Maintain the daily negative ratio and its moving average at ``location``."""
    return _build_report_job(daily_sentiment(feedback), with_moving_average, location)


def live_top_categories(feedback: DataFrame, location: str) -> StreamJob:
    """Maintain each week's top category at ``location``."""
    return _build_report_job(weekly_category_counts(feedback), weekly_winners, location)


def _build_report_job(
    counts: DataFrame, build_report: Callable[[DataFrame], DataFrame], location: str
) -> StreamJob:
    table = Table(counts.sparkSession, location, build_report(counts).schema.toDDL())

    def publish(all_counts: DataFrame) -> None:
        table.replace(build_report(all_counts))

    return StreamJob(
        "report", counts, "complete", publish, table, _SMALL_STATE_SETTINGS
    )

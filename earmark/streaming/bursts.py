"""Alerts on repeated high-urgency feedback in one source and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.labels import is_processed, is_urgent
from earmark.functions.times import day_of
from earmark.operators.joins import semi_join
from earmark.operators.periods import sessionize
from earmark.sources.scratch import Scratch
from earmark.sources.table import Table
from earmark.streaming.job import StreamJob

_GROUP_KEY = ("source", "category")


def urgent_bursts(feedback: DataFrame, location: str, min_rows: int = 2) -> StreamJob:
    """Maintain one alert per burst of urgent rows, sessionized with a 24-hour gap.

    Rows from the same calendar day always share a burst, so the state holds one entry per group
    and day regardless of volume. Each micro-batch recomputes the alerts of the affected groups
    from their daily aggregates. A session window would require a watermark; this approach lets
    arbitrarily late rows extend a burst or merge two bursts.
    """
    daily_stats = (
        feedback.filter(is_processed() & is_urgent())
        .dropna(subset="category")
        .groupBy(*_GROUP_KEY, day_of("created_at").alias("day"))
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("urgent_count"),
            F.min("id").alias("first_id"),
        )
    )
    alerts = Table(
        feedback.sparkSession,
        location,
        daily_stats.drop("day").schema.toDDL(),
        _GROUP_KEY,
    )
    daily_table = alerts.companion(
        "days", daily_stats.schema.toDDL(), (*_GROUP_KEY, "day")
    )

    def process_batch(batch_df: DataFrame) -> None:
        with Scratch(alerts.spark) as scratch:
            batch_df = scratch.stage(batch_df)
            daily_table.upsert(batch_df)
            bursts = _merge_days_into_bursts(
                semi_join(daily_table.read(), batch_df, _GROUP_KEY)
            )
            alerts.upsert(bursts.filter(F.col("urgent_count") >= min_rows))

    return StreamJob("bursts", daily_stats, "update", process_batch, alerts)


def _merge_days_into_bursts(daily_stats: DataFrame) -> DataFrame:
    return (
        sessionize(daily_stats, _GROUP_KEY, "started_at", "ended_at", "24 HOURS")
        .groupBy(*_GROUP_KEY, "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("urgent_count").alias("urgent_count"),
            F.min("first_id").alias("first_id"),
        )
    )

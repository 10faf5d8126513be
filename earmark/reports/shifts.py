"""Distinguish sustained sentiment shifts from noise and from changes in the source mix."""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earmark.functions.labels import is_negative, is_processed
from earmark.functions.times import week_of
from earmark.reports.sentiment import daily_sentiment
from earmark.sources.scratch import stage


def source_adjusted_trend(feedback: DataFrame, iterations: int = 10) -> DataFrame:
    """Return the weekly negative ratio, both raw and adjusted for the source mix.

    Fits "week level + source effect" by backfitting: each iteration estimates the levels given
    the effects, then the effects given the levels. The table is scanned once; all iterations
    reuse the same counts per source and week, partitioned by source.
    """
    total = F.col("total")
    negative = F.col("negative")
    weekly_counts = stage(
        feedback.filter(is_processed())
        .groupBy("source", week_of("created_at").alias("week"))
        .agg(F.count("*").alias("total"), F.count_if(is_negative()).alias("negative"))
    ).repartition("source")
    by_source = Window.partitionBy("source")
    level = F.sum(negative - total * F.col("effect")) / F.sum(total)
    effect = F.sum(negative - total * F.col("level")).over(by_source) / F.sum(
        total
    ).over(by_source)
    fitted = weekly_counts.withColumn("effect", F.lit(0.0))
    for _ in range(iterations - 1):
        # Safe to broadcast: one row per week is only about 500,000 rows for 10,000 years.
        levels = F.broadcast(fitted.groupBy("week").agg(level.alias("level")))
        fitted = weekly_counts.join(levels, "week").withColumn("effect", effect)
    return fitted.groupBy("week").agg(
        F.sum(total).alias("total"),
        (F.sum(negative) / F.sum(total)).alias("negative_ratio"),
        level.alias("adjusted_ratio"),
    )


def sentiment_change_points(
    feedback: DataFrame, min_days: int = 7, min_gain: int = 2
) -> DataFrame:
    """Split each source's history into segments with a stable negative ratio.

    Uses binary segmentation: a segment is split at the point that most reduces the squared error,
    provided the reduction exceeds ``min_gain`` and each side has at least ``min_days`` days with
    data. Each source is first aggregated to daily counts, so the date range bounds a series' size.
    """

    @F.arrow_udf("array<int>")
    def assign_segments(totals: pa.Array, negatives: pa.Array) -> pa.Array:
        series = zip(totals.to_pylist(), negatives.to_pylist())
        starts = [
            list(_segment_series(*counts, min_days, min_gain)) for counts in series
        ]
        return pa.array(starts, pa.list_(pa.int32()))

    daily_counts = F.sort_array(
        F.collect_list(F.struct("day", "total", "negative_count"))
    )
    return (
        daily_sentiment(feedback, "source")
        .groupBy("source")
        .agg(daily_counts.alias("days"))
        .withColumn("period", assign_segments("days.total", "days.negative_count"))
        .select("source", F.inline(F.arrays_zip("days", "period")))
        .groupBy("source", "period")
        .agg(
            F.min("days.day").alias("first_day"),
            F.max("days.day").alias("last_day"),
            F.sum("days.total").alias("total"),
            F.sum("days.negative_count").alias("negative_count"),
        )
        .drop("period")
    )


def _segment_series(
    totals: list[int], negatives: list[int], min_days: int, min_gain: int
) -> Iterator[int]:
    """Yield the start index of the segment that each day in the series belongs to."""
    n, k = (list(accumulate(counts, initial=0)) for counts in (totals, negatives))
    pending_segments = [(0, len(totals))]
    while pending_segments:
        start, end = pending_segments.pop()
        # Compare gains as integer fractions so that floating-point error cannot break ties.
        best_split = None
        best_gain = min_gain * (n[end] - n[start])
        best_denominator = 1
        for split in range(start + min_days, end - min_days + 1):
            n_left = n[split] - n[start]
            n_right = n[end] - n[split]
            gain = ((k[split] - k[start]) * n_right - (k[end] - k[split]) * n_left) ** 2
            if gain * best_denominator > best_gain * n_left * n_right:
                best_split = split
                best_gain = gain
                best_denominator = n_left * n_right
        if best_split is None:
            yield from [start] * (end - start)
        else:
            pending_segments += [(best_split, end), (start, best_split)]

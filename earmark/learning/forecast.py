"""Forecast daily feedback volume per source.

Most sources have too little volume to show weekly seasonality, so the forecast is top-down:
each day's total multiplied by each source's recent share. Medians make the total robust to
incidents and outages, and days with volume spikes are down-weighted when computing shares.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earmark.functions.numbers import total
from earmark.functions.times import day_of, timestamp_literal
from earmark.operators.joins import lookup
from earmark.sources.scratch import stage

RECENT_DAYS = 28
SHARE_HALF_LIFE_DAYS = 42


def forecast_volume(feedback: DataFrame, start: date, horizon: int = 7) -> DataFrame:
    """Return ``(source, day, forecast, baseline)`` for ``horizon`` days from ``start``.

    The forecast is fitted on all rows created before ``start``. Only sources active in the last
    ``RECENT_DAYS`` are included, and ``baseline`` is their unweighted daily mean over that period.
    """
    row_count = F.col("rows")
    age_days = F.datediff(F.lit(start), "day")
    history = stage(_count_daily_volume(feedback, date.min, start))
    daily_totals = _estimate_daily_totals(history, start, horizon)
    spike_damping = F.least(F.try_divide(F.col("expected") + 1, row_count), F.lit(1.0))
    weight = F.pow(0.5, age_days / SHARE_HALF_LIFE_DAYS) * spike_damping**2
    weights = daily_totals.filter(age_days > 0).select(
        "day",
        F.try_divide(
            weight, F.sum(weight * row_count).over(Window.partitionBy())
        ).alias("weight"),
    )
    future_totals = daily_totals.filter(age_days <= 0).agg(
        F.collect_list(F.struct("day", "expected"))
    )
    return (
        lookup(history, stage(weights), "day", by="source")
        .groupBy("source")
        .agg(
            F.sum(F.col("weight") * row_count).alias("share"),
            (total(F.when(age_days <= RECENT_DAYS, row_count)) / RECENT_DAYS).alias(
                "baseline"
            ),
        )
        .filter(F.col("baseline") > 0)
        .withColumn("ahead", future_totals.scalar())
        .select("source", "share", "baseline", F.inline("ahead"))
        .select(
            "source",
            "day",
            (F.col("share") * F.col("expected")).alias("forecast"),
            "baseline",
        )
    )


def backtest(feedback: DataFrame, start: date, horizon: int = 7) -> DataFrame:
    """Return the forecast as of ``start``, joined with the ``actual`` counts."""
    actual = _count_daily_volume(feedback, start, start + timedelta(horizon))
    return (
        forecast_volume(feedback, start, horizon)
        .join(actual, ["source", "day"], "left")
        .select(
            "source",
            "day",
            "forecast",
            F.zeroifnull("rows").alias("actual"),
            "baseline",
        )
    )


def _count_daily_volume(feedback: DataFrame, start: date, end: date) -> DataFrame:
    start_ts, end_ts = (
        timestamp_literal(datetime.combine(day, time())) for day in (start, end)
    )
    return (
        feedback.filter(
            (F.col("created_at") >= start_ts) & (F.col("created_at") < end_ts)
        )
        .groupBy("source", day_of("created_at").alias("day"))
        .agg(F.count("*").alias("rows"))
    )


def _estimate_daily_totals(history: DataFrame, start: date, horizon: int) -> DataFrame:
    """Estimate each past and future day's total as its weekday median, scaled to the recent level."""
    first_day = F.least(F.min("day"), F.lit(start))
    last_day = F.lit(start + timedelta(horizon - 1))
    date_spine = history.agg(F.explode(F.sequence(first_day, last_day)).alias("day"))
    date_spine = date_spine.withColumn("rows", F.when(F.col("day") < start, 0))
    is_recent = F.datediff(F.lit(start), "day") <= RECENT_DAYS
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.dayofweek("day"))
    median = F.median("rows")
    level = F.median(F.when(is_recent, F.try_divide("rows", "usual"))).over(
        global_window
    )
    return (
        date_spine.unionByName(history.drop("source"))
        .groupBy("day")
        .agg(F.sum("rows").alias("rows"))
        # Drop days before the first row: they predate the table and are not zero-volume days.
        .withColumn("seen", F.sum("rows").over(Window.orderBy("day")))
        .filter("seen > 0")
        .withColumn(
            "usual", F.coalesce(median.over(weekday_window), median.over(global_window))
        )
        .withColumn("expected", F.col("usual") * F.coalesce(level, F.lit(1.0)))
    )

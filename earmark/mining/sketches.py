"""Approximate issue counts using fixed-size, mergeable sketches."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earmark.functions.times import day_of
from earmark.mining.issues import with_issue
from earmark.sources.table import Table

# 2**14 registers: about 8 kB per day and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def sketch_table(spark: SparkSession, location: str) -> Table:
    """Return the table that stores the output of :func:`build_daily_issue_sketches`."""
    return Table(spark, location, "day date, reports bigint, sketch binary", ("day",))


def build_daily_issue_sketches(feedback: DataFrame) -> DataFrame:
    """Compute the exact report count and a HyperLogLog sketch of issues for each day."""
    return (
        with_issue(feedback)
        .groupBy(day_of("created_at").alias("day"))
        .agg(
            F.count("*").alias("reports"),
            F.hll_sketch_agg("issue", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_issues(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct issue count for each day and its trailing 7-day window."""
    rolling_window = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return sketches.select(
        "day",
        "reports",
        F.hll_sketch_estimate("sketch").alias("issues_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)).alias(
            "issues_7day"
        ),
    )


def estimate_distinct_issues_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated number of distinct ``issues`` in an inclusive date range."""
    sketches_in_range = sketches.filter(F.col("day").between(start_date, end_date))
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("issues")
    )


def estimate_frequent_issues(
    feedback: DataFrame, support: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find the issues that make up at least ``support`` of all reports, using bounded memory.

    Issues with a frequency below ``support - error`` are never returned, and counts are off by at
    most ``error`` of the total. A frequent-items sketch of *m* entries has an error bound of 3.5 / *m*.
    """
    sketch_size = math.ceil(3.5 / error)
    k = math.ceil(1 / (support - error))
    top_k = F.call_function(
        "approx_top_k", "issue", F.lit(k), F.lit(max(sketch_size, k))
    )
    min_reports = F.col("total_reports") * F.lit(support).cast("decimal(12,11)")
    return (
        with_issue(feedback)
        .agg(top_k.alias("top"), F.count("*").alias("total_reports"))
        .select(F.inline("top").alias("issue", "estimated_reports"), "total_reports")
        .filter(F.col("estimated_reports") >= min_reports)
    )

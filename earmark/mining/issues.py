"""Aggregate extracted issues: summaries normalised for case, punctuation and whitespace."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earmark.functions.labels import is_processed, is_urgent
from earmark.functions.numbers import floor_div
from earmark.functions.text import has_words, issue_of
from earmark.functions.times import day_of, week_of
from earmark.operators.joins import lookup
from earmark.operators.periods import previous_week_count
from earmark.operators.rows import repartition_if_small, top_per_group
from earmark.operators.set_groups import similarity_groups
from earmark.sources.scratch import Scratch


def with_issue(feedback: DataFrame) -> DataFrame:
    """Filter to processed rows whose summary contains words, and add the ``issue`` column."""
    reports = feedback.filter(is_processed() & has_words("issue_summary"))
    return repartition_if_small(reports).withColumn("issue", issue_of("issue_summary"))


def recurring_issues(feedback: DataFrame, gap_days: int = 30) -> DataFrame:
    """Return report, source and recurrence counts for issues reported at least twice.

    ``comebacks`` counts recurrences after a gap of more than ``gap_days``. Such a gap cannot fit
    inside a period of that length, so only each period's first and last reports are compared.
    """
    period = floor_div(F.unix_date(day_of("created_at")), F.lit(gap_days))
    # Grouping sets aggregate by period and by source (rows with a null period) in a single scan.
    issue_stats = (
        with_issue(feedback)
        .withColumn("period", period)
        .groupingSets(
            [("issue", "period"), ("issue", "source")], "issue", "period", "source"
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_urgent()).alias("urgent"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
    )
    is_period = F.col("period").isNotNull()
    period_window = Window.partitionBy("issue", "source").orderBy("period")
    return (
        issue_stats.withColumn(
            "silence", F.col("first") - F.lag("last").over(period_window)
        )
        .groupBy("issue")
        .agg(
            F.sum(F.when(is_period, F.col("rows"))).alias("reports"),
            F.count_if(~is_period).alias("sources"),
            F.sum(F.when(is_period, F.col("urgent"))).alias("high_urgency_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            F.count_if(F.col("silence") > F.make_dt_interval(F.lit(gap_days))).alias(
                "comebacks"
            ),
        )
        .filter(F.col("reports") >= 2)
    )


def emerging_issues(feedback: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` issues by week-over-week growth in report count."""
    growth = F.col("reports") - F.col("previous_reports")
    growing_issues = (
        with_issue(feedback)
        .groupBy(week_of("created_at").alias("week"), "issue")
        .agg(F.count("*").alias("reports"))
        .withColumn("previous_reports", previous_week_count("reports", "issue"))
        .filter(growth > 0)
    )
    ranked = top_per_group(
        growing_issues, ["week"], [growth.desc(), "issue"], top_n, "rank_in_week"
    )
    return ranked.select("week", "rank_in_week", "issue", "reports", "previous_reports")


def issue_groups(
    feedback: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Cluster issues into connected components by word-set similarity of at least ``threshold``.

    Returns one row per issue, with its group's lexicographically first issue, number of distinct
    issues and total report count.
    """
    scratch = Scratch(feedback.sparkSession)
    issues = scratch.stage(
        with_issue(feedback)
        .groupBy("issue")
        .agg(F.count("*").alias("reports"))
        .withColumn("words", F.sort_array(F.array_distinct(F.split("issue", " "))))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = issues.join(similarity_groups(issues, threshold), "node", "left").select(
        "issue", "reports", F.coalesce("component", "node").alias("group")
    )
    groups = members.groupBy("group").agg(
        F.min("issue").alias("group_issue"),
        F.count("*").alias("group_size"),
        F.sum("reports").alias("group_reports"),
    )
    return lookup(members, scratch.stage(groups), "group", by="issue").drop(
        "group", "reports"
    )

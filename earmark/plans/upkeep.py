"""Table maintenance for read performance: file layout optimization and a daily rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.functions.labels import is_negative, is_processed, is_urgent
from earmark.functions.numbers import total
from earmark.functions.times import day_of, month_of, week_of
from earmark.operators.joins import semi_join
from earmark.reports.categories import weekly_winners
from earmark.reports.sentiment import with_moving_average
from earmark.schema import CATEGORIES
from earmark.sources.scratch import Scratch
from earmark.sources.table import Table

ROWS_PER_FILE = 5_000_000

_ROLLUP_KEY = ("day", "source", "category")
_ROLLUP_COUNTS = ("total", "negative_count", "high_urgency_count")
_ROLLUP_SCHEMA = (
    "day date, source string, category string, total bigint, negative_count bigint, "
    "high_urgency_count bigint, version bigint"
)


def optimize_layout(table: Table, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite the table in a single commit, with a layout optimized for data skipping.

    Each month is partitioned by known category and urgent flag, and sorted by urgency and
    time. ``Table.read_period`` can then prune other months and days, and Parquet statistics
    let a plain filter on ``category`` or ``urgency`` skip non-matching files.
    """
    partition_cols = {
        "known_category": F.when(
            F.col("category").isin(*CATEGORIES), F.col("category")
        ),
        "urgent": is_urgent().eqNullSafe(True),
    }
    table.compact(partition_cols, ("category", "urgency"), rows_per_file)


def control_totals(feedback: DataFrame) -> DataFrame:
    """Return totals by month, category and urgency to detect rows a rewrite lost or duplicated."""
    return feedback.groupBy(
        month_of("created_at").alias("month"), "category", "urgency"
    ).agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(F.length("text")).alias("text_chars"),
    )


def rollup_table(spark: SparkSession, location: str) -> Table:
    """Return the rollup table of processed feedback counts by day, source and category.

    ``version`` is the feedback table version at which the row's counts last changed.
    """
    return Table(spark, location, _ROLLUP_SCHEMA, _ROLLUP_KEY)


def refresh_rollup(table: Table, rollup: Table) -> None:
    """Incrementally refresh the rollup to match the current feedback table.

    New row versions are added to the counts and old ones subtracted, so late-arriving rows and
    corrections update past days. The checkpoint is a table version, not a timestamp, and is
    committed atomically with the counts. A full rebuild happens only on the first run, or if
    the table's changes since the checkpoint are no longer available.
    """
    version = table.version()
    checkpoint = rollup.last_tag()
    if checkpoint == str(version):
        return
    changes = table.changes(int(checkpoint), version) if checkpoint else None
    version_col = F.lit(version).cast("long").alias("version")
    if changes is None:
        counts = _daily_counts(table.read(version).withColumn("sign", F.lit(1)))
        rollup.replace(counts.select("*", version_col), tag=str(version))
        return
    has_delta = F.greatest(*(F.col(name) != 0 for name in _ROLLUP_COUNTS))
    with Scratch(rollup.spark) as scratch:
        deltas = scratch.stage(_daily_counts(changes).filter(has_delta))
        merged = (
            deltas.unionByName(
                semi_join(rollup.read(), deltas, _ROLLUP_KEY).drop("version")
            )
            .groupBy(*_ROLLUP_KEY)
            .agg(*(F.sum(name).alias(name) for name in _ROLLUP_COUNTS), version_col)
        )
        rollup.upsert(merged, remove=F.col("total") == 0, tag=str(version))


def reports_from_rollup(rollup: DataFrame) -> dict[str, DataFrame]:
    """Return the weekly top category and sentiment trend without scanning the feedback table."""
    weekly = rollup.groupBy(week_of("day").alias("week"), "category").agg(
        F.sum("total").alias("category_count")
    )
    daily = rollup.groupBy("day").agg(
        F.sum("total").alias("total"), F.sum("negative_count").alias("negative_count")
    )
    return {
        "top_category_by_week": weekly_winners(weekly).orderBy("week"),
        "sentiment_trend": with_moving_average(daily).orderBy("day"),
    }


def _daily_counts(changes: DataFrame) -> DataFrame:
    sign = F.col("sign")
    return (
        changes.filter(is_processed())
        .groupBy(day_of("created_at").alias("day"), "source", "category")
        .agg(
            total(sign).alias("total"),
            total(F.when(is_negative(), sign)).alias("negative_count"),
            total(F.when(is_urgent(), sign)).alias("high_urgency_count"),
        )
    )

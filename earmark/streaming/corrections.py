"""Streaming reports that reflect every write to the feedback table, including corrections.

A file stream delivers new rows but cannot retract rows it has already counted. These reports
are therefore built from stored counts per day and category, which each trigger updates with the
rows inserted and deleted since the previous one. Counts and reports are tagged with the table
version, so a trigger replayed after a crash completes the update without double counting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.labels import is_processed, is_urgent
from earmark.functions.times import day_of
from earmark.operators.joins import semi_join
from earmark.plans.upkeep import reports_from_rollup
from earmark.reports.summary import summarize
from earmark.schema import SENTIMENTS
from earmark.sources.table import Table
from earmark.streaming.job import StreamJob

_COUNT_COLUMNS = ("total_reviews", *SENTIMENTS, "high_urgency_count")
_COUNTS_SCHEMA = ", ".join(
    ["day date", "category string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
)


class CorrectedReports:
    """Maintains ``summary``, ``sentiment_trend`` and ``top_category_by_week`` under ``location``."""

    def __init__(self, feedback: Table, location: str):
        self._feedback = feedback
        self._counts = Table(feedback.spark, location, _COUNTS_SCHEMA)
        summary_input = self._counts.read().withColumn("first_id", F.lit(0))
        reports = {
            "summary": summarize(summary_input),
            **_build_trend_reports(self._counts.read()),
        }
        self.tables = {
            name: self._counts.companion(name, df.schema.toNullable().toDDL())
            for name, df in reports.items()
        }

    def job(self) -> StreamJob:
        """Build a streaming job that calls :meth:`refresh` on every trigger."""
        rate_stream = self._feedback.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return StreamJob(
            "corrections", rate_stream, "append", lambda _: self.refresh(), self._counts
        )

    def refresh(self) -> None:
        """Update the reports to the current table version. No rows are read if it is unchanged."""
        version = self._feedback.version()
        tag = str(version)
        if self._counts.last_tag() != tag:
            self._counts.replace(self._counts_at(version), tag)
        stale_reports = [
            name for name, table in self.tables.items() if table.last_tag() != tag
        ]
        if stale_reports:
            reports = {
                "summary": self._summary(version),
                **_build_trend_reports(self._counts.read()),
            }
            for name in stale_reports:
                self.tables[name].replace(reports[name], tag)

    def _counts_at(self, version: int) -> DataFrame:
        last_version = self._counts.last_tag()
        changes = (
            self._feedback.changes(int(last_version), version) if last_version else None
        )
        if changes is None:
            deltas = _count_deltas(
                self._feedback.read(version).withColumn("sign", F.lit(1))
            )
        else:
            deltas = _count_deltas(changes).unionByName(self._counts.read())
        return _sum_counts(deltas, "day", "category").filter("total_reviews > 0")

    def _summary(self, version: int) -> DataFrame:
        """Build the summary report from the stored counts.

        A tie for the top category is broken by minimum id. The counts do not store it, so in
        that case it is read from the feedback table.
        """
        totals = _sum_counts(self._counts.read(), "category")
        top_two = (
            totals.select("total_reviews").orderBy(F.desc("total_reviews")).take(2)
        )
        if len(top_two) < 2 or top_two[0] != top_two[1]:
            return summarize(totals.withColumn("first_id", F.lit(0)))
        tied_categories = totals.filter(
            F.col("total_reviews") == top_two[0].total_reviews
        )
        tied_rows = semi_join(
            self._feedback.read(version).filter(is_processed()),
            tied_categories,
            ("category",),
        )
        first_ids = tied_rows.groupBy(F.col("category").alias("tied")).agg(
            F.min("id").alias("first_id")
        )
        return summarize(
            totals.join(first_ids, F.col("category").eqNullSafe(F.col("tied")), "left")
        )


def _count_deltas(changes: DataFrame) -> DataFrame:
    """Return each processed row's signed contribution to each count."""
    conditions = (
        F.lit(True),
        *(F.col("sentiment") == name for name in SENTIMENTS),
        is_urgent(),
    )
    deltas = (F.when(condition, F.col("sign")).otherwise(0) for condition in conditions)
    delta_columns = (delta.alias(name) for name, delta in zip(_COUNT_COLUMNS, deltas))
    day = day_of("created_at").alias("day")
    return changes.filter(is_processed()).select(day, "category", *delta_columns)


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _build_trend_reports(counts: DataFrame) -> dict[str, DataFrame]:
    renames = {"total_reviews": "total", "negative": "negative_count"}
    return reports_from_rollup(counts.withColumnsRenamed(renames))

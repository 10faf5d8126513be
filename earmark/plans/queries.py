"""Batch jobs run against a dataset directory, replaying its call log in place of the model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from earmark.labelling.call_log import get_logged_insights
from earmark.labelling.queries import build_replay_labeller
from earmark.operators.rows import union_with_label
from earmark.plans import corrections, history, ingest, scheduled, upkeep
from earmark.sources.dataset import SNAPSHOT_TIME, Dataset
from earmark.sources.scratch import Scratch, stage
from earmark.sources.uploads import parse_file_id

SCHEDULE = (datetime(2024, 1, 15), datetime(2024, 1, 25), datetime.max)

_REPORT_COLUMNS = (
    "report id week day source text issue_summary category urgency sentiment created_at age_days "
    "category_count total negative_count negative_ratio negative_ratio_3day_avg"
).split()


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into the feedback table and return the added rows."""
    data = Dataset(spark, data_dir)
    result = ingest.ingest_csv(
        data.upload_folder(), data.working_table(), build_replay_labeller(data)
    )
    return result.added


def ingest_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads and return each failed attempt with its row's ``processing_failed`` flag."""
    data = Dataset(spark, data_dir)
    table = data.working_table()
    result = ingest.ingest_csv(data.upload_folder(), table, build_replay_labeller(data))
    failure_flags = result.added.select("id", "processing_failed")
    return ingest.failed_attempts(table).read().join(failure_flags, "id")


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load of the uploads halfway, resume it, and return the full table."""
    data = Dataset(spark, data_dir)
    folder = data.upload_folder()
    table = data.working_table()
    labeller = build_replay_labeller(data)
    ingest.ingest_csv(
        folder, table, labeller, ingest.LoadOptions(parts=2, stop_after=1)
    )
    ingest.ingest_csv(folder, table, labeller)
    return table.read()


def scheduled_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the queue in three scheduled runs and return the run log."""
    data = Dataset(spark, data_dir)
    queue, table = data.queue(), data.working_table()
    for cutoff in SCHEDULE:
        scheduled.ingest_until(cutoff, queue, table, build_replay_labeller(data))
    return scheduled.run_log(table).read().drop("cutoff")


def retry_failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the failed rows and return the full table."""
    data = Dataset(spark, data_dir)
    table = data.working_table()
    corrections.retry_failed(table, build_replay_labeller(data))
    return table.read()


def merge_manual_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the manual reviews and return the full table with each row's applied ``review_id``."""
    data = Dataset(spark, data_dir)
    return corrections.merge_reviews(data.reviews, data.working_table())


def ignored_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return re-sent messages that differ from the stored row, flagging the changed fields."""
    data = Dataset(spark, data_dir)
    return corrections.find_ignored_edits(data.messages, data.feedback)


def upsert_edited_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the queue messages and return the full table with each row's ``action``."""
    data = Dataset(spark, data_dir)
    return corrections.upsert_edited(
        data.messages, data.working_table(), build_replay_labeller(data)
    )


def table_relayout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimize the table layout for data skipping and return control totals from the new files."""
    table = Dataset(spark, data_dir).working_table()
    upkeep.optimize_layout(table)
    return upkeep.control_totals(table.read())


def rollup_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the daily rollup, refreshed after retries, reviews and edits in turn."""
    data = Dataset(spark, data_dir)
    table = data.working_table()
    labeller = build_replay_labeller(data)
    rollup = upkeep.rollup_table(spark, Scratch(spark).child("rollup"))
    jobs = {
        "retry": lambda: corrections.retry_failed(table, labeller),
        "review": lambda: corrections.merge_reviews(data.reviews, table),
        "edit": lambda: corrections.upsert_edited(data.messages, table, labeller),
    }
    upkeep.refresh_rollup(table, rollup)
    snapshots = {}
    for name, run_job in jobs.items():
        run_job()
        upkeep.refresh_rollup(table, rollup)
        snapshots[name] = rollup.read().drop("version")
    return union_with_label(snapshots, "stage")


def relabel_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reviews, relabel with a newer model, and return the table with each row's outcome."""
    data = Dataset(spark, data_dir)
    table = data.working_table()
    corrections.merge_reviews(data.reviews, table)
    return corrections.relabel(
        table, build_replay_labeller(data, data.backfill_calls), "newer-model"
    )


def insight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's insight versions, from the model and reviews, with validity intervals."""
    data = Dataset(spark, data_dir)
    history_table = history.history_table(data.working_table())
    return history.record_history(data.feedback, data.reviews, history_table)

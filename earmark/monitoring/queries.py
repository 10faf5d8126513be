"""Entry points that run the monitoring reports on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from earmark.monitoring import calls, health, labels
from earmark.sources.dataset import Dataset


def reply_faults_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of transport, JSON and schema errors for each model."""
    return calls.reply_faults_by_day(Dataset(spark, data_dir).calls)


def retry_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes and cumulative success rate for each of the three attempts."""
    return calls.retry_funnel(Dataset(spark, data_dir).calls)


def model_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's token usage and latency for accepted and discarded calls."""
    return calls.token_usage(Dataset(spark, data_dir).calls)


def model_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model service outage periods and the number of feedback rows affected."""
    return calls.outage_periods(Dataset(spark, data_dir).calls)


def peak_calls_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent calls per model and hour."""
    return calls.peak_calls_in_flight(Dataset(spark, data_dir).calls)


def label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of duplicate texts that the model labelled inconsistently."""
    return labels.label_consistency(Dataset(spark, data_dir).feedback)


def relabel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's label transitions when stored feedback is relabelled."""
    dataset = Dataset(spark, data_dir)
    return labels.relabel_drift(dataset.feedback, dataset.calls)


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall of the stored labels, measured against manual spot checks."""
    dataset = Dataset(spark, data_dir)
    return labels.review_agreement(dataset.feedback, dataset.reviews)


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25 labelled rows per category and urgency for manual review."""
    return labels.spot_check_sample(Dataset(spark, data_dir).feedback)


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row id and rule for each record schema violation in the stored table."""
    return health.audit_table(Dataset(spark, data_dir).feedback)


def failure_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly extraction failure rate for each source."""
    return health.failure_rate_by_source(Dataset(spark, data_dir).feedback)


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily size of the manual review queue."""
    dataset = Dataset(spark, data_dir)
    return health.review_backlog(dataset.feedback, dataset.reviews)

"""Source and sink queries over a dataset directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.operators.joins import filter_new_rows
from earmark.operators.rows import observe_counts
from earmark.schema import INPUT_COLUMNS
from earmark.sources.dataset import Dataset
from earmark.sources.messages import deduplicate_messages, earliest_valid_messages
from earmark.sources.scratch import Scratch
from earmark.sources.table import feedback_table
from earmark.sources.uploads import parse_file_id

log = logging.getLogger(__name__)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty feedback table, append the stored rows to it and read it back."""
    table = feedback_table(spark, Scratch(spark).child("feedback"))
    table.create()
    table.append(Dataset(spark, data_dir).feedback)
    return table.read()


def skip_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queued messages whose feedback id is not yet in the feedback table."""
    dataset = Dataset(spark, data_dir)
    message_keys = dataset.messages.select("message_id", "id").dropna()
    new_messages = filter_new_rows(message_keys, dataset.feedback, by="message_id")
    return deduplicate_messages(new_messages).select("message_id", "id")


def first_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid message per feedback id, which is the one a load would ingest."""
    earliest_messages = earliest_valid_messages(Dataset(spark, data_dir).messages)
    return earliest_messages.select("message_id", *INPUT_COLUMNS)

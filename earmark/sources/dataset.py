"""Access to a dataset: a directory containing a snapshot of the Parquet tables.

Each package's ``queries`` module runs the library's jobs against a dataset. The dataset is
read-only; jobs that modify a table use a scratch table initialized from it.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from earmark import schema
from earmark.sources.scratch import Scratch
from earmark.sources.table import Table, feedback_table, queue_table
from earmark.sources.uploads import unpack_uploads

# Dataset queries use this fixed timestamp as "now" so that their results are reproducible.
SNAPSHOT_TIME = datetime(2024, 2, 1)


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    @property
    def feedback(self) -> DataFrame:
        """The stored, labelled feedback."""
        return self._read("feedback", schema.FEEDBACK_SCHEMA)

    @property
    def uploads(self) -> DataFrame:
        """CSV files waiting to be loaded, one per row."""
        return self._read("feedback_files", schema.UPLOADS_SCHEMA)

    @property
    def messages(self) -> DataFrame:
        """Feedback from a queue with at-least-once delivery."""
        return self._read("feedback_inbox", schema.MESSAGES_SCHEMA)

    @property
    def calls(self) -> DataFrame:
        """The log of raw model calls."""
        return self._read("model_replies", schema.CALLS_SCHEMA)

    @property
    def reviews(self) -> DataFrame:
        """Insights entered manually by reviewers."""
        return self._read("manual_reviews", schema.REVIEWS_SCHEMA)

    @property
    def backfill_calls(self) -> DataFrame:
        """The log of calls made to backfill the stored feedback with a newer model."""
        return self._read("backfill_replies", schema.CALLS_SCHEMA)

    @property
    def erasure_requests(self) -> DataFrame:
        """Requests to delete feedback."""
        return self._read("erasure_requests", schema.ERASURE_REQUESTS_SCHEMA)

    def queue(self) -> Table:
        """Create a scratch table over the messages without copying them."""
        queue = queue_table(self.spark, Scratch(self.spark).child("queue"))
        queue.adopt(self._path("feedback_inbox"))
        return queue

    def working_table(self) -> Table:
        """Create a writable scratch table over the stored feedback without copying it."""
        table = feedback_table(self.spark, Scratch(self.spark).child("feedback"))
        table.adopt(self._path("feedback"))
        return table

    def upload_folder(self) -> str:
        """Write the uploads to a scratch directory as CSV files and return its path."""
        upload_dir = Scratch(self.spark).path
        unpack_uploads(self.uploads, upload_dir)
        return upload_dir

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema_ddl: str) -> DataFrame:
        return self.spark.read.schema(schema_ddl).parquet(self._path(table_name))

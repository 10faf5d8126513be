"""Streaming ingestion from a queue or a landing folder.

Each micro-batch goes through the batch loader. Ids are deduplicated against the target table, so
these jobs are stateless, need no watermark and accept arbitrarily late feedback.
"""

from pyspark.sql import DataFrame

from earmark.labelling.extraction import Labeller
from earmark.plans.ingest import load_messages, load_scan
from earmark.session import FILE_LISTING_SETTINGS
from earmark.sources.csv_files import read_text, scan_text, with_hidden_files
from earmark.sources.scratch import Scratch
from earmark.sources.table import Table
from earmark.streaming.job import StreamJob


def ingest_queue(messages: DataFrame, table: Table, labeller: Labeller) -> StreamJob:
    """Store each new id from a stream of queue messages exactly once."""

    def load_batch(batch: DataFrame) -> None:
        load_messages(batch, table, labeller)

    return StreamJob("queue", messages, "append", load_batch, table)


def ingest_folder(path: str, table: Table, labeller: Labeller) -> StreamJob:
    """Load each CSV file that lands in the folder ``path``. Files must be added atomically."""

    def load_batch(batch: DataFrame) -> None:
        with Scratch(table.spark) as scratch:
            load_scan(
                with_hidden_files(scan_text(batch, scratch), path), table, labeller
            )

    text_stream = read_text(table.spark, path, streaming=True)
    return StreamJob(
        "folder", text_stream, "append", load_batch, table, FILE_LISTING_SETTINGS
    )

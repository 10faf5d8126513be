"""Spark session configuration tuned for Earmark's jobs.

The library gives the same results on any session; these settings only affect speed and memory.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Cap listing parallelism, or a file stream starts one task per new file just to get its size.
FILE_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"
}

SETTINGS = FILE_LISTING_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because streams with one state row per id outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK = 200_000


def build_session(
    name: str = "earmark", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the session; ``settings`` extend and override ``SETTINGS``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def limit_task_size(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Limit task size within a ``with`` block by scaling the partition count to ``row_count``.

    Spark sizes tasks by compressed bytes. For highly compressible data such as replies and word
    lists, this produces partitions that are too large to sort or hold in memory.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        "spark.sql.shuffle.partitions": max(
            num_partitions, math.ceil(row_count / ROWS_PER_TASK)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.files.maxPartitionBytes": "16m",
        # A Parquet row group cannot be split, so staged files have to be small themselves.
        "spark.sql.files.maxRecordsPerFile": ROWS_PER_TASK,
    }
    return session_settings(spark, settings)

"""Distributed row numbering for groups too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.sources.scratch import stage


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` column, ordered by ``order`` within each group.

    ``row_number`` would sort a whole group, or the whole DataFrame, in one task. Instead, rows
    are range-partitioned on the group and order columns, so a large group spans many partitions.
    Each partition numbers its own rows, and the window runs only over partition row counts.

    ``order`` should be unique within a group, and the ``group`` columns should be non-null.
    """
    partitioned = stage(
        df.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*group).orderBy("_slice")
    ) - F.col("_rows")
    offsets = (
        partitioned.groupBy(*group, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_slot").alias("_first"))
        .select(
            *group, "_slice", (preceding_rows + 1 - F.col("_first")).alias("_shift")
        )
    )
    position = (F.col("_slot") + F.col("_shift")).alias("position")
    return partitioned.join(offsets, [*group, "_slice"]).select(*df.columns, position)

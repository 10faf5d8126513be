"""Window functions over calendar periods.

Inputs have one row per group and hour, day or week. The rows a task has to sort are therefore
bounded by the number of periods, regardless of the group's data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_week_count(count_col: str, *group_cols: str) -> Column:
    """Return the group's ``count_col`` for the week before this row's ``week``, or 0 if missing."""
    window = Window.partitionBy(*group_cols).orderBy("week")
    is_consecutive = F.lag("week").over(window) == F.col("week") - F.expr(
        "INTERVAL 7 DAYS"
    )
    return F.when(is_consecutive, F.lag(count_col).over(window)).otherwise(0)


def sessionize(
    periods: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: str,
) -> DataFrame:
    """Add a 0-based session id, ``run``, that increments whenever a gap exceeds ``max_gap``.

    A gap is measured from one period's ``end_col`` to the next period's ``start_col``. ``max_gap``
    is an SQL interval such as ``24 HOURS``.
    """
    window = Window.partitionBy(*group_cols).orderBy(start_col)
    gap = F.col(start_col) - F.lag(end_col).over(window)
    return periods.withColumn("run", gap > F.expr(f"INTERVAL {max_gap}")).withColumn(
        "run", F.count_if("run").over(window)
    )

"""Helpers for selecting rows within groups and controlling where per-row work is evaluated."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

_SPLIT_BYTES = 128 * 2**20


def first_per_key(rows: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key.

    Uses an aggregate instead of a window, so each task shuffles one row per key even under skew.
    """
    return _select_per_key(rows, key, F.min_by, order_by)


def last_per_key(rows: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key."""
    return _select_per_key(rows, key, F.max_by, order_by)


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit inside each task before the shuffle, for any ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def explode_matches(
    rows: DataFrame, col_name: str, conditions: Mapping[str | int, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's key in ``col_name``."""
    keys = F.array(*(F.when(condition, key) for key, condition in conditions.items()))
    return rows.withColumn(col_name, F.explode(keys)).filter(
        F.col(col_name).isNotNull()
    )


def observe_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an observation that counts the rows matching each condition.

    The counts are available once the returned DataFrame has been written.
    """
    observation = Observation()
    return (
        rows.observe(
            observation,
            *(F.count_if(cond).alias(name) for name, cond in conditions.items())
        ),
        observation,
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs`` by name, with each one's key in ``label_col`` and null in missing columns."""
    labelled_dfs = (
        rows.select(F.lit(key).alias(label_col), "*") for key, rows in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def with_column_once(rows: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    After ``withColumn``, Spark inlines the expression into every filter that references
    the column. It does not push those filters down through a generator.
    """
    return rows.withColumn(col_name, F.explode(F.array(expr)))


def repartition_if_small(rows: DataFrame, key: str = "id") -> DataFrame:
    """Repartition a small input across all cores by its unique ``key``, before expensive parsing.

    A Parquet row group cannot be split, so a few files would keep only a few cores busy.
    An input with at least one full split per core is returned unchanged, without a shuffle.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, key)
        if estimated_bytes(rows) < cores * _SPLIT_BYTES
        else rows
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, from file sizes, without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _select_per_key(
    rows: DataFrame, key: str, agg_func, order_by: Column | str
) -> DataFrame:
    non_key_cols = F.struct(*(name for name in rows.columns if name != key))
    selected = rows.groupBy(key).agg(agg_func(non_key_cols, order_by).alias("_row"))
    return selected.select(key, "_row.*").select(*rows.columns)

"""On-request erasure of feedback from the main table, its companion tables and exports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.functions.casts import parse_id
from earmark.operators.joins import lookup
from earmark.plans.corrections import rejected_reviews_table
from earmark.plans.history import history_table
from earmark.plans.ingest import failed_attempts, rejected_messages, rejected_records
from earmark.plans.publish import export_reports
from earmark.sources.exports import list_superseded_exports
from earmark.sources.scratch import Scratch
from earmark.sources.table import Table


def erase(
    ids: DataFrame,
    table: Table,
    export_dir: str | None = None,
    as_of: datetime | None = None,
) -> list[str]:
    """Remove each ``id`` from the table, its quarantines and logs, and reports in ``export_dir``.

    Null, duplicate and unknown ids are harmless. Any table containing one of the ids, even if
    only in an earlier row version, is rewritten without them. Other tables are left untouched.

    The library never deletes a caller's files. Returns the superseded directories that may
    still contain erased records. Erasure is complete only once the caller has deleted them,
    along with any data that the table previously adopted.
    """
    id_col_by_table = {
        table: F.col("id"),
        failed_attempts(table): F.col("id"),
        history_table(table): F.col("id"),
        rejected_records(table): parse_id(F.col("raw_id")),
        rejected_messages(table): F.col("id"),
        rejected_reviews_table(table): F.col("feedback_id"),
    }
    with Scratch(table.spark) as scratch:
        ids_to_erase = scratch.stage(
            ids.select(F.col("id").alias("erased_id")).dropna().distinct()
        )
        for target, id_col in id_col_by_table.items():
            if target.exists():
                _erase_from(target, id_col, ids_to_erase)
    superseded_paths = [
        path for target in id_col_by_table for path in target.superseded()
    ]
    if export_dir:
        export_reports(table, export_dir, as_of)
        superseded_paths += list_superseded_exports(table.spark, export_dir)
    return superseded_paths


def _erase_from(table: Table, id_col: Column, ids_to_erase: DataFrame) -> None:
    key_cols = {"erased_id": id_col, "entry": F.struct(*table.key)}
    all_versions = table.read_all_writes().withColumns(key_cols)
    if not lookup(
        all_versions, ids_to_erase, "erased_id", "entry", "left_semi"
    ).isEmpty():
        rows = table.read(notes=True).withColumns(key_cols)
        table.replace(lookup(rows, ids_to_erase, "erased_id", "entry", "left_anti"))

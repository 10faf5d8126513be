"""Export reports as directories of JSON Lines files."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from earmark.functions.times import utc
from earmark.sources.files import Folder

_JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_json(reports: dict[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Write each report to ``<output_dir>/<name>`` and return DataFrames over the exported files.

    A rerun replaces the previous export only after all new reports are fully written.
    Replaced exports are archived under ``<output_dir>/_previous``.
    """
    spark = next(iter(reports.values())).sparkSession
    folder = Folder(spark, output_dir)
    run_id = f"{utc():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    for name, report in reports.items():
        report.write.options(**_JSON_OPTIONS).json(
            folder.child(f"_pending/{name}-{run_id}")
        )
    for name in reports:
        if folder.exists(name):
            folder.move(name, f"_previous/{run_id}/{name}")
        folder.move(f"_pending/{name}-{run_id}", name)
    return {
        name: spark.read.schema(report.schema)
        .options(**_JSON_OPTIONS)
        .json(folder.child(name))
        for name, report in reports.items()
    }


def list_superseded_exports(spark: SparkSession, output_dir: str) -> list[str]:
    """List the directories under ``output_dir`` that contain replaced or incomplete exports."""
    return Folder(spark, output_dir).glob("{_previous,_pending}/*")

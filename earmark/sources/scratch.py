"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from earmark.session import session_settings
from earmark.sources.files import Folder

# Once a result is materialized, its shuffle files only waste executor disk space.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="earmark-"))
    return sc.getCheckpointDir()


class Scratch(Folder):
    """A unique temporary directory under the scratch root.

    It is deleted when its ``with`` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_scratch_root(spark).rstrip('/')}/earmark-{uuid.uuid4().hex}"
        )
        self.path = self._system.makeQualified(self._resolve()).toString()
        self._system.mkdirs(self._resolve())
        self._system.deleteOnExit(self._resolve())

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back.

        This truncates the lineage and gives the planner accurate size statistics, so a
        later join broadcasts the result only if it really is small.
        """
        path = self.child(f"stage-{uuid.uuid4().hex}")
        with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._system.delete(self._resolve(), True)
        self._system.cancelDeleteOnExit(self._resolve())


def stage(df: DataFrame) -> DataFrame:
    """Stage ``df`` until the application ends, for results that a caller reads later."""
    return Scratch(df.sparkSession).stage(df)

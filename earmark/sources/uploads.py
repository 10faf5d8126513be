"""Extract a table of uploaded files into a directory of CSV files.

Files are loaded in name order, so each name is prefixed with its ``file_id``, encoded so
that lexicographic order matches numeric order.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_ID = -(2**63)
_FILE_ID_PATTERN = r".*[/=](-?)(\d{19})_"


def unpack_uploads(uploads: DataFrame, folder: str) -> None:
    """Write each upload from the executors to ``folder``, an existing shared directory's full URI.

    Spark's writer needs a subdirectory per file. On a mounted file system the files are written
    directly, which is several times faster.
    """
    files = uploads.select(_file_name().alias("upload"), "content")
    if folder.startswith("file:"):
        write_partition = partial(_write_files, Path(folder.removeprefix("file:")))
        files.mapInArrow(write_partition, "upload string").write.save(
            format="noop", mode="append"
        )
    else:
        files.write.partitionBy("upload").mode("append").text(folder)


def parse_file_id(path: Column | str) -> Column:
    """Parse the ``file_id`` from the path of a file written by :func:`unpack_uploads`."""
    is_negative = F.regexp_extract(path, _FILE_ID_PATTERN, 1) == "-"
    digits = F.regexp_extract(path, _FILE_ID_PATTERN, 2).cast("bigint")
    return F.when(is_negative, digits + _MIN_ID).otherwise(digits)


def _file_name() -> Column:
    file_id = F.col("file_id")
    id_prefix = F.when(
        file_id < 0, F.format_string("-%019d", file_id - _MIN_ID)
    ).otherwise(F.format_string("%019d", file_id))
    # Sanitize the untrusted name to prevent path traversal and stay within name length limits.
    stem = F.regexp_replace(
        F.regexp_replace("file_name", r"\.csv\z", ""), "[^A-Za-z0-9-]+", "_"
    )
    return F.format_string("%s_%.100s.csv", id_prefix, stem)


def _write_files(
    folder: Path, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file atomically. Task retries are idempotent."""
    for batch in batches:
        for file in batch.to_pylist():
            temp_path = folder / f".{uuid.uuid4().hex}"
            temp_path.write_bytes(file["content"].encode())
            temp_path.replace(folder / file["upload"])
        yield batch.select(["upload"])

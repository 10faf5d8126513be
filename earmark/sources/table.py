"""Keyed tables stored as plain Parquet, with one subdirectory per commit.

Appended files are visible to batch and streaming readers as soon as Spark moves them into
place. A write that updates or replaces rows is visible only once its commit marker exists, so
a failed job leaves the table unchanged. Files are never rewritten in place or deleted, and
``read`` returns an immutable snapshot. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earmark import schema
from earmark.functions.times import day_of, month_of, timestamp_literal
from earmark.operators.joins import anti_join_wide, semi_join, anti_join
from earmark.sources.files import NO_FILE_AGE_LIMIT_OPTIONS, Folder

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_GLOB = "[0-9]" * 10 + ".*.*"
_APPEND, _UPSERT = "append", "upsert"
# A "fold" is a full compaction and a "pack" compacts only appends; neither changes any row.
_ADOPT, _REPLACE, _FOLD = _FULL_COPIES = ("adopt", "replace", "fold")
_PACK = "pack"
_UNTAGGED = "untagged"

# Upserts are merged on read; reaching this many triggers a full compaction.
MAX_PENDING_UPSERTS = 64
# Tiered compaction: this many appends, or packs of the same tier, are merged into one pack.
APPENDS_PER_PACK = 32


class Commit(NamedTuple):
    """A single write, stored in a subdirectory named ``<number>.<kind>.<tag>``."""

    number: int
    kind: str
    tag: str
    name: str

    @classmethod
    def named(cls, name: str) -> "Commit":
        number, kind, tag = name.split(".", 2)
        return cls(int(number), kind, tag, name)

    @property
    def coverage(self) -> tuple[int, ...]:
        """For an append or a pack, the commit number of its first append and its append count."""
        return (
            tuple(map(int, self.tag.split("-")))
            if self.kind == _PACK
            else (self.number, 1)
        )


class Table:
    """A Parquet table at ``location``, with the given columns (a DDL string) and key.

    ``notes`` declares optional per-row metadata columns, which are returned only on request.
    ``clock`` names the timestamp column that :meth:`read_period` filters on.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: str,
        key: tuple[str, ...] = (),
        notes: str = "",
        clock: str | None = None,
    ):
        self.spark = spark
        self.columns = columns
        self.schema = StructType.fromDDL(columns)
        self.key = key
        self._notes = StructType.fromDDL(notes) if notes else StructType()
        self._clock = clock
        self._folder = Folder(spark, location)
        self.location = self._folder.path

    def exists(self) -> bool:
        """Return whether the table has been created; it may still be empty."""
        return bool(self._live())

    def create(self) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.replace(self.read())

    def adopt(self, parquet_path: str) -> None:
        """Create the table from existing Parquet data without copying or modifying it."""
        if self.exists():
            raise FileExistsError(f"{self.location} already holds a table")
        self._folder.write_text(
            f"{self._next(_ADOPT).name}/{_COMMIT_MARKER}", parquet_path.rstrip("/")
        )

    def version(self) -> int:
        """Return the number of the last write no longer in progress, or 0. Numbers only increase."""
        commits = self._begun()
        return commits[-1].number - (not self._is_marked(commits[-1])) if commits else 0

    def last_tag(self) -> str | None:
        """Return the tag of the latest visible commit, if it has one."""
        tags = [commit.tag for commit in self._live() if commit.kind != _PACK]
        return tags[-1] if tags and tags[-1] != _UNTAGGED else None

    def read(self, version: int | None = None, notes: bool = False) -> DataFrame:
        """Read the current rows or an earlier ``version``; a missing table reads as empty."""
        column_names = self.schema.names + (self._notes.names if notes else [])
        return self._merged(self._live(version)).select(*column_names)

    def read_all_writes(self) -> DataFrame:
        """Read every row in the live data files, including rows since updated or deleted."""
        return self._scan(self._live()).select(*self.schema.names)

    def read_period(self, start_time: datetime, end_time: datetime) -> DataFrame:
        """Read the current rows whose ``clock`` timestamp is in ``[start_time, end_time)``.

        Spark cannot push down filters on ``timestamp_ntz``, so derived day and month columns are
        also stored. They enable partition pruning and row group skipping, except in adopted data.
        """
        start = timestamp_literal(start_time)
        end = timestamp_literal(end_time)
        rows = self._merged(self._live())
        for name, truncate in self._periods().items():
            in_range = F.col(name).between(truncate(start), truncate(end))
            rows = rows.filter(F.col(name).isNull() | in_range)
        timestamp = F.col(self._clock)
        return rows.filter((timestamp >= start) & (timestamp < end)).select(
            *self.schema.names
        )

    def changes(self, since: int, until: int) -> DataFrame | None:
        """Return the rows added (``sign`` 1) and removed (``sign`` -1) between two versions.

        Appends require no scan of older rows. Returns None if the table was replaced between
        the versions, or if any required commits have been expired.
        """
        base, commits = self._live(since), self._begun()
        recent = [
            commit
            for commit in commits
            if since < commit.number <= until and self._counts(commit)
        ]
        first_version = base[0].number if base and base[0].kind in _FULL_COPIES else 1
        is_contiguous = (
            sum(first_version <= commit.number <= until for commit in commits)
            == until - first_version + 1
        )
        if not is_contiguous or _filter_commits_by_kind(recent, _ADOPT, _REPLACE):
            return None
        appends = _filter_commits_by_kind(recent, _APPEND)
        upserts = _filter_commits_by_kind(recent, _UPSERT)
        deltas = [(self._merged(appends + upserts), 1)]
        if upserts:
            deltas.append(
                (semi_join(self._merged(base), self._scan(upserts), self.key), -1)
            )
        signed_dfs = (
            rows.select(*self.schema.names, F.lit(sign).alias("sign"))
            for rows, sign in deltas
        )
        return reduce(DataFrame.union, signed_dfs)

    def stream(self, consumer: str) -> DataFrame:
        """Stream a snapshot taken on the first call for ``consumer``, plus all later appends.

        Give each consumer a unique name that is stable across restarts. Changes to rows that the
        stream has already delivered are not included.
        """
        if not self._folder.exists(f"readers/{consumer}"):
            self._folder.write_text(f"readers/{consumer}", json.dumps(self._snapshot()))
        version, paths = json.loads(self._folder.read_text(f"readers/{consumer}"))
        reader = self.spark.readStream.schema(self.schema).options(
            **NO_FILE_AGE_LIMIT_OPTIONS
        )
        commit_number = F.regexp_extract(
            "_metadata.file_path", rf"(\d+)\.{_APPEND}\.[^/]*/[^/]*\z", 1
        )
        appended = reader.parquet(self._folder.child(f"*.{_APPEND}.*"))
        rows = appended.filter(commit_number.cast("long") > version).select(
            *self.schema.names
        )
        for parent, _, name in (path.rpartition("/") for path in paths):
            # A file source accepts a single or expired file only if its path is a glob pattern.
            rows = rows.union(
                reader.parquet(f"{parent}/{{{name}}}", recursiveFileLookup=True)
            )
        return rows

    def append(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Append rows and return them as stored. Their keys must never have been in the table.

        A ``tag`` lets :meth:`appended` look them up later, for example during crash recovery.
        """
        commit = self._next(_APPEND, tag)
        self._write(self._as_stored(rows), commit)
        self._pack_appends()
        return self._scan([commit]).select(*self.schema.names)

    def append_missing(self, rows: DataFrame) -> DataFrame:
        """Append the ``rows`` whose key is not in the table, and return them as stored."""
        return self.append(
            anti_join(rows, self.read(), self.key) if self.exists() else rows
        )

    def upsert(
        self, rows: DataFrame, remove: Column | None = None, tag: str | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same key.

        Rows matching ``remove`` are tombstones that delete their key. Only the changes are
        written, regardless of table size.
        """
        commit = self._next(_UPSERT, tag)
        is_tombstone = (
            F.lit(False) if remove is None else remove.eqNullSafe(True)
        ).alias("_removed")
        commit_number = F.lit(commit.number).cast("long").alias("_commit")
        self._write(self._as_stored(rows, is_tombstone, commit_number), commit)
        if len(_filter_commits_by_kind(self._live(), _UPSERT)) >= MAX_PENDING_UPSERTS:
            self.compact()

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(self._as_stored(rows), self._next(_REPLACE, tag))

    def compact(
        self,
        partition_by: Mapping[str, Column] | None = None,
        order: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> None:
        """Compact all live commits into one, preserving the rows and their metadata columns.

        The output is partitioned by ``clock`` month and ``partition_by``, and sorted by ``order``,
        ``clock`` and the key. Range partitioning lets a skewed partition be written in parallel.
        """
        partition_by = partition_by or {}
        partition_columns = [*list(self._periods())[:1], *partition_by]
        order = [*partition_columns, *order, *filter(None, [self._clock]), *self.key]
        rows = self._as_stored(self.read(notes=True)).withColumns(partition_by)
        rows = (
            rows.repartitionByRange(*order).sortWithinPartitions(*order)
            if order
            else rows
        )
        commit = self._next(_FOLD, self.last_tag())
        self._write(
            rows, commit, partitionBy=partition_columns, maxRecordsPerFile=rows_per_file
        )

    def appended(self, tag: str | None = None) -> DataFrame:
        """Return appended rows as originally written, optionally filtered by commit ``tag``."""
        appends = [
            commit
            for commit in _filter_commits_by_kind(self._begun(), _APPEND)
            if tag in (None, commit.tag)
        ]
        return self._scan(appends).select(*self.schema.names)

    def superseded(self) -> list[str]:
        """List subdirectories the current version no longer needs, for a retention job to expire."""
        live = self._live()
        first, last = (live[0].number, live[-1].number) if live else (0, 0)
        names = [
            commit.name
            for commit in self._begun()
            if commit.number < last and commit not in live
        ]
        snapshots = (
            path.rpartition("/")[2] for path in self._folder.glob("snapshots/*")
        )
        names += [
            f"snapshots/{name}"
            for name in snapshots
            if int(name.partition("-")[0]) < first
        ]
        return [self._folder.child(name) for name in names]

    def companion(self, name: str, columns: str, key: tuple[str, ...] = ()) -> "Table":
        """Return an auxiliary table under this table's location, such as a quarantine or a log."""
        return Table(self.spark, self._folder.child(name), columns, key)

    def _begun(self) -> list[Commit]:
        return [
            Commit.named(path.split("/")[-1])
            for path in self._folder.glob(_COMMIT_GLOB)
        ]

    def _is_marked(self, commit: Commit) -> bool:
        return self._folder.exists(f"{commit.name}/{_COMMIT_MARKER}")

    def _counts(self, commit: Commit) -> bool:
        return commit.kind == _APPEND or self._is_marked(commit)

    def _live(self, version: int | None = None) -> list[Commit]:
        """Return the visible commits from the last full copy onward, except those in a later pack."""
        live, packed_range = [], range(0)
        for commit in reversed(self._begun()):
            is_after_version = version is not None and commit.number > version
            is_packed = (
                commit.kind in (_APPEND, _PACK) and commit.number in packed_range
            )
            if is_after_version or is_packed or not self._counts(commit):
                continue
            live.insert(0, commit)
            if commit.kind in _FULL_COPIES:
                break
            if commit.kind == _PACK:
                packed_range = range(commit.coverage[0], commit.number)
        return live

    def _next(self, kind: str, tag: str | None = None) -> Commit:
        # Incomplete writes keep their commit number, so their files never mix with new ones.
        number = max((commit.number for commit in self._begun()), default=0) + 1
        return Commit.named(f"{number:010d}.{kind}.{tag or _UNTAGGED}")

    def _pack_appends(self) -> None:
        recent = _filter_commits_by_kind(self._live(), _APPEND, _PACK)[
            -APPENDS_PER_PACK:
        ]
        append_counts = [commit.coverage[1] for commit in recent]
        if append_counts == append_counts[:1] * APPENDS_PER_PACK:
            pack_commit = self._next(
                _PACK, f"{recent[0].coverage[0]}-{sum(append_counts)}"
            )
            self._write(self._as_stored(self._scan(recent)), pack_commit)
            self._pack_appends()

    def _snapshot(self) -> tuple[int, list[str]]:
        """Return the version and its data paths, materializing a copy if upserts are pending."""
        version = self.version()
        live = self._live(version)
        if not _filter_commits_by_kind(live, _UPSERT):
            return version, [self._data_path(commit) for commit in live]
        snapshot_path = self._folder.child(f"snapshots/{version}-{uuid.uuid4().hex}")
        self.read(version).write.parquet(snapshot_path)
        return version, [snapshot_path]

    def _periods(self) -> dict:
        column_names = (
            (f"{self._clock}_month", f"{self._clock}_day") if self._clock else ()
        )
        return dict(zip(column_names, (month_of, day_of)))

    def _as_stored(self, rows: DataFrame, *extra_columns: Column) -> DataFrame:
        missing_fields = [
            field for field in self._notes if field.name not in rows.columns
        ]
        new_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        new_columns |= {
            name: truncate(self._clock) for name, truncate in self._periods().items()
        }
        column_names = (*self.schema.names, *self._notes.names, *self._periods())
        return rows.withColumns(new_columns).select(*column_names, *extra_columns)

    def _write(self, rows: DataFrame, commit: Commit, **options) -> None:
        rows.write.save(self._folder.child(commit.name), format="parquet", **options)
        self._folder.write_text(f"{commit.name}/{_COMMIT_MARKER}", "")

    def _merged(self, commits: list[Commit]) -> DataFrame:
        upserts = _filter_commits_by_kind(commits, _UPSERT)
        rows = self._scan([commit for commit in commits if commit.kind != _UPSERT])
        if not upserts:
            return rows
        changes = latest_changes = self._scan(upserts)
        if len(upserts) > 1:
            newest_first = Window.partitionBy(*self.key).orderBy(F.desc("_commit"))
            ranked = changes.select(
                *self.key, "_commit", F.rank().over(newest_first).alias("_age")
            )
            latest_changes = anti_join_wide(
                changes, ranked.filter("_age > 1"), (*self.key, "_commit")
            )
        unchanged_rows = anti_join_wide(rows, changes, self.key)
        return unchanged_rows.unionByName(latest_changes.filter("NOT _removed"))

    def _scan(self, commits: list[Commit]) -> DataFrame:
        """Read the files of ``commits``, including metadata and internal columns."""
        storage_schema = StructType([*self.schema, *self._notes])
        internal_columns = {"_removed": "boolean", "_commit": "long"} | dict.fromkeys(
            self._periods(), "date"
        )
        for name, data_type in internal_columns.items():
            storage_schema.add(name, data_type)
        if not commits:
            return self.spark.createDataFrame([], storage_schema).limit(0)
        if commits[0].kind != _FOLD:
            paths = map(self._data_path, commits)
            return self.spark.read.schema(storage_schema).parquet(
                *paths, recursiveFileLookup=True
            )
        # Read a full compaction separately so that Spark's partition discovery applies to it.
        compacted = self.spark.read.schema(storage_schema).parquet(
            self._data_path(commits[0])
        )
        compacted = compacted.select(*storage_schema.names)
        return compacted.union(self._scan(commits[1:])) if commits[1:] else compacted

    def _data_path(self, commit: Commit) -> str:
        if commit.kind == _ADOPT:
            return self._folder.read_text(f"{commit.name}/{_COMMIT_MARKER}")
        return self._folder.child(commit.name)


def feedback_table(spark: SparkSession, location: str) -> Table:
    """Return the ten-column feedback table at ``location``, keyed by id."""
    return Table(
        spark,
        location,
        schema.FEEDBACK_SCHEMA,
        ("id",),
        schema.FEEDBACK_METADATA_SCHEMA,
        "created_at",
    )


def queue_table(spark: SparkSession, location: str) -> Table:
    """Return the queue message table at ``location``, with range reads on ``received_at``."""
    return Table(spark, location, schema.MESSAGES_SCHEMA, clock="received_at")


def _filter_commits_by_kind(commits: list[Commit], *kinds: str) -> list[Commit]:
    return [commit for commit in commits if commit.kind in kinds]

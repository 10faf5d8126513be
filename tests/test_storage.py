"""Tests for tables, scratch directories, JSON exports and the database store."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from earmark.schema import FEEDBACK_COLUMNS
from earmark.session import session_settings
from earmark.sources import table as tables
from earmark.sources.exports import export_json
from earmark.sources.scratch import Scratch, get_scratch_root
from earmark.sources.table import Table, feedback_table
from tests.support import make_df, record, collect_tuples

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ("key",))


def read_as_dict(table) -> dict:
    rows = collect_tuples(table.read())
    assert len(rows) == len(dict(rows))
    return dict(rows)


def make_failing_df(spark):
    """Return a DataFrame that raises an error when its last partition is evaluated."""
    value = F.when(F.col("id") < 3, 0).otherwise(F.raise_error("made-up failure"))
    return (
        spark.range(0, 4, 1, 4)
        .select(F.col("id").cast("string"), value)
        .toDF("key", "value")
    )


def test_create_initializes_empty_table_and_preserves_existing_data(spark, tmp_path):
    feedback = feedback_table(spark, str(tmp_path))
    assert not feedback.exists()
    feedback.create()
    assert feedback.exists() and feedback.read().isEmpty()
    assert tuple(feedback.read().columns) == FEEDBACK_COLUMNS
    feedback.append(make_df(spark, [record(1)]))
    feedback.create()
    assert feedback.read().count() == 1


def test_read_returns_latest_value_per_key(spark, table):
    table.append(make_df(spark, [("a", 1), ("b", 1), (None, 1)], KEY_VALUE_SCHEMA))
    snapshot = table.read()
    table.upsert(make_df(spark, [("a", 2), (None, 2), ("c", 2)], KEY_VALUE_SCHEMA))
    table.upsert(
        make_df(spark, [("a", 3), ("b", -1), ("d", None)], KEY_VALUE_SCHEMA),
        remove=F.col("value") < 0,
    )
    table.append_missing(
        make_df(spark, [("a", 4), (None, 4), ("e", 4)], KEY_VALUE_SCHEMA)
    )
    assert read_as_dict(table) == {"a": 3, None: 2, "c": 2, "d": None, "e": 4}
    assert dict(collect_tuples(snapshot)) == {"a": 1, "b": 1, None: 1}


def test_pending_upserts_are_compacted_without_deleting_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    for value in range(3):
        table.upsert(make_df(spark, [("a", value), (str(value), 0)], KEY_VALUE_SCHEMA))
    assert read_as_dict(table) == {"a": 2, "0": 0, "1": 0, "2": 0}
    assert [Path(folder).is_dir() for folder in table.superseded()] == [True, True]


@pytest.mark.parametrize("write", [Table.append, Table.upsert, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(make_df(spark, [("0", 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(Exception, match="made-up failure"):
        write(table, make_failing_df(spark))
    assert read_as_dict(table) == {"0": 1}
    table.upsert(make_df(spark, [("1", 1)], KEY_VALUE_SCHEMA))
    assert read_as_dict(table) == {"0": 1, "1": 1}


def test_adopt_does_not_copy_or_modify_source_data(spark, table, tmp_path):
    source_dir = tmp_path / "origin"
    make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    table.adopt(str(source_dir))
    assert not list(Path(table.location).rglob("*.parquet"))
    table.upsert(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert read_as_dict(Table(spark, table.location, KEY_VALUE_SCHEMA, ("key",))) == {
        "a": 1,
        "b": 2,
    }
    assert sorted(source_dir.iterdir()) == original_files
    with pytest.raises(FileExistsError):
        table.adopt(str(source_dir))


def test_scratch_dir_uses_shared_root_and_removes_only_itself(spark):
    other_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        assert get_scratch_root(spark) in scratch.path
        assert scratch.stage(spark.range(3)).count() == 3
    assert not scratch.exists() and other_scratch.exists()


def test_export_is_overwritten_only_when_all_writes_succeed(spark, tmp_path):
    def read_exported_records():
        files = sorted((tmp_path / "report").glob("part-*"))
        return [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]

    export_json(
        {"report": make_df(spark, [("old", 1)], KEY_VALUE_SCHEMA)}, str(tmp_path)
    )
    new_rows = [('é "\n👍', 2), ("", None)]
    exported = export_json(
        {"report": make_df(spark, new_rows, KEY_VALUE_SCHEMA)}, str(tmp_path)
    )
    assert set(collect_tuples(exported["report"])) == set(new_rows)
    with pytest.raises(Exception, match="made-up failure"):
        export_json(
            {
                "report": make_df(spark, [], KEY_VALUE_SCHEMA),
                "other": make_failing_df(spark),
            },
            str(tmp_path),
        )
    assert read_exported_records() == [
        {"key": key, "value": value} for key, value in new_rows
    ]


def test_appends_are_compacted_to_reduce_folders_scanned(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS_PER_PACK", 3)
    for value in range(10):
        table.append(make_df(spark, [(str(value), value)], KEY_VALUE_SCHEMA))
        if value == 4:
            table.upsert(make_df(spark, [("1", -1)], KEY_VALUE_SCHEMA))
    assert read_as_dict(table) == {str(value): value for value in range(10)} | {"1": -1}
    folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(folders) == 3 and table.appended().count() == 10
    assert len(table.superseded()) == 12
    assert not folders & {Path(folder).name for folder in table.superseded()}


def test_change_feed_is_available_across_compaction_but_not_replace_or_expiry(
    spark, table
):
    table.append(make_df(spark, [("a", 1), ("b", 1)], KEY_VALUE_SCHEMA))
    start_version = table.version()
    table.upsert(make_df(spark, [("died before its marker", 1)], KEY_VALUE_SCHEMA))
    next(Path(table.location).glob("*.upsert.*/_COMMITTED")).unlink()
    assert table.version() == start_version
    table.append(make_df(spark, [("c", 1)], KEY_VALUE_SCHEMA))
    table.upsert(
        make_df(spark, [("a", 2), ("b", -1), ("c", 2)], KEY_VALUE_SCHEMA),
        remove=F.col("value") < 0,
    )
    table.compact()
    changes = sorted(collect_tuples(table.changes(start_version, table.version())))
    assert changes == [("a", 1, -1), ("a", 2, 1), ("b", 1, -1), ("c", 2, 1)]
    shutil.rmtree(table.superseded()[0])
    assert table.changes(start_version, compacted_version := table.version()) is None
    table.replace(table.read())
    assert table.changes(compacted_version, table.version()) is None


def count_shuffled_text_rows(plan) -> int:
    """Count the rows written by shuffles that include the ``text`` column in an executed plan."""
    is_text_shuffle = (
        plan.nodeName() == "Exchange" and "text#" in plan.output().toString()
    )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if is_text_shuffle else 0
    )
    children = plan.children()
    return records_written + sum(
        count_shuffled_text_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.mark.parametrize("changed", [100, 19_900])
def test_reading_pending_upserts_shuffles_few_text_rows(spark, tmp_path, changed):
    def make_feedback_df(ids, source):
        return make_df(spark, [record(id, source=source) for id in ids]).coalesce(1)

    table = feedback_table(spark, str(tmp_path))
    table.append(make_feedback_df([None, *range(20_000)], "loaded"))
    table.upsert(make_feedback_df([None, 0, 19_999], "first"))
    table.upsert(make_feedback_df([None, *range(changed)], "second"))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        current_df = table.read()
        actual = [(row.id, row.source) for row in current_df.collect()]
    expected = dict.fromkeys(range(20_000), "loaded") | {19_999: "first"}
    expected |= dict.fromkeys([None, *range(changed)], "second")
    assert len(actual) == len(expected) and dict(actual) == expected
    assert (
        count_shuffled_text_rows(current_df._jdf.queryExecution().executedPlan()) < 200
    )

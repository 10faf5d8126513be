"""Helpers for building small tables and comparing results."""

import json
import math
import re
from datetime import datetime
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from earmark import schema
from earmark.labelling.backends import ReplayBackend
from earmark.labelling.extraction import Labeller

TABLE_SCHEMAS = {
    "feedback": schema.FEEDBACK_SCHEMA,
    "feedback_files": schema.UPLOADS_SCHEMA,
    "feedback_inbox": schema.MESSAGES_SCHEMA,
    "model_replies": schema.CALLS_SCHEMA,
    "manual_reviews": schema.REVIEWS_SCHEMA,
    "backfill_replies": schema.CALLS_SCHEMA,
    "erasure_requests": schema.ERASURE_REQUESTS_SCHEMA,
}
DEFAULT_INSIGHT = {
    "sentiment": "negative",
    "category": "bug",
    "issue_summary": "s",
    "urgency": "high",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def parse_ts(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def reply(**changes) -> str:
    """Build a JSON model reply from valid defaults, overridden by ``changes``."""
    return json.dumps(DEFAULT_INSIGHT | changes, ensure_ascii=False)


def record(id: int, **changes) -> dict:
    """Build a processed feedback row from valid defaults, overridden by ``changes``."""
    row = {
        "id": id,
        "source": "web",
        "text": f"text {id}",
        "created_at": parse_ts("2024-01-10"),
    }
    row |= {"processed_at": parse_ts("2024-01-10 01:00"), "processing_failed": 0}
    return row | DEFAULT_INSIGHT | changes


def make_message(message_id: int, id: int | None, **changes) -> dict:
    row = {
        "message_id": message_id,
        "received_at": parse_ts("2024-01-10 12:00"),
        "id": id,
    }
    return (
        row
        | {"source": "web", "text": f"text {id}", "created_at": parse_ts("2024-01-10")}
        | changes
    )


def call(call_id: int, feedback_id: int, attempt: int = 1, **changes) -> dict:
    row = {
        "call_id": call_id,
        "feedback_id": feedback_id,
        "attempt": attempt,
        "model_name": "m",
    }
    return row | {"called_at": parse_ts("2024-01-10 12:00"), "reply": reply()} | changes


def make_review(review_id: int, feedback_id: int, **changes) -> dict:
    row = {
        "review_id": review_id,
        "feedback_id": feedback_id,
        "reviewed_at": parse_ts("2024-01-12"),
    }
    return row | DEFAULT_INSIGHT | changes


def make_arrow_table(rows: list, schema_ddl: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples using the given DDL schema."""
    column_defs = map(str.split, schema_ddl.split(","))
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in column_defs
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, rows: list, schema_ddl: str = schema.FEEDBACK_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl), schema_ddl)


def write_dataset(data_dir: Path, **tables: list) -> str:
    """Write each table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema_ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema_ddl),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def jaccard(a: set, b: set) -> Fraction:
    return Fraction(len(a & b), len(a | b) or 1)


class RecordingBackend:
    """Fake backend that replays ``calls``, records requested IDs and can simulate a crash."""

    now = parse_ts("2024-02-01")

    def __init__(
        self, spark: SparkSession, calls: list[dict], crash_after: int | None = None
    ):
        self._replay = ReplayBackend(make_df(spark, calls, schema.CALLS_SCHEMA))
        self._crash_after = crash_after
        self.asked = []

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        if len(self.asked) == self._crash_after:
            raise ConnectionError("made-up crash")
        self.asked.append(sorted(id for (id,) in collect_tuples(requests, "id")))
        return self._replay.answer(requests, attempt)

    def labeller(self, max_attempts: int = 1) -> Labeller:
        return Labeller(self, max_attempts, backoff_seconds=0, run_time=self.now)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``df`` matches the DuckDB query's schema and rows, with a tolerance for doubles."""
    actual, expected = df.toArrow(), run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    if sort_keys and not ordered:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for got, wanted in zip(actual.to_pylist(), expected.to_pylist()):
        assert got == wanted or all(
            map(_values_match, got.values(), wanted.values())
        ), (got, wanted)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

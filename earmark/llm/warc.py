"""Write web pages to WARC archives and read archives, including segmented records.

A long record is stored as a first segment plus continuation records, which may be in other files.
The reader parses each file in one task. Unsegmented records are decoded in that task, and only
segments are shuffled: they are grouped by origin id, sorted by segment number and validated
against the declared total length before their chunked transfer encoding is decoded.

All I/O uses Spark's built-in writers and readers, so any storage that Spark supports will work,
and a failed task leaves no partial archive. Each archive is loaded in full by a single task.
"""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from earmark.functions.times import utc
from earmark.llm import warc_format
from earmark.llm.documents import text_or_empty
from earmark.llm.warc_format import MalformedRecordError, Record
from earmark.operators.joins import lookup
from earmark.sources.files import Folder
from earmark.sources.scratch import Scratch, stage

# Constants defined by the WARC and HTTP standards.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="

_ID_PREFIX = "<urn:earmark:page:"
_BATCH_BYTES = 4 * 2**20
_TEXT_COLUMNS = (
    "file",
    "record_id",
    "record_type",
    "url",
    "refers_to",
    "payload_digest",
    "fault",
)
_RECORD_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _TEXT_COLUMNS), ("payload", pa.binary())]
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "file": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveOptions:
    """WARC writer options. Sizes are in bytes and the capture timestamp is in UTC."""

    min_revisit: int = 1_000
    chunk: int = 2**12
    segment: int = 2**14
    archive: int = 2**25
    captured_at: datetime = field(default_factory=utc)


def write_archives(
    pages: DataFrame, output_dir: str, options: ArchiveOptions | None = None
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``.warc.gz`` files in a new directory.

    Identical payloads of at least ``min_revisit`` bytes are deduplicated: the page with the
    largest id becomes a response record and the others become revisit records; null ids sort
    lowest. Record ids are derived from the page id and digest, so duplicate rows produce
    identical records. Null html is written as an empty payload and a null URL as ``about:blank``.
    Long payloads are segmented, never truncated. Extra columns are ignored, and empty input
    produces an empty archive.
    """
    options = options or ArchiveOptions()
    payload = F.encode(text_or_empty("html"), "UTF-8").alias("payload")
    url = F.make_valid_utf8("url").alias("url")
    encoded_pages = pages.select(F.col("page_id").cast("long"), url, payload)
    encoded_pages = encoded_pages.withColumn("digest", F.sha1("payload"))
    # WARC readers expect SHA-1, but it is not collision-resistant enough for a deduplication key.
    encoded_pages = encoded_pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    with Scratch(pages.sparkSession) as scratch:
        originals = scratch.stage(
            encoded_pages.where(F.length("payload") >= options.min_revisit)
            .groupBy("content")
            .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        original_id = F.col("original")
        is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(F.col("page_id"))
        records = lookup(encoded_pages, originals, "content", "page_id", "left").select(
            _format_record_id(F.col("page_id")).alias("record_id"),
            F.when(is_revisit, _format_record_id(original_id)).alias("refers_to"),
            F.when(~is_revisit, F.col("payload")).alias("payload"),
            "url",
            "digest",
        )
        archives = records.mapInArrow(partial(_write, options), "archive binary")
        # The text writer passes bytes through unchanged and appends lineSep to each value.
        archives = archives.select(F.col("archive").cast("string"))
        archives.write.option("maxRecordsPerFile", 1).text(output_dir, lineSep="\0")
    output_folder = Folder(pages.sparkSession, output_dir)
    for path in output_folder.glob("part-*.txt"):
        name = path.rpartition("/")[2]
        output_folder.move(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the logical records from the plain or gzipped archives at ``path``.

    Returns ``file, record_id, record_type, url, refers_to, payload_digest, fault, payload``.
    The digest is the payload's SHA-1 in hex; revisit records declare it but have no payload. An
    unrecoverable record has a null payload and an error code in ``fault``: ``missing_segment``,
    ``conflicting_segments``, ``wrong_length``, ``wrong_digest``, ``bad_http`` or
    ``bad_chunking``. A corrupt file yields the records parsed before the error, then a row with
    ``bad_header`` or ``truncated``. A segmented record is returned once per occurrence of its
    first segment.
    """
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    files = files.select("path", "content")
    unsegmented = files.mapInArrow(
        _read_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    distinct_segments = segments.groupBy(
        "origin", F.map_entries("fields").alias("fields"), "block"
    ).agg(F.min("file").alias("file"), F.count("*").alias("copies"))
    reassembled_schema = from_arrow_schema(_RECORD_SCHEMA).add("copies", "long")
    reassembled = distinct_segments.groupBy("origin").applyInArrow(
        _reassemble_segments, reassembled_schema
    )
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return unsegmented.unionByName(
        reassembled.withColumn("copies", copy_index).drop("copies")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the referenced payload for each revisit in the output of :func:`read_archives`.

    Revisits are joined to responses on record id and payload digest. If no valid response
    matches, the fault is ``missing_response``. A response with many revisits is replicated across
    tasks.
    """
    records = stage(records.withColumn("number", F.monotonically_increasing_id()))
    is_valid_revisit = (
        F.col("record_type").eqNullSafe("revisit") & F.col("fault").isNull()
    )

    def build_join_key(id_column: str) -> Column:
        return F.struct(F.col(id_column).alias("id"), "payload_digest").alias("holder")

    responses = records.dropna(subset=["record_id", "payload"]).groupBy(
        build_join_key("record_id")
    )
    responses = responses.agg(F.first("payload").alias("payload"))
    revisits = (
        records.where(is_valid_revisit)
        .select("*", build_join_key("refers_to"))
        .drop("payload")
    )
    resolved = lookup(revisits, responses, "holder", "number", "left").drop("holder")
    resolved = resolved.withColumn(
        "fault", F.when(F.col("payload").isNull(), "missing_response")
    )
    return records.where(~is_valid_revisit).unionByName(resolved).drop("number")


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per record from :func:`write_archives`, resolving revisits.

    Returns ``page_id``, the ``payload_bytes`` and ``payload_digest`` of the response that stores
    its payload, ``record_type``, the referenced page id (``refers_to``), and any ``fault``.
    """
    payload_size = F.length("payload").cast("long")
    records = stage(
        records.withColumn("payload_bytes", payload_size).drop("payload", "file", "url")
    )
    responses = stage(
        records.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("holder"))
        .agg(F.max("payload_bytes").alias("held_bytes"))
    )
    records = records.withColumn("holder", F.coalesce("refers_to", "record_id"))
    unresolved_fault = F.when(F.col("held_bytes").isNull(), "missing_response")
    return lookup(records, responses, "holder", "record_id", "left").select(
        _extract_page_id("record_id").alias("page_id"),
        F.col("held_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        _extract_page_id("refers_to").alias("refers_to"),
        F.coalesce("fault", unresolved_fault).alias("fault"),
    )


def _format_record_id(page_id: Column) -> Column:
    return F.format_string(
        f"{_ID_PREFIX}%s:%s>", text_or_empty(page_id.cast("string")), "digest"
    )


def _extract_page_id(id_column: str) -> Column:
    return F.regexp_extract(id_column, rf"\A{_ID_PREFIX}(-?\d+):", 1).try_cast("long")


def _write(
    options: ArchiveOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield serialised archives without their last byte, which the text writer adds back.

    A trailing empty gzip member guarantees that this byte is zero, matching the line separator.
    """
    pages = (page for batch in batches for page in batch.to_pylist())
    records = (_build_page_record(page, options) for page in pages)
    segments = (
        segment
        for record in records
        for segment in warc_format.segment_record(record, options.segment)
    )
    for members in _batch_by_size(
        map(warc_format.serialised, segments), len, options.archive
    ):
        yield pa.record_batch(
            {"archive": [b"".join([*members, warc_format.EMPTY_MEMBER[:-1]])]}
        )


def _build_page_record(page: dict, options: ArchiveOptions) -> Record:
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": f"{options.captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    if page["refers_to"]:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": page["refers_to"],
        }
        return Record(fields, _HTTP_HEAD)
    return Record(
        fields, _HTTP_HEAD + warc_format.encode_chunked(page["payload"], options.chunk)
    )


def _read_unsegmented_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        for file, record in _parse_archive_batches(batches):
            if isinstance(record, MalformedRecordError):
                yield {"file": file, "fault": str(record)}
            elif not _get_segment_origin_id(record):
                yield _decode_record(file, record)

    for batch in _batch_by_size(
        iter_rows(), lambda row: 200 + len(row.get("payload", b"")), _BATCH_BYTES
    ):
        yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {"origin": _get_segment_origin_id(record), "file": file, **record._asdict()}
        for file, record in _parse_archive_batches(batches)
        if not isinstance(record, MalformedRecordError)
        and _get_segment_origin_id(record)
    )
    for batch in _batch_by_size(
        rows, lambda row: 200 + len(row["block"]), _BATCH_BYTES
    ):
        yield pa.RecordBatch.from_pylist(batch, _SEGMENT_SCHEMA)


def _parse_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Record | MalformedRecordError]]:
    for batch in batches:
        for file, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                yield from (
                    (file, record)
                    for record in warc_format.parse_records(content.as_py())
                )
            except MalformedRecordError as error:
                yield file, error


def _get_segment_origin_id(record: Record) -> str | None:
    """Return the id of a segment's logical record, or None if the record is not segmented."""
    if "warc-segment-number" not in record.fields:
        return None
    return record.fields.get("warc-segment-origin-id") or record.fields.get(
        "warc-record-id"
    )


def _reassemble_segments(group: pa.Table) -> pa.Table:
    segments = group.to_pylist()
    for segment in segments:
        segment["fields"] = {
            entry["key"]: entry["value"] for entry in segment["fields"]
        }
        segment["number"] = (
            warc_format.get_int_field(segment["fields"], "warc-segment-number") or 0
        )
    segments.sort(key=lambda segment: segment["number"])
    first_segment = segments[0]
    blocks = {segment["number"]: segment["block"] for segment in segments}
    declared_length = warc_format.get_int_field(
        segments[-1]["fields"], "warc-segment-total-length"
    )
    fields = first_segment["fields"] | {"warc-record-id": first_segment["origin"]}
    record = Record(fields, b"".join(blocks.values()))
    fault = None
    if any(segment["block"] != blocks[segment["number"]] for segment in segments):
        fault = "conflicting_segments"
    elif declared_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        fault = "missing_segment"
    elif declared_length != len(record.block):
        fault = "wrong_length"
    reassembled = pa.Table.from_pylist(
        [_decode_record(first_segment["file"], record, fault)], _RECORD_SCHEMA
    )
    return reassembled.append_column("copies", [[first_segment["copies"]]])


def _decode_record(file: str, record: Record, fault: str | None = None) -> dict:
    fields = record.fields
    declared_digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    row = {
        "file": file,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": declared_digest,
        "fault": fault,
    }
    if fault or row["record_type"] == "revisit":
        return row
    try:
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        payload = (
            warc_format.extract_http_payload(record.block) if is_http else record.block
        )
    except MalformedRecordError as error:
        return row | {"fault": str(error)}
    digest = hashlib.sha1(payload).hexdigest()
    if declared_digest not in (None, digest):
        return row | {"fault": "wrong_digest"}
    return row | {"payload": payload, "payload_digest": digest}


def _parse_sha1_digest(value: str) -> str | None:
    """Convert a ``sha1:``-prefixed Base32 or hex digest to hex, or return None if invalid."""
    if re.fullmatch(r"(?i)sha1:[a-z2-7]{32}", value, re.ASCII):
        return base64.b32decode(value[5:], casefold=True).hex()
    return value[5:].lower() if re.fullmatch(r"(?i)sha1:[0-9a-f]{40}", value) else None


def _batch_by_size(items: Iterable, size_func, target_bytes: int) -> Iterator[list]:
    """Group items into batches, yielding each as soon as it reaches ``target_bytes``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_func(item)
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch

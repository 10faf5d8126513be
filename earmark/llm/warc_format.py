"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

CRLF = b"\r\n"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class Record(NamedTuple):
    """A record's header fields and content block. Parsed records have lower-case field names."""

    fields: Mapping[str, str]
    block: bytes


class MalformedRecordError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def serialised(record: Record) -> bytes:
    """Serialise a record as a separate gzip member, following the ``.warc.gz`` convention."""
    fields = {**record.fields, "Content-Length": len(record.block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + record.block + 2 * CRLF, 1, mtime=0
    )


def segment_record(record: Record, segment_size: int) -> Iterator[Record]:
    """Split a record into segments, or yield it unchanged if its block fits ``segment_size``."""
    fields, block = record
    if len(block) <= segment_size:
        yield record
        return
    origin_id = fields["WARC-Record-ID"]
    yield Record({**fields, "WARC-Segment-Number": 1}, block[:segment_size])
    for segment_number, start in enumerate(
        range(segment_size, len(block), segment_size), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}:{segment_number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
        }
        if start + segment_size >= len(block):
            continuation_fields["WARC-Segment-Total-Length"] = len(block)
        yield Record(continuation_fields, block[start : start + segment_size])


def parse_records(archive: bytes) -> Iterator[Record]:
    """Yield records from a plain or gzipped archive, raising at the first malformed record."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for version in filter(bytes.strip, stream):
            fields = _parse_header_fields(
                list(iter(lambda: stream.readline().rstrip(CRLF), b""))
            )
            length = get_int_field(fields, "content-length")
            if not version.startswith(b"WARC/") or length is None:
                raise MalformedRecordError("bad_header")
            block = stream.read(length)
            if len(block) < length:
                raise MalformedRecordError("truncated")
            yield Record(fields, block)
    except (EOFError, OSError, MemoryError, zlib.error) as error:
        raise MalformedRecordError("truncated") from error


def get_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Return a header field as an integer, or None if it is missing or invalid."""
    value = fields.get(name, "")
    return int(value) if re.fullmatch(r"[0-9]{1,18}", value) else None


def encode_chunked(payload: bytes, chunk_size: int) -> bytes:
    """Encode the payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return an HTTP message's body, stripping any chunked framing, extensions and trailers."""
    head, separator, body = message.partition(2 * CRLF)
    if not separator:
        raise MalformedRecordError("bad_http")
    if (
        not _parse_header_fields(head.split(CRLF)[1:])
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return body
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        start = header.end()
        end = header.end() + int(header[1], 16)
        if start == end:
            return b"".join(chunks)
        if body[end : end + 2] != CRLF:
            break
        chunks.append(body[start:end])
        offset = end + 2
    raise MalformedRecordError("bad_chunking")


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse headers into a dict keyed by lower-case name, unfolding continuation lines."""
    unfolded = re.sub(r"\n[ \t]+", " ", b"\n".join(lines).decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}

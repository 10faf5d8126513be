"""Tests for writing and reading WARC archives. The corrupt records in this file are synthetic."""

import gzip
import hashlib
import random
from collections import Counter

import pytest

from earmark.llm import queries
from earmark.llm.warc import (
    ArchiveOptions,
    build_page_index,
    read_archives,
    resolve_revisits,
    write_archives,
)
from earmark.llm.warc_format import (
    MalformedRecordError,
    Record,
    extract_http_payload,
    parse_records,
    segment_record,
    serialised,
)
from earmark.statements import load_statement
from tests.llm.corpus import random_text, table
from tests.support import assert_matches_sql, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS + b"3;note=x\r\nabc\r\nA\r\n0123\r\n6789\r\n0\r\nTrailer: y\r\n\r\n"
)


def segments(name, block=CHUNKED_RESPONSE, **extra_fields):
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:{name}>",
        "WARC-Date": "2024-01-01",
    }
    fields |= {
        "WARC-Target-URI": "http://example.com",
        "Content-Type": "application/http",
    }
    return list(segment_record(Record(fields | extra_fields, block), 20))


def test_payload_excludes_chunk_extensions_and_trailers():
    assert extract_http_payload(CHUNKED_RESPONSE) == b"abc0123\r\n6789"
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc") == b"3\r\nabc"


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc\r\n0\r\n\r\n", b"x\r\n", b"3\r\nabc\r\n"]
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(MalformedRecordError):
        extract_http_payload(CHUNKED_HEADERS + body)


def test_parses_uncompressed_archive_with_folded_header():
    archive = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: a\r\n\tb\r\n"
    archive += b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
    fields = {"warc-type": "resource", "note": "a b", "content-length": "2"}
    assert list(parse_records(archive * 2)) == [(fields, b"hi")] * 2


def test_payloads_round_trip_when_segments_span_files(spark, tmp_path):
    htmls = [
        None,
        "",
        "\0\r\n\r\nWARC/1.1\r\n0\r\n\r\n",
        "😀" * 333,
        random_text(1, 40_000),
    ]
    rows = [
        (id, "http://example.com/é\r\nWARC-Type: x", html)
        for id, html in enumerate(htmls)
    ]
    options = ArchiveOptions(chunk=7, segment=900, archive=30_000)
    write_archives(table(spark, rows, PAGES_SCHEMA), str(tmp_path / "out"), options)
    files = list((tmp_path / "out").glob("*.warc.gz"))
    assert len(files) > 3
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    records = read_archives(spark, str(tmp_path / "out")).orderBy("record_id").collect()
    assert [bytes(record.payload).decode() for record in records] == [
        html or "" for html in htmls
    ]
    assert {record.url for record in records} == {
        "http://example.com/%C3%A9%0D%0AWARC-Type:%20x"
    }


def test_writes_revisits_with_nulls_and_duplicate_rows(spark, tmp_path, no_broadcasts):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [(id, None, large_html) for id in (-3, None, 90, 90, *range(60))]
    rows += [(70, None, small_html), (71, None, small_html), (None, None, None)]
    write_archives(
        table(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "out"),
        ArchiveOptions(segment=400),
    )
    expected = []
    for id, _, html in rows:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 90) if html == large_html and id != 90 else ("response", None)
        )
        expected.append(
            (id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref, None)
        )
    index = build_page_index(read_archives(spark, str(tmp_path / "out")))
    assert Counter(collect_tuples(index)) == Counter(expected)


def test_resolve_revisits_restores_payloads(spark, tmp_path, no_broadcasts):
    htmls = [*["é" * 600] * 30, "x" * 1_000, "x" * 1_000, "small", None]
    rows = [(id, f"http://example.com/{id}", html) for id, html in enumerate(htmls)]
    write_archives(table(spark, [*rows, rows[29]], PAGES_SCHEMA), str(tmp_path / "out"))
    records = read_archives(spark, str(tmp_path / "out")).filter("url NOT LIKE '%/31'")
    expected = [
        (url, (html or "").encode(), None)
        for id, url, html in rows
        if id not in (30, 31)
    ]
    expected += [expected[29], (rows[30][1], None, "missing_response")]
    actual = collect_tuples(resolve_revisits(records), "url", "payload", "fault")
    assert Counter(actual) == Counter(expected)


def test_reports_corruption_without_affecting_valid_records(spark, tmp_path):
    short = segments("short")
    conflicting = segments("clash")
    short[1] = short[1]._replace(block=b"less")
    records = [*segments("sound"), segments("sound")[2], *short, *conflicting]
    records.append(conflicting[1]._replace(block=b"?"))
    records += (
        segments("headless")[1:] + segments("endless")[:-1] + segments("gap")[::2]
    )
    records += segments("forged", **{"WARC-Payload-Digest": "sha1:" + "A" * 32})
    records += segments("framing", CHUNKED_HEADERS + b"9\r\nabc")
    random.Random(0).shuffle(records)
    for shard in range(3):
        (tmp_path / f"{shard}.warc.gz").write_bytes(
            b"".join(map(serialised, records[shard::3]))
        )
    (tmp_path / "cut.warc.gz").write_bytes(
        serialised(Record({}, random_text(1, 99).encode()))[:-60]
    )
    (tmp_path / "other.warc").write_bytes(b"not an archive")
    actual = Counter(
        collect_tuples(
            read_archives(spark, str(tmp_path)), "record_id", "fault", "payload"
        )
    )
    faults = dict.fromkeys(("headless", "endless", "gap"), "missing_segment")
    faults |= {"short": "wrong_length", "clash": "conflicting_segments"}
    faults |= {"forged": "wrong_digest", "framing": "bad_chunking"}
    expected = [(f"<urn:{name}>", fault, None) for name, fault in faults.items()]
    expected += [(None, "truncated", None), (None, "bad_header", None)]
    assert actual == Counter([*expected, ("<urn:sound>", None, b"abc0123\r\n6789")])


def test_empty_table(spark, tmp_path):
    write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
    assert build_page_index(read_archives(spark, str(tmp_path / "out"))).collect() == []


def test_sample_pages(spark, sample_dir):
    result = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(result, load_statement("archived_pages"), sample_dir)

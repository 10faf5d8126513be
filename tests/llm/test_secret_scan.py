"""Tests for incremental secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from earmark.llm import queries
from earmark.llm.secret_scan import RULES, scan_history, secret_ledger, update_ledger
from tests.llm.corpus import keeps_extra_columns, uses_python_udf, table
from tests.support import read_table, collect_tuples

FILES_SCHEMA = "path string, revision long, text string"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
)


@pytest.fixture
def ledger(spark, tmp_path):
    return secret_ledger(spark, str(tmp_path / "ledger"))


def reference_findings(text, whole_match=False):
    searches = [
        (
            "assign",
            re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE),
            2,
            6,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 20),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 24),
    ]
    findings = [
        (kind, *match.span(0 if whole_match else group))
        for kind, matches, group, min_length in searches
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def scan(spark, texts, ledger, rules=RULES):
    rows = [("file", revision, text) for revision, text in enumerate(texts)]
    result = scan_history(table(spark, rows, FILES_SCHEMA), ledger, rules).orderBy(
        "revision"
    )
    return [
        list(map(tuple, findings)) for (findings,) in collect_tuples(result, "findings")
    ]


def test_spans_match_regex_reference(spark, ledger):
    fragments = [
        "token",
        "API_Key",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "AKIA",
    ]
    fragments += ["A1B2C3D4", "0123456789ab", "secret=", "K"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    texts += [
        "token=token = abcdefgh",
        "a" * 23,
        "a" * 24,
        "AKIA" + "X" * 15,
        "AKIA" + "X" * 16,
    ]
    texts += ["token=" + "f" * 24, "é secret=abcdef " * 30_000]
    assert scan(spark, texts, ledger) == [reference_findings(text) for text in texts]


def test_detects_url_passwords_private_keys_and_tokens(spark, ledger):
    texts = [
        "see ftp://user:hunter2@example.com",
        "-----BEGIN RSA PRIVATE KEY-----\nQUJD\n-----END",
        "Bearer eyJxxxxxxxx.eyJyyyyyyyy.zzzzzzzz",
        "http://example.com:8080/a@b is plain",
    ]
    expected = [[("url_password", 15, 22)], [("private_key", 0, 37)]]
    assert scan(spark, texts, ledger) == [
        *expected,
        [("web_token", 7, 39), ("bearer", 7, 39)],
        [],
    ]


def test_scans_only_new_blob_rule_pairs(spark, ledger):
    def scan_and_count_rules(rows, rules=RULES):
        new_entries = update_ledger(table(spark, rows, FILES_SCHEMA), ledger, rules)
        return sorted(
            len(versions)
            for (versions,) in collect_tuples(new_entries, "rule_versions")
        )

    history = [("a", 1, "token=abcdef"), ("b", 1, "token=abcdef"), ("a", 2, "clean")]
    assert scan_and_count_rules(history) == [len(RULES)] * 2
    assert scan_and_count_rules([*history, ("renamed", 3, "clean")]) == []
    stricter_rules = (replace(RULES[0], min_length=7), *RULES[1:])
    assert scan_and_count_rules([*history, ("a", 4, "new")], stricter_rules) == [
        1,
        1,
        len(RULES),
    ]
    assert scan(spark, ["token=abcdef"], ledger, stricter_rules) == [[]]
    assert scan(spark, ["token=abcdef"], ledger) == [[("assign", 6, 12)]]
    assert ledger.read().count() == 5


def test_handles_nulls_empty_text_and_duplicate_blobs(spark, ledger, no_broadcasts):
    rows = [
        (None, None, None),
        ("a", 1, ""),
        *[("b", n % 50, "token=abcdef") for n in range(100)],
    ]
    result = scan_history(
        table(spark, rows, FILES_SCHEMA).selectExpr("*", "0 AS findings"), ledger
    )
    actual = Counter(
        (row.path, row.revision, len(row.findings)) for row in result.collect()
    )
    assert actual == Counter(
        (path, revision, int(bool(text))) for path, revision, text in rows
    )
    assert keeps_extra_columns(result) and not uses_python_udf(result)


def test_empty_table(spark, ledger):
    assert scan(spark, [], ledger) == []


def test_sample_documents(spark, sample_dir):
    expected = []
    for row in read_table(sample_dir, "documents"):
        findings = reference_findings(row["text"], whole_match=True)
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        counts = (
            sum(f[0] == kind for f in findings) for kind in ("assign", "access", "hex")
        )
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest())
        )
    result = queries.secret_findings(spark, sample_dir).drop("spans")
    assert sorted(collect_tuples(result)) == sorted(expected)


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    spans_by_text = {
        '😀 Token = "abcdef"': "assign:2:17",
        "secret=" + "f" * 24: "assign:0:31,hex:7:31",
        "password=abcde": "",
        "token=token = abcdefgh": "",
    }
    table(spark, list(enumerate(spans_by_text))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id")
    expected = [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in spans_by_text.values()
    ]
    assert collect_tuples(result, "spans", "base_sha256") == expected

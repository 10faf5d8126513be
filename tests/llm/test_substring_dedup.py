"""Tests for Burrows-Wheeler transform (BWT) merging and BWT-based substring deduplication."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earmark.llm import bwt, queries
from earmark.llm.substring_dedup import remove_repeats
from tests.llm.corpus import keeps_extra_columns, random_text, table
from tests.support import read_table, collect_tuples

STRINGS = st.lists(
    st.text("ab\0é", max_size=12).map(str.encode), min_size=1, max_size=4
)


def brute_force(rows, window):
    """Return the expected removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                removed_mask[start : start + window] = True
            seen.add(substring)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, dtype=np.uint8)[~removed_mask].tobytes()
        results[id] = (list(zip(boundaries[::2], boundaries[1::2])), kept_bytes)
    return results


def outcomes(spark, rows, *options):
    result = remove_repeats(table(spark, rows), *options).collect()
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result
    }


@settings(deadline=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 30))
def test_bwt_merge_matches_full_suffix_sort(shards, depth):
    strings = [string for shard in shards for string in shard]
    merged = bwt.merge([bwt.transform(shard) for shard in shards], depth)
    positions = list(zip(merged.string.tolist(), merged.start.tolist()))
    assert sorted(positions) == [
        (n, i) for n, s in enumerate(strings) for i in range(len(s) + 1)
    ]
    prefixes = [strings[n][i : i + depth] for n, i in positions]
    assert prefixes == sorted(prefixes)
    lcp_lengths = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert merged.common_prefix.tolist() == [0, *lcp_lengths]


@pytest.mark.parametrize("window, bucket_bytes", [(9, 2_000), (14, 10**6)])
def test_repetitive_random_texts_match_brute_force(
    spark, no_broadcasts, window, bucket_bytes
):
    rng = random.Random(window)
    rows = [
        (id, "".join(rng.choices("aab€", k=rng.randrange(150)))) for id in range(-9, 60)
    ]
    assert outcomes(spark, rows, window, bucket_bytes) == brute_force(rows, window)


def test_boundaries_overlaps_and_long_texts(spark):
    passage = "".join(f"{n:03}-" for n in range(25))
    long_text = random_text(1, 30_000)
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        passage[:99],
        passage[:50],
        passage[50:],
        None,
        "",
    ]
    texts += [
        "a" * 100,
        "b" * 101,
        "xy" * 40_000,
        long_text,
        f"{long_text[60_000:140_000]} end",
    ]
    rows = list(enumerate(texts))
    actual = outcomes(spark, rows)
    assert actual[1] == ([(1, 101)], b"[]") and actual[8] == ([(1, 101)], b"b")
    assert actual == brute_force(rows, 100)


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (None, "abcd!"),
        (2, "uvwx1"),
        (2, "uvwx2"),
        (None, None),
    ]
    result = remove_repeats(table(spark, rows).selectExpr("*", "0 AS removed"), 4)
    actual = Counter(
        (id, len(data)) for id, data in collect_tuples(result, "doc_id", "kept_bytes")
    )
    assert actual == {(1, 6): 2, (None, 1): 1, (2, 5): 1, (2, 1): 1, (None, 0): 1}
    assert keeps_extra_columns(result) and result.columns.count("removed") == 1


@pytest.mark.parametrize("step", [1, -1])
def test_detects_repeats_with_duplicate_rows_across_partitions(spark, step):
    text = random_text(2, 300)
    rows = [(1, text), (2, f"<{text[500:700]}>"), (3, ""), (1, text)][::step]
    assert outcomes(spark, rows) == brute_force(set(rows), 100)


def test_empty_table(spark):
    assert outcomes(spark, []) == {}


def test_sample_documents(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}
    expected = []
    for id, (spans, kept_bytes) in brute_force(texts.items(), 100).items():
        size = len(texts[id].encode())
        expected.append(
            (
                id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        sorted(collect_tuples(queries.repeated_substrings(spark, sample_dir)))
        == expected
    )

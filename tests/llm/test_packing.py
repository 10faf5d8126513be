"""Tests for best-fit packing with multiple sequence lengths."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from earmark.llm import queries
from earmark.llm.packing import COSTS, pack_best_fit, pack_sequences, pack_tokens
from earmark.llm.tokens import token_count, token_ids
from tests.llm.corpus import table
from tests.support import collect_tuples

LENGTHS_SCHEMA = "doc_id long, tokens long"


def packed_bins(lengths, costs):
    return [
        (b.capacity, [lengths[i] for i in b.pieces])
        for b in pack_best_fit(lengths, costs)
    ]


def assert_valid_packing(pieces, costs):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        sequence.sort(key=lambda piece: piece.offset)
        ends = [piece.offset + piece.length for piece in sequence]
        assert [piece.offset for piece in sequence] == [0, *ends[:-1]]
        min_capacity = min(size for size in costs if size >= ends[-1])
        assert {(piece.used, piece.capacity) for piece in sequence} == {
            (ends[-1], min_capacity)
        }


def test_assigns_piece_to_best_fit_bin():
    assert packed_bins([1, 4, 5, 7], {10: 10}) == [(10, [7]), (10, [5, 4, 1])]


def test_selects_capacity_with_lowest_cost_per_token():
    assert packed_bins([4, 4], {4: 5, 8: 8}) == [(8, [4, 4])]
    assert packed_bins([4, 4], {4: 3, 8: 8}) == [(4, [4]), (4, [4])]


def test_shrinks_underfilled_bin():
    assert packed_bins([3, 4, 7], {4: 6, 10: 10}) == [(10, [7, 3]), (4, [4])]


def test_packs_each_token_once_with_high_utilization(spark):
    rng = random.Random(0)
    rows = [(id, 1 + int(rng.lognormvariate(6, 1.3))) for id in range(3000)]
    docs = table(spark, rows, LENGTHS_SCHEMA)
    pieces = pack_sequences(docs, F.col("tokens"), pieces_per_shard=800).collect()
    assert_valid_packing(pieces, COSTS)
    expected = [
        (id, start, min(8192, n - start))
        for id, n in rows
        for start in range(0, n, 8192)
    ]
    assert sorted(piece[:3] for piece in pieces) == expected
    capacity = sum({piece.sequence_id: piece.capacity for piece in pieces}.values())
    assert sum(n for _, n in rows) > 0.99 * capacity
    repacked = pack_sequences(
        docs.repartition(3), F.col("tokens"), pieces_per_shard=800
    )
    assert sorted(repacked.collect()) == sorted(pieces)


def test_handles_nulls_duplicates_and_non_positive_lengths(spark):
    rows = [(None, 3), (1, None), (2, 0), (3, -4), (4, 17), *[(5, 2)] * 30]
    costs = {4: 4, 8: 7}
    pieces = pack_sequences(
        table(spark, rows, LENGTHS_SCHEMA), F.col("tokens"), costs, 7
    ).collect()
    packed = [piece for piece in pieces if piece.sequence_id is not None]
    assert_valid_packing(packed, costs)
    assert sorted(p[:3] for p in pieces if p not in packed) == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
    ]
    expected = {
        (None, 0, 3): 1,
        (4, 0, 8): 1,
        (4, 8, 8): 1,
        (4, 16, 1): 1,
        (5, 0, 2): 30,
    }
    assert Counter(piece[:3] for piece in packed) == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    rows = [(id, rng.choices(range(99), k=rng.randrange(30))) for id in range(60)]
    rows += [(None, [1, 2]), (None, [3, 4]), (60, None), (61, []), *[(62, [5] * 9)] * 3]
    docs = table(spark, rows, "doc_id long, tokens array<int>")
    actual = Counter()
    for sequence in pack_tokens(docs, F.col("tokens"), -1, {4: 4, 8: 7}, 40).collect():
        assert sequence.tokens[sequence.used :] == [-1] * (
            sequence.capacity - sequence.used
        )
        assert sequence.used == sum(piece.length for piece in sequence.pieces)
        for id, start, offset, length in sequence.pieces:
            actual[id, start, *sequence.tokens[offset : offset + length]] += 1
    expected = (
        (id, i, *tokens[i : i + 8])
        for id, tokens in rows
        for i in range(0, len(tokens or ""), 8)
    )
    assert actual == Counter(expected)


def test_packs_text_as_token_ids(spark):
    docs = table(spark, [(1, "hello world"), (2, None), (3, " the")])
    sequences = pack_tokens(docs, token_ids("text"), 50_256, {4: 4})
    assert collect_tuples(sequences, "tokens") == [([31_373, 995, 262, 50_256],)]
    assert pack_tokens(table(spark, []), token_ids("text"), 0).collect() == []


def test_empty_table_and_invalid_sequence_length(spark):
    assert pack_sequences(table(spark, []), token_count("text")).collect() == []
    with pytest.raises(ValueError):
        pack_sequences(table(spark, []), F.lit(1), {0: 1})


def test_token_counts(spark):
    texts = [
        None,
        "",
        "hello world",
        "<|endoftext|>",
        " the" * 100_000,
        " " * 1_200_000,
    ]
    counts = table(spark, list(enumerate(texts))).select(token_count("text"))
    assert [count for (count,) in collect_tuples(counts)] == [
        0,
        0,
        2,
        7,
        100_000,
        1_200_000,
    ]


def test_all_sample_documents_are_packed(spark, sample_dir):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    assert_valid_packing(pieces, COSTS)
    assert (
        len({piece.doc_id for piece in pieces})
        == queries.read_table(spark, sample_dir).count()
    )

"""Tests for near-duplicate detection on embeddings."""

import math
from collections import Counter

import numpy as np
import pytest

from earmark.llm import queries
from earmark.llm.embedding_dedup import link_embeddings, quantise
from earmark.statements import load_statement
from tests.llm.corpus import reference_components, table
from tests.support import assert_matches_sql, collect_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def test_quantisation_error_bound_holds_for_heavy_tailed_vectors():
    vectors = np.random.default_rng(0).standard_cauchy((300, 24))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    codes, scales, errors = quantise(vectors)
    dequantised = codes * scales[:, None]
    bounds = errors[:, None] + errors + np.outer(errors, errors)
    assert (
        codes.dtype == np.int8
        and (
            abs(unit_vectors @ unit_vectors.T - dequantised @ dequantised.T) <= bounds
        ).all()
    )


@pytest.mark.parametrize("dimension, block_rows", [(16, 40), (1_100, 1_000)])
def test_clusters_near_threshold_match_brute_force(
    spark, no_broadcasts, dimension, block_rows
):
    rng = np.random.default_rng(dimension)
    centres = rng.normal(size=(12, dimension))[rng.zipf(1.6, 200) % 12]
    vectors = centres + rng.normal(size=centres.shape) * rng.uniform(0.2, 0.5, (200, 1))
    vectors[150:] = vectors[rng.integers(0, 5, 50)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = reference_components(range(200), np.argwhere(adjacency).tolist())
    rows = list(enumerate(vectors.tolist()))
    result = link_embeddings(table(spark, rows, EMBEDDINGS_SCHEMA), 0.9, block_rows)
    expected = [
        (id, adjacency[id].sum() - 1, component_ids[id], component_ids[id] == id)
        for id in range(200)
    ]
    assert sorted(collect_tuples(result)) == expected


def test_resolves_cosine_differences_below_int8_precision(spark):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    rows = [
        (1, [1.0, 0.0]),
        (2, make_unit_vector(0.9 + 1e-12, 1)),
        (3, make_unit_vector(0.9 - 1e-12, -1)),
    ]
    result = link_embeddings(table(spark, rows, EMBEDDINGS_SCHEMA))
    assert sorted(collect_tuples(result)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [*enumerate(invalid_vectors), (20, [1e300, 1e300]), (20, [1e300, 1e300])]
    rows += [(None, [1e-300, 1e-300]), (21, [1.0, 1.0, 0.0]), (22, [-1.0, -1.0])]
    expected = [(id, 0, id, True) for id in (*range(12), 21, 22)]
    expected += [(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False)]
    result = link_embeddings(table(spark, rows, EMBEDDINGS_SCHEMA), block_rows=1)
    assert Counter(collect_tuples(result)) == Counter(expected)


def test_handles_blocks_missing_some_vector_lengths(spark):
    rows = [(2 * n + k, [1.0 + k] * n) for n in range(1, 13) for k in (0, 1)]
    result = link_embeddings(table(spark, rows, EMBEDDINGS_SCHEMA), block_rows=8)
    assert sorted(collect_tuples(result)) == [
        (id, 1, id - id % 2, id % 2 == 0) for id, _ in rows
    ]


def test_empty_table(spark):
    assert link_embeddings(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []


def test_sample_embeddings_match_sql(spark, sample_dir):
    result = queries.embedding_duplicates(spark, sample_dir)
    assert_matches_sql(result, load_statement("embedding_duplicates"), sample_dir)

"""Tests for mixing sources according to target weights."""

import random
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from earmark.llm import queries
from earmark.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tests.llm.corpus import keeps_extra_columns, table
from tests.support import collect_tuples

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def assert_near_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
        assert row.taken == row.copies * row.size <= 2 * row.size
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        error = abs(sum(row.taken for row in rows) - rows[0].target)
        assert error <= max(0.01 * rows[0].target, *(row.size for row in rows))


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "￿", "😀", None]
    docs = table(
        spark, [(1, "x", source) for source in reversed(sources * 2)], DOCS_SCHEMA
    )
    assert dict(collect_tuples(assign_cyclic_weights(docs, (3, 1, 2)))) == dict(
        zip(sources, (3, 1, 2, 3, 1, 2))
    )


@pytest.mark.parametrize(
    "budget, targets",
    [(0.03, [15, 10, 5, 0]), (1.5, [20, 600, 880, 0]), (5, [20, 600, 1380, 0])],
)
def test_redistributes_excess_until_no_target_exceeds_its_cap(spark, budget, targets):
    rows = [(10, 3.0), (300, 2.0), (690, 1.0), (0, 9.0)]
    sources = spark.createDataFrame(rows, "source_size long, weight double")
    actual = [
        target
        for (target,) in collect_tuples(
            compute_source_targets(sources, budget, 2), "target"
        )
    ]
    assert actual == pytest.approx(targets)


def test_sampling_rates_match_probabilities(spark, no_broadcasts):
    docs = table(spark, [(id, "one two", "only") for id in range(4000)], DOCS_SCHEMA)
    weights = spark.createDataFrame([("only", 1.0)], WEIGHTS_SCHEMA)
    plan = plan_mix(docs, weights, 1.25, priority=F.col("doc_id") % 2 * 3 + 1).collect()
    assert Counter(row.copies for row in plan) == {1: 3000, 2: 1000}
    for parity, probability in enumerate((0.1, 0.4)):
        parity_rows = [row for row in plan if row.doc_id % 2 == parity]
        assert {row.chance for row in parity_rows} == {probability}
        assert mean(row.copies - 1 for row in parity_rows) == pytest.approx(
            probability, abs=0.025
        )


def test_skewed_mix_meets_targets_and_is_deterministic(spark):
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(3, 1.2)) for _ in range(1500)]
    docs = table(
        spark,
        [(id, "w " * n, "aabcde"[id % 6]) for id, n in enumerate(sizes)],
        DOCS_SCHEMA,
    )
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    plan = plan_mix(docs, weights, 1.5).collect()
    assert_near_targets(plan)
    mixed = mix_sources(docs.repartition(5), weights, 1.5)
    planned_copies = Counter({row.doc_id: row.copies for row in plan})
    assert Counter(row.doc_id for row in mixed.collect()) == planned_copies
    assert sorted(plan_mix(docs, weights, 1.5, seed=1).collect()) != sorted(plan)


def test_handles_edge_case_documents_and_sources(spark):
    included_rows = [
        (None, "a b", None),
        (1, "c", "x"),
        (1, "c", "x"),
        (2, "w " * 100_000, "x"),
    ]
    excluded_rows = [(3, None, "x"), (4, " \n", "blank"), (5, "no weight", "other")]
    docs = table(spark, included_rows + excluded_rows, DOCS_SCHEMA)
    weights = spark.createDataFrame(
        [(name, 1.0) for name in (None, "x", "blank", "gone")], WEIGHTS_SCHEMA
    )
    mixed = mix_sources(docs, weights, budget=9)
    assert Counter(collect_tuples(mixed, "doc_id", "text", "source")) == Counter(
        included_rows * 2
    )
    assert mixed.columns == docs.columns and keeps_extra_columns(mixed)


@pytest.mark.parametrize("budget, n_rows", [(0.4, 120), (1.5, 450)])
def test_heavily_duplicated_row_is_sampled_to_budget(spark, budget, n_rows):
    docs = table(spark, [(1, "one two", "only")] * 300, DOCS_SCHEMA)
    weights = spark.createDataFrame([("only", 1.0)], WEIGHTS_SCHEMA)
    assert mix_sources(docs, weights, budget).count() == n_rows


def test_empty_table(spark):
    docs = table(spark, [], DOCS_SCHEMA)
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).collect() == []


def test_sample_documents_meet_targets(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert_near_targets(plan)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))

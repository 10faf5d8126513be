"""Tests comparing the generic operators with brute-force references on adversarial inputs."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from earmark.operators import minhash, set_groups
from earmark.operators.components import connected_components
from earmark.operators.joins import lookup, prefilter_by_keys
from earmark.operators.minhash import choose_lsh_params, find_similar
from earmark.operators.numbering import add_row_numbers
from earmark.operators.set_groups import similarity_groups
from earmark.session import session_settings
from earmark.sources.scratch import Scratch
from tests.support import make_df, jaccard, collect_tuples

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_components(edges) -> set[frozenset]:
    groups = {}
    for a, b in edges:
        merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
        groups.update(dict.fromkeys(merged, merged))
    return {group for group in groups.values() if len(group) > 1}


def groups_from_labels(labels_df) -> set[frozenset]:
    rows = collect_tuples(labels_df, "node", "component")
    groups = defaultdict(set)
    for node, component in rows:
        groups[component].add(node)
    assert len(rows) == len(dict(rows)) and all(
        label in groups[label] for label in groups
    )
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_and_distributes_skewed_keys(spark, how):
    keys = [7, 8, None] * 600 + list(range(100, 400))
    df = make_df(spark, [*zip(keys, range(len(keys)))], "key bigint, id bigint")
    lookup_df = make_df(
        spark, [(key, -key) for key in range(1, 400, 2)], "key bigint, value bigint"
    )
    with session_settings(
        spark, NO_COALESCE_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined = collect_tuples(
            lookup(df, lookup_df, "key", "id", how).select(F.spark_partition_id(), "*")
        )
    assert Counter(row[1:] for row in joined) == Counter(
        collect_tuples(df.join(lookup_df, "key", how))
    )
    assert max(Counter(row[0] for row in joined).values()) < 450


@pytest.mark.parametrize("group", [[], ["source"]])
def test_row_numbers_are_consecutive_across_partitions(spark, group):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabc"), rng.choice([0, 0, 0, 1, 2]), id) for id in range(500)
    ]
    with session_settings(spark, NO_COALESCE_SETTINGS):
        df = make_df(spark, rows, "source string, time int, id int")
        numbered_df = add_row_numbers(df, [F.desc("time"), "id"], group)
    counts, expected = defaultdict(int), {}
    for source, _, id in sorted(rows, key=lambda row: (-row[1], row[2])):
        counts[source if group else None] += 1
        expected[id] = counts[source if group else None]
    assert sorted(collect_tuples(numbered_df, "id", "position")) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 150])
def test_connected_components_of_chains_stars_and_cycles(spark, edges_per_task):
    rng = random.Random(0)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, leaf) for leaf in range(1000, 1400)),
        *combinations(range(2000, 2020), 2),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)),
        *[(5000, 5000), (5001, 5002), (5002, 5001)],
    ]
    labels_df = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), edges_per_task
    )
    assert groups_from_labels(labels_df) == reference_components(edges)


def make_similar_sets(rng: random.Random, sizes, per_size: int) -> list[frozenset]:
    """Generate groups of word sets differing by a few words, with many pairs near any threshold."""
    vocabulary = [f"w{n}" for n in range(70)]
    sets = []
    for size in sizes:
        base_words = rng.sample(vocabulary, size)
        for _ in range(per_size):
            sampled_words = rng.sample(base_words, size - rng.randint(0, size // 4))
            sets.append(
                frozenset(
                    sampled_words
                    + rng.sample(vocabulary, rng.randint(0, 1 + size // 8))
                )
            )
    return sets


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_similarity_groups_match_brute_force(spark, threshold):
    sets = make_similar_sets(random.Random(1), [*range(1, 22), 30, 45] * 2, per_size=8)
    pairs = combinations(range(len(sets)), 2)
    expected = reference_components(
        (a, b) for a, b in pairs if jaccard(sets[a], sets[b]) >= threshold
    )
    df = make_df(
        spark, list(enumerate(map(sorted, sets))), "node bigint, words array<string>"
    )
    assert groups_from_labels(similarity_groups(df, threshold)) == expected


def test_find_similar_returns_exact_similarities_with_high_recall(spark):
    threshold = Fraction(7, 10)
    sets = [frozenset()] * 2 + make_similar_sets(
        random.Random(2), [*range(1, 40)] * 4, per_size=4
    )
    df = make_df(
        spark, list(enumerate(map(sorted, sets))), "id bigint, words array<string>"
    )
    matches = collect_tuples(
        find_similar(df.filter("id % 2 = 0"), df.filter("id % 2 = 1"), threshold)
    )
    for id, match_id, similarity in matches:
        assert (
            match_id % 2
            and similarity == float(jaccard(sets[id], sets[match_id])) >= 0.7
        )
    matchable = [
        a for a in sets[::2] if any(jaccard(a, b) >= threshold for b in sets[1::2])
    ]
    assert (
        len({id for id, *_ in matches}) == len(matches) >= 0.95 * len(matchable) > 100
    )


@pytest.mark.parametrize("corpus_size", [0, 10**6, 10**12])
def test_lsh_params_meet_target_recall_for_any_corpus_size(corpus_size):
    bands, rows_per_band = choose_lsh_params(corpus_size, Fraction(7, 10), 0.95)
    assert 1 - (1 - 0.7**rows_per_band) ** bands >= 0.95


@pytest.fixture
def joined_pairs(monkeypatch):
    """Record the row count of each join that generates candidate pairs."""
    pair_counts = []

    def lookup_spy(df, lookup_df, key, *args, **kwargs):
        joined_df = lookup(df, lookup_df, key, *args, **kwargs)
        if key == "cell" or {"a_mask", "b_mask"} <= set(joined_df.columns):
            pair_counts.append(joined_df.count())
        return joined_df

    for module in (minhash, set_groups):
        monkeypatch.setattr(module, "lookup", lookup_spy)
    return pair_counts


def test_boilerplate_does_not_inflate_candidate_pairs(spark, joined_pairs):
    rng = random.Random(3)
    template = [f"common{n}" for n in range(12)]
    sets = [
        template + [f"w{n}" for n in rng.sample(range(3000), 4)] for _ in range(2000)
    ]
    df = make_df(spark, list(enumerate(sets)), "id bigint, words array<string>")
    find_similar(df.filter("id % 2 = 0"), df.filter("id % 2 = 1"), Fraction(7, 10))
    assert sum(joined_pairs) < len(sets)


def test_large_dissimilar_sets_generate_few_candidate_pairs(spark, joined_pairs):
    rng = random.Random(4)
    sets = [sorted(f"w{n}" for n in rng.sample(range(2000), 20)) for _ in range(2000)]
    df = make_df(spark, list(enumerate(sets)), "node bigint, words array<string>")
    assert similarity_groups(df, Fraction(4, 5)).isEmpty()
    assert 0 < sum(joined_pairs) < 2 * len(sets)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-100_000, 100_000)
    retained_ids = {
        id
        for (id,) in collect_tuples(
            prefilter_by_keys(df, df.filter("id % 50 = 0"), "id")
        )
    }
    assert (
        retained_ids >= set(range(-100_000, 100_000, 50)) and len(retained_ids) < 4_100
    )


def test_find_similar_stages_few_rows_for_dissimilar_sets_and_cleans_up(
    spark, monkeypatch
):
    rng = random.Random(5)
    staged_counts = []
    original_stage = Scratch.stage

    def stage_spy(scratch, df):
        df = original_stage(scratch, df)
        staged_counts.append((scratch, df.count()))
        return df

    monkeypatch.setattr(Scratch, "stage", stage_spy)
    sets = [[f"w{n}" for n in rng.sample(range(2000), 25)] for _ in range(2000)]
    df = make_df(
        spark, list(enumerate(sets + sets[:1])), "id bigint, words array<string>"
    )
    matches_df = find_similar(
        df.filter("id < 20"), df.filter("id >= 20"), Fraction(7, 10)
    )
    assert collect_tuples(matches_df) == [(0, 2000, 1.0)]
    assert sum(count for _, count in staged_counts) < 2 * len(sets)
    assert sum(count for scratch, count in staged_counts if scratch.exists()) == 1


def test_matched_ids_are_independent_of_pass_count_and_hot_bucket_threshold(
    spark, monkeypatch
):
    sets = make_similar_sets(random.Random(6), [*range(1, 40)] * 4, per_size=4)
    df = make_df(
        spark, list(enumerate(map(sorted, sets))), "id bigint, words array<string>"
    )

    def find_matched_ids():
        matches_df = find_similar(
            df.filter("id % 2 = 0"), df.filter("id % 2 = 1"), Fraction(7, 10)
        )
        return sorted(collect_tuples(matches_df, "id"))

    single_pass_ids = find_matched_ids()
    monkeypatch.setattr(minhash, "_BUCKETS_PER_PASS", 2000)
    monkeypatch.setattr(minhash, "_CROWD", 0)
    assert find_matched_ids() == single_pass_ids and len(single_pass_ids) > 100

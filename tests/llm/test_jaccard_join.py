"""Tests for the Jaccard similarity join with adaptive prefix filtering."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from earmark.llm import queries
from earmark.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    group_near_duplicates,
)
from earmark.llm.prefix_filter import choose_match_count
from earmark.statements import load_statement
from tests.llm.corpus import (
    keeps_extra_columns,
    random_text,
    reference_components,
    table,
    split_words,
)
from tests.support import assert_matches_sql, jaccard, collect_tuples


def sets_and_links(rows, width, threshold):
    shingle_sets = {}
    for id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[id] = {tuple(words[start : start + width]) for start in starts}
    min_similarity = Fraction(str(threshold))
    links = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= min_similarity
    ]
    return shingle_sets, links


def brute_force(rows, width, threshold):
    shingle_sets, links = sets_and_links(rows, width, threshold)
    component_ids = reference_components(shingle_sets, links)
    return sorted(
        (id, len(shingles), component_ids[id], component_ids[id] == id)
        for id, shingles in shingle_sets.items()
    )


def make_near_duplicate_chains(seed, vocabulary):
    """Generate texts by slightly mutating earlier ones, so groups form chains rather than cliques."""
    rng = random.Random(seed)
    texts = [rng.choices(vocabulary, k=rng.randrange(5, 80)) for _ in range(10)]
    for _ in range(300):
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text[position : position + rng.randrange(3)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
        texts.append(text)
    rng.shuffle(texts)
    return [(id, " ".join(text)) for id, text in enumerate(texts)]


def test_prefix_is_extended_only_while_cost_decreases():
    assert choose_match_count(np.array([1, 1, 5_000, 9_000]), shortest=2, size=100) == 1
    assert (
        choose_match_count(np.array([9, 9, 9, 9, 9, 5_000]), shortest=3, size=100) == 3
    )


@pytest.mark.parametrize(
    "width, threshold, n_words, block_nodes",
    [(4, 0.85, 500, 8), (1, 0.9, 60, 5), (2, 0.7, 9, 300)],
)
def test_groups_match_brute_force(
    spark, no_broadcasts, width, threshold, n_words, block_nodes
):
    rows = make_near_duplicate_chains(width, random_text(0, n_words).split())
    result = group_near_duplicates(table(spark, rows), width, threshold, block_nodes)
    assert sorted(collect_tuples(result)) == brute_force(rows, width, threshold)


def test_link_counts_match_brute_force(spark):
    rows = make_near_duplicate_chains(7, random_text(0, 40).split())
    rows += [rows[0], rows[0], (None, rows[1][1]), (-1, None), (-1, None), (-2, " ")]
    shingle_sets, links = sets_and_links(enumerate(text for _, text in rows), 2, 0.7)
    degrees = Counter(node for link in links for node in link)
    expected = [
        (id, len(shingle_sets[index]), degrees[index])
        for index, (id, _) in enumerate(rows)
    ]
    assert Counter(
        collect_tuples(count_links(table(spark, rows), 2, 0.7, 8))
    ) == Counter(expected)


def test_handles_threshold_boundary_and_short_and_long_texts(spark):
    at_threshold = random_text(1, 23).split()
    below_threshold = random_text(2, 22).split()
    long_text = random_text(3, 40_000)
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:20],
            below_threshold,
            below_threshold[:19],
        )
    ]
    texts += [
        None,
        "",
        " \t\n",
        "A b",
        "a\x0b\rB ",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "a\0x",
        "a\0y",
    ]
    rows = list(enumerate([*texts, long_text, f"{long_text} more"]))
    actual = sorted(collect_tuples(group_near_duplicates(table(spark, rows), 4, 0.85)))
    assert [row[2] for row in actual[:4]] == [0, 0, 2, 3]
    assert actual == brute_force(rows, 4, 0.85)


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    a, b, c = (random_text(seed, 50) for seed in range(3))
    expected = [(1, a), (1, b), (None, c), (7, None), (8, None)]
    docs = table(spark, [*expected, (1, a), (None, f"{a} more"), (5, b)])
    result = drop_near_duplicates(docs)
    assert Counter(collect_tuples(result, "doc_id", "text")) == Counter(expected)
    assert result.columns == docs.columns and keeps_extra_columns(result)


def test_empty_table(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []
    assert count_links(table(spark, [])).collect() == []


def test_sample_documents_match_sql(spark, sample_dir):
    result = queries.similar_documents(spark, sample_dir)
    assert_matches_sql(result, load_statement("similar_documents"), sample_dir)

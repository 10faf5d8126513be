"""Exact clustering of word sets by Jaccard similarity, without an all-pairs comparison.

Only connectivity matters, so a cluster of near-duplicates is linked as a star instead of a
clique. Short sets, which are the vast majority, need no pairwise comparison.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.numbers import is_similar
from earmark.operators.components import connected_components
from earmark.operators.joins import lookup
from earmark.operators.prefixes import build_prefix_signatures, max_droppable_words
from earmark.sources.scratch import Scratch

# A set is short if at most this many of its words can be missing from a similar set.
_MAX_DROPPED = 2


def similarity_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Cluster the ``sets(node, words)`` whose Jaccard similarity is at least ``threshold``.

    ``words`` must be distinct, sorted and non-empty. Returns ``(node, component)`` for sets
    with at least one link, with no false negatives. ``sets`` is read more than once.
    """
    size = F.size("words")
    min_long_size = math.ceil((_MAX_DROPPED + 1) / (1 - threshold))
    with Scratch(sets.sparkSession) as scratch:
        links = _subset_links(sets.filter(size < min_long_size), threshold, scratch)
        if not sets.filter(size >= min_long_size).isEmpty():
            candidate_sets = sets.filter(size >= math.ceil(min_long_size * threshold))
            links = _add_long_links(
                links, candidate_sets, min_long_size, threshold, scratch
            )
        return connected_components(links)


def _subset_links(sets: DataFrame, threshold: Fraction, scratch: Scratch) -> DataFrame:
    """Link short sets by joining on the subsets formed by dropping up to two words.

    Two similar sets both generate their intersection. Among the sets that generate a given
    subset, any set that is similar to another is also similar to the smallest, the hub.
    """
    level = sets.select(
        "node", F.size("words").alias("size"), "words", F.lit("").alias("last")
    )
    subsets = level
    for n_dropped in range(1, _MAX_DROPPED + 1):
        level = (
            level.filter(max_droppable_words(F.col("size"), threshold) >= n_dropped)
            .withColumn("word", F.explode("words"))
            .filter(F.col("word") > F.col("last"))
            .withColumns(
                {"words": F.array_remove("words", F.col("word")), "last": F.col("word")}
            )
            .drop("word")
        )
        subsets = subsets.unionByName(level)
    subset_key = F.concat_ws(" ", "words").alias("subset")
    subsets = scratch.stage(
        subsets.select("node", "size", F.size("words").alias("shared"), subset_key)
    )
    hubs = scratch.stage(
        subsets.groupBy("subset")
        .agg(
            F.min_by("node", "size").alias("hub"),
            F.min("size").alias("hub_size"),
            F.count("*").alias("sets"),
        )
        .filter("sets > 1")
    )
    return (
        lookup(subsets, hubs, "subset", by="node")
        .filter(
            is_similar(F.col("shared"), F.col("size"), F.col("hub_size"), threshold)
        )
        .select(F.col("node").alias("a"), F.col("hub").alias("b"))
    )


def _add_long_links(
    links: DataFrame,
    sets: DataFrame,
    min_long_size: int,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Add the links that involve a long set.

    Similar sets share a signature of their rarest words. Each set is first compared with one
    leader per signature, which connects clusters of near-duplicates at linear cost. Pairs
    within a signature's largest component can then be skipped.
    """
    signatures = scratch.stage(_shared_signatures(sets, threshold, scratch))
    leaders = scratch.stage(
        signatures.groupBy("signature").agg(F.min_by("node", "size").alias("b"))
    )
    leader_pairs = lookup(
        signatures, leaders, "signature", by="node"
    ).withColumnRenamed("node", "a")
    links = scratch.stage(
        links.unionByName(_verify_pairs(leader_pairs, sets, threshold, scratch))
    )

    members = signatures.join(connected_components(links), "node", "left")
    members = scratch.stage(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    component_sizes = (
        members.groupBy("signature", "component").count().groupBy("signature")
    )
    main_components = scratch.stage(
        component_sizes.agg(F.max_by("component", "count").alias("main"))
    )
    members = scratch.stage(lookup(members, main_components, "signature", by="node"))
    main_members = members.filter("component = main")
    other_members = members.filter("component != main")
    is_long = F.col("size") >= min_long_size
    candidates = _candidate_pairs(
        other_members.filter(is_long), members, threshold
    ).unionByName(
        _candidate_pairs(main_members.filter(is_long), other_members, threshold)
    )
    return links.unionByName(_verify_pairs(candidates, sets, threshold, scratch))


def _candidate_pairs(
    larger: DataFrame, smaller: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs that share a signature and pass two cheap upper bounds on their overlap."""
    # The smaller set of a pair can drop fewer words, so a shorter prefix is enough.
    max_skips = max_droppable_words(F.col("size"), 2 * threshold / (1 + threshold))
    smaller = smaller.filter(F.col("skipped") <= max_skips)
    sizes = (F.col("a_size"), F.col("b_size"))
    # Positional filter: after the rarest shared words, only more frequent words can still match.
    position_bound = F.least("a_remaining", "b_remaining")
    # Bitmap filter: each bit in which the masks differ implies a word that is in only one set.
    mask_bound = (
        sum(sizes) - F.bit_count(F.col("a_mask").bitwiseXOR(F.col("b_mask")))
    ) / 2
    return (
        lookup(
            _select_join_side(larger, "a"),
            _select_join_side(smaller, "b"),
            "signature",
            by="a",
        )
        .filter("a_size >= b_size AND a_component != b_component")
        .filter(is_similar(F.least(position_bound, mask_bound), *sizes, threshold))
    )


def _shared_signatures(
    sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return the signatures shared by multiple sets, with each set's size and bit mask."""
    mask = F.expr(
        "aggregate(words, 0L, (bits, word) -> bits | shiftleft(1L, hash(word) & 63))"
    )
    sets_with_mask = sets.select(
        "node", "words", F.size("words").alias("size"), mask.alias("mask")
    )
    signatures = scratch.stage(
        build_prefix_signatures(sets_with_mask, threshold, scratch)
    )
    shared = scratch.stage(signatures.groupBy("signature").count().filter("count > 1"))
    return lookup(signatures, shared, "signature", "node", "left_semi")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    pairs = scratch.stage(pairs.select("a", "b").filter("a != b").distinct())
    sets = sets.select("node", "words")
    pairs = lookup(pairs, sets.toDF("b", "b_words"), "b", by="a")
    pairs = pairs.join(sets.toDF("a", "a_words"), "a")
    overlap = F.size(F.array_intersect("a_words", "b_words"))
    meets_threshold = is_similar(
        overlap, F.size("a_words"), F.size("b_words"), threshold
    )
    return pairs.filter(meets_threshold).select("a", "b")


def _select_join_side(members: DataFrame, side: str) -> DataFrame:
    prefixed_cols = (
        F.col(name).alias(f"{side}_{name}") for name in ("size", "mask", "component")
    )
    remaining = (F.col("size") - F.col("skipped")).alias(f"{side}_remaining")
    return members.select(
        "signature", F.col("node").alias(side), remaining, *prefixed_cols
    )

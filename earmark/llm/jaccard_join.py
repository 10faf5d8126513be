"""An exact Jaccard self-join on word shingles, with adaptive multi-match prefix filtering.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. An initial filter uses a long prefix in hash order, which needs no token frequencies. It prunes
   nodes that share too few prefix tokens with the rest of the corpus, typically the majority.
3. The tokens of the remaining nodes are sorted by ascending frequency, and each node's prefix is
   extended while its estimated cost decreases (:mod:`earmark.llm.prefix_filter`).
4. Nodes are partitioned into blocks of bounded size by *family*, a blocking key that groups likely
   duplicates, and each block is self-joined. A large family's most central node is replicated to
   all of its blocks to connect them.
5. Where nodes in different components share a prefix token, their two blocks form a tile in which
   only those nodes are joined.

Tasks return spanning links instead of all pairs, and skip pairs that are already connected. A group
of near duplicates therefore takes linear work, and no link that would connect two groups is missed.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.llm.arrays import split_batches
from earmark.llm.documents import (
    DOC_KEY_COLUMNS,
    to_keyed_rows,
    to_keyed_texts,
    original_id,
    unpack_rows,
)
from earmark.llm.prefix_filter import (
    choose_match_count,
    min_overlap,
    count_tile_links,
    find_spanning_links,
)
from earmark.llm.shingles import shingle_sets
from earmark.operators.components import connected_components
from earmark.operators.joins import lookup
from earmark.sources.scratch import Scratch, stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_NODES = 300

# This many tokens count as one extra node towards a block's size, which bounds its memory use.
_TOKENS_PER_NODE = 1_000
# The hash-ordered prefix requires one match per this many tokens in the set.
_TOKENS_PER_MATCH = 10
_SET_COLUMNS = ["node", "size", "unshared", "tokens", "prefix", "matches"]


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Group documents that are connected by a Jaccard similarity of at least ``threshold``.

    Returns each row's ``doc_id``, ``n_shingles`` (its distinct shingle count), ``component_id``
    (the smallest id in its group) and ``kept`` (whether it is the group's first document).

    Texts are not truncated. A text shorter than a shingle counts as one shingle; a text that is
    null or has no words has no shingles and forms its own group. Null ids, duplicate ids and
    duplicate rows are handled as described in :mod:`earmark.llm.documents`. Other columns are
    ignored, and empty input produces empty output.
    """
    return _assign_groups(docs, shingle_words, threshold, block_nodes).select(
        original_id("doc").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        original_id("first.doc").alias("component_id"),
        (F.struct(*DOC_KEY_COLUMNS) == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one unmodified row of ``docs`` for each group from :func:`group_near_duplicates`."""
    groups = _assign_groups(docs, shingle_words, threshold, BLOCK_NODES)
    duplicate_keys = (
        groups.filter(F.struct(*DOC_KEY_COLUMNS) != F.col("first"))
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    return unpack_rows(
        to_keyed_rows(docs)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(duplicate_keys, DOC_KEY_COLUMNS, "left_anti")
    )


def count_links(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, n_links)``, counting the other rows directly similar to each.

    Identical sets are compared once and tiles return only counts, but every candidate pair is
    verified. Unlike :func:`group_near_duplicates`, this is therefore quadratic in the number of
    distinct texts in a group. Edge cases are handled as in that function; duplicate rows link to
    each other unless they have no words.
    """
    exact_threshold = _to_exact_threshold(threshold, shingle_words)
    with Scratch(docs.sparkSession) as scratch:
        rows, nodes, sets = _prepare_join_inputs(
            docs, shingle_words, exact_threshold, scratch
        )
        copy_counts = rows.groupBy("digest").agg(F.count("*").alias("copies"))
        nodes = scratch.stage(
            nodes.select("digest", "node").join(copy_counts, "digest")
        )
        sets = scratch.stage(sets.join(nodes.drop("digest"), "node"))
        empty_components = nodes.selectExpr("node", "node AS component").limit(0)
        link_counts = (
            _build_cross_component_tiles(sets, empty_components, block_nodes, scratch)
            .select("tile", "block", "copies", *_SET_COLUMNS)
            .groupBy("tile")
            .applyInArrow(
                lambda tile: count_tile_links(tile, exact_threshold),
                "node long, links long",
            )
            .groupBy("node")
            .agg(F.sum("links").alias("links"))
        )
        n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
        totals = scratch.stage(
            nodes.join(link_counts, "node", "left").select("digest", n_links)
        )
        return stage(
            lookup(rows, totals, "digest", "number", "left").select(
                original_id("doc").alias("doc_id"),
                F.col("size").alias("n_shingles"),
                F.zeroifnull("n_links").alias("n_links"),
            )
        )


def _to_exact_threshold(threshold: float, width: int) -> Fraction:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must be in (0, 1], and a shingle needs a word")
    return Fraction(threshold).limit_denominator()


def _prepare_join_inputs(
    docs: DataFrame, width: int, threshold: Fraction, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return rows and nodes from :func:`_build_nodes`, and sets from :func:`_build_prefix_sets`."""
    texts = to_keyed_texts(docs)
    rows, nodes = _build_nodes(texts, width, threshold, scratch)
    candidates = scratch.stage(
        nodes.filter("may_link").select(*DOC_KEY_COLUMNS, "node")
    )
    return rows, nodes, _build_prefix_sets(texts, candidates, width, threshold, scratch)


def _assign_groups(
    docs: DataFrame, width: int, threshold: float, block_nodes: int
) -> DataFrame:
    """Return ``(doc, variant, size, first)``; ``first`` is the group's smallest document key."""
    exact_threshold = _to_exact_threshold(threshold, width)
    with Scratch(docs.sparkSession) as scratch:
        rows, nodes, sets = _prepare_join_inputs(docs, width, exact_threshold, scratch)
        components = _find_components(sets, exact_threshold, block_nodes, scratch)
        label = F.coalesce("component", "node").alias("label")
        nodes = scratch.stage(nodes.join(components, "node", "left").select("*", label))
        min_keys = scratch.stage(
            nodes.groupBy("label").agg(F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"))
        )
        nodes = scratch.stage(
            lookup(nodes, min_keys, "label", "node").select("digest", "first")
        )
        grouped = lookup(rows, nodes, "digest", "number", "left")
        min_key = F.coalesce("first", F.struct(*DOC_KEY_COLUMNS)).alias("first")
        return stage(grouped.select(*DOC_KEY_COLUMNS, "size", min_key))


def _build_nodes(
    texts: DataFrame, width: int, threshold: Fraction, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their shingle set ``digest``, and one node per distinct non-empty set.

    Each node has its smallest document key, a ``node`` id and a ``may_link`` flag. The flag is
    false if too many tokens in its hash-ordered prefix occur in no other node's prefix.
    """
    schema = "doc long, variant long, size long, digest binary, opening array<long>, spare long"
    node_aggs = (F.min("number").alias("node"), F.count("*").alias("copies"))
    with Scratch(texts.sparkSession) as temp_scratch:
        rows = texts.mapInArrow(partial(_sketch_batches, width, threshold), schema)
        rows = temp_scratch.stage(
            rows.withColumn("number", F.monotonically_increasing_id())
        )
        tokens = rows.select("number", F.explode("opening").alias("token"))
        token_counts = (
            tokens.groupBy("token").agg(*node_aggs).groupBy("node", "copies").count()
        )
        may_link = (F.zeroifnull("count") <= F.col("spare")).alias("may_link")
        nodes = (
            rows.filter("size > 0")
            .groupBy("digest", "spare")
            .agg(F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"), *node_aggs)
            .join(token_counts, ["node", "copies"], "left")
            .select("digest", "first.*", "node", may_link)
        )
        return scratch.stage(rows.drop("opening")), scratch.stage(nodes)


def _build_prefix_sets(
    texts: DataFrame,
    nodes: DataFrame,
    width: int,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Return the remaining candidate nodes with their sorted shared tokens and prefix lengths."""
    node_texts = (
        texts.dropDuplicates(DOC_KEY_COLUMNS)
        .join(nodes, DOC_KEY_COLUMNS)
        .select("node", "text")
    )
    sets = node_texts.mapInArrow(
        partial(_tokenise_batches, width), "node long, tokens array<long>"
    )
    sets = scratch.stage(sets.withColumn("size", F.size("tokens")))
    postings = sets.select("node", "size", F.explode("tokens").alias("token"))
    token_counts = scratch.stage(postings.groupBy("token").count().filter("count > 1"))
    return scratch.stage(
        lookup(postings, token_counts, "token", "node")
        .groupBy("node")
        .applyInArrow(
            lambda node_postings: _plan_node_prefix(node_postings, threshold),
            "node long, size long, unshared long, tokens array<long>, "
            "prefix long, matches long, family long, centrality double",
        )
    )


def _find_components(
    sets: DataFrame, threshold: Fraction, block_nodes: int, scratch: Scratch
) -> DataFrame:
    def find_links(tiles: DataFrame) -> DataFrame:
        grouped = tiles.select("tile", "block", "label", *_SET_COLUMNS).groupBy("tile")
        return scratch.stage(
            grouped.applyInArrow(
                lambda tile: find_spanning_links(tile, threshold), "a long, b long"
            )
        )

    family_links = find_links(_build_family_tiles(sets, block_nodes, scratch))
    components = scratch.stage(connected_components(family_links))
    cross_links = find_links(
        _build_cross_component_tiles(sets, components, block_nodes, scratch)
    )
    return (
        components
        if cross_links.isEmpty()
        else connected_components(cross_links.union(components))
    )


def _assign_blocks(sets: DataFrame, block_nodes: int, scratch: Scratch) -> DataFrame:
    """Hash-partition each ``family`` into blocks and return ``(node, label, block, centre)``."""
    weight = 1 + (F.col("size") - F.col("unshared")) / _TOKENS_PER_NODE
    families = sets.groupBy("family").agg(
        F.ceil(F.sum(weight) / block_nodes).alias("blocks"),
        F.max(F.struct("centrality", "node"))["node"].alias("centre"),
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("node"), "blocks")).alias("block")
    members = sets.select("node", "label", "family")
    members = lookup(members, scratch.stage(families), "family", "node")
    return scratch.stage(members.select("node", "label", block, "centre"))


def _build_family_tiles(
    sets: DataFrame, block_nodes: int, scratch: Scratch
) -> DataFrame:
    blocks = _assign_blocks(
        sets.withColumn("label", F.col("node")), block_nodes, scratch
    )
    assignments = blocks.select(
        "block", F.explode(F.array("node", "centre")).alias("node")
    ).distinct()
    return assignments.join(sets, "node").withColumns(
        {"tile": F.col("block"), "label": F.col("node")}
    )


def _build_cross_component_tiles(
    sets: DataFrame, components: DataFrame, block_nodes: int, scratch: Scratch
) -> DataFrame:
    """Pair each node with every block where another component shares one of its prefix tokens.

    The component in which a token is most frequent is paired only with blocks where other
    components have that token. This avoids a self-join, however many blocks the component spans.
    """
    labelled = sets.drop("tokens").join(components, "node", "left")
    labelled = labelled.withColumns(
        {
            "label": F.coalesce("component", "node"),
            "family": F.coalesce("component", "family"),
        }
    )
    blocked_sets = sets.join(
        _assign_blocks(scratch.stage(labelled), block_nodes, scratch), "node"
    )
    min_prefix = F.slice(
        "tokens", 1, (F.col("prefix") - F.col("matches") + 1).cast("int")
    )
    token = F.explode(min_prefix).alias("token")
    postings = scratch.stage(blocked_sets.select("node", "block", "label", token))
    cross_component_tokens = (
        postings.groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("main"),
            F.count("*").alias("labels"),
        )
        .filter("labels > 1")
    )
    postings = lookup(postings, scratch.stage(cross_component_tokens), "token", "node")
    postings = scratch.stage(
        postings.withColumn("is_main", F.col("label") == F.col("main"))
    )
    join_key = F.struct("token", "is_main").alias("meeting")
    probe_flags = F.explode(
        F.when(F.col("is_main"), F.lit([False])).otherwise(F.lit([False, True]))
    )
    target_blocks = postings.withColumn("is_main", probe_flags).select(
        join_key, F.col("block").alias("host")
    )
    target_blocks = scratch.stage(target_blocks.distinct())
    block_matches = lookup(
        postings.select("node", join_key), target_blocks, "meeting", "node"
    )
    assignments = block_matches.select("node", "host").distinct()
    return assignments.join(blocked_sets, "node").withColumn(
        "tile", F.sort_array(F.array("block", "host"))
    )


def _sketch_batches(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, digest, hash-ordered prefix and limit on unmatched prefix tokens."""
    for batch in split_batches(batches, "text", 2**22):
        sets = shingle_sets(batch["text"], width)
        size = np.array([len(tokens) for tokens in sets])
        min_candidate_size = min_overlap(size, threshold)
        prefix_len = np.minimum(
            size - min_candidate_size + _initial_match_count(size), size
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOC_KEY_COLUMNS},
                "size": size,
                "digest": [hashlib.sha256(tokens).digest()[:16] for tokens in sets],
                "opening": pa.array(
                    [s[:n] for s, n in zip(sets, prefix_len)], pa.list_(pa.int64())
                ),
                "spare": prefix_len - _initial_match_count(min_candidate_size),
            }
        )


def _initial_match_count(size: np.ndarray) -> np.ndarray:
    return -(-size // _TOKENS_PER_MATCH)


def _tokenise_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 2**22):
        tokens = pa.array(shingle_sets(batch["text"], width), pa.list_(pa.int64()))
        yield pa.record_batch({"node": batch["node"], "tokens": tokens})


def _plan_node_prefix(postings: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a node's prefix plan as one row, or no rows if too few of its tokens are shared.

    Tokens unique to this node sort first and count towards its prefix.
    """
    tokens = postings["token"].to_numpy()
    counts = postings["count"].to_numpy()
    size = postings["size"][0].as_py()
    order = np.lexsort((tokens, counts))
    min_prefix_len = len(tokens) - min_overlap(size, threshold) + 1
    matches = (
        choose_match_count(counts[order] - 1, min_prefix_len, size)
        if min_prefix_len > 0
        else 0
    )
    plan = {
        "node": postings["node"][0].as_py(),
        "size": size,
        "unshared": size - len(tokens),
        "tokens": tokens[order],
        "prefix": min_prefix_len + matches - 1,
        "matches": matches,
        "family": tokens.min(),
        "centrality": counts.sum() / size,
    }
    return pa.table({name: [value] for name, value in plan.items()}).slice(
        0, int(min_prefix_len > 0)
    )

"""Exact near-duplicate detection for embeddings, using int8 quantisation to find candidates.

Each unit vector x is quantised to x', a scale times int8 codes, and stored with the norm e of its
quantisation error. By the Cauchy-Schwarz inequality,

    |x . y - x' . y'| <= e(x) + e(y) + e(x) * e(y).

Distinct vectors are hash-partitioned into blocks, and each pair of blocks is a tile whose codes
are multiplied in one task. Only candidate pairs, whose upper bound reaches the threshold, are
verified in double precision, and only their full vectors are shuffled to a tile. There are no
false negatives. Tiles return counts and a spanning forest instead of pairs, so a large cluster of
near duplicates adds computation but no extra rows. Computation is quadratic in the number of
distinct vectors.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.arrays import flatten_lists
from earmark.llm.documents import original_id, sortable_id
from earmark.operators.components import connected_components
from earmark.operators.joins import lookup
from earmark.sources.scratch import Scratch, stage

THRESHOLD = 0.9
BLOCK_ROWS = 4_096

_STRIP_ROWS = 128
# Sums of this many products of int8 codes stay below 2**24, and so are exact in float32.
_EXACT_DIMENSIONS = 1_024
# Well above the float32 rounding error that can accumulate in an upper bound.
_ROUNDING_MARGIN = 1e-5
_TILE_KEY_COLUMNS = ["dimension", "low", "high"]


def link_embeddings(
    embeddings: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Link the rows of ``(vec_id, embedding)`` whose cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether the row has that id).

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked.
    Vectors of different lengths are not linked to each other. Duplicate rows count separately
    and link to each other, and null ids sort last. Other columns are ignored, and empty input
    produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    vector = F.when(_is_valid_vector(F.col("embedding")), F.col("embedding")).alias(
        "vector"
    )
    row_id = F.monotonically_increasing_id().alias("number")
    with Scratch(embeddings.sparkSession) as scratch:
        rows = embeddings.select(sortable_id("vec_id").alias("id"), row_id, vector)
        digest = F.unhex(F.sha2(F.col("vector").cast("string"), 256))
        rows = scratch.stage(
            rows.withColumn("digest", F.coalesce(digest, _singleton_digest()))
        )
        digest_groups = scratch.stage(
            rows.groupBy("digest").agg(
                F.min("number").alias("node"),
                F.count("*").alias("copies"),
                F.min("id").alias("least"),
            )
        )
        nodes = rows.dropna(subset="vector").select(
            F.col("number").alias("node"), "vector"
        )
        nodes = scratch.stage(
            nodes.join(digest_groups.select("node", "copies"), "node")
        )
        links = scratch.stage(
            _verify_candidates(
                _find_candidates(nodes, threshold, block_rows), nodes, threshold
            )
        )
        digest_groups = scratch.stage(_with_components(digest_groups, links, scratch))
        return stage(
            lookup(rows.drop("vector"), digest_groups, "digest", "number").select(
                original_id("id").alias("vec_id"),
                "n_links",
                original_id("first").alias("component_id"),
                (F.col("id") == F.col("first")).alias("kept"),
            )
        )


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-normalise each row and return its int8 codes, scale and quantisation error norm."""
    vectors, norms = _rescale_vectors(vectors)
    normalised = vectors / norms[:, None]
    scales = np.abs(normalised).max(axis=1) / 127
    codes = np.rint(normalised / scales[:, None])
    return (
        codes.astype(np.int8),
        scales,
        np.linalg.norm(normalised - codes * scales[:, None], axis=1),
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _singleton_digest() -> Column:
    """Return a unique fallback digest, so that rows without a valid vector are never grouped."""
    return F.col("number").cast("string").cast("binary")


def _find_candidates(nodes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Return each tile's candidate nodes, with a bitmask of candidate columns for each row node."""
    n_blocks = max(math.ceil(nodes.count() / block_rows), 1)
    block = F.col("block")
    other_block = F.col("other")
    return (
        nodes.withColumn("dimension", F.size("vector"))
        .withColumn("block", F.pmod(F.hash("node"), F.lit(n_blocks)))
        .groupBy("dimension", "block")
        .applyInArrow(
            _quantise_block,
            "dimension int, block int, node binary, codes binary, scale binary, error binary",
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        .groupBy(*_TILE_KEY_COLUMNS)
        .applyInArrow(
            lambda tile: _find_tile_candidates(tile, threshold),
            "dimension int, low int, high int, node long, possible binary",
        )
    )


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    return (
        candidates.join(nodes, "node")
        .groupBy(*_TILE_KEY_COLUMNS)
        .applyInArrow(
            lambda tile: _verify_tile_candidates(tile, threshold),
            "node long, root long, links long",
        )
    )


def _with_components(
    digest_groups: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``(digest, n_links, first)``, where ``first`` is the smallest id in the component."""
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    labelled = scratch.stage(
        digest_groups.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = scratch.stage(
        labelled.groupBy("component").agg(F.min("least").alias("first"))
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    return lookup(labelled, min_ids, "component", "node").select(
        "digest", n_links, "first"
    )


def _quantise_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("node")
    arrays = (block["node"].to_numpy(), *quantise(_to_matrix(block)))
    columns = dict(
        zip(("node", "codes", "scale", "error"), ([arr.tobytes()] for arr in arrays))
    )
    return pa.table(
        {"dimension": block["dimension"][:1], "block": block["block"][:1], **columns}
    )


def _unpack_block(block: dict) -> tuple[np.ndarray, ...]:
    nodes = np.frombuffer(block["node"], dtype=np.int64)
    codes = np.frombuffer(block["codes"], dtype=np.int8).reshape(len(nodes), -1)
    arrays = (codes, np.frombuffer(block["scale"]), np.frombuffer(block["error"]))
    return nodes, *(arr.astype(np.float32) for arr in arrays)


def _find_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    blocks = tile.sort_by("block").to_pylist()
    row_nodes, row_codes, row_scales, row_errors = _unpack_block(blocks[0])
    col_nodes, col_codes, col_scales, col_errors = _unpack_block(blocks[-1])
    is_candidate = np.empty((len(row_nodes), len(col_nodes)), dtype=bool)
    for start in range(0, len(row_nodes), _STRIP_ROWS):
        strip = slice(start, start + _STRIP_ROWS)
        bound = _quantised_dot_products(row_codes[strip], col_codes)
        bound *= row_scales[strip, None]
        bound *= col_scales
        bound += col_errors * (1 + row_errors[strip].max())
        is_candidate[strip] = bound >= (
            threshold - _ROUNDING_MARGIN - row_errors[strip, None]
        )
    if len(blocks) == 1:
        # An off-diagonal tile has no pairs if its other block has no vectors of this dimension.
        is_candidate = np.triu(is_candidate, 1) & (
            blocks[0]["low"] == blocks[0]["high"]
        )
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    bitmasks = [
        row.tobytes()
        for row in np.packbits(is_candidate[row_mask][:, col_mask], axis=1)
    ]
    candidate_nodes = np.r_[row_nodes[row_mask], col_nodes[col_mask]]
    return (
        tile.select(_TILE_KEY_COLUMNS)
        .take(np.zeros(len(candidate_nodes), dtype=int))
        .append_column("node", [candidate_nodes])
        .append_column(
            "possible", pa.array(bitmasks + [None] * col_mask.sum(), pa.binary())
        )
    )


def _verify_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidates and return each linked node's component root and link count."""
    tile = tile.sort_by("node")
    nodes, node_index = np.unique(tile["node"].to_numpy(), return_inverse=True)
    vectors, norms = _rescale_vectors(_to_matrix(tile))
    copies = tile["copies"].to_numpy()
    columns = np.flatnonzero(tile["possible"].is_null())
    n_links = np.zeros(len(nodes), dtype=np.int64)
    roots = np.arange(len(nodes))
    for row, bitmask in enumerate(tile["possible"].to_pylist()):
        if bitmask is not None:
            neighbours = columns[
                np.flatnonzero(np.unpackbits(np.frombuffer(bitmask, dtype=np.uint8)))
            ]
            cosines = (
                vectors[neighbours] @ vectors[row] / (norms[neighbours] * norms[row])
            )
            neighbours = neighbours[cosines >= threshold]
            n_links[node_index[row]] += copies[neighbours].sum()
            n_links[node_index[neighbours]] += copies[row]
            roots_to_merge = np.setdiff1d(
                roots[node_index[neighbours]], roots[node_index[row]]
            )
            if len(roots_to_merge):
                roots[np.isin(roots, roots_to_merge)] = roots[node_index[row]]
    return pa.table({"node": nodes, "root": nodes[roots], "links": n_links}).filter(
        n_links > 0
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return flatten_lists(table["vector"])[0].astype(np.float64).reshape(len(table), -1)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and their norms, scaled by a power of two to avoid overflow when squaring."""
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors, np.linalg.norm(vectors, axis=1)


def _quantised_dot_products(row_codes: np.ndarray, col_codes: np.ndarray) -> np.ndarray:
    """Compute the integer dot products of the codes using NumPy's fast float32 kernel."""
    chunks = (
        slice(i, i + _EXACT_DIMENSIONS)
        for i in range(0, row_codes.shape[1], _EXACT_DIMENSIONS)
    )
    return reduce(
        np.add, (row_codes[:, chunk] @ col_codes[:, chunk].T for chunk in chunks)
    )

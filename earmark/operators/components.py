"""Connected components by iterative graph contraction.

Each iteration splits the edges into partitions of bounded size, contracts each independently,
and connects the local components that share a node. Those edges form the next, smaller graph.
Nodes are re-ranked by hash in each iteration and only local minima are retained, so the iteration
count is logarithmic in the graph size rather than dependent on its diameter (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020). The edge count never
grows, and the edges of a high-degree node are spread over as many partitions as needed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.operators.joins import lookup
from earmark.sources.scratch import Scratch

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of the undirected graph ``edges(a bigint, b bigint)``.

    Returns ``(node, component)``, where ``component`` is the id of one of its member nodes.
    Nodes with only self-loops are excluded.
    """
    scratch = Scratch(edges.sparkSession)
    edges = scratch.stage(edges.select("a", "b").filter("a != b"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    levels = []
    # The first iteration is always parallel; a contracted graph that fits one partition finishes in one task.
    while (
        num_partitions := math.ceil(edges.count() / edges_per_task)
    ) > 1 or not levels:
        local_components = _contract_partitions(
            edges, len(levels), max(num_partitions, parallelism)
        )
        # A node has at most one root per partition.
        roots = scratch.stage(
            local_components.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        levels.append(roots.select("node", F.array_min("roots").alias("parent")))
        root_edges = roots.select(
            F.array_min("roots").alias("a"), F.explode("roots").alias("b")
        )
        edges = scratch.stage(root_edges.filter("a != b").distinct())
    final_level = (
        _contract_partitions(edges, len(levels), 1) if num_partitions else levels.pop()
    )
    labels = final_level.toDF("node", "component")
    for parents in reversed(levels):
        parent_labels = scratch.stage(labels).toDF("parent", "label")
        label = F.coalesce("label", "parent").alias("component")
        labels = lookup(parents, parent_labels, "parent", "node", "left").select(
            "node", label
        )
    return labels


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its component, within one task."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src][is_unmerged]
        dst = roots[dst][is_unmerged]
    return roots


def _contract_partitions(
    edges: DataFrame, level: int, num_partitions: int
) -> DataFrame:
    ranks = {
        f"rank_{endpoint}": F.xxhash64(F.lit(level), endpoint)
        for endpoint in ("a", "b")
    }
    ranked = edges.withColumns(ranks)
    range_keys = (F.greatest(*ranks), F.least(*ranks))
    partitioned = (
        ranked.repartitionByRange(num_partitions, *range_keys)
        if num_partitions > 1
        else ranked.coalesce(1)
    )
    return partitioned.mapInArrow(_contract_partition, "node bigint, root bigint")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-ranked node reachable within that partition."""
    batches = list(batches)
    if not batches:
        return
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    _, first_indices, endpoints = np.unique(
        np.r_[rank_a, rank_b], return_index=True, return_inverse=True
    )
    nodes = np.r_[a, b][first_indices]
    roots = find_component_roots(len(nodes), *np.split(endpoints, 2))
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})

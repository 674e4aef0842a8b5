"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.groups import lookup_join, with_group_totals
from tidemark.sources.workspace import materialize

_NODE_ROOT_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each node of the ``(hub, node)`` edges with the smallest reachable ID as ``component``.

    Each task contracts a range partition of the edges to one root per local component. Nodes shared
    between partitions connect their roots, producing a much smaller graph for the next level. Roots
    are chosen at random, so even a long chain shrinks by a constant factor per level. Edges are
    undirected, but using the higher-degree endpoint as ``hub`` reduces the number of levels; a
    skewed hub is split across as many partitions as needed. Each level is checkpointed, and
    iteration stops once the edges fit in a single partition.
    """
    levels = []
    edges = materialize(
        edges.filter(F.col("hub") != F.col("node")).select("hub", "node")
    )
    while (num_partitions := math.ceil(edges.count() / links_per_task)) > 1:
        partitioned = edges.repartitionByRange(num_partitions, "hub", "node")
        local_roots = partitioned.mapInArrow(
            partial(_contract_edges, seed=len(levels)), _NODE_ROOT_SCHEMA
        )
        # A node gets at most one root from each task, so these lists stay short.
        roots = F.sort_array(F.collect_set("root")).alias("roots")
        level = materialize(local_roots.groupBy("node").agg(roots))
        levels.append(level.selectExpr("node", "roots[0] AS root"))
        root_edges = level.selectExpr("roots[0] AS hub", "explode(roots) AS node")
        edges = materialize(root_edges.filter("hub != node").distinct())
    labels = materialize(
        edges.coalesce(1).mapInArrow(
            partial(_contract_edges, seed=None), _NODE_ROOT_SCHEMA
        )
    )
    if not levels:
        return labels.withColumnRenamed("root", "component")
    for level in reversed(levels):
        parent_labels = labels.selectExpr("node AS root", "root AS top")
        joined = lookup_join(level, parent_labels, "root", "node")
        labels = materialize(
            joined.select("node", F.coalesce("top", "root").alias("root"))
        )
    components = with_group_totals(labels, "root", "node", component=F.min("node"))
    return materialize(components.select("node", "component"))


def local_connected_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest reachable node for each of nodes 0 to ``num_nodes - 1``, in memory."""
    parent = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int | None
) -> Iterator[pa.RecordBatch]:
    """Map each node to its local component's root: a random node if seeded, else the smallest."""
    edges = [np.column_stack([batch["hub"], batch["node"]]) for batch in batches]
    if not edges:
        return
    endpoints = np.concatenate(edges).ravel()
    # Multiplying by an odd number permutes the ID order without introducing collisions.
    multiplier = (
        1 if seed is None else np.random.default_rng(seed).integers(1 << 63) | 1
    )
    _, first_indices, node_indices = np.unique(
        endpoints * multiplier, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = local_connected_components(
        node_indices[0::2], node_indices[1::2], len(nodes)
    )
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})

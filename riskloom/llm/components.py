"""Distributed connected components using recursive graph contraction."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from riskloom.llm.batches import ngram_hashes
from riskloom.sources.workspace import materialize, ship_package

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Return each ``node`` and its component ``root``, given integer edges (``a``, ``b``). Self-loops are ignored.

    Two nodes share a root if and only if they are connected, and the root belongs to their component. Each task
    contracts one range partition of the edges. Where tasks assign a node different roots, those roots form the next,
    much smaller graph. Range partitioning spreads the edges of high-degree nodes across tasks, and roots are chosen by
    a different hash at each level, so long chains shrink geometrically.
    """
    ship_package(edges.sparkSession)
    canonical_edges = edges.where("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    edges = materialize(canonical_edges.distinct())
    n_tasks = math.ceil(edges.count() / edges_per_task)
    contract = functools.partial(_contract_edges, level)
    schema = "node bigint, root bigint, draw bigint"
    if n_tasks <= 1:
        return materialize(edges.coalesce(1).mapInArrow(contract, schema).drop("draw"))

    symmetric_edges = edges.union(edges.select("b", "a"))
    local_roots = materialize(
        symmetric_edges.repartitionByRange(2 * n_tasks, "a", "b").mapInArrow(
            contract, schema
        )
    )
    roots = materialize(
        local_roots.groupBy("node").agg(min_by("root", "draw").alias("hub"))
    )
    contracted_edges = local_roots.join(roots, "node").select(
        col("root").alias("a"), col("hub").alias("b")
    )
    merged_roots = connected_components(
        contracted_edges, edges_per_task, level + 1
    ).withColumnRenamed("node", "hub")
    return materialize(
        roots.join(merged_roots, "hub", "left").select(
            "node", coalesce("root", "hub").alias("root")
        )
    )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, for an in-memory graph with nodes numbered from 0."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_edges(
    level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edge_arrays:
        endpoints = np.hstack(edge_arrays).ravel().astype(np.int64)
        # The hash is a bijection on single integers, so distinct nodes never collide.
        hashes = ngram_hashes(endpoints.view(np.uint64) + np.uint64(level), 1).view(
            np.int64
        )
        hashes, first_indices, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = local_connected_components(len(hashes), *local_ids.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "draw": hashes[roots]}
        )

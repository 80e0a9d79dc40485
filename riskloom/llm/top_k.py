"""Exact top-k search by inner product with no-random-access aggregation (Fagin, Lotem and Naor, 2003).

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. A task sorts its shard into one
list per dimension and searches those lists for one block of queries. Spark then merges each query's per-shard top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.tables import stored
from riskloom.sources.workspace import ship_package

ROWS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 8192

_QUERIES_PER_READ = 128


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it. Null if the vector is null or has a null, NaN or infinity."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_by_inner_product(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    rows_per_shard: int = ROWS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. A query never matches its
    own id, and ties go to the smaller id. Rows with a null id, vector or component are dropped. Ids are deduplicated,
    keeping the greatest vector. Shorter vectors are zero-padded. If either input is empty, so is the result. A top-k
    score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(rows.sparkSession)
    rows = _prepare_vectors(rows)
    queries = _prepare_vectors(queries)
    n_shards = 1 + rows.count() // rows_per_shard
    n_blocks = 1 + queries.count() // queries_per_block

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        partitioned = df.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
        )
        replica_ids = explode(sequence(lit(0), lit(n_replicas - 1)))
        return partitioned.withColumn(replica_col, replica_ids).groupBy(
            "shard", "block"
        )

    tiles = group_by_tile(rows, "shard", n_shards, "block", n_blocks).cogroup(
        group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    )
    schema = "query_id bigint, vec_id bigint, score bigint"
    shard_top_k = tiles.applyInArrow(
        lambda shard, block: _search_tile(shard, block, k), schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class SortedLists:
    """Per-dimension row lists sorted by descending magnitude, so the next entry bounds all unread entries."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def winners(
        self, weights: np.ndarray, is_candidate: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield the query and row indices of each query's top ``k`` candidates, with the scan depth that resolved them.

        Each round scans half of the remaining entries in every list. A row is pruned once its upper bound falls below
        the k-th best lower bound, and a query terminates when at most ``k`` candidates remain.
        """
        n_rows, depth = len(self.rows), 0
        k = min(k, n_rows)
        queries = np.arange(len(weights))
        rows = np.arange(n_rows)
        # Scale the scores so that the row index can be subtracted as a tie-breaker.
        weights = weights * n_rows
        scores = np.tile(-rows, (len(queries), 1)).astype(weights.dtype)
        unread = np.ones_like(self.values)
        while len(queries):
            scan_range = slice(depth, depth := (depth + n_rows + 1) // 2)
            new_values = np.zeros_like(self.values)
            np.put_along_axis(
                new_values, self.rows[scan_range], self.values[scan_range], axis=0
            )
            np.put_along_axis(unread, self.rows[scan_range], 0, axis=0)
            scores += weights[queries] @ new_values[rows].T
            error_bound = (
                np.abs(weights[queries] * self.values[min(depth, n_rows - 1)])
                @ unread[rows].T
            )
            threshold = np.partition(
                np.where(is_candidate, scores - error_bound, -np.inf), -k, axis=1
            )[:, [-k]]
            is_candidate = is_candidate & (scores + error_bound >= threshold)
            is_done = is_candidate.sum(axis=1) <= k
            query_idx, row_idx = np.nonzero(is_candidate[is_done])
            yield queries[is_done][query_idx], rows[row_idx], depth
            is_active_row = is_candidate[~is_done].any(axis=0)
            remaining = np.ix_(~is_done, is_active_row)
            queries = queries[~is_done]
            rows = rows[is_active_row]
            scores = scores[remaining]
            is_candidate = is_candidate[remaining]


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_rows = df.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    max_vector = F.max(col("vector").cast("array<bigint>")).alias("vector")
    return stored(
        valid_rows.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
            max_vector
        ),
        "vectors",
    )


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_tile(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if shard.num_rows and block.num_rows:
        shard = shard.sort_by("vec_id")
        row_ids = shard["vec_id"].to_numpy()
        query_ids = block["vec_id"].to_numpy()
        vector_columns = (
            shard["vector"].combine_chunks(),
            block["vector"].combine_chunks(),
        )
        width = max(
            column.value_lengths().to_numpy().max(initial=1)
            for column in vector_columns
        )
        vectors, weights = (
            _to_padded_matrix(column, width) for column in vector_columns
        )
        # Doubles are fast but only exact up to 2**53, so fall back to Python integers for larger scores.
        score_bounds = np.abs(weights.astype(float)) @ (
            np.abs(vectors.astype(float)).max(axis=0) + 1
        )
        dtype = float if (score_bounds.max() + 1) * len(vectors) < 2**52 else object
        vectors = vectors.astype(dtype)
        weights = weights.astype(dtype)
        sorted_lists = SortedLists(vectors)
        for start in range(0, len(weights), _QUERIES_PER_READ):
            batch = slice(start, start + _QUERIES_PER_READ)
            for query_idx, row_idx, _ in sorted_lists.winners(
                weights[batch], query_ids[batch, None] != row_ids, k
            ):
                results["query_id"].extend(query_ids[batch][query_idx].tolist())
                results["vec_id"].extend(row_ids[row_idx].tolist())
                results["score"].extend(
                    map(int, (weights[batch][query_idx] * vectors[row_idx]).sum(axis=1))
                )
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in results.items()}
    )

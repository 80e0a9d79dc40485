"""Data-parallel aggregation over training data.

Rows are packed once into compressed, cached NumPy blocks. In each pass, tasks compute partial sums over their blocks
for many models at once, Spark aggregates them per model, and only a small result per model is collected. A search
therefore scans the data once per iteration instead of once per iteration, fold and candidate.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, LongType, StructType

from riskloom.functions.vectors import rebatch
from riskloom.session import exempt_modules_from_collection, limit_arrow_batches
from riskloom.sources.workspace import materialize

TASKS_PER_CORE = 2

_CODEC = "zstd"
_BLOCK_SCHEMA = StructType().add("block", BinaryType()).add("size", LongType())
_PARTIAL_SUM_SCHEMA = "model bigint, source bigint, total array<double>"
_RESULT_SCHEMA = StructType().add("model", LongType()).add("content", BinaryType())


def _serialize_blocks(blocks: Iterable[Any]) -> Iterator[pa.RecordBatch]:
    """Pickle and compress blocks, since Spark's cache does not compress binary values, even on disk."""
    for payload in map(pickle.dumps, blocks):
        yield pa.record_batch(
            {
                "block": [pa.compress(payload, _CODEC, asbytes=True)],
                "size": [len(payload)],
            }
        )


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    exempt_modules_from_collection()
    for batch in batches:
        for block, size in zip(batch["block"], batch["size"].to_pylist()):
            yield pickle.loads(pa.decompress(block.as_buffer(), size, _CODEC))


class BlockDataset:
    """A DataFrame with one block per row, checkpointed so that executor loss only requires reloading the lost blocks."""

    def __init__(self, frame: DataFrame, partitions: int):
        self._frame = materialize(frame).persist()
        self.partitions = partitions

    @classmethod
    def of(
        cls,
        df: DataFrame,
        partitions: int,
        rows_per_block: int,
        pack: Callable[[pa.RecordBatch], Any],
    ) -> BlockDataset:
        """Repartition by ``id`` and split each partition into blocks. The layout is deterministic."""
        limit_arrow_batches(df.sparkSession)
        partitioned_df = df.repartition(partitions, "id").sortWithinPartitions("id")
        blocks_df = partitioned_df.mapInArrow(
            lambda batches: _serialize_blocks(
                map(pack, rebatch(batches, rows_per_block))
            ),
            _BLOCK_SCHEMA,
        )
        return cls(blocks_df, partitions)

    def rows(
        self, expand: Callable[[Any], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Expand each block into DataFrame rows with the given schema."""
        return self._frame.mapInArrow(
            lambda batches: chain.from_iterable(
                map(expand, _deserialize_blocks(batches))
            ),
            schema,
        )

    def aggregate(
        self,
        measure: Callable[[Any], Iterable[tuple[int, np.ndarray]]],
        conclude: Callable[[int, np.ndarray], Any],
    ) -> dict[int, Any]:
        """Sum the vectors from ``measure`` per model across all blocks and collect ``conclude(model_id, total)``."""
        # A partial sum can be larger than its partition, so cap the task count by cluster size rather than data size.
        num_tasks = min(
            self.partitions,
            TASKS_PER_CORE * self._frame.sparkSession.sparkContext.defaultParallelism,
        )
        blocks_df = (
            self._frame.coalesce(num_tasks)
            if num_tasks < self.partitions
            else self._frame
        )
        if num_tasks == 1:
            results_df = blocks_df.mapInArrow(
                lambda batches: _finalize_totals(
                    conclude, _compute_partial_sums(measure, batches)
                ),
                _RESULT_SCHEMA,
            )
        else:
            partial_sums_df = blocks_df.mapInArrow(
                partial(_compute_partial_sums, measure), _PARTIAL_SUM_SCHEMA
            )
            # Sum in a fixed order to keep floating-point totals deterministic.
            sorted_df = partial_sums_df.repartition("model").sortWithinPartitions(
                "model", "source"
            )
            total = vector_to_array(
                Summarizer.sum(array_to_vector(col("total")))
            ).alias("total")
            results_df = (
                sorted_df.groupBy("model")
                .agg(total)
                .mapInArrow(partial(_finalize_totals, conclude), _RESULT_SCHEMA)
            )
        return {
            model_id: pickle.loads(payload)
            for model_id, payload in results_df.collect()
        }

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self._frame.unpersist()


def _compute_partial_sums(
    measure, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for block in _deserialize_blocks(batches):
        for model_id, block_sum in measure(block):
            totals[model_id] = (
                totals[model_id] + block_sum if model_id in totals else block_sum
            )
    for model_id, total in totals.items():
        yield pa.record_batch(
            {
                "model": [model_id],
                "source": [TaskContext.get().partitionId()],
                "total": [total],
            }
        )


def _finalize_totals(
    conclude, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    exempt_modules_from_collection()
    for batch in batches:
        for model_id, total in zip(batch["model"].to_pylist(), batch["total"]):
            payload = pickle.dumps(conclude(model_id, total.values.to_numpy()))
            yield pa.record_batch({"model": [model_id], "content": [payload]})

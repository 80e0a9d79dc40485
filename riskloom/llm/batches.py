"""Utilities for running NumPy code over a column in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from riskloom.sources.workspace import ship_package

SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and cap Arrow batches at ``SLICE_BYTES``, unless the session sets its own limit.

    With Spark's default 64 MB batches, every task allocates several times that in both the JVM and the Python worker.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


def make_batch_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a picklable function over a null-free array of strings, bytes or id lists.

    ``batch_fn`` is broadcast along with the model it is bound to, so that model must have a bounded size.
    """
    prepare_workers(spark)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)

    @arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_fn.value, iter_bounded_slices(batch))

    # Prevent the optimizer from inlining the UDF into filters, which would evaluate it twice.
    return apply_in_slices.asNondeterministic()


def iter_bounded_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``SLICE_BYTES`` plus one value. Values are never split."""
    offsets = (
        4 * values.offsets.to_numpy().astype(np.int64)
        if pa.types.is_list(values.type)
        else byte_view(values)[0]
    )
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // SLICE_BYTES))
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``values`` at ``offsets``, which are measured in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lookup_indices(
    values: pa.Array, dictionary: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in a large ``dictionary``, or -1 if absent. Neither input may have duplicates.

    The hash table is built on ``values`` only, since inserting costs several times as much as probing.
    """
    matches = pc.index_in(dictionary, values).fill_null(len(values)).to_numpy()
    indices = np.full(len(values) + 1, -1)
    indices[matches] = np.arange(len(matches))
    return indices[:-1]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def ngram_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each window of ``n`` consecutive unsigned integers."""
    hashes = np.full(max(len(items) - n + 1, 0), n, np.uint64) * _ODD_MULTIPLIER
    for offset in range(n):
        hashes ^= items[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded. ``codes`` index the distinct words in ``spellings``."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        parts = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(parts.values).to_numpy() > 0
        words = parts.values.filter(non_empty).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            lengths_to_offsets(non_empty)[parts.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        vocabulary = self.spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]

"""Shared training abstractions: the training set, fit specification, and model and trainer interfaces."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Any, ClassVar, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from riskloom.functions import scalar
from riskloom.functions.vectors import to_matrix
from riskloom.learning.blocks import BlockDataset
from riskloom.sources.workspace import ship_package

MODEL_SEED = 42
MAX_SUBSETS = 63

# A partition needs enough rows to amortize its shuffle output, and holds at most 128 MB of feature values.
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_CELLS = 16_000_000

# A task processes one block at a time and holds a few copies of it, so these limits bound Python worker memory.
MAX_BLOCK_ROWS = 10_000
MAX_BLOCK_CELLS = 1_000_000

Settings = Mapping[str, Any]


class FitSpec(NamedTuple):
    """The hyperparameters and training subset index for one model."""

    settings: Settings
    subset: int = 0


class TrainingBlock(NamedTuple):
    """A block of training rows. ``subsets`` is a bitmask in which bit n is set if the row belongs to subset n."""

    ids: np.ndarray
    labels: np.ndarray
    subsets: np.ndarray
    values: np.ndarray

    def members(self, subset: int) -> np.ndarray:
        """Return the indices of the rows in a subset."""
        return np.flatnonzero(self.subsets >> subset & 1)


class Model(Protocol):
    """A fitted classifier."""

    def with_score(self, df: DataFrame, features: Column) -> DataFrame:
        """Add a ``score`` column with the probability of class 1, given an ``array<double>`` feature column."""

    def save(self, path: str) -> dict:
        """Return the model as a JSON-serializable record, writing any other artifacts to a new folder at ``path``."""

    @classmethod
    def load(cls, path: str, record: dict) -> Model:
        """Load a model from the record and artifacts produced by ``save``."""


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 1 / (1 + np.exp(np.minimum(-margins, 700)))


def _batch_to_block(batch: pa.RecordBatch) -> TrainingBlock:
    return TrainingBlock(
        *(batch[name].to_numpy() for name in ("id", "label", "subsets")),
        to_matrix(batch["features"]),
    )


class TrainingSet:
    """Training examples (``id``, 0/1 ``label``, ``features``) with subsets defined by SQL predicates.

    Subsets may overlap, as cross-validation training splits do, but each row is stored only once. Use as a context
    manager to release the cached blocks on exit.
    """

    def __init__(
        self,
        examples: DataFrame,
        subsets: Sequence[str] = ("true",),
        partitions: int | None = None,
    ):
        if len(subsets) > MAX_SUBSETS:
            raise ValueError(f"At most {MAX_SUBSETS} subsets are supported")
        self.spark = examples.sparkSession
        mask_expr = " + ".join(
            f"if({condition}, {1 << n}L, 0L)" for n, condition in enumerate(subsets)
        )
        self.frame = examples.selectExpr(
            "id", "label", f"{mask_expr} AS subsets", "features"
        ).where("subsets != 0")
        self.rows, valid_row_count, self.width, self.fingerprint, *counts = (
            self.frame.selectExpr(
                "count(1)",
                f"count_if(label IN (0, 1) AND forall(features, value -> abs(value) < {scalar.INFINITY}))",
                "coalesce(max(size(features)), 0)",
                "bit_xor(xxhash64(id, label, subsets, features))",
                *(
                    f"count_if(getbit(subsets, {n}) = 1 AND label = {c})"
                    for n in range(len(subsets))
                    for c in (0, 1)
                ),
            ).first()
        )
        if valid_row_count < self.rows:
            raise ValueError(
                "Training needs finite features and labels that are 0 or 1"
            )
        self.class_counts = [
            {0: negatives, 1: positives}
            for negatives, positives in zip(counts[::2], counts[1::2])
        ]
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, self.rows // MIN_PARTITION_ROWS
        )
        self.partitions = partitions or max(
            1, parallelism, math.ceil(self.rows * self.width / MAX_PARTITION_CELLS)
        )

    @cached_property
    def blocks(self) -> BlockDataset:
        """The rows as cached NumPy blocks, for learners that iterate over the data directly."""
        ship_package(self.spark)
        block_rows = min(
            MAX_BLOCK_ROWS, math.ceil(MAX_BLOCK_CELLS / max(self.width, 1))
        )
        return BlockDataset.of(self.frame, self.partitions, block_rows, _batch_to_block)

    def require_both_classes(self, subset: int) -> None:
        """Raise ``ValueError`` unless the subset contains rows of both classes."""
        if not all(self.class_counts[subset].values()):
            raise ValueError("A classifier needs training rows of both classes")

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *exc_info) -> None:
        if "blocks" in vars(self):
            self.blocks.release()


class Trainer:
    """Base class for fitting one type of model on a training set. Use as a context manager."""

    name: ClassVar[str]

    def __init__(self, training_set: TrainingSet):
        self.training = training_set

    @property
    def fits_per_pass(self) -> int:
        """The maximum number of fits that can share a data pass while their statistics stay within task memory."""
        raise NotImplementedError

    def prepare(self, fit_specs: Sequence[FitSpec]) -> None:
        """Precompute the state shared by these fits before they are trained in separate batches."""

    def fit(self, fit_specs: Sequence[FitSpec]) -> list[Model]:
        """Train one model per fit specification."""
        raise NotImplementedError

    def scores(self, models: Sequence[Model], subsets: Sequence[int]) -> DataFrame:
        """Score each model on its subset, returning ``label``, ``score`` and the model index in ``fit``."""
        raise NotImplementedError

    def __enter__(self) -> Trainer:
        return self

    def __exit__(self, *exc_info) -> None:
        pass

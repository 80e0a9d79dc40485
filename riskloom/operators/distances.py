"""Exact distances between the distributions of many columns in two tables.

Each task converts chunks of a column into sorted runs of distinct values and their counts. The runs are split into
segments and shuffled by column and value range, which avoids holding a whole column in one task or one row per value.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from riskloom.functions.vectors import rebatch, to_matrix
from riskloom.operators.columns import VALUES_COLUMN
from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.session import exempt_modules_from_collection, limit_arrow_batches
from riskloom.sources.workspace import ship_package

SPLITS = ("train", "test")

# Number of values (rows x columns) a task sorts at a time. This bounds Python worker memory.
CHUNK_CELLS = 4_000_000

# Average number of run values per range. The choice of range boundaries does not affect the distance.
TARGET_VALUES_PER_RANGE = 250_000

_RUN_SCHEMA = (
    "slot bigint, values array<double>, counts array<bigint>, cuts array<double>, "
    "rows bigint, total double, centre double, deviations double, squares double"
)
_RUN_SEGMENT_SCHEMA = "slot bigint, part bigint, side string, rows bigint, values array<double>, counts array<bigint>"


def build_sorted_runs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build sorted runs of each column's finite values, with partial sums and sampled range boundaries (``cuts``)."""
    ship_package(df.sparkSession)
    limit_arrow_batches(df.sparkSession)
    sort_partition = partial(
        _sort_chunks,
        math.ceil(CHUNK_CELLS / max(len(columns), 1)),
        TARGET_VALUES_PER_RANGE,
    )
    return FeatureMatrix.of(df, columns).frame.mapInArrow(sort_partition, _RUN_SCHEMA)


def _sort_chunks(
    rows: int, values_per_range: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    exempt_modules_from_collection()
    for chunk in rebatch(batches, rows):
        finite_columns = (
            values[np.isfinite(values)]
            for values in map(np.ascontiguousarray, to_matrix(chunk[VALUES_COLUMN]).T)
        )
        if runs := [
            _build_run(slot, values, values_per_range)
            for slot, values in enumerate(finite_columns)
            if len(values)
        ]:
            yield pa.RecordBatch.from_pylist(runs)


def _build_run(slot: int, values: np.ndarray, values_per_range: int) -> dict:
    distinct_values, counts = np.unique(values, return_counts=True)
    is_boundary = (
        np.random.default_rng(zlib.crc32(values)).random(len(distinct_values))
        < 1 / values_per_range
    )
    total = distinct_values @ counts
    mean = min(max(total / len(values), distinct_values[0]), distinct_values[-1])
    return {
        "slot": slot,
        "values": distinct_values,
        "counts": counts,
        "cuts": distinct_values[is_boundary],
        "rows": len(values),
        "total": total,
        "centre": mean,
        "deviations": (distinct_values - mean) @ counts,
        "squares": (distinct_values - mean) ** 2 @ counts,
    }


def compute_moments(runs: DataFrame) -> DataFrame:
    """Compute ``train_mean``, ``test_mean`` and ``train_std`` per slot from runs tagged with their split (``side``)."""

    def mean_expr(split: str) -> str:
        """Build a mean clamped to the value range, so rounding error cannot give a constant column nonzero variance."""
        agg_exprs = (
            "sum(total)",
            "sum(rows)",
            "min(element_at(values, 1))",
            "max(element_at(values, -1))",
        )
        sum_expr, count_expr, min_expr, max_expr = (
            f"{expr} FILTER (WHERE side = '{split}')" for expr in agg_exprs
        )
        return f"least(greatest({sum_expr} / {count_expr}, {min_expr}), {max_expr}) AS {split}_mean"

    means = runs.groupBy("slot").agg(*(F.expr(mean_expr(split)) for split in SPLITS))
    squared_deviations = "squares + (centre - train_mean) * (2 * deviations + rows * (centre - train_mean))"
    sum_expr, count_expr = (
        f"sum({expr}) FILTER (WHERE side = 'train')"
        for expr in (squared_deviations, "rows")
    )
    train_std = F.expr(f"sqrt(abs({sum_expr}) / {count_expr}) AS train_std")
    return runs.join(broadcast(means), "slot").groupBy(*means.columns).agg(train_std)


def compute_wasserstein_distances(runs: DataFrame) -> DataFrame:
    """Compute ``distance``, the area between the train and test CDFs, for each slot present in both splits."""
    boundaries = runs.groupBy("slot").agg(
        F.expr("array_sort(array_distinct(flatten(collect_set(cuts)))) AS cuts")
    )
    runs_with_boundaries = runs.select("slot", "side", "values", "counts").join(
        broadcast(boundaries), "slot"
    )
    segments = runs_with_boundaries.mapInArrow(_split_runs, _RUN_SEGMENT_SCHEMA)
    range_counts = segments.groupBy("slot", "part").agg(
        *(F.expr(f"sum(if(side = '{split}', rows, 0)) AS {split}") for split in SPLITS)
    )
    slot_window = Window.partitionBy("slot")
    offsets = range_counts.select(
        "slot",
        "part",
        *(
            (F.sum(split).over(slot_window.orderBy("part")) - col(split)).alias(
                f"{split}_below"
            )
            for split in SPLITS
        ),
        *(F.sum(split).over(slot_window).alias(f"{split}_total") for split in SPLITS),
    ).where("train_total > 0 AND test_total > 0")
    # The join already partitions the segments by range, so the groupBy needs no extra shuffle.
    segments_by_range = segments.join(
        offsets.hint("shuffle_hash"), ["slot", "part"]
    ).groupBy("slot", "part")
    range_areas = segments_by_range.applyInArrow(
        _compute_range_area, "slot bigint, area double"
    )
    return range_areas.groupBy("slot").agg(F.abs(F.sum("area")).alias("distance"))


def _split_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield pa.concat_batches([_split_run(*run) for run in zip(*batch.columns)])


def _split_run(
    slot: pa.Scalar,
    split: pa.Scalar,
    values: pa.ListScalar,
    counts: pa.ListScalar,
    boundaries: pa.ListScalar,
) -> pa.RecordBatch:
    boundary_indices = np.concatenate(
        [
            [0],
            values.values.to_numpy().searchsorted(boundaries.values.to_numpy()),
            [len(values)],
        ]
    )
    range_ids = np.flatnonzero(np.diff(boundary_indices))
    offsets = pa.array(
        np.append(boundary_indices[range_ids], len(values)).astype(np.int32)
    )
    return pa.record_batch(
        {
            "slot": pa.repeat(slot, len(range_ids)),
            "part": range_ids,
            "side": pa.repeat(split, len(range_ids)),
            "rows": np.add.reduceat(
                counts.values.to_numpy(), boundary_indices[range_ids]
            ),
            "values": pa.ListArray.from_arrays(offsets, values.values),
            "counts": pa.ListArray.from_arrays(offsets, counts.values),
        }
    )


def _compute_range_area(pieces: pa.Table) -> pa.Table:
    """Compute one range's contribution to the area between the CDFs using summation by parts.

    Each value is weighted by how much it reduces the CDF gap, so a range does not need the next range's first value.
    """
    values, counts = (pieces[name].combine_chunks() for name in ("values", "counts"))
    distinct_values, inverse_indices = np.unique(
        values.flatten().to_numpy(), return_inverse=True
    )

    def compute_cdf(split: str) -> np.ndarray:
        split_mask = np.repeat(
            pieces["side"].to_numpy() == split, counts.value_lengths().to_numpy()
        )
        value_counts = np.bincount(
            inverse_indices, counts.flatten().to_numpy() * split_mask
        )
        return (
            np.append(pieces[f"{split}_below"][0].as_py(), value_counts).cumsum()
            / pieces[f"{split}_total"][0].as_py()
        )

    cdf_gaps = np.abs(compute_cdf("train") - compute_cdf("test"))
    return pa.table(
        {"slot": pieces["slot"][:1], "area": [-distinct_values @ np.diff(cdf_gaps)]}
    )

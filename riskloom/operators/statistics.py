"""Summary statistics for all features of a matrix, computed in shared passes.

Null, NaN and infinite values are skipped. Data collected to the driver scales with the features, never with the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, max_by

from riskloom.functions import sql
from riskloom.operators.columns import slot_name, union_unpivoted
from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.operators.selection import OrderStatistics
from riskloom.session import map_concurrently
from riskloom.sources.literal import create_local_dataframe

# A sketch of this size takes about 200 KB and has a rank error below 0.04% at 99% confidence.
SKETCH_SIZE = 8192
_SKETCH_GROUPS = 120


class Statistic(NamedTuple):
    """A statistic and the number of values it was computed from. ``value`` is None when there are no values."""

    value: float | None = None
    rows: int = 0


def _collect_by_slot(stats_df: DataFrame) -> dict[int, Statistic]:
    return {slot: Statistic(value, count) for slot, value, count in stats_df.collect()}


def _compute_means(cells: DataFrame) -> dict[int, Statistic]:
    return _collect_by_slot(cells.groupBy("slot").agg(avg("value"), F.count("*")))


def _compute_modes(cells: DataFrame) -> dict[int, Statistic]:
    counts_df = cells.groupBy("slot", "value").agg(F.count("*").alias("times"))
    frequency_df = counts_df.groupBy("slot", "times").agg(
        F.min("value").alias("value"), F.sum("times").alias("rows")
    )
    return _collect_by_slot(
        frequency_df.groupBy("slot").agg(max_by("value", "times"), F.sum("rows"))
    )


def _compute_medians(
    cells: DataFrame, cells_of: Callable[[list[int]], DataFrame] | None = None
) -> dict[int, Statistic]:
    stats = OrderStatistics(cells, cells_of)
    mid_ranks = {
        slot: [(slot, (count - 1) // 2), (slot, count // 2)]
        for slot, count in stats.counts.items()
    }
    values = stats.values_at(chain.from_iterable(mid_ranks.values()))
    return {
        slot: Statistic(_midpoint(*map(values.get, pair)), stats.counts[slot])
        for slot, pair in mid_ranks.items()
    }


def _midpoint(low: float, high: float) -> float:
    return low if low == high else low / 2 + high / 2


STATISTICS = {
    "mean": _compute_means,
    "median": _compute_medians,
    "mode": _compute_modes,
}


def compute_feature_statistic(matrix: FeatureMatrix, name: str) -> dict[str, Statistic]:
    """Compute the exact ``mean``, ``median`` or ``mode`` of each feature.

    For an even count, the median is the mean of the two middle values. Ties for the mode resolve to the smallest value.
    """
    if name not in STATISTICS:
        raise ValueError(
            f"Unknown statistic {name!r}; choose from {', '.join(STATISTICS)}"
        )
    cells = matrix.finite_cells()
    stats_by_slot = (
        _compute_medians(cells, matrix.cells_of)
        if name == "median"
        else STATISTICS[name](cells)
    )
    return {
        feature: stats_by_slot.get(slot, Statistic())
        for slot, feature in enumerate(matrix.features)
    }


def count_finite_values(matrix: FeatureMatrix) -> dict[str, int]:
    """Count the finite values of each feature."""
    counts = dict(matrix.finite_cells().groupBy("slot").count().collect())
    return {name: counts.get(slot, 0) for slot, name in enumerate(matrix.features)}


def compute_summary_statistics(matrices: Mapping[str, FeatureMatrix]) -> DataFrame:
    """Compute the count, mean, median and mode of every feature of several tables in shared passes."""
    cells = union_unpivoted(
        (matrix.finite_cells(), len(matrix.features)) for matrix in matrices.values()
    )
    results = map_concurrently(
        cells.sparkSession, lambda stat_fn: stat_fn(cells), STATISTICS.values()
    )
    qualified_names = [
        (table, feature)
        for table, matrix in matrices.items()
        for feature in matrix.features
    ]
    rows = []
    for slot, qualified_name in enumerate(qualified_names):
        mean, median, mode = (
            stats_by_slot.get(slot, Statistic()) for stats_by_slot in results
        )
        rows.append((*qualified_name, mean.rows, mean.value, median.value, mode.value))
    return create_local_dataframe(
        cells.sparkSession,
        rows,
        "table_name string, column_name string, value_count bigint, "
        "mean_value double, median_value double, mode_value double",
    )


def approximate_medians(matrix: FeatureMatrix) -> DataFrame:
    """Compute each non-empty feature's exact ``value_count`` and KLL sketch ``median_estimate`` in one pass."""
    # Sketch aggregates fall back to sort-based aggregation beyond 128 groups, so adjacent features share a group.
    group_size = len(matrix.features) // _SKETCH_GROUPS + 1
    sketches = sql.array(
        f"""struct(
            count(1) FILTER (WHERE slot % {group_size} = {offset}) AS value_count,
            kll_sketch_agg_double(value, {SKETCH_SIZE}) FILTER (WHERE slot % {group_size} = {offset}) AS sketch)"""
        for offset in range(group_size)
    )
    return (
        matrix.finite_cells()
        .groupBy(expr(f"slot - slot % {group_size}").alias("first_slot"))
        .agg(expr(f"{sketches} AS sketches"))
        .selectExpr("first_slot", "posexplode_outer(sketches) AS (place, found)")
        .where("found.value_count > 0")
        .selectExpr("first_slot + place AS slot", "found.*")
        .selectExpr(
            f"{slot_name(matrix.features)} AS feature",
            "value_count",
            "kll_sketch_get_quantile_double(sketch, 0.5D) AS median_estimate",
        )
    )

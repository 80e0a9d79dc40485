"""Aggregations that produce one row of features per key.

The builders map raw feature names to aggregate expressions. The mappings can be merged, and ``aggregate_by_key``
computes them all in one aggregation. Each expression has a fixed-size aggregation buffer, so even a heavily skewed key
is combined map-side and shuffles only one row per task.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from riskloom.functions import scalar, sql
from riskloom.functions.aggregates import indicator_statistic_expr, statistic_expr
from riskloom.operators.columns import numeric_columns, with_expressions
from riskloom.operators.feature_table import FeatureTable, feature_column
from riskloom.session import get_shuffle_partitions

AggregationSpec = Mapping[str, Sequence[str]]

SUMMARY_STATISTICS = ("min", "max", "mean", "sum", "var")

# A wide aggregation buffers 1-2 KB per key, and in the worst case every row in a task has a distinct key.
ROWS_PER_TASK = 250_000

# Hot key detection counts rows per hash bucket first. Using several buckets per shuffle partition keeps a typical
# bucket much smaller than a task.
BUCKETS_PER_PARTITION = 8

# Distinct counts use a bitmask with one bit per known value. The limit of four bigints keeps the buffer small.
_BITS_PER_MASK = 63
MAX_DISTINCT_VALUES = 4 * _BITS_PER_MASK


def _feature_name(prefix: str, base_name: str, statistic_name: str) -> str:
    return "_".join(filter(None, (prefix, base_name, statistic_name.upper())))


def spec_for_all_columns(
    df: DataFrame,
    exclude: Collection[str],
    statistics: Sequence[str] = SUMMARY_STATISTICS,
) -> AggregationSpec:
    """Build a spec that applies the same statistics to every numeric column not in ``exclude``."""
    return dict.fromkeys(numeric_columns(df, exclude), statistics)


def statistic_exprs(
    prefix: str, spec: AggregationSpec, where: str | None = None
) -> dict[str, str]:
    """Build the ``PREFIX_COLUMN_STATISTIC`` expressions for a spec, optionally filtered by ``where``."""
    return {
        _feature_name(prefix, column.upper(), statistic): statistic_expr(
            statistic, sql.quoted(column), where
        )
        for column, statistics in spec.items()
        for statistic in statistics
    }


def means_from_sums(prefix: str, spec: AggregationSpec) -> dict[str, str]:
    """Build the means of ``statistic_exprs`` as sum / count for columns that are also summed.

    This reuses the existing sum, whereas ``avg`` would shuffle a second one.
    """
    summed_columns = {
        column: sql.quoted(column)
        for column, statistics in spec.items()
        if "mean" in statistics and "sum" in statistics
    }
    return {
        _feature_name(prefix, column.upper(), "mean"): scalar.to_double_or_null(
            f"try_divide(sum({expr}), count({expr}))"
        )
        for column, expr in summed_columns.items()
    }


def indicator_statistic_exprs(
    prefix: str,
    indicators: Mapping[str, str],
    statistics: Sequence[str] = ("mean",),
    among: str | None = None,
) -> dict[str, str]:
    """Build aggregate expressions for named conditions.

    The mean is the fraction of a key's rows that meet the condition, optionally restricted to rows matching ``among``.
    """
    return {
        _feature_name(prefix, indicator, statistic): indicator_statistic_expr(
            statistic, condition, among
        )
        for indicator, condition in indicators.items()
        for statistic in statistics
    }


def rollup_exprs(
    prefix: str, features: Iterable[str], name: str = "mean"
) -> dict[str, str]:
    """Build expressions that roll up already aggregated features, weighting each group equally."""
    return {
        _feature_name(prefix, feature, name): statistic_expr(
            name, feature_column(feature)
        )
        for feature in features
    }


def row_count(prefix: str) -> dict[str, str]:
    """Build the ``PREFIX_COUNT`` expression, which counts rows per key."""
    return {f"{prefix}_COUNT": "count(1)"}


def collect_distinct_values(df: DataFrame, column: str) -> list[float] | None:
    """Return a numeric column's sorted distinct values, or None if there are too many for ``distinct_count``."""
    rows = (
        cast_to_doubles(df, [column])
        .select(sql.quoted(column))
        .dropna()
        .distinct()
        .take(MAX_DISTINCT_VALUES + 1)
    )
    return (
        sorted(value for (value,) in rows) if len(rows) <= MAX_DISTINCT_VALUES else None
    )


def distinct_count(prefix: str, column: str, values: Sequence[float]) -> dict[str, str]:
    """Build a bitmask-based ``PREFIX_COLUMN_NUNIQUE`` expression. ``values`` must cover every value in the column.

    With ``count(DISTINCT)``, Spark would shuffle all other partial aggregates twice: by key and value, then by key.
    """
    count_exprs = ["0L"]
    for start in range(0, len(values), _BITS_PER_MASK):
        when_clauses = (
            f"WHEN {sql.number(value)} THEN {1 << bit}L"
            for bit, value in enumerate(values[start : start + _BITS_PER_MASK])
        )
        count_exprs.append(
            f"bit_count(bit_or(CASE {sql.quoted(column)} {' '.join(when_clauses)} ELSE 0L END))"
        )
    return {_feature_name(prefix, column.upper(), "nunique"): " + ".join(count_exprs)}


def cast_to_doubles(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns to double and convert NaN to null, so aggregates skip missing values."""
    return with_expressions(
        df, {column: scalar.to_double_or_null(sql.quoted(column)) for column in columns}
    )


def _count_rows_and_find_hot_keys(df: DataFrame, key: str) -> tuple[int, list]:
    """Return the number of rows with a non-null key, and the hot keys that exceed ``ROWS_PER_TASK``.

    There are fewer hot keys than tasks, so they are safe to collect. Only an oversized bucket can contain a hot key,
    so per-key counts are shuffled for those buckets only.
    """
    keyed_df = df.where(f"{sql.quoted(key)} IS NOT NULL")
    exceeds_limit = f"count > {ROWS_PER_TASK}"
    bucket = pmod(
        xxhash64(key), BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    bucket_counts = keyed_df.groupBy(bucket.alias("bucket")).count()
    num_rows, oversized_buckets = bucket_counts.selectExpr(
        "coalesce(sum(count), 0)", f"array_agg(bucket) FILTER (WHERE {exceeds_limit})"
    ).first()
    if not oversized_buckets:
        return num_rows, []
    return num_rows, [
        hot_key
        for hot_key, _ in keyed_df.where(bucket.isin(oversized_buckets))
        .groupBy(key)
        .count()
        .where(exceeds_limit)
        .collect()
    ]


def repartition_for_aggregation(
    df: DataFrame, key: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` into bounded partitions before an aggregation that is much wider than its input.

    When keys are scattered, a task would buffer and shuffle a wide partial aggregate for nearly every row. Co-locating
    each key's rows avoids that shuffle. Hot keys are salted with a hash of the numeric columns, including IDs; the
    aggregation then shuffles only one partial aggregate for each unsalted key.
    If ``source`` is given, keys are counted there instead. It must have the same keys as ``df``.
    """
    num_rows, hot_keys = _count_rows_and_find_hot_keys(
        df if source is None else source, key
    )
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(num_rows / ROWS_PER_TASK)
    )
    if not hot_keys:
        return df.repartition(num_partitions, key)
    salt = when(
        col(key).isin(hot_keys),
        F.hash(key, *map(sql.quoted, numeric_columns(df, exclude=[key]))),
    )
    return (
        df.withColumn("_salt", salt)
        .repartition(num_partitions, key, "_salt")
        .drop("_salt")
    )


def aggregate_by_key(
    df: DataFrame, key: str, features: Mapping[str, str]
) -> FeatureTable:
    """Compute the features for every non-null key."""
    agg_columns = [
        F.expr(f"{expr} AS {feature_column(name)}") for name, expr in features.items()
    ]
    return FeatureTable(
        df.where(f"{sql.quoted(key)} IS NOT NULL").groupBy(key).agg(*agg_columns),
        tuple(features),
    )

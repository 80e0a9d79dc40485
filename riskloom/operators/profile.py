"""Table-level data quality profiling."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline

from riskloom.functions import scalar, sql
from riskloom.functions.aggregates import count_where

# 2^14 registers give a standard error of 0.8%; estimates are nearly exact at low cardinality.
DISTINCT_SKETCH_BITS = 14


def _is_present(name: str, dtype: str) -> str:
    column = sql.quoted(name)
    return f"{scalar.to_double_or_null(column) if dtype in ('float', 'double') else column} IS NOT NULL"


def _aggregate_per_column(
    df: DataFrame, build_agg_expr: Callable[[str, str], str]
) -> DataFrame:
    """Return one row per column in a single scan. ``build_agg_expr`` maps a name and type to a struct of aggregates."""
    return df.selectExpr(
        f"{sql.array(starmap(build_agg_expr, df.dtypes))} AS columns"
    ).select(inline("columns"))


def profile_missing_values(
    df: DataFrame, sentinels: Mapping[str, float] | None = None
) -> DataFrame:
    """Count the missing (null or NaN), infinite and sentinel values in each column."""
    sentinels = sentinels or {}

    def build_counts_expr(name: str, dtype: str) -> str:
        column = sql.quoted(name)
        infinite_count = (
            count_where(scalar.is_infinite(column))
            if dtype in ("float", "double")
            else "0L"
        )
        sentinel_count = (
            count_where(f"{column} = {sentinels[name]}") if name in sentinels else "0L"
        )
        return f"""named_struct(
            'column_name', {sql.text(name)}, 'row_count', count(1),
            'missing_cells', count(1) - {count_where(_is_present(name, dtype))},
            'infinite_cells', {infinite_count}, 'sentinel_cells', {sentinel_count})"""

    return _aggregate_per_column(df, build_counts_expr).selectExpr(
        "*", "missing_cells = row_count AS is_empty"
    )


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and a HyperLogLog estimate of its distinct count."""

    def build_counts_expr(name: str, dtype: str) -> str:
        column = sql.quoted(name)
        is_present = _is_present(name, dtype)
        # Integers go into the sketch directly. Hash other types, because it skips empty strings and rejects doubles.
        sketch_input = (
            column
            if dtype in ("int", "bigint")
            else f"CASE WHEN {is_present} THEN xxhash64({column}) END"
        )
        sketch = f"hll_sketch_agg({sketch_input}, {DISTINCT_SKETCH_BITS})"
        return f"""named_struct(
            'column_name', {sql.text(name)}, 'value_count', {count_where(is_present)},
            'distinct_estimate', least(hll_sketch_estimate({sketch}), {count_where(is_present)}))"""

    return _aggregate_per_column(df, build_counts_expr)


def count_rows_per_key(
    df: DataFrame, key: str, output_col: str = "row_count"
) -> DataFrame:
    """Count the rows for each key, including the null key."""
    return df.groupBy(key).agg(count("*").alias(output_col))


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Return a single-row summary of a key's uniqueness, null count and skew."""
    is_not_null = f"{key} IS NOT NULL"
    histogram_df = (
        count_rows_per_key(df, key, "size")
        .groupBy(expr(is_not_null).alias("known"), "size")
        .agg(count("*").alias("keys"), F.min(key).alias("first_key"))
    )
    return histogram_df.selectExpr(
        "coalesce(sum(keys * size), 0) AS row_count",
        "coalesce(sum(size) FILTER (WHERE NOT known), 0) AS null_keys",
        "coalesce(sum(keys) FILTER (WHERE known), 0) AS distinct_keys",
        "coalesce(sum(keys) FILTER (WHERE known AND size > 1), 0) AS repeated_keys",
        "max_by(first_key, size) FILTER (WHERE known) AS top_key",
        "coalesce(max(size) FILTER (WHERE known), 0) AS top_key_rows",
    ).selectExpr("*", "repeated_keys = 0 AS is_unique")

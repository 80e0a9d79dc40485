"""Exact row indexes and running totals without sorting a whole table or group in a single task.

A quantile sketch splits the sort column into ranges of similar size. Window functions run within each range and are
offset by the totals of the preceding ranges. The boundaries only affect load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from riskloom.functions import sql
from riskloom.session import get_shuffle_partitions

RANGE_ID = "_range"
RANGES_PER_PARTITION = 4

# Up to CHEAP_RANGES ranges cost less than a row count. Beyond that, each range needs enough rows to justify it.
CHEAP_RANGES = 1024
ROWS_PER_RANGE = 100_000


def _numeric_sort_key(df: DataFrame, column: str) -> str:
    """Build a double expression that is non-decreasing in the column's value. Strings use their leading bytes."""
    if dict(df.dtypes)[column] == "string":
        return f"CAST(conv(rpad(hex({sql.quoted(column)}), 14, '0'), 16, 10) AS DOUBLE)"
    return f"CAST({sql.quoted(column)} AS DOUBLE)"


def compute_range_boundaries(df: DataFrame, column: str) -> list[float]:
    """Compute boundaries that give a few similar-sized ranges per shuffle partition, if there are enough rows."""
    num_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    if num_ranges > CHEAP_RANGES:
        num_ranges = min(num_ranges, max(CHEAP_RANGES, df.count() // ROWS_PER_RANGE))
    sort_keys_df = df.selectExpr(f"{_numeric_sort_key(df, column)} AS number")
    return sort_keys_df.approxQuantile(
        "number", [n / num_ranges for n in range(1, num_ranges)], 0.25 / num_ranges
    )


def with_range_id(df: DataFrame, column: str, cuts: Iterable[float]) -> DataFrame:
    """Add ``RANGE_ID``, the number of boundaries at or below the column's value, which must not be missing."""
    splits = sorted({-math.inf, *cuts, math.inf})
    if len(splits) == 2:
        return df.withColumn(RANGE_ID, lit(0))
    # Adding zero normalizes -0.0 to 0.0, so that equal values share a range.
    keyed_df = df.withColumn("_number", expr(f"{_numeric_sort_key(df, column)} + 0D"))
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_number", outputCol="_bucket"
    ).transform(keyed_df)
    return bucketed_df.selectExpr(
        "* EXCEPT (_number, _bucket)", f"CAST(_bucket AS INT) AS {RANGE_ID}"
    )


def with_running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
    cuts: Iterable[float] | None = None,
) -> DataFrame:
    """Add ``<col>_so_far`` (inclusive running total) and ``<col>_total`` for each of ``sum_cols``, per group.

    ``order_col`` must be unique within a group, so aggregate ties first. That also removes skew from a hot value.
    """
    partition_cols = [*by, RANGE_ID]
    bucketed_df = with_range_id(
        df, order_col, compute_range_boundaries(df, order_col) if cuts is None else cuts
    )
    group_window = Window.partitionBy(*by)
    offsets_df = (
        bucketed_df.groupBy(*partition_cols)
        .agg(*(F.sum(c).alias(c) for c in sum_cols))
        .select(
            *partition_cols,
            *(
                (F.sum(c).over(group_window.orderBy(RANGE_ID)) - col(c)).alias(
                    f"{c}_offset"
                )
                for c in sum_cols
            ),
            *(F.sum(c).over(group_window).alias(f"{c}_total") for c in sum_cols),
        )
    )
    range_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{c}_so_far": col(f"{c}_offset") + F.sum(c).over(range_window)
        for c in sum_cols
    }
    # The join shuffles the rows by range, so the window can reuse that partitioning.
    joined_df = bucketed_df.join(offsets_df.hint("shuffle_hash"), partition_cols)
    return joined_df.withColumns(running_totals).drop(
        RANGE_ID, *(f"{c}_offset" for c in sum_cols)
    )


def with_row_index(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add a 0-based row index ordered by ``order_col``, which must be unique and non-null."""
    boundaries = compute_range_boundaries(df, order_col)
    bucketed_df = with_range_id(df, order_col, boundaries)
    range_sizes = dict(bucketed_df.groupBy(RANGE_ID).count().collect())
    offsets = accumulate(
        (range_sizes.get(range_id, 0) for range_id in range(len(boundaries))), initial=0
    )
    range_offset = expr(f"{sql.array(f'{offset}L' for offset in offsets)}[{RANGE_ID}]")
    index_in_range = (
        row_number().over(Window.partitionBy(RANGE_ID).orderBy(order_col)) - 1
    )
    return bucketed_df.withColumn(output_col, range_offset + index_in_range).drop(
        RANGE_ID
    )

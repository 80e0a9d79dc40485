"""Column-level drift metrics between training data and new data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import scalar, sql
from riskloom.operators.columns import unpivot_by_slot, unpivot_by_name, stack_tables
from riskloom.operators.distances import (
    SPLITS,
    compute_wasserstein_distances,
    compute_moments,
    build_sorted_runs,
)
from riskloom.operators.encode import MISSING_LEVEL
from riskloom.operators.ranking import with_running_totals
from riskloom.session import run_concurrently
from riskloom.sources.literal import create_local_dataframe
from riskloom.sources.workspace import materialize


def _row_counts_by_side():
    return [F.expr(f"count_if(side = '{split}') AS {split}_rows") for split in SPLITS]


def _median_expr(count_column: str) -> str:
    """Build an aggregate that averages the two middle values, given counts per ``value`` and their running totals."""
    lower, upper = (
        f"min(CASE WHEN {count_column} > 0 AND 2 * {count_column}_so_far {op} {count_column}_total THEN value END)"
        for op in (">=", ">")
    )
    return f"{lower} / 2 + {upper} / 2"


def compute_numeric_drift(
    train: DataFrame, test: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    """Compute each column's missing rate, mean and median in both splits, and the maximum gap between their CDFs.

    ``max_cdf_gap`` is the exact two-sample Kolmogorov-Smirnov statistic. Non-finite values are treated as missing.
    """
    spark = train.sparkSession
    finite_exprs = [scalar.finite(expr) for expr in expressions.values()]
    combined_df = stack_tables(
        {
            "train": unpivot_by_slot(train, finite_exprs),
            "test": unpivot_by_slot(test, finite_exprs),
        },
        "side",
    )
    counts_by_value = combined_df.groupBy("slot", "value").agg(*_row_counts_by_side())
    materialized_counts, *split_sizes = run_concurrently(
        spark, lambda: materialize(counts_by_value), train.count, test.count
    )
    cdf_gap_expr = "abs(try_divide(train_rows_so_far, train_rows_total) - try_divide(test_rows_so_far, test_rows_total))"
    metrics_df = (
        with_running_totals(
            materialized_counts, "value", ["train_rows", "test_rows"], ["slot"]
        )
        .groupBy("slot")
        .agg(
            *(F.expr(f"sum({split}_rows) AS {split}_values") for split in SPLITS),
            *(
                F.expr(
                    f"try_divide(sum(value * {split}_rows), sum({split}_rows)) AS {split}_mean"
                )
                for split in SPLITS
            ),
            *(
                F.expr(f"{_median_expr(split + '_rows')} AS {split}_median")
                for split in SPLITS
            ),
            F.expr(f"max({cdf_gap_expr}) AS max_cdf_gap"),
        )
    )
    names_df = create_local_dataframe(
        spark, enumerate(expressions), "slot int, column_name string"
    )
    return names_df.join(metrics_df, "slot", "left").selectExpr(
        "column_name",
        *(
            f"try_divide({num_rows}L - coalesce({split}_values, 0), {num_rows}L) AS {split}_missing_share"
            for split, num_rows in zip(SPLITS, split_sizes)
        ),
        *(
            f"{split}_{statistic}"
            for statistic in ("mean", "median")
            for split in SPLITS
        ),
        "max_cdf_gap",
    )


def compute_distribution_distances(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the train and test means, ``train_std`` and the exact Wasserstein ``distance`` per column.

    The columns must have no missing values. The distance is the area between the two CDFs. Each column is read once.
    """
    runs = materialize(
        stack_tables(
            {
                "train": build_sorted_runs(train, columns),
                "test": build_sorted_runs(test, columns),
            },
            "side",
        )
    )
    names_df = create_local_dataframe(
        train.sparkSession, enumerate(columns), "slot bigint, column_name string"
    )
    return (
        names_df.join(compute_moments(runs), "slot", "left")
        .join(compute_wasserstein_distances(runs), "slot", "left")
        .drop("slot")
    )


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into ``column_name`` and ``category`` rows, mapping null to the level ``nan``."""
    level_exprs = {
        column: f"coalesce({sql.quoted(column)}, '{MISSING_LEVEL}')"
        for column in columns
    }
    return unpivot_by_name(df, level_exprs, "column_name", keep).withColumnRenamed(
        "value", "category"
    )


def compute_category_drift(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute train and test counts and proportions per column and category, and which splits contain the category."""
    split_sizes = run_concurrently(train.sparkSession, train.count, test.count)
    combined_df = stack_tables(
        {
            "train": unpivot_categories(train, columns),
            "test": unpivot_categories(test, columns),
        },
        "side",
    )
    counts = combined_df.groupBy("column_name", "category").agg(*_row_counts_by_side())
    return counts.selectExpr(
        "*",
        *(
            f"try_divide({split}_rows, {num_rows}L) AS {split}_share"
            for split, num_rows in zip(SPLITS, split_sizes)
        ),
        "CASE WHEN test_rows = 0 THEN 'train' WHEN train_rows = 0 THEN 'test' ELSE 'both' END AS seen_in",
    )

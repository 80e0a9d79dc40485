"""Data quality checks and profiles of the input tables, and drift between train and test applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import scalar, sql
from riskloom.operators import drift, profile
from riskloom.operators.columns import (
    numeric_columns,
    stack_tables,
    text_columns,
    union_all,
)
from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.operators.statistics import compute_summary_statistics
from riskloom.plans import applications, coverage
from riskloom.sources.schemas import (
    CREDIT_KEY,
    KEY,
    LABEL,
    LOAN_KEY,
    UNKNOWN_DAY_SENTINEL,
)
from riskloom.sources.tables import (
    read_applications,
    read_tables_with_all_columns,
    read_tables,
)


def _get_day_sentinels(df: DataFrame) -> dict[str, int]:
    return {
        column: UNKNOWN_DAY_SENTINEL
        for column in df.columns
        if column.startswith("days_")
    }


def key_uniqueness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each join key's nulls, duplicates and most frequent value to show which joins can be one-to-one."""
    return union_all(
        profile.profile_key(df, key).selectExpr(
            f"'{name}' AS table_name", f"'{key}' AS key_column", "*"
        )
        for name, df in read_tables(spark, folder).items()
        for key in (KEY, CREDIT_KEY)
        if key in df.columns
    )


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each history table for every train and test applicant."""
    return coverage.compute_history_coverage(read_tables(spark, folder))


def orphan_history_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the history rows dropped by the feature joins, by table and unmatched key."""
    return coverage.find_orphan_history_keys(read_tables(spark, folder))


def null_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing, infinite and unknown-day sentinel values in each column."""
    tables = read_tables_with_all_columns(spark, folder)
    return stack_tables(
        {
            name: profile.profile_missing_values(df, _get_day_sentinels(df))
            for name, df in tables.items()
        },
        "table_name",
    )


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each column's cardinality, for sizing encodings and aggregates in advance."""
    tables = read_tables_with_all_columns(spark, folder)
    return stack_tables(
        {name: profile.approximate_distinct_counts(df) for name, df in tables.items()},
        "table_name",
    )


def column_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact mean, median and mode of each numeric column, excluding IDs and the label."""

    def build_numeric_matrix(df: DataFrame) -> FeatureMatrix:
        numeric_exprs = {
            name: sql.quoted(name)
            for name in numeric_columns(df, exclude=(KEY, CREDIT_KEY, LOAN_KEY, LABEL))
        }
        day_exprs = {
            name: scalar.sentinel_to_null(name, sentinel)
            for name, sentinel in _get_day_sentinels(df).items()
        }
        return FeatureMatrix.of(df, numeric_exprs | day_exprs)

    return compute_summary_statistics(
        {
            name: build_numeric_matrix(df)
            for name, df in read_tables(spark, folder).items()
        }
    )


def numeric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift of each numeric column between train and test applications."""
    train, test = read_applications(spark, folder).values()
    shared_exprs = {
        name: expr
        for name, expr in applications.numeric_feature_exprs(train).items()
        if name in test.columns
    }
    return drift.compute_numeric_drift(train, test, shared_exprs)


def category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare category shares between train and test applications, including categories found in only one split."""
    tables = read_applications(spark, folder)
    return drift.compute_category_drift(
        tables["train"], tables["test"], text_columns(tables["train"])
    )

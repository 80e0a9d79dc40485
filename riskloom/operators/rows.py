"""Row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions import scalar, sql


def has_level(column: str, level: str) -> str:
    """Build a null-safe predicate that a categorical column equals ``level``. Nulls evaluate to false."""
    return f"({sql.quoted(column)} <=> {sql.text(level)})"


def exclude_level(df: DataFrame, column: str, level: str) -> DataFrame:
    """Drop the rows where ``column`` equals ``level``, keeping those where it is null."""
    return df.where(f"NOT {has_level(column, level)}")


def head_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first rows sorted ascending by all columns, missing values last, regardless of input order."""
    sort_exprs = [
        expr(
            scalar.to_double_or_null(sql.quoted(name))
            if dtype in ("float", "double")
            else sql.quoted(name)
        ).asc_nulls_last()
        for name, dtype in df.dtypes
    ]
    # Each partition sends its top rows to the final merge, so the partition count must not grow with the table.
    return (
        df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
        .orderBy(*sort_exprs)
        .limit(num_rows)
    )

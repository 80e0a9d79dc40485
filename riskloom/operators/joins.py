"""Single-key joins that never fan out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicate values."""


def require_unique_key(df: DataFrame, key: str, description: str = "the table") -> None:
    """Raise ``DuplicateKeyError`` if any non-null key is duplicated."""
    duplicates_df = (
        df.where(df[key].isNotNull()).groupBy(key).count().where("count > 1")
    )
    duplicate_count, example_key = duplicates_df.selectExpr(
        "count(1)", f"min({key})"
    ).first()
    if duplicate_count:
        raise DuplicateKeyError(
            f"{duplicate_count} values of {key} repeat in {description}, for example {example_key}"
        )


def join_aggregates(
    parent_df: DataFrame, aggregates_df: DataFrame, key: str
) -> DataFrame:
    """Left-join aggregates grouped by ``key``, which need no uniqueness check. Unmatched parent rows get nulls."""
    return parent_df.join(aggregates_df, key, "left")


def join_one_to_one(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join two DataFrames after validating that the join key is unique in both."""
    require_unique_key(left, key, "the left table")
    require_unique_key(right, key, "the right table")
    return join_aggregates(left, right, key)


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``keys_df``."""
    return df.join(keys_df.select(key), key, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or does not exist in ``keys_df``."""
    return df.join(keys_df.select(key), key, "left_anti")

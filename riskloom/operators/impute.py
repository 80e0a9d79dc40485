"""Missing value imputation using statistics fitted on the training data only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.functions import scalar, sql
from riskloom.operators.columns import with_expressions
from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.operators.statistics import compute_feature_statistic, count_finite_values

FillValues = Mapping[str, float | None]


def learn_fills(
    train: FeatureMatrix, method: str = "median"
) -> dict[str, float | None]:
    """Return the ``mean``, ``median`` or ``mode`` of each feature's finite values, or None if it has none."""
    return {
        name: statistic.value
        for name, statistic in compute_feature_statistic(train, method).items()
    }


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace null and NaN with each column's fill value."""
    fill_exprs = {
        name: f"coalesce({scalar.to_double_or_null(sql.quoted(name))}, {sql.number(fill_value)})"
        for name, fill_value in fill_values.items()
    }
    return with_expressions(df, fill_exprs)


def replace_infinity_expr(expr: str, replacement: str) -> str:
    """Build an expression that replaces positive or negative infinity with ``replacement``. Missing values stay missing."""
    return f"if({scalar.is_infinite(expr)}, {replacement}, {scalar.to_double_or_null(expr)})"


def replace_infinities(df: DataFrame, replacements: FillValues) -> DataFrame:
    """Replace infinities with each column's replacement value."""
    replace_exprs = {
        name: replace_infinity_expr(sql.quoted(name), sql.number(replacement))
        for name, replacement in replacements.items()
    }
    return with_expressions(df, replace_exprs)


def impute(
    train: DataFrame,
    *other_tables: DataFrame,
    columns: list[str],
    missing: str | None = "median",
    infinite: str | None = "missing",
) -> list[DataFrame]:
    """Impute all tables using statistics from ``train``, and drop the columns that have no finite values in ``train``.

    Infinities are first replaced with the statistic named by ``infinite``, or with null if it is ``"missing"``. Missing
    values are then filled with the statistic named by ``missing``. Pass None to skip either step.
    """
    tables, matrix = [train, *other_tables], FeatureMatrix.of(train, columns)
    if infinite is not None:
        replacements = (
            dict.fromkeys(columns)
            if infinite == "missing"
            else learn_fills(matrix, infinite)
        )
        tables = [replace_infinities(table, replacements) for table in tables]
    if missing is None:
        empty_columns = [
            name for name, count in count_finite_values(matrix).items() if not count
        ]
    else:
        fill_values = learn_fills(matrix, missing)
        tables = [fill_missing(table, fill_values) for table in tables]
        empty_columns = [
            name for name, fill_value in fill_values.items() if fill_value is None
        ]
    return [with_expressions(table, {}, drop=empty_columns) for table in tables]

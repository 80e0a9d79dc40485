"""Categorical encoders.

The output columns depend on the data, so each encoder has two steps: a ``fit_*`` job that collects a small, validated
result, and a projection that applies it. The fitted result can be stored and applied to new data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskloom.functions import sql
from riskloom.operators.columns import (
    unpivot_by_slot,
    slot_name,
    union_unpivoted,
    text_columns,
    with_expressions,
)
from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.ranking import with_running_totals
from riskloom.operators.rows import has_level
from riskloom.sources.workspace import materialize

Levels = Mapping[str, Sequence[str]]

MISSING_LEVEL = "nan"
UNKNOWN_CODE = -1

# Each level becomes a column. Above this cardinality, a string column is an identifier rather than a category.
MAX_LEVELS = 10_000

# Possible values of a nullable 0/1 feature, keyed by indicator suffix.
FLAG_STATES = {"False": 0, "True": 1, MISSING_LEVEL: None}


def _collect_levels(levels_df: DataFrame) -> list[Row]:
    rows = levels_df.take(MAX_LEVELS + 1)
    if len(rows) > MAX_LEVELS:
        raise ValueError(
            f"More than {MAX_LEVELS} category levels; drop identifier and free-text columns first"
        )
    return rows


def count_levels(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the ``row_count`` of each non-null ``category`` in every string column of the tables."""
    columns_by_table = {
        name: text_columns(table)
        for name, table in tables.items()
        if text_columns(table)
    }
    unpivoted_df = union_unpivoted(
        (unpivot_by_slot(tables[name], map(sql.quoted, columns)), len(columns))
        for name, columns in columns_by_table.items()
    )
    return (
        unpivoted_df.groupBy("slot", "value")
        .count()
        .selectExpr(
            f"{slot_name(name for name, columns in columns_by_table.items() for _ in columns)} AS table_name",
            f"{slot_name(column for columns in columns_by_table.values() for column in columns)} AS column_name",
            "value AS category",
            "count AS row_count",
        )
    )


def build_vocabulary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``count_levels`` with each level's 0-based index within its column, in code point order."""
    partition_columns = ["table_name", "column_name"]
    counts = materialize(count_levels(tables)).withColumn("levels", lit(1))
    return with_running_totals(
        counts, "category", ["levels"], partition_columns
    ).selectExpr(
        *partition_columns,
        "category",
        "CAST(levels_so_far - 1 AS INT) AS category_position",
        "row_count",
    )


def fit_levels(
    tables: Mapping[str, DataFrame], vocabulary: DataFrame | None = None
) -> dict[str, Levels]:
    """Return the sorted levels of each string column by table, computed in one job or read from a stored ``vocabulary``."""
    levels = {
        name: {column: [] for column in text_columns(table)}
        for name, table in tables.items()
    }
    if any(levels.values()):
        levels_df = count_levels(tables) if vocabulary is None else vocabulary
        for name, column, level in sorted(
            _collect_levels(levels_df.select("table_name", "column_name", "category"))
        ):
            if column in levels.get(name, ()):
                levels[name][column].append(level)
    return levels


def indicators(levels: Levels, missing_level: str | None = None) -> dict[str, str]:
    """Build a ``COLUMN_level`` condition for every level. If ``missing_level`` is set, null is treated as that level."""
    conditions = {}
    for column, column_levels in levels.items():
        conditions |= {
            f"{column.upper()}_{level}": has_level(column, level)
            for level in column_levels
        }
        if missing_level is not None:
            is_missing = (
                f"({sql.quoted(column)} IS NULL OR {has_level(column, missing_level)})"
            )
            conditions[f"{column.upper()}_{missing_level}"] = is_missing
    return conditions


def one_hot_encode(
    table: FeatureTable, levels: Levels, missing_indicator: bool = False
) -> FeatureTable:
    """Replace categorical columns with one 0/1 feature per level, plus an optional missing-value indicator."""
    return table.with_indicators(
        indicators(levels, MISSING_LEVEL if missing_indicator else None), drop=levels
    )


def fit_codes(df: DataFrame, columns: Sequence[str], order_by: str) -> Levels:
    """Return each column's levels in order of first occurrence by the ``order_by`` column."""
    first_occurrences = (
        unpivot_by_slot(df, map(sql.quoted, columns), [order_by])
        .groupBy("slot", "value")
        .agg(F.min(order_by).alias("first"))
    )
    rows = sorted(
        _collect_levels(first_occurrences), key=lambda row: (row.first, row.value)
    )
    return {
        column: [row.value for row in rows if row.slot == slot]
        for slot, column in enumerate(columns)
    }


def factorize(df: DataFrame, codes: Levels) -> DataFrame:
    """Replace each level with its 0-based index in ``codes``. Nulls and unseen levels are encoded as -1."""
    position_exprs = {
        column: f"array_position(CAST({sql.array(map(sql.text, levels))} AS ARRAY<STRING>), {sql.quoted(column)})"
        for column, levels in codes.items()
    }
    return with_expressions(
        df,
        {
            column: f"CAST(coalesce({position} - 1, {UNKNOWN_CODE}) AS INT)"
            for column, position in position_exprs.items()
        },
    )


def fit_flag_states(matrix: FeatureMatrix, flags: Sequence[str]) -> Levels:
    """Return the observed states of each 0/1 feature, omitting features that have no missing values."""
    if not flags:
        return {}
    unpivoted_df = unpivot_by_slot(
        matrix.frame,
        (f"CAST({matrix.values[flag]} = 1 AS INT)" for flag in flags),
        keep_missing=True,
    )
    observed = {
        (flags[slot], value) for slot, value in unpivoted_df.distinct().collect()
    }
    flags_with_nulls = [flag for flag in flags if (flag, None) in observed]
    return {
        flag: [
            state for state, value in FLAG_STATES.items() if (flag, value) in observed
        ]
        for flag in flags_with_nulls
    }


def one_hot_encode_flags(matrix: FeatureMatrix, states: Levels) -> FeatureMatrix:
    """Replace 0/1 features with one indicator per state, so missing history is not imputed as true or false."""
    conditions = {
        f"{flag}_{state}": f"{matrix.values[flag]} <=> {sql.number(FLAG_STATES[state])}"
        for flag, observed_states in states.items()
        for state in observed_states
    }
    return matrix.with_indicators(conditions, drop=states) if states else matrix

"""Numeric features packed into a single array column.

Spark generates code per column and disables whole-stage codegen above 100 columns. With the features in one
``array<double>``, joins copy a single field, statistics run over narrow rows, and query plans stay small regardless of
the number of features. Features are unpacked into columns only for output.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame

from riskloom.functions import scalar, sql
from riskloom.functions.names import build_ordered_name_mapping
from riskloom.operators.columns import (
    VALUES_COLUMN,
    explode_values,
    slot_name,
    with_expressions,
)
from riskloom.operators.joins import join_aggregates
from riskloom.sources.workspace import materialize


def _double_array_expr(expressions: Mapping[str, str]) -> str:
    return f"CAST({sql.array(f'CAST({expr} AS DOUBLE)' for expr in expressions.values())} AS ARRAY<DOUBLE>)"


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame with the named ``features`` packed into ``VALUES_COLUMN``. Features in ``indicators`` are always 0 or 1."""

    frame: DataFrame
    features: tuple[str, ...]
    indicators: frozenset[str] = frozenset()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Mapping[str, str] | Sequence[str],
        keep: Sequence[str] = (),
    ) -> FeatureMatrix:
        """Pack columns or named expressions into a matrix, passing through the ``keep`` columns."""
        if not isinstance(features, Mapping):
            features = {column: sql.quoted(column) for column in features}
        return cls(
            df.selectExpr(*keep, f"{_double_array_expr(features)} AS {VALUES_COLUMN}"),
            tuple(features),
        )

    @cached_property
    def values(self) -> dict[str, str]:
        """Mapping from each feature name to the SQL expression that reads it from the array."""
        return {
            name: f"get({VALUES_COLUMN}, {slot})"
            for slot, name in enumerate(self.features)
        }

    def where(self, condition: str) -> FeatureMatrix:
        """Filter rows by a SQL condition."""
        return replace(self, frame=self.frame.where(condition))

    def attach(self, aggregates: FeatureMatrix, key: str) -> FeatureMatrix:
        """Left join a matrix aggregated by ``key`` and append its features. Unmatched rows get nulls."""
        # Spark's size estimates treat an array as one element, so hint a sort-merge join to prevent a broadcast.
        joined_df = join_aggregates(
            self.frame,
            aggregates.frame.selectExpr(key, f"{VALUES_COLUMN} AS _attached").hint(
                "merge"
            ),
            key,
        )
        null_array = f"array_repeat({sql.number(None)}, {len(aggregates.features)})"
        df = with_expressions(
            joined_df,
            {
                VALUES_COLUMN: f"concat({VALUES_COLUMN}, coalesce(_attached, {null_array}))"
            },
            ["_attached"],
        )
        return replace(self, frame=df, features=self.features + aggregates.features)

    def with_indicators(
        self, conditions: Mapping[str, str], drop: Collection[str] = ()
    ) -> FeatureMatrix:
        """Append a 0/1 indicator per condition and remove the features in ``drop``. Conditions must never be null."""
        retained_slots = [
            slot for slot, name in enumerate(self.features) if name not in drop
        ]
        contiguous_runs = (
            [slot for _, slot in run]
            for _, run in groupby(
                enumerate(retained_slots), lambda pair: pair[1] - pair[0]
            )
        )
        array_exprs = [
            *(
                f"slice({VALUES_COLUMN}, {run[0] + 1}, {len(run)})"
                for run in contiguous_runs
            ),
            _double_array_expr(conditions),
        ]
        return FeatureMatrix(
            with_expressions(
                self.frame, {VALUES_COLUMN: f"concat({', '.join(array_exprs)})"}
            ),
            (*(self.features[slot] for slot in retained_slots), *conditions),
            self.indicators.union(conditions),
        )

    def without(self, features: Collection[str]) -> FeatureMatrix:
        """Drop the given features, preserving the order of the rest."""
        return replace(
            self.with_indicators({}, drop=features),
            indicators=self.indicators.difference(features),
        )

    def materialized(self) -> FeatureMatrix:
        """Materialize the matrix to avoid recomputing it across multiple passes."""
        return replace(self, frame=materialize(self.frame))

    def finite_cells(self, keep: Sequence[str] = ()) -> DataFrame:
        """Unpivot to one row per finite ``value``, with its feature index in ``slot``."""
        return explode_values(self.frame, keep).where(f"abs(value) < {scalar.INFINITY}")

    def cells_of(self, slots: Sequence[int]) -> DataFrame:
        """Unpivot the given slots into ``slot`` and ``value`` rows, including missing values."""
        exploded_df = self.frame.selectExpr(
            VALUES_COLUMN,
            f"explode(CAST({sql.array(map(str, slots))} AS ARRAY<INT>)) AS slot",
        )
        return exploded_df.selectExpr("slot", f"get({VALUES_COLUMN}, slot) AS value")

    def long(self, key: str, keep_missing: bool = False) -> DataFrame:
        """Convert to long format: one row per key and feature, with the ``feature`` name and its ``value``."""
        exploded_df = explode_values(self.frame, [key], keep_missing)
        return exploded_df.selectExpr(
            key, f"{slot_name(self.features)} AS feature", "value"
        )

    def wide(
        self,
        leading_columns: Mapping[str, str],
        fill_values: Mapping[str, float] | None = None,
    ) -> DataFrame:
        """Convert to wide format: one column per feature, named and ordered for storage.

        ``leading_columns`` maps names to expressions for the columns that come first. If ``fill_values`` is given, only
        the features it lists are included, and their missing or non-finite values are replaced with the fill value.
        """
        # Unlike a lambda over the array, these expressions support codegen. Non-nullable columns are also faster to write.
        fill_exprs = {
            name: f"coalesce({scalar.finite(self.values[name])}, {sql.number(fill_value)})"
            for name, fill_value in (fill_values or {}).items()
        }
        indicator_exprs = {
            name: f"CAST({self.values[name]} <=> 1D AS TINYINT)"
            for name in self.indicators & {*self.features}
        }
        column_exprs = {
            **self.values,
            **fill_exprs,
            **indicator_exprs,
            **leading_columns,
        }
        name_mapping = build_ordered_name_mapping(
            leading_columns, self.features if fill_values is None else fill_values
        )
        return self.frame.selectExpr(
            *(
                f"{column_exprs[raw_name]} AS {sql.quoted(stored_name)}"
                for raw_name, stored_name in name_mapping.items()
            )
        )

"""A DataFrame wrapper that tracks raw feature names."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.functions.names import working_name
from riskloom.operators.columns import with_expressions
from riskloom.operators.feature_matrix import FeatureMatrix


def feature_column(raw_name: str) -> str:
    """Return a feature's quoted column identifier for use in a SQL expression."""
    return sql.quoted(working_name(raw_name))


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame with one column per numeric feature, under its working name, plus columns such as the key and label."""

    frame: DataFrame
    features: tuple[str, ...] = ()
    indicators: frozenset[str] = frozenset()

    def __post_init__(self):
        if duplicates := [
            name for name, count in Counter(self.features).items() if count > 1
        ]:
            raise ValueError(f"More than one feature is named {', '.join(duplicates)}")

    def derive(
        self, features: Mapping[str, str], drop: Collection[str] = ()
    ) -> FeatureTable:
        """Add features from a mapping of raw names to expressions, and remove the source columns in ``drop``."""
        df = with_expressions(
            self.frame,
            {working_name(name): expr for name, expr in features.items()},
            drop,
        )
        return replace(self, frame=df, features=(*self.features, *features))

    def with_indicators(
        self, conditions: Mapping[str, str], drop: Collection[str] = ()
    ) -> FeatureTable:
        """Add a 0/1 indicator per condition using ``derive``. Conditions must never be null."""
        table = self.derive(
            {
                name: f"CAST({condition} AS TINYINT)"
                for name, condition in conditions.items()
            },
            drop,
        )
        return replace(table, indicators=self.indicators.union(conditions))

    def select(
        self, leading_columns: Iterable[str], features: Iterable[str]
    ) -> FeatureTable:
        """Select the given non-feature columns followed by the given features."""
        features = tuple(features)
        return replace(
            self,
            frame=self.frame.selectExpr(
                *leading_columns, *map(feature_column, features)
            ),
            features=features,
        )

    def packed(self, *keep: str) -> FeatureMatrix:
        """Pack the features into a ``FeatureMatrix``, passing through the ``keep`` columns."""
        matrix = FeatureMatrix.of(
            self.frame, {name: feature_column(name) for name in self.features}, keep
        )
        return replace(matrix, indicators=self.indicators)

    def long(self, key: str, keep_missing: bool = False) -> DataFrame:
        """Convert to long format: one row per key and feature, with the raw ``feature`` name and its ``value``."""
        return self.packed(key).long(key, keep_missing)


def common_features(*tables: FeatureTable | FeatureMatrix) -> list[str]:
    """Return the features present in every table, in the first table's order."""
    shared = set.intersection(*(set(table.features) for table in tables))
    return [name for name in tables[0].features if name in shared]

"""Feature preprocessing and model scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions import scalar, sql
from riskloom.learning.training import Model
from riskloom.operators.auc import roc_auc
from riskloom.operators.columns import require_columns
from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.operators.impute import learn_fills

# Predict the class with the higher probability.
PREDICTION = "CAST(score > 0.5D AS INT)"


@dataclass(frozen=True)
class Preparation:
    """Assembles feature vectors using an ordered input schema, missing-value sentinels and fill values."""

    input_schema: Mapping[str, str]
    sentinels: Mapping[str, float] = field(default_factory=dict)
    fills: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def of_complete(cls, df: DataFrame, columns: Sequence[str]) -> Preparation:
        """Create a preprocessor for columns with no missing values."""
        dtypes = dict(df.dtypes)
        return cls({column: dtypes[column] for column in columns})

    @classmethod
    def with_medians(
        cls, train_df: DataFrame, columns: Sequence[str], sentinels: Mapping[str, float]
    ) -> Preparation:
        """Create a preprocessor that imputes each column's median from ``train_df``, or 0 if all values are missing."""
        preprocessor = replace(cls.of_complete(train_df, columns), sentinels=sentinels)
        medians = learn_fills(FeatureMatrix.of(train_df, preprocessor._values()))
        return replace(
            preprocessor,
            fills={column: median or 0.0 for column, median in medians.items()},
        )

    def _values(self) -> dict[str, str]:
        exprs = {}
        for column in self.input_schema:
            expr = sql.quoted(column)
            if column in self.sentinels:
                expr = scalar.sentinel_to_null(expr, self.sentinels[column])
            has_fill = column in self.fills
            exprs[column] = (
                scalar.finite_or(expr, self.fills[column])
                if has_fill
                else f"CAST({expr} AS DOUBLE)"
            )
        return exprs

    def vector(self, df: DataFrame) -> str:
        """Build the feature vector SQL expression. Raise an error if ``df`` is missing an input column."""
        require_columns(df, self.input_schema)
        return sql.array(self._values().values())

    def examples(
        self,
        df: DataFrame,
        key: str,
        label: str,
        passthrough_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Convert rows to training examples with ``id``, ``label``, ``features`` and any passthrough columns."""
        return df.selectExpr(
            f"CAST({key} AS BIGINT) AS id",
            f"CAST({label} AS INT) AS label",
            f"{self.vector(df)} AS features",
            *passthrough_columns,
        )


@dataclass(frozen=True)
class Scorer:
    """Scores raw rows in batch or streaming DataFrames. Each row is scored independently."""

    preparation: Preparation
    model: Model

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of class 1."""
        return self.model.with_score(df, F.expr(self.preparation.vector(df)))


def score_examples(examples_df: DataFrame, model: Model) -> DataFrame:
    """Add a ``score`` column to the examples and drop ``features``."""
    return model.with_score(examples_df, col("features")).drop("features")


def compute_auc_and_accuracy(
    scores_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute ``auc`` from the scores and ``accuracy`` from the predicted classes for each group."""
    accuracy_df = scores_df.groupBy(*group_columns).agg(
        F.expr(f"count_if({PREDICTION} = label) / count(1) AS accuracy")
    )
    return roc_auc(scores_df, group_columns).join(accuracy_df, list(group_columns))

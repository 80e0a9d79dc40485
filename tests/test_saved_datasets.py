"""Tests for writing datasets."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq

from riskloom.operators.feature_matrix import FeatureMatrix
from tests.support import collect_sorted_rows


def test_imputation_uses_codegen_expressions_and_produces_non_nullable_columns(
    spark, capsys
):
    value_expr = "array(2.5D, NULL, double('nan'), double('inf'), double('-inf'))[id]"
    matrix = FeatureMatrix.of(
        spark.range(5), {"a": value_expr}, ["id"]
    ).with_indicators({"b": "id = 1"})
    wide_df = matrix.materialized().wide({"id": "id"}, {"a": 7.0, "b": 0.0})
    assert collect_sorted_rows(wide_df) == [
        (0, 2.5, 0),
        (1, 7, 1),
        (2, 7, 0),
        (3, 7, 0),
        (4, 7, 0),
    ]
    assert not any(field.nullable for field in wide_df.schema)
    wide_df.explain()
    assert "lambda" not in capsys.readouterr().out

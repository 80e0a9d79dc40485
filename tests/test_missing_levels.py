"""Tests for deriving the feature matrix without missing-value levels from the matrix that includes them."""

from unittest.mock import Mock

import pytest
from riskloom.plans import matrix
from riskloom.queries import datasets


def test_matrix_is_materialized_once_for_both_nan_as_category_settings(
    spark, tiny_folder, monkeypatch
):
    materialize_spy = Mock(wraps=matrix.materialize)
    monkeypatch.setattr(matrix, "materialize", materialize_spy)
    rows = datasets.missing_category_switch(spark, tiny_folder).collect()
    assert {row.nan_as_category for row in rows} == {True, False}
    assert materialize_spy.call_count == 1

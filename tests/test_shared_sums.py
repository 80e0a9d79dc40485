"""Tests for sharing partial sums between mean and sum aggregations of the same column."""

import math

import pytest

from riskloom.operators import aggregate
from riskloom.queries import history
from tests.support import collect_sorted_rows

EDGE_CASE_GROUPS = [
    [None],
    [math.nan, 0.1, 0.1, 0.7],
    [-0.0],
    [math.inf, 1.0],
    [math.inf, -math.inf],
    [1e308, 1e308],
]
EDGE_CASE_ROWS = [
    (None, 1.0),
    *((key, value) for key, values in enumerate(EDGE_CASE_GROUPS) for value in values),
]


@pytest.mark.parametrize(
    "query", [history.installment_features, history.credit_card_features]
)
def test_plan_reuses_partial_sums_instead_of_computing_partial_averages(
    spark, tiny_folder, capsys, query
):
    query(spark, tiny_folder).explain()
    plan = capsys.readouterr().out
    assert "partial_sum" in plan and "partial_avg" not in plan


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "no rows"])
def test_means_from_sums_exactly_match_avg(spark, rows):
    df = aggregate.cast_to_doubles(
        spark.createDataFrame(rows, "k int, x double").coalesce(1), ["x"]
    )
    spec = {"x": ("mean", "sum")}
    baseline_exprs = aggregate.statistic_exprs("P", spec)
    shared_sum_exprs = baseline_exprs | aggregate.means_from_sums("P", spec)
    actual, expected = (
        aggregate.aggregate_by_key(df, "k", exprs).frame
        for exprs in (shared_sum_exprs, baseline_exprs)
    )
    assert (actual.dtypes, repr(collect_sorted_rows(actual))) == (
        expected.dtypes,
        repr(collect_sorted_rows(expected)),
    )

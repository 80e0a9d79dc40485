"""Tests for order statistics, running totals and imputation."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators import selection
from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.operators.impute import impute
from riskloom.operators.ranking import with_row_index, with_running_totals
from riskloom.operators.statistics import approximate_medians, compute_feature_statistic
from riskloom.queries import datasets, datasets_sql, quality, quality_sql
from tests.support import collect_sorted_rows, run_sql


def generate_edge_case_columns(num_rows):
    rng = np.random.default_rng(0)
    return pd.DataFrame(
        {
            "wide_range": rng.standard_normal(num_rows)
            * 10.0 ** rng.integers(-300, 300, num_rows),
            "narrow_range": 1e9 + rng.random(num_rows) * 1e-4,
            "hot_value": np.where(
                rng.random(num_rows) < 1 / 3, 0.5, rng.random(num_rows)
            ),
            "two_values": np.arange(num_rows) % 2 * 1.0,
            "tiny": rng.random(num_rows) * 1e-250,
        }
    )


@pytest.mark.parametrize("count_by_value_rows", [0, selection.COUNT_BY_VALUE_ROWS])
def test_medians_are_exact_regardless_of_pass_count(
    spark, monkeypatch, count_by_value_rows
):
    monkeypatch.setattr(selection, "COUNT_BY_VALUE_ROWS", count_by_value_rows)
    pdf = generate_edge_case_columns(20_000)
    medians = compute_feature_statistic(
        FeatureMatrix.of(spark.createDataFrame(pdf), list(pdf)), "median"
    )
    assert {
        name: median.value for name, median in medians.items()
    } == pdf.median().to_dict()


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(2**62, 2**62 + 9),
        min_size=1,
        max_size=40,
    )
)
def test_order_statistics_match_sorted_bigints_at_every_rank(spark, values):
    order_stats = selection.OrderStatistics(
        spark.createDataFrame(pd.DataFrame({"slot": 0, "value": values}))
    )
    actual = order_stats.values_at((0, rank) for rank in range(len(values)))
    assert list(actual.values()) == sorted(values)


@pytest.mark.parametrize("rows", [0, 1, 3000])
def test_row_index_matches_sort_order_for_keys_beyond_double_precision(spark, rows):
    keys_df = (
        spark.range(rows)
        .selectExpr(f"id * id * id + {2**60} AS key", "id")
        .repartition(5)
    )
    assert collect_sorted_rows(with_row_index(keys_df, "key", "place").drop("key")) == [
        (n, n) for n in range(rows)
    ]


@pytest.mark.parametrize("cuts", [(), (0.0,), (-5.0, 1.0, 2.5, 99.0)])
def test_running_totals_are_independent_of_range_boundaries(spark, cuts):
    df = spark.createDataFrame(
        [(-math.inf, 1), (-0.0, 2), (1.0, 3), (math.inf, 4)], "x double, n bigint"
    )
    totals_df = with_running_totals(df, "x", ["n"], cuts=cuts).select(
        "n", "n_so_far", "n_total"
    )
    assert collect_sorted_rows(totals_df) == [
        (1, 1, 10),
        (2, 3, 10),
        (3, 6, 10),
        (4, 10, 10),
    ]


def column(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "id int, x double")


def collect_imputed_values(dfs):
    return [[x for _, x in collect_sorted_rows(df)] for df in dfs]


def test_median_imputation_interpolates_and_ignores_test_rows(spark):
    train_df = column(spark, [1.0, 2.0, 3.0, 10.0, math.inf, None])
    test_df = column(spark, [math.nan, 100.0])
    assert collect_imputed_values(impute(train_df, test_df, columns=["x"])) == [
        [1, 2, 3, 10, 2.5, 2.5],
        [2.5, 100],
    ]


def test_mode_imputation_breaks_ties_by_smallest_value(spark):
    assert (
        collect_imputed_values(
            impute(
                column(spark, [3.0, 3.0, 1.0, 1.0, None]), columns=["x"], missing="mode"
            )
        )[0][-1]
        == 1
    )


def test_impute_supports_separate_strategy_for_infinite_values(spark):
    train_df = column(spark, [1.0, 1.0, 10.0, -math.inf, None])
    assert collect_imputed_values(
        impute(train_df, columns=["x"], missing="mode", infinite="mean")
    ) == [[1, 1, 10, 4, 1]]


def test_impute_can_skip_missing_or_infinite_step(spark):
    train_df = column(spark, [1.0, math.inf, None])
    assert collect_imputed_values(impute(train_df, columns=["x"], infinite=None)) == [
        [1, math.inf, 1]
    ]
    assert collect_imputed_values(impute(train_df, columns=["x"], missing=None)) == [
        [1, None, None]
    ]


def test_impute_drops_only_columns_that_are_all_null_in_train(spark):
    train_df = spark.createDataFrame([(None, 4)], "a int, b int")
    test_df = spark.createDataFrame([(7, None)], "a int, b int")
    assert [
        df.first().asDict() for df in impute(train_df, test_df, columns=["a", "b"])
    ] == [{"b": 4}, {"b": 4}]


def test_impute_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="Unknown statistic"):
        impute(column(spark, [1.0]), columns=["x"], missing="zero")


def assert_approximate_medians(estimates, values_by_feature):
    assert sorted(row.feature for row in estimates) == sorted(values_by_feature)
    for row in estimates:
        values = np.sort(values_by_feature[row.feature])
        min_rank = max(int(0.499 * len(values)), 1)
        max_rank = min(math.ceil(0.501 * len(values)) + 1, len(values))
        assert row.value_count == len(values)
        assert (
            values[min_rank - 1] <= row.median_estimate <= values[max_rank - 1]
        ), row.feature


def test_approximate_medians_are_within_rank_error_bound(spark):
    pdf = generate_edge_case_columns(150_000)
    estimates = approximate_medians(
        FeatureMatrix.of(spark.createDataFrame(pdf), list(pdf))
    ).collect()
    assert_approximate_medians(estimates, dict(pdf.items()))


def test_approx_feature_medians_query_is_within_rank_error_bound(spark, awkward_folder):
    values_pdf = run_sql(
        awkward_folder,
        f"SELECT * FROM ({datasets_sql.FEATURE_CELLS}) WHERE isfinite(value)",
    ).to_pandas()
    estimates = datasets.approx_feature_medians(spark, awkward_folder).collect()
    assert_approximate_medians(
        estimates, dict(list(values_pdf.groupby("feature").value))
    )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact = run_sql(folder, quality_sql.DISTINCT_COUNTS).to_pandas()
    joined = (
        quality.approx_distinct_counts(spark, folder)
        .toPandas()
        .merge(exact, validate="1:1")
    )
    assert len(joined) == len(exact)
    assert (
        (joined.distinct_estimate - joined.distinct_count).abs()
        <= np.maximum(2, 0.05 * joined.distinct_count)
    ).all()
    assert ((joined.distinct_estimate == 0) == (joined.value_count == 0)).all()

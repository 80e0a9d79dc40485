"""Test aggregations, joins and row filters against hand-computed results."""

import math

import pytest

from riskloom.operators import aggregate, joins
from riskloom.operators.profile import profile_key
from riskloom.operators.rows import has_level, head_rows
from riskloom.plans import history
from tests.support import collect_sorted_rows

ALL_AGGREGATIONS = {"x": ("min", "max", "mean", "sum", "var", "size", "nunique")}


def collect_summary(spark, rows, features):
    df = aggregate.cast_to_doubles(
        spark.createDataFrame(rows, "k int, x double, state string"), ["x"]
    )
    return collect_sorted_rows(aggregate.aggregate_by_key(df, "k", features).frame)


def test_statistics_skip_missing_values_and_null_keys(spark):
    rows = [
        (1, 1.0, ""),
        (1, 3.0, ""),
        (1, None, ""),
        (1, math.nan, ""),
        (2, None, ""),
        (None, 9.0, ""),
    ]
    assert collect_summary(
        spark, rows, aggregate.statistic_exprs("P", ALL_AGGREGATIONS)
    ) == [
        (1, 1, 3, 2, 4, 2, 4, 2),
        (2, None, None, None, 0, None, 1, 0),
    ]


def test_infinities_propagate_and_undefined_results_are_null(spark):
    rows = [(1, 1.0, ""), (1, math.inf, ""), (2, -math.inf, ""), (2, math.inf, "")]
    assert collect_summary(
        spark, rows, aggregate.statistic_exprs("P", ALL_AGGREGATIONS)
    ) == [
        (1, 1, math.inf, math.inf, math.inf, None, 2, 2),
        (2, -math.inf, math.inf, None, None, None, 2, 2),
    ]


def test_missing_segment_is_null_and_all_null_segment_sums_to_zero(spark):
    spec = {"x": ("mean", "sum", "size")}
    features = aggregate.statistic_exprs("A", spec, has_level("state", "Active"))
    features |= aggregate.statistic_exprs("C", spec, has_level("state", "Closed"))
    assert list(features)[:2] == ["A_X_MEAN", "A_X_SUM"]
    assert collect_summary(spark, [(1, None, "Active"), (1, 5.0, None)], features) == [
        (1, None, 0, 1, None, None, None)
    ]


def test_status_shares_weight_each_reported_credit_equally(spark):
    bureau = spark.createDataFrame(
        [(1, 7), (2, 7), (3, 7)], "sk_id_bureau int, sk_id_curr int"
    )
    balances = spark.createDataFrame(
        [(1, "A"), (2, "A"), *[(2, "N")] * 3, (9, "A")],
        "sk_id_bureau int, state string",
    )
    shares = history.compute_balance_status_shares(bureau, balances, {"state": ["A"]})
    assert shares.features == ("BURO_STATE_A_MEAN_MEAN", "BURO_STATE_nan_MEAN_MEAN")
    assert collect_sorted_rows(shares.frame) == [(7, 0.625, 0)]


def test_card_features_follow_schema_and_merge_levels_case_insensitively(spark):
    cards = spark.createDataFrame(
        [(1, 7, 2, "Open"), (2, 7, 4, "open")],
        "sk_id_prev int, sk_id_curr int, fees int, state string",
    )
    feature_table = history.credit_card_features(cards, {"state": ["Open", "open"]})
    values = dict(zip(feature_table.features, feature_table.frame.first()[1:]))
    assert (
        values["CC_FEES_VAR"],
        values["CC_STATE_OPEN_SUM"],
        values["CC_STATE_NAN_MAX"],
    ) == (2, 2, 0)
    assert len(values) == 3 * 5 + 1


def test_one_to_one_join_rejects_duplicate_keys_on_either_side(spark):
    unique_df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, name string")
    duplicate_df = spark.createDataFrame([(1, 5), (1, 6)], "k int, n int")
    assert collect_sorted_rows(
        joins.join_one_to_one(unique_df, duplicate_df.where("n = 5"), "k")
    ) == [(1, "a", 5), (2, "b", None)]
    with pytest.raises(joins.DuplicateKeyError, match="right"):
        joins.join_one_to_one(unique_df, duplicate_df, "k")
    with pytest.raises(joins.DuplicateKeyError, match="left"):
        joins.join_one_to_one(duplicate_df, unique_df, "k")


def test_semi_join_and_anti_join_are_complementary(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    keys = spark.createDataFrame([(2,), (2,)], "k int")
    assert collect_sorted_rows(joins.semi_join(df, keys, "k")) == [(2,)]
    assert collect_sorted_rows(joins.anti_join(df, keys, "k")) == [(None,), (1,)]


def test_profile_key_handles_empty_input(spark):
    assert collect_sorted_rows(profile_key(spark.range(0), "id")) == [
        (0, 0, 0, 0, None, 0, True)
    ]


def test_head_rows_treats_null_and_nan_as_equal_and_sorts_them_last(spark):
    rows = [
        (math.nan, "a"),
        (None, "b"),
        (2.0, "x"),
        (2.0, "x"),
        (1.0, None),
        (1.0, "z"),
    ]
    head_df = head_rows(
        spark.createDataFrame(rows, "n double, name string").repartition(3), 5
    )
    assert [row.name for row in head_df.collect()] == ["z", None, "x", "x", "a"]

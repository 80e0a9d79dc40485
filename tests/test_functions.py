"""Tests for scalar expressions, SQL literals and column naming."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.functions import draws, scalar, sql
from riskloom.functions.aggregates import statistic_expr
from riskloom.functions.names import (
    clean_name,
    build_ordered_name_mapping,
    build_name_mapping,
    working_name,
)

INF, NAN = math.inf, math.nan

# Synthetic strings that would break a SQL statement without proper escaping.
SQL_ESCAPING_CASES = [
    "",
    "it's",
    "a\\",
    "x`y.z",
    "${user.name}",
    "'); DROP TABLE t; --",
    "two\nlines",
    "工房",
    "$'\\${",
]


def evaluate_sql_function(spark, function, cases):
    return list(
        spark.range(1)
        .selectExpr(*(function(*map(sql.number, case)) for case in cases))
        .first()
    )


def test_ratio_is_infinite_for_zero_denominators_and_null_when_undefined(spark):
    cases = [
        (1, 0),
        (-1, 0),
        (1, -0.0),
        (0, 0),
        (None, 2),
        (2, None),
        (NAN, 0),
        (1, NAN),
        (INF, INF),
        (1, 4),
    ]
    assert evaluate_sql_function(spark, scalar.ratio, cases) == [
        INF,
        -INF,
        INF,
        None,
        None,
        None,
        None,
        None,
        None,
        0.25,
    ]


def test_difference_is_never_nan(spark):
    assert evaluate_sql_function(
        spark, scalar.difference, [(3, 1), (INF, INF), (NAN, 1), (None, 1)]
    ) == [2, None, None, None]


def test_positive_part_returns_zero_for_missing_values(spark):
    assert evaluate_sql_function(
        spark, scalar.positive_part, [(3,), (-2,), (None,), (NAN,), (INF,)]
    ) == [3, 0, 0, 0, INF]


def test_finite_replaces_nan_and_infinities_with_null(spark):
    assert evaluate_sql_function(
        spark, scalar.finite, [(1.5,), (NAN,), (INF,), (-INF,), (None,)]
    ) == [1.5, None, None, None, None]


def test_numeric_literals_preserve_full_precision(spark):
    numbers = [0.1 + 0.2, -1e-7, 5e-324, 1.7976931348623157e308, -INF, 1e22]
    assert evaluate_sql_function(spark, str, zip(numbers)) == numbers


def test_special_characters_are_escaped_in_literals_and_column_names(spark):
    names = [f"c{text}" for text in SQL_ESCAPING_CASES]
    df = spark.range(1).selectExpr(
        *(
            f"{sql.text(text)} AS {sql.quoted(name)}"
            for text, name in zip(SQL_ESCAPING_CASES, names)
        )
    )
    assert df.columns == names
    assert list(df.selectExpr(*map(sql.quoted, names)).first()) == SQL_ESCAPING_CASES


def test_random_draws_are_uniform_and_streams_are_independent(spark):
    samples = (
        spark.range(20_000)
        .selectExpr(
            f"{draws.uniform('id', 1, 0)} AS a",
            f"{draws.uniform('id', 1, 1)} AS b",
            f"{draws.choice('id', 5, 1, 2)} AS c",
        )
        .toPandas()
    )
    assert (
        0 <= samples.a.min()
        and samples.a.max() < 1
        and abs(samples.a.mean() - 0.5) < 0.01
    )
    assert abs(samples.a.corr(samples.b)) < 0.03
    assert samples.c.value_counts(
        normalize=True
    ).sort_index().tolist() == pytest.approx([0.2] * 5, abs=0.02)


def test_unknown_statistic_is_rejected():
    with pytest.raises(ValueError, match="Unknown statistic"):
        statistic_expr("p99", "x")


@pytest.mark.parametrize(
    ("raw", "clean"),
    [
        ("S_Home / garden", "S_Home__garden"),
        ("S_a, b", "S_a_b"),
        ("S_(x+y): z-1", "S_xy_z_1"),
        ('S_"Sr."', "S_Sr."),
    ],
)
def test_clean_name(raw, clean):
    assert clean_name(raw) == clean


def test_colliding_names_get_next_unused_numeric_suffix():
    name_mapping = build_name_mapping(["A_b: c", "A_b c", "A_B c", "A_b c 2"])
    assert name_mapping == {
        "A_B c": "A_B_c",
        "A_b c": "A_b_c_3",
        "A_b: c": "A_b_c_4",
        "A_b c 2": "A_b_c_2",
    }


def test_ordered_mapping_puts_leading_columns_first_then_sorts_by_code_point():
    assert list(build_ordered_name_mapping(["index", "TARGET"], ["b", "Z", "A"])) == [
        "index",
        "TARGET",
        "A",
        "Z",
        "b",
    ]


@given(st.lists(st.text("aAbB_ :(2", max_size=5), unique=True))
def test_mapped_names_are_unique_and_independent_of_input_order(raw_names):
    name_mapping = build_name_mapping(raw_names)
    assert len({name.lower() for name in name_mapping.values()}) == len(raw_names)
    assert len(set(map(working_name, raw_names))) == len(raw_names)
    assert build_name_mapping(reversed(raw_names)) == name_mapping

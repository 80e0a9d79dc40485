"""Tests for distinct counts that avoid an extra shuffle."""

import math

import pytest

from riskloom.operators import aggregate
from riskloom.plans.matrix import HISTORY_BLOCKS, Encoding, build_history_blocks
from tests.support import collect_sorted_rows

EDGE_CASE_ROWS = [
    (1, 0.0),
    (1, -0.0),
    (1, math.inf),
    (1, -math.inf),
    (2, None),
    (2, math.nan),
    (3, -1.5),
    (3, -1.5),
    (None, 9.0),
]
HIGH_CARDINALITY_ROWS = [
    (key, n / 3)
    for key in (1, 2, 64)
    for n in range(0, aggregate.MAX_DISTINCT_VALUES, key)
]


def build_installment_features(tables):
    blocks = build_history_blocks(tables, Encoding(dict.fromkeys(tables, {}), {}))
    return blocks[HISTORY_BLOCKS.index("installments")].frame


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, HIGH_CARDINALITY_ROWS, [(1, None)], []],
    ids=["odd", "many", "no values", "no rows"],
)
def test_distinct_count_over_known_values_matches_nunique(spark, rows):
    df = spark.createDataFrame(rows, "k int, x double")
    known_value_exprs = aggregate.distinct_count(
        "P", "x", aggregate.collect_distinct_values(df, "x")
    )
    nunique_exprs = aggregate.statistic_exprs("P", {"x": ("nunique",)})
    actual, expected = (
        aggregate.aggregate_by_key(
            aggregate.cast_to_doubles(df, ["x"]), "k", exprs
        ).frame
        for exprs in (known_value_exprs, nunique_exprs)
    )
    assert (actual.dtypes, collect_sorted_rows(actual)) == (
        expected.dtypes,
        collect_sorted_rows(expected),
    )

"""Tests for joining monthly bureau balances to applicants using only the bureau key columns."""

import pytest

from riskloom.operators.encode import fit_levels
from riskloom.plans import history, matrix
from riskloom.sources.schemas import CREDIT_KEY
from riskloom.sources.tables import read_tables
from tests.support import assert_same_rows, collect_sorted_rows

EDGE_CASES = {
    "repeated credits": lambda bureau_df, balance_df: (
        bureau_df.union(bureau_df.where(f"{CREDIT_KEY} % 3 = 0")),
        balance_df,
    ),
    "null and shared ids": lambda bureau_df, balance_df: (
        bureau_df.selectExpr(
            f"nullif({CREDIT_KEY} % 50, 0) AS {CREDIT_KEY}", f"* EXCEPT ({CREDIT_KEY})"
        ),
        balance_df.selectExpr(
            f"nullif({CREDIT_KEY} % 30, 0) AS {CREDIT_KEY}", f"* EXCEPT ({CREDIT_KEY})"
        ),
    ),
    "no reports": lambda bureau_df, balance_df: (bureau_df, balance_df.limit(0)),
    "no credits": lambda bureau_df, balance_df: (bureau_df.limit(0), balance_df),
}


def test_key_rescan_preserves_balance_summation_order(spark, small_folder):
    tables = read_tables(spark, small_folder, ["bureau", "bureau_balance"])
    args = (*tables.values(), *fit_levels(tables).values())
    actual, expected = (
        collect_sorted_rows(history.bureau_features(*args, rescan_keys=rescan).frame)
        for rescan in (True, False)
    )
    assert actual == expected


@pytest.mark.parametrize("oddity", EDGE_CASES)
def test_bureau_features_match_with_and_without_key_rescan(
    spark, awkward_folder, oddity
):
    tables = read_tables(spark, awkward_folder, ["bureau", "bureau_balance"])
    args = (*EDGE_CASES[oddity](*tables.values()), *fit_levels(tables).values())
    actual, expected = (
        history.bureau_features(*args, rescan_keys=rescan) for rescan in (True, False)
    )
    assert actual.features == expected.features
    assert_same_rows(actual.frame.toArrow(), expected.frame.toArrow())

"""Tests for assigning application row indexes by rescanning only the key column."""

import pytest
from pyspark.errors import ArrayIndexOutOfBoundsException

from riskloom.plans.applications import (
    ROW_INDEX,
    build_application_features,
    fit_flag_codes,
)
from riskloom.sources.schemas import KEY
from riskloom.sources.tables import read_labelled_applications
from tests.support import assert_same_rows


def make_null_key_row(df):
    return df.limit(1).selectExpr(f"CAST(NULL AS BIGINT) AS {KEY}", f"* EXCEPT ({KEY})")


EDGE_CASES = {
    "spoiled cells": lambda df: df,
    "only null keys": lambda df: make_null_key_row(df).union(make_null_key_row(df)),
    "repeated rows": lambda df: df.union(df),
    "not eligible": lambda df: df.replace("M", "XNA", "code_gender"),
    "no rows": lambda df: df.limit(0),
}


@pytest.mark.parametrize("oddity", EDGE_CASES)
def test_row_indexes_match_with_and_without_key_rescan(spark, awkward_folder, oddity):
    df = EDGE_CASES[oddity](read_labelled_applications(spark, awkward_folder))
    codes = fit_flag_codes(df)
    actual, expected = (
        build_application_features(df, codes, None, 4, rescan).frame
        for rescan in (True, False)
    )
    assert ROW_INDEX in actual.columns
    assert_same_rows(actual.toArrow(), expected.toArrow())


@pytest.mark.parametrize("rescan_keys", [True, False])
def test_null_key_among_valid_keys_raises_instead_of_dropping_row(
    spark, tiny_folder, rescan_keys
):
    df = read_labelled_applications(spark, tiny_folder)
    with pytest.raises(ArrayIndexOutOfBoundsException):
        build_application_features(
            df.union(make_null_key_row(df)), fit_flag_codes(df), None, 4, rescan_keys
        ).frame.collect()

"""Tests for categorical encoders and the packed feature matrix."""

import pytest

from riskloom.operators import encode
from riskloom.operators.columns import booleans_to_integers
from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.ranking import with_row_index
from riskloom.operators.rows import exclude_level
from riskloom.plans.alignment import align_applications
from riskloom.sources.tables import read_applications
from tests.support import collect_sorted_rows


@pytest.fixture
def letters(spark):
    return spark.createDataFrame(
        [(1, "b"), (2, None), (3, "a"), (4, "A")], "id int, c string"
    )


def test_excluded_rows_leave_index_gaps_and_codes_follow_first_appearance(spark):
    people_df = spark.createDataFrame(
        list(enumerate(["M", "XNA", None, "F", "M"], start=10)), "id int, gender string"
    )
    filtered_df = exclude_level(
        with_row_index(people_df, "id", "place"), "gender", "XNA"
    )
    encoded_df = encode.factorize(
        filtered_df, encode.fit_codes(filtered_df, ["gender"], "id")
    )
    assert collect_sorted_rows(encoded_df.select("place", "gender")) == [
        (0, 0),
        (2, -1),
        (3, 1),
        (4, 0),
    ]


def test_unseen_levels_get_the_unknown_code(letters):
    assert collect_sorted_rows(encode.factorize(letters, {"c": ["a"]})) == [
        (1, -1),
        (2, -1),
        (3, 0),
        (4, -1),
    ]
    assert collect_sorted_rows(encode.factorize(letters, {"c": []})) == [
        (1, -1),
        (2, -1),
        (3, -1),
        (4, -1),
    ]


def test_one_hot_encoding_is_case_sensitive(letters):
    table = encode.one_hot_encode(
        FeatureTable(letters), encode.fit_levels({"t": letters})["t"]
    )
    assert table.features == ("C_A", "C_a", "C_b")
    assert collect_sorted_rows(table.frame) == [
        (1, 0, 0, 1),
        (2, 0, 0, 0),
        (3, 0, 1, 0),
        (4, 1, 0, 0),
    ]


def test_one_hot_encoding_supports_missing_indicator(letters):
    table = encode.one_hot_encode(
        FeatureTable(letters), {"c": ["b"]}, missing_indicator=True
    )
    assert table.features == ("C_b", "C_nan")
    assert collect_sorted_rows(table.frame) == [
        (1, 1, 0),
        (2, 0, 1),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_fit_levels_uses_stored_vocabulary_instead_of_refitting(letters):
    vocabulary = encode.build_vocabulary({"t": letters})
    assert encode.fit_levels({"t": letters.where("id = 1")}, vocabulary) == {
        "t": {"c": ["A", "a", "b"]}
    }


def test_fit_levels_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="category levels"):
        encode.fit_levels(
            {
                "t": spark.range(encode.MAX_LEVELS + 1).selectExpr(
                    "CAST(id AS STRING) AS name"
                )
            }
        )


def test_only_flags_with_nulls_are_one_hot_encoded_using_observed_states(spark):
    df = spark.createDataFrame(
        [(1, 1, 0, 1), (2, 0, 1, 1), (3, None, 1, None)], "id int, a int, b int, c int"
    )
    matrix = FeatureMatrix.of(df, ["a", "b", "c"], keep=["id"])
    wide_df = encode.one_hot_encode_flags(
        matrix, encode.fit_flag_states(matrix, ["a", "b", "c"])
    ).wide({"id": "id"})
    assert wide_df.columns == [
        "id",
        "a_False",
        "a_True",
        "a_nan",
        "b",
        "c_True",
        "c_nan",
    ]
    assert collect_sorted_rows(wide_df) == [
        (1, 0, 1, 0, 0, 1, 0),
        (2, 1, 0, 0, 1, 1, 0),
        (3, 0, 0, 1, 1, 0, 1),
    ]


def test_attached_features_are_null_for_unmatched_keys(spark):
    left = FeatureMatrix.of(spark.range(2), {"own": "id + 10"}, keep=["id"])
    right = FeatureMatrix.of(spark.range(1, 3), {"x": "id", "y": "-id"}, keep=["id"])
    assert collect_sorted_rows(left.attach(right, "id").wide({"id": "id"})) == [
        (0, 10, None, None),
        (1, 11, 1, -1),
    ]


def test_booleans_are_cast_to_integers(spark):
    converted_df = booleans_to_integers(
        spark.createDataFrame([(True, "x"), (None, "y")], "flag boolean, name string")
    )
    assert converted_df.dtypes == [("flag", "tinyint"), ("name", "string")]
    assert collect_sorted_rows(converted_df) == [(None, "y"), (1, "x")]


def test_train_and_test_schemas_match_alignment_report(spark, tiny_folder):
    alignment = align_applications(**read_applications(spark, tiny_folder))
    retained_columns = {
        row.column_name for row in alignment.report.collect() if row.kept
    }
    assert set(alignment.train.features) == retained_columns
    assert alignment.train.frame.dtypes == alignment.test.frame.dtypes
    assert (
        "LANDLINE_YEARS" in retained_columns
        and not {"TARGET", "DEVICE_AGE_MONTHS"} & retained_columns
    )

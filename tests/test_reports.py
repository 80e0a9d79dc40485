"""Tests for drift reports, score explanations, cohort extraction and the nan_as_category option."""

import numpy as np
import pytest
from riskloom.operators.drift import compute_distribution_distances
from riskloom.plans.cohorts import extract_cohort
from riskloom.plans.decisions import DECISIONS_TABLE
from riskloom.plans.matrix import feature_names
from riskloom.queries import datasets, datasets_sql
from riskloom.queries.applications_sql import (
    CATEGORY_COLUMNS,
    ELIGIBLE_CONDITION,
    TEXT_COLUMNS,
)
from riskloom.sources.literal import create_local_dataframe
from riskloom.sources.tables import read_tables_with_all_columns, read_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("decided"))


def test_distribution_distances_match_known_values_and_are_null_for_empty_test_set(
    spark,
):
    train_df = create_local_dataframe(spark, [(0, 0.1), (4, 0.7)], "a int, b double")
    test_df = create_local_dataframe(
        spark, [(1, 0.1), (1, 0.7), (3, 0.1), (3, 0.7)], "a int, b double"
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            compute_distribution_distances(train_df, test_df, ["a", "b"])
        )
    ] == [1, 0]
    assert collect_sorted_rows(
        compute_distribution_distances(train_df, test_df.limit(0), ["a"])
    ) == [("a", 2, None, 2, None)]


def test_nan_as_category_only_affects_missing_value_levels(spark, tiny_folder):
    actual = (
        datasets.missing_category_switch(spark, tiny_folder)
        .toPandas()
        .set_index(["nan_as_category", "feature"])
    )
    column_pattern = "|".join(
        column.upper()
        for table_columns in TEXT_COLUMNS.values()
        for column in table_columns
    )
    summary_sql = "count(value), min(value), max(value), avg(value)"
    history_sql = f"FROM ({datasets_sql.FEATURE_CELLS}) WHERE regexp_matches(feature, '({column_pattern})_')"
    missing_indicators_sql = "".join(
        f" UNION ALL SELECT sk_id_curr, '{column.upper()}_nan', ({column} IS NULL)::INT FROM application_train"
        f" WHERE {ELIGIBLE_CONDITION}"
        for column in CATEGORY_COLUMNS
    )
    expected_enabled = run_sql(
        tiny_folder,
        f"SELECT feature, {summary_sql} FROM ({history_sql}{missing_indicators_sql}) GROUP BY 1",
    ).to_pandas()
    expected_disabled = expected_enabled[
        ~expected_enabled.feature.str.contains(
            f"(?:{column_pattern})_(?:nan|NAN)(?:_|$)"
        )
    ]
    for nan_as_category, expected in (
        (True, expected_enabled),
        (False, expected_disabled),
    ):
        assert sorted(actual.xs(nan_as_category).index) == sorted(expected.feature)
        np.testing.assert_allclose(
            actual.xs(nan_as_category).loc[expected.feature],
            expected.iloc[:, 1:],
            atol=1e-12,
        )


def test_nan_as_category_is_configured_per_feature_block(spark, tiny_folder):
    tables = read_tables(spark, tiny_folder)
    added_features = set(feature_names(tables, ["pos_cash"])) ^ set(
        feature_names(tables, [])
    )
    assert added_features == {"POS_NAME_CONTRACT_STATUS_nan_MEAN"}
    with pytest.raises(ValueError, match="Unknown block"):
        feature_names(tables, ["loans"])


def test_cohort_extraction_is_idempotent(spark, awkward_folder, tmp_path):
    tables = read_tables_with_all_columns(spark, awkward_folder)
    keys_df = tables["credit_card_balance"]
    cohort_tables = {
        name: table.read()
        for name, table in extract_cohort(tables, keys_df, str(tmp_path)).items()
    }
    for name, reextracted_table in extract_cohort(
        cohort_tables, keys_df, str(tmp_path)
    ).items():
        assert cohort_tables[name].columns == tables[name].columns
        assert_same_rows(
            reextracted_table.read().toArrow(), cohort_tables[name].toArrow()
        )
    assert (
        cohort_tables["credit_card_balance"].count()
        == keys_df.where("sk_id_curr IS NOT NULL").count()
    )

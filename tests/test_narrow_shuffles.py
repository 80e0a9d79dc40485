"""Tests for the compact row encoding used in feature matrix shuffles."""

import re

import pytest

from riskloom.operators.codebook import Codebook
from riskloom.operators.encode import MISSING_LEVEL, one_hot_encode
from riskloom.operators.feature_table import FeatureTable
from riskloom.plans import history, matrix
from riskloom.sources.tables import read_tables
from tests.support import assert_same_rows, collect_sorted_rows


def get_shuffle_schemas(plan):
    """Yield a mapping of column names to types for each shuffle in a physical plan."""
    if plan.nodeName() == "Exchange":
        yield dict(re.findall(r"(\w+):(\w+)", plan.schema().catalogString()))
    for n in range(plan.children().size()):
        yield from get_shuffle_schemas(plan.children().apply(n))


@pytest.mark.parametrize(
    "levels", [[], ["a", "", "it's ${x}"], ["A", MISSING_LEVEL]], ids=str
)
def test_codebook_round_trip_preserves_one_hot_encoding_of_null_unseen_and_special_values(
    spark, levels
):
    # These values are synthetic test data.
    values = [None, "a", "a", "A", "a ", "", "nan", "nan+", "unseen", "it's ${x}"]
    df = spark.createDataFrame(
        [*enumerate(values), (None, "a"), (1, "a")], "id int, state string"
    )
    codebook = Codebook({"state": levels})
    tables = (codebook.decode(codebook.encode(df).repartition(2)), df)
    assert collect_sorted_rows(tables[0].where("state IS NULL")) == [(0, None)]
    actual, expected = (
        collect_sorted_rows(
            one_hot_encode(FeatureTable(table), {"state": levels}, True).frame
        )
        for table in tables
    )
    assert actual == expected


@pytest.mark.parametrize(
    ("block", "sources", "column"),
    [
        (history.bureau_features, ["bureau", "bureau_balance"], "credit_active"),
        (
            history.previous_application_features,
            ["previous_application"],
            "name_contract_status",
        ),
    ],
)
def test_segment_features_are_unchanged_when_status_levels_are_not_in_vocabulary(
    spark, awkward_folder, block, sources, column
):
    tables = read_tables(spark, awkward_folder, sources).values()
    baseline_df = block(*tables).frame
    encoded_df = block(*tables, {column: ["open"]}).frame
    assert_same_rows(
        encoded_df.select(baseline_df.columns).toArrow(), baseline_df.toArrow()
    )

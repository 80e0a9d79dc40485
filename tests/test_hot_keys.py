"""Tests for detecting and salting hot keys without adding overhead for non-skewed keys."""

import pytest

from riskloom.operators import aggregate
from riskloom.operators.encode import fit_levels
from riskloom.plans import history
from riskloom.sources.tables import read_tables
from tests.support import assert_same_rows, collect_sorted_rows
from tests.test_median_costs import get_shuffle_write_bytes
from tests.test_wide_summaries import get_partition_assignments


def test_hot_key_detection_does_not_shuffle_per_key_counts(spark):
    num_keys = 200_000
    bytes_before = get_shuffle_write_bytes(spark)
    aggregate.repartition_for_aggregation(
        spark.range(0, num_keys, numPartitions=2), "id"
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < num_keys / 10


def test_only_hot_keys_are_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(aggregate, "ROWS_PER_TASK", 1000)
    assignments = get_partition_assignments(
        spark, "if(id % 5 < 2, -1 - id % 5, id % 4999)"
    )
    partitions_per_key = assignments.groupby("k").task.nunique()
    assert (
        sorted(assignments.id) == list(range(20_000))
        and assignments.task.value_counts().max() < 1300
    )
    assert list(partitions_per_key[partitions_per_key > 1].index) == [-2, -1]


def test_non_skewed_keys_in_oversized_buckets_are_not_salted(spark, monkeypatch):
    monkeypatch.setattr(aggregate, "ROWS_PER_TASK", 250)
    assert (
        get_partition_assignments(spark, "id % 80").groupby("k").task.nunique().max()
        == 1
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None)] * 3, [(1, None), (1, 0.5), (1, 0.5), (None, 2.0), (2, None)]],
)
def test_repartitioning_preserves_null_and_duplicate_rows(spark, monkeypatch, rows):
    monkeypatch.setattr(aggregate, "ROWS_PER_TASK", 2)
    df = spark.createDataFrame(rows, "k int, `x.y` double")
    assert collect_sorted_rows(
        aggregate.repartition_for_aggregation(df, "k")
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    ("block", "sources", "options"),
    [
        (history.bureau_features, ["bureau", "bureau_balance"], {"rescan_keys": True}),
        (history.previous_application_features, ["previous_application"], {}),
    ],
)
def test_salting_does_not_change_applicant_features(
    spark, awkward_folder, monkeypatch, block, sources, options
):
    tables = read_tables(spark, awkward_folder, sources)
    args = (*tables.values(), *fit_levels(tables).values())
    expected = block(*args, **options).frame.toArrow()
    monkeypatch.setattr(aggregate, "ROWS_PER_TASK", tables[sources[0]].count() // 5)
    assert_same_rows(block(*args, **options).frame.toArrow(), expected)

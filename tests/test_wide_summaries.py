"""Tests for wide aggregations over input that is not clustered by the grouping key."""

import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.operators import aggregate
from riskloom.queries import history
from riskloom.sources.schemas import KEY


def get_partition_assignments(spark, key_expr):
    df = spark.range(0, 20_000, numPartitions=2).selectExpr("id", f"{key_expr} AS k")
    return (
        aggregate.repartition_for_aggregation(df, "k")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )


def test_repartition_scales_with_row_count_and_colocates_keys(spark, monkeypatch):
    monkeypatch.setattr(aggregate, "ROWS_PER_TASK", 1000)
    assignments = get_partition_assignments(spark, "id % 5000")
    assert sorted(assignments.id) == list(range(20_000))
    assert (
        assignments.groupby("k").task.nunique().max() == 1
        and assignments.task.value_counts().max() < 1300
    )


def test_skewed_key_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(aggregate, "ROWS_PER_TASK", 1000)
    assignments = get_partition_assignments(spark, "if(id % 2 = 0, 0, id)")
    assert (
        sorted(assignments.id) == list(range(20_000))
        and assignments.task.value_counts().max() < 1300
    )


@pytest.mark.parametrize(
    "query", [history.bureau_features, history.previous_application_features]
)
def test_shuffles_narrow_rows_instead_of_wide_partial_aggregates(
    spark, tiny_folder, capsys, query
):
    query(spark, tiny_folder).explain()
    plan = capsys.readouterr().out
    assert plan.rindex(f"HashAggregate(keys=[{KEY}") < plan.index("Exchange")

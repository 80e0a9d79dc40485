"""Tests for the shuffle cost of computing exact medians over many features."""

import numpy as np
import pandas as pd

from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.operators.statistics import Statistic, compute_feature_statistic


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def compute_medians(spark, pdf):
    return compute_feature_statistic(
        FeatureMatrix.of(spark.createDataFrame(pdf).coalesce(2), list(pdf)), "median"
    )


def test_medians_of_clustered_values_avoid_shuffling_every_value(spark):
    pdf = pd.DataFrame(100 + np.random.default_rng(0).random((10_000, 30))).add_prefix(
        "x"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    medians = compute_medians(spark, pdf)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < pdf.to_numpy().nbytes / 2
    assert {
        name: median.value for name, median in medians.items()
    } == pdf.median().to_dict()


def test_medians_handle_missing_values_infinities_and_ties_in_dense_ranges(spark):
    rng, num_rows = np.random.default_rng(1), 60_001
    clustered_values = 100 + rng.random(num_rows)
    pdf = pd.DataFrame(
        {
            "gaps": np.where(
                rng.random(num_rows) < 0.2,
                rng.choice([np.nan, np.inf, -np.inf], num_rows),
                clustered_values,
            ),
            "hot_value": np.where(rng.random(num_rows) < 0.2, 100.5, clustered_values),
            "ties": -clustered_values.round(2),
            "constant": 7.0,
        }
    )
    finite_pdf = pdf.where(np.isfinite(pdf))
    expected = {
        name: Statistic(values.median(), values.count())
        for name, values in finite_pdf.items()
    }
    assert compute_medians(spark, pdf.assign(empty=np.nan)) == expected | {
        "empty": Statistic()
    }

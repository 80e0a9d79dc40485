"""Tests for AUC and threshold metrics."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import auc
from riskloom.queries import evaluation, evaluation_sql
from tests.support import brute_force_auc, collect_sorted_rows, run_sql


def make_scores_df(spark, labels, scores):
    return spark.createDataFrame(pd.DataFrame({"label": labels, "score": scores}))


@pytest.fixture
def four_rows(spark):
    return make_scores_df(spark, [0, 0, 1, 1], [0.1, 0.5, 0.4, 0.5])


def test_auc_is_null_with_one_class(spark):
    assert collect_sorted_rows(auc.roc_auc(make_scores_df(spark, 1, [0.2, 0.3]))) == [
        (2, 0, None)
    ]
    assert collect_sorted_rows(
        auc.approximate_roc_auc(make_scores_df(spark, 0, [0.2, 0.3]))
    ) == [(0, 2, None, None, None)]


@pytest.mark.parametrize(
    "distort",
    [
        lambda scores: scores,
        lambda scores: np.round(scores) * -1.0,
        lambda scores: 0.5 + scores * 1e-13,
        lambda scores: np.where(
            abs(scores) < 0.5, 0.0, np.where(abs(scores) > 2, scores * math.inf, scores)
        ),
    ],
    ids=["smooth", "ties", "crowded", "hot and infinite"],
)
def test_exact_auc_matches_brute_force_and_lies_within_the_approximate_bounds(
    spark, distort
):
    rng = np.random.default_rng(2)
    labels = (rng.random(12_000) < 0.3).astype(int)
    scores = distort(rng.standard_normal(len(labels)) + labels)
    df = make_scores_df(spark, labels, scores)
    expected = brute_force_auc(labels, scores)
    bounds = auc.approximate_roc_auc(df).first()
    assert auc.roc_auc(df).first().auc == pytest.approx(expected, abs=1e-12)
    assert (
        bounds.auc_low
        <= min(expected, bounds.auc_estimate)
        <= max(expected, bounds.auc_estimate)
        <= bounds.auc_high
    )
    assert bounds.auc_high - bounds.auc_low <= 0.005


def test_grouped_auc_bounds_match_with_and_without_broadcasting_cut_points(
    spark, monkeypatch
):
    scores_df = spark.range(30_000).selectExpr(
        "nullif(id % 150, 0) AS g",
        "int(id % 7 < 3) AS label",
        "sin(id) + int(id % 7 < 3) AS score",
    )
    bounds = collect_sorted_rows(auc.approximate_roc_auc(scores_df, ["g"], 0.2))
    exact_rows = collect_sorted_rows(auc.roc_auc(scores_df, ["g"]))
    assert len(bounds) == 150
    assert all(
        low <= exact_row[-1] <= high <= low + 0.2
        for (*_, low, high), exact_row in zip(bounds, exact_rows)
    )
    monkeypatch.setattr(auc, "MAX_BROADCAST_CUTS", 0)
    assert collect_sorted_rows(auc.approximate_roc_auc(scores_df, ["g"], 0.2)) == bounds


def test_approximate_auc_query(spark, folder):
    exact_pdf = run_sql(folder, evaluation_sql.AUC_BY_SCORER).to_pandas()
    merged_pdf = evaluation.approx_roc_auc(spark, folder).toPandas().merge(exact_pdf)
    assert (
        len(merged_pdf) == 3
        and merged_pdf.auc.between(merged_pdf.auc_low, merged_pdf.auc_high).all()
    )
    assert (merged_pdf.auc_high - merged_pdf.auc_low <= 0.005).all()

"""Tests for score explanations of models with many features."""

import numpy as np

from riskloom.learning.logistic import LogisticModel
from riskloom.learning.scoring import Preparation, Scorer
from riskloom.plans.explanations import explain_scores


def test_features_are_ranked_by_contribution_and_name_without_sort_array(spark, capsys):
    names = [f"f{n}" for n in range(120)]
    weights = np.arange(120) % 3 - 1.0
    df = spark.range(4).selectExpr(
        "id AS sk_id_curr", *(f"(id + {n}) % 4 AS f{n}" for n in range(120))
    )
    explanations_df = explain_scores(
        Scorer(Preparation.of_complete(df, names), LogisticModel(weights, 0.0)), df, df
    )
    rows = explanations_df.orderBy("sk_id_curr", "reason_rank").collect()
    expected = [
        (key, -weights[n] * ((key + n) % 4 - 1.5), names[n])
        for key in range(4)
        for n in range(120)
    ]
    assert [
        (row.sk_id_curr, -row.contribution, row.column_name) for row in rows
    ] == sorted(expected)
    explanations_df.explain()
    assert "sort_array" not in capsys.readouterr().out

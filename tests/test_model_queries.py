"""Tests comparing training and hyperparameter search queries on application columns with single-machine fits."""

import math

import numpy as np
import pandas as pd
import pytest
from riskloom.queries import sampling_sql, streams, training
from riskloom.queries.applications_sql import NUMERIC_COLUMNS
from tests.support import (
    brute_force_auc,
    logistic_objective,
    logistic_scores,
    run_sql,
    solve_logistic,
)

FEATURES = list(NUMERIC_COLUMNS)


@pytest.fixture(scope="module")
def applicants(small_folder):
    statement = f"FROM ({sampling_sql.FILLED_FEATURES}) JOIN ({sampling_sql.FOLDS}) USING (sk_id_curr, target)"
    return run_sql(small_folder, statement).to_pandas().set_index("sk_id_curr")


def to_features_and_labels(pdf):
    return pdf[FEATURES].values, pdf.target.values


def five_fold_auc(applicants, trial):
    aucs = []
    for fold, validation_pdf in applicants.groupby("fold"):
        train_pdf = applicants[applicants.fold != fold]
        coefficients = solve_logistic(
            *to_features_and_labels(train_pdf),
            trial.c,
            trial.class_weight,
            trial.fit_intercept,
        )
        aucs.append(
            brute_force_auc(
                validation_pdf.target,
                logistic_scores(coefficients, validation_pdf[FEATURES].values),
            )
        )
    return np.mean(aucs)


def assert_best_is_marked(trials):
    assert trials.trial.tolist() == list(range(len(trials)))
    assert trials.trial[trials.is_best].tolist() == [trials.mean_auc.idxmax()]


def test_logistic_coefficients_minimise_the_objective(spark, folder):
    data = to_features_and_labels(
        run_sql(folder, sampling_sql.FILLED_FEATURES).to_pandas()
    )
    coefficients_pdf = training.train_logistic(spark, folder).toPandas()
    assert coefficients_pdf.term.tolist() == [*FEATURES, "intercept"]
    min_objective = logistic_objective(solve_logistic(*data), *data)
    assert logistic_objective(
        coefficients_pdf.coefficient.values, *data
    ) <= min_objective * (1 + 1e-9)


@pytest.mark.parametrize(
    ("query", "class_weight"),
    [(training.batch_score, "none"), (streams.stream_scoring, "balanced")],
)
def test_scoring_imputes_missing_values_with_training_medians(
    spark, small_folder, applicants, query, class_weight
):
    train_pdf, test_pdf = (
        pd.read_parquet(
            f"{small_folder}/application_{split}.parquet",
            columns=["sk_id_curr", *FEATURES],
        )
        .set_index("sk_id_curr")
        .replace({"days_employed": {365243: np.nan}})
        for split in ("train", "test")
    )
    scored_pdf = (
        query(spark, small_folder)
        .toPandas()
        .set_index("sk_id_curr")
        .loc[test_pdf.index]
    )
    coefficients = solve_logistic(
        *to_features_and_labels(applicants), class_weight=class_weight
    )
    imputed_pdf = test_pdf.fillna(train_pdf.median().fillna(0))
    np.testing.assert_allclose(
        scored_pdf.score, logistic_scores(coefficients, imputed_pdf.values), atol=1e-7
    )
    assert (scored_pdf.iloc[:, 1] == (scored_pdf.score > 0.5)).all()


@pytest.mark.parametrize(
    "query",
    [
        training.train_random_forest,
        training.train_boosted_depthwise,
        training.train_boosted_leaf_limited,
    ],
)
def test_tree_holdout_auc_is_comparable_to_external_score_baseline(
    spark, small_folder, applicants, query
):
    scored_pdf = query(spark, small_folder).toPandas().set_index("sk_id_curr")
    test_pdf = scored_pdf[scored_pdf.dataset == "test"]
    assert sorted(scored_pdf.index) == sorted(applicants.index) and len(
        test_pdf
    ) == math.ceil(0.3 * len(scored_pdf))
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.prediction == (scored_pdf.score > 0.5)).all()
    )
    baseline_auc = brute_force_auc(
        test_pdf.target, applicants.ext_score_2[test_pdf.index]
    )
    assert brute_force_auc(test_pdf.target, test_pdf.score) >= baseline_auc - 0.05


def test_registered_model_versions_include_training_metrics(
    spark, small_folder, applicants
):
    versions = training.model_versions(spark, small_folder).collect()
    expected = [
        (version, c, 20, len(applicants), version == 3)
        for version, c in ((1, 0.1), (2, 1), (3, 10))
    ]
    assert [row[:5] for row in versions] == expected
    for row in versions:
        scores = logistic_scores(
            solve_logistic(*to_features_and_labels(applicants), row.c),
            applicants[FEATURES].values,
        )
        assert row.auc_train == pytest.approx(
            brute_force_auc(applicants.target, scores)
        )
        assert row.accuracy_train == pytest.approx(
            np.mean((scores > 0.5) == applicants.target)
        )


def test_out_of_fold_scores_cover_all_applicants(spark, small_folder, applicants):
    scored_pdf = (
        training.out_of_fold_scores(spark, small_folder)
        .toPandas()
        .set_index("sk_id_curr")
        .loc[applicants.index]
    )
    assert scored_pdf.fold.equals(applicants.fold)
    for _, fold_pdf in scored_pdf.groupby("fold"):
        assert fold_pdf.fold_auc.tolist() == pytest.approx(
            [brute_force_auc(fold_pdf.target, fold_pdf.score)] * len(fold_pdf)
        )
    assert (
        scored_pdf.fold_auc.mean()
        >= brute_force_auc(applicants.target, applicants.ext_score_2) - 0.03
    )


def test_class_balancing_strategies_are_evaluated_on_the_same_fold(
    spark, small_folder, applicants
):
    train_pdf = applicants[applicants.fold != 0]
    validation_pdf = applicants[applicants.fold == 0]
    train_sizes = {
        "undersample": 2 * train_pdf.target.sum(),
        "smote": 2 * (1 - train_pdf.target).sum(),
        "weights": len(train_pdf),
    }
    result_pdf = (
        training.compare_balancing(spark, small_folder)
        .toPandas()
        .set_index(["balancing", "sk_id_curr"])
    )
    assert len(result_pdf) == 3 * len(validation_pdf)
    for strategy, train_size in train_sizes.items():
        rows = result_pdf.loc[strategy].loc[validation_pdf.index]
        cost = ((rows.score >= 0.5) & (rows.target == 0)).sum() + 10 * (
            (rows.score < 0.5) & (rows.target == 1)
        ).sum()
        assert set(zip(rows.fitted_rows, rows.cost)) == {(train_size, cost)}
        assert rows.auc_test.iloc[0] == pytest.approx(
            brute_force_auc(rows.target, rows.score)
        )
    class_weighted_scores = logistic_scores(
        solve_logistic(*to_features_and_labels(train_pdf), class_weight="balanced"),
        validation_pdf[FEATURES].values,
    )
    np.testing.assert_allclose(rows.score, class_weighted_scores, atol=1e-7)

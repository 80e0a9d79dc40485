"""Classifier training, registration and scoring on the numeric application columns."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, when

from riskloom.learning.balancing import oversampled, undersampled
from riskloom.learning.logistic import LogisticTrainer
from riskloom.learning.registry import ModelRegistry
from riskloom.learning.scoring import (
    PREDICTION,
    Scorer,
    compute_auc_and_accuracy,
    score_examples,
)
from riskloom.learning.search import FoldedSet
from riskloom.learning.training import FitSpec, TrainingSet
from riskloom.operators.auc import roc_auc
from riskloom.operators.columns import stack_tables
from riskloom.operators.sampling import stratified_folds, train_condition
from riskloom.operators.thresholds import classification_metrics
from riskloom.plans.application_models import (
    build_training_examples,
    fit_application_scorer,
    fit_preprocessing,
)
from riskloom.session import run_concurrently
from riskloom.sources.literal import create_local_dataframe
from riskloom.sources.schemas import KEY, LABEL
from riskloom.sources.tables import read_applications, read_labelled_applications
from riskloom.sources.workspace import materialize, new_scratch_path

VERSIONED_PENALTIES = (0.1, 1.0, 10.0)


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an L2 logistic regression and return its converged coefficients with each feature's imputation value."""
    scorer = fit_application_scorer(
        read_labelled_applications(spark, folder), "logistic"
    )
    fill_values = scorer.preparation.fills
    model = scorer.model
    rows = [
        *zip(fill_values, fill_values.values(), model.coefficients.tolist()),
        ("intercept", None, model.intercept),
    ]
    return create_local_dataframe(
        spark, rows, "term string, fill_value double, coefficient double"
    )


def _score_with_holdout(
    applications: DataFrame, learner: str, **settings: Any
) -> DataFrame:
    in_train = train_condition(applications, KEY, LABEL)
    scorer = fit_application_scorer(applications.where(in_train), learner, **settings)
    return scorer.score(applications).selectExpr(
        KEY,
        f"if({in_train}, 'train', 'test') AS dataset",
        LABEL,
        "score",
        f"{PREDICTION} AS prediction",
    )


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a random forest on a 70% training split and score all applicants."""
    settings = {"n_estimators": 100, "max_depth": 8, "max_features": 5}
    return _score_with_holdout(
        read_labelled_applications(spark, folder), "random_forest", **settings
    )


def train_boosted_depthwise(spark: SparkSession, folder: str) -> DataFrame:
    """Fit depth-limited boosted trees on a 70% training split and score all applicants."""
    settings = {"n_estimators": 100, "max_depth": 5, "learning_rate": 0.1}
    return _score_with_holdout(
        read_labelled_applications(spark, folder), "boosted_depthwise", **settings
    )


def train_boosted_leaf_limited(spark: SparkSession, folder: str) -> DataFrame:
    """Fit leaf-limited boosted trees on a 70% training split and score all applicants."""
    settings = {
        "n_estimators": 100,
        "num_leaves": 30,
        "min_child_samples": 20,
        "learning_rate": 0.1,
    }
    return _score_with_holdout(
        read_labelled_applications(spark, folder), "boosted_leaf_limited", **settings
    )


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test applications with a logistic model saved to and reloaded from the registry."""
    tables = read_applications(spark, folder)
    registry = ModelRegistry(spark, new_scratch_path(spark, "models"))
    registry.register(
        "logistic",
        fit_application_scorer(tables["train"], "logistic", c=1.0),
        {"c": 1.0},
    )
    scored = registry.load("logistic").scorer.score(tables["test"])
    return scored.selectExpr(KEY, "score", f"{PREDICTION} AS prediction")


def model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Register logistic models with decreasing regularization under one name and list the resulting versions."""
    train = read_labelled_applications(spark, folder)
    preprocessor = fit_preprocessing(train)
    examples = preprocessor.examples(train, KEY, LABEL)
    with TrainingSet(examples) as training_set:
        models = LogisticTrainer(training_set).fit(
            [FitSpec({"c": c}) for c in VERSIONED_PENALTIES]
        )

    def evaluate(scorer: Scorer) -> dict[str, float]:
        scores = scorer.score(train).selectExpr(
            "'train' AS part", f"{LABEL} AS label", "score"
        )
        metrics = compute_auc_and_accuracy(materialize(scores), ["part"]).first()
        return {"auc_train": metrics.auc, "accuracy_train": metrics.accuracy}

    registry = ModelRegistry(spark, new_scratch_path(spark, "models"))
    for c, model in zip(VERSIONED_PENALTIES, models):
        registry.register(
            "logistic",
            Scorer(preprocessor, model),
            {"c": c},
            evaluate,
            fitted_rows=training_set.rows,
        )
    entries = [
        registry.load("logistic", version) for version in registry.versions("logistic")
    ]
    return create_local_dataframe(
        spark,
        (
            (
                entry.version,
                entry.settings["c"],
                len(entry.scorer.preparation.input_schema),
                entry.notes["fitted_rows"],
                entry is entries[-1],
                entry.metrics["auc_train"],
                entry.metrics["accuracy_train"],
            )
            for entry in entries
        ),
        "model_version int, c double, feature_count int, fitted_rows bigint, is_latest boolean, "
        "auc_train double, accuracy_train double",
    )


def out_of_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each applicant with a logistic model fitted on the other four folds after undersampling."""
    examples = build_training_examples(read_labelled_applications(spark, folder))
    with FoldedSet(examples, "undersample", balance_inside_folds=True) as cv_set:
        models = LogisticTrainer(cv_set).fit(
            [FitSpec({}, fold) for fold in cv_set.folds]
        )
    score_exprs = (
        when(col("fold") == fold, model.score(col("features")))
        for fold, model in enumerate(models)
    )
    scores = materialize(
        cv_set.examples.withColumn("score", coalesce(*score_exprs)).drop("features")
    )
    auc_by_fold = broadcast(roc_auc(scores, ["fold"]))
    return scores.join(auc_by_fold, "fold").selectExpr(
        f"id AS {KEY}", f"label AS {LABEL}", "fold", "score", "auc AS fold_auc"
    )


def compare_balancing(spark: SparkSession, folder: str) -> DataFrame:
    """Return scores, AUC and cost on a holdout fold after undersampling, SMOTE or class weighting of the other four."""
    examples = stratified_folds(
        build_training_examples(read_labelled_applications(spark, folder)),
        "id",
        "label",
    )
    in_train = "fold != 0"
    (_, (in_undersampled,)), (augmented_examples, (in_oversampled,)) = run_concurrently(
        spark,
        lambda: undersampled(examples, [in_train]),
        lambda: oversampled(examples, [in_train]),
    )
    specs = {
        "undersample": FitSpec({}, 0),
        "smote": FitSpec({}, 1),
        "weights": FitSpec({"class_weight": "balanced"}, 2),
    }
    with TrainingSet(
        augmented_examples, [in_undersampled, in_oversampled, in_train]
    ) as training_set:
        models = LogisticTrainer(training_set).fit(list(specs.values()))
    holdout = examples.where("fold = 0")
    scores_by_strategy = {
        name: score_examples(holdout, model).selectExpr(
            "*", f"{sum(counts.values())}L AS fitted_rows"
        )
        for name, model, counts in zip(specs, models, training_set.class_counts)
    }
    scores = materialize(stack_tables(scores_by_strategy, "balancing"))
    strategy_metrics = roc_auc(scores, ["balancing"]).join(
        classification_metrics(scores, ["balancing"]), "balancing"
    )
    return scores.join(broadcast(strategy_metrics), "balancing").selectExpr(
        "balancing",
        f"id AS {KEY}",
        f"label AS {LABEL}",
        "score",
        "fitted_rows",
        "auc AS auc_test",
        "cost",
    )

"""Models that use only numeric application columns, so they can score applicants with no credit history."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from riskloom.learning.learners import LEARNERS, fit_model
from riskloom.learning.scoring import Preparation, Scorer
from riskloom.learning.search import FoldedSet, run_trials, search
from riskloom.learning.strategies import Strategy
from riskloom.learning.trials import TrialStore
from riskloom.plans.applications import SENTINELS, numeric_feature_exprs
from riskloom.plans.tuning import model_registry
from riskloom.sources.schemas import KEY, LABEL


def fit_preprocessing(train: DataFrame) -> Preparation:
    """Fit a preprocessor that imputes missing and sentinel numeric values with ``train`` medians, without scaling."""
    return Preparation.with_medians(
        train, list(numeric_feature_exprs(train)), SENTINELS
    )


def build_training_examples(train: DataFrame) -> DataFrame:
    """Convert labelled applications to training examples, imputed with their own medians."""
    return fit_preprocessing(train).examples(train, KEY, LABEL)


def fit_application_scorer(train: DataFrame, learner: str, **settings: Any) -> Scorer:
    """Fit the preprocessor and a model on all rows of ``train``."""
    preprocessor = fit_preprocessing(train)
    return Scorer(
        preprocessor,
        fit_model(preprocessor.examples(train, KEY, LABEL), learner, **settings),
    )


def search_application_model(
    train: DataFrame,
    learner: str,
    strategy: Strategy,
    output_dir: str,
    balancing: str | None = None,
    trial_limit: int | None = None,
) -> DataFrame:
    """Run a hyperparameter search, register the refitted best model, and return the trials table.

    Trials already stored in ``output_dir`` are not recomputed. With ``trial_limit``, the call stops after that many
    new trials and registers nothing, so a long search can be resumed across several runs.
    """
    spark = train.sparkSession
    preprocessor = fit_preprocessing(train)
    trial_store = TrialStore(spark, f"{output_dir}/trials/{learner}")
    with FoldedSet(
        preprocessor.examples(train, KEY, LABEL), balancing
    ) as folds, LEARNERS[learner](folds) as trainer:
        if trial_limit is not None:
            run_trials(trainer, strategy, trial_store, trial_limit)
        else:
            result = search(trainer, strategy, trial_store)
            scorer = Scorer(preprocessor, result.model)
            metrics = {"auc_test_cv": result.best.mean_auc}
            model_registry(spark, output_dir).register(
                learner, scorer, result.best.settings, metrics
            )
    return trial_store.table()

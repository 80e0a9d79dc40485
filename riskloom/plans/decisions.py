"""End-to-end pipeline from raw tables to a default probability and cost-sensitive decision for each new applicant."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.learning.learners import fit_model
from riskloom.learning.scoring import Preparation, Scorer
from riskloom.operators.sampling import undersample_conditions
from riskloom.operators.thresholds import best_threshold, threshold_curve
from riskloom.plans.datasets import (
    DRIFT_TEST,
    DRIFT_TRAIN,
    LEADING,
    Recipe,
    build_datasets,
)
from riskloom.plans.matrix import LABELLED_TABLE, Tables, build_inference_matrix
from riskloom.plans.tuning import model_registry
from riskloom.sources.schemas import KEY, LABEL
from riskloom.sources.store import StoredTable
from riskloom.sources.workspace import materialize

MODEL_NAME = "decision"
DECISIONS_TABLE = "decisions"


@dataclass(frozen=True)
class DecisionRun:
    """The registered model version, its decisions for labelled applicants, and the stored decisions for new ones."""

    model_version: int
    labelled: DataFrame
    decisions: StoredTable


def with_refusals(scores_df: DataFrame, threshold: float) -> DataFrame:
    """Add a ``threshold`` column and a ``refuse`` flag for scores at or above it."""
    return scores_df.withColumns(
        {"threshold": lit(threshold), "refuse": col("score") >= threshold}
    )


def train_and_decide(
    tables: Tables, output_dir: str, learner: str = "logistic", **settings
) -> DecisionRun:
    """Build the features, fit a model on undersampled labelled applicants, and write decisions for new applicants.

    The threshold maximizes F-beta over all labelled applicants, so it reflects the true default rate.
    The model is registered together with the threshold and its feature recipe.
    """
    spark = tables[LABELLED_TABLE].sparkSession
    datasets = build_datasets(tables, output_dir, drift=True)
    features_df = datasets[DRIFT_TRAIN].table.read()
    labels_df = tables[LABELLED_TABLE].select(KEY, LABEL)
    preprocessor = Preparation.of_complete(
        features_df, [c for c in features_df.columns if c not in LEADING]
    )

    # The saved table's source matrix still has the label, which avoids shuffling wide rows to join it back.
    matrix = datasets[DRIFT_TRAIN].matrix
    fill_values = datasets[DRIFT_TRAIN].recipe.fills
    (is_sampled,) = undersample_conditions(matrix.frame, KEY, LABEL)
    sample_df = preprocessor.examples(
        materialize(matrix.where(is_sampled).wide(LEADING, fill_values)), KEY, LABEL
    )
    scorer = Scorer(preprocessor, fit_model(sample_df, learner, **settings))
    labelled_df = materialize(
        labels_df.join(scorer.score(features_df).select(KEY, "score"), KEY)
    )
    threshold = (
        best_threshold(threshold_curve(labelled_df.withColumnRenamed(LABEL, "label")))
        .first()
        .threshold
    )

    recipe = datasets[DRIFT_TRAIN].recipe.to_record()
    version = model_registry(spark, output_dir).register(
        MODEL_NAME, scorer, settings, threshold=threshold, recipe=recipe
    )
    decisions = _store_decisions(
        scorer.score(datasets[DRIFT_TEST].table.read()), threshold, output_dir
    )
    return DecisionRun(version, with_refusals(labelled_df, threshold), decisions)


def decide(
    applications: DataFrame,
    history: Tables,
    output_dir: str,
    version: int | None = None,
) -> StoredTable:
    """Write decisions for new applications using a model registered by ``train_and_decide``, without refitting."""
    registered_model = model_registry(applications.sparkSession, output_dir).load(
        MODEL_NAME, version
    )
    recipe = Recipe.from_record(registered_model.notes["recipe"])
    features_df = materialize(
        recipe.apply(build_inference_matrix(applications, history, recipe.encoding))
    )
    return _store_decisions(
        registered_model.scorer.score(features_df),
        registered_model.notes["threshold"],
        output_dir,
    )


def _store_decisions(
    scores_df: DataFrame, threshold: float, output_dir: str
) -> StoredTable:
    decisions = StoredTable(scores_df.sparkSession, f"{output_dir}/{DECISIONS_TABLE}")
    decisions.replace(
        with_refusals(scores_df.selectExpr(f"{KEY} AS {KEY}", "score"), threshold)
    )
    return decisions

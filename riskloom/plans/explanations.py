"""Score explanations: per-feature contributions to each applicant's score, ranked as reason codes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from riskloom.functions import sql
from riskloom.functions.vectors import to_matrix
from riskloom.learning.logistic import LogisticModel
from riskloom.learning.scoring import Scorer
from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.operators.statistics import compute_feature_statistic
from riskloom.plans.datasets import DRIFT_TEST, DRIFT_TRAIN, dataset_table
from riskloom.plans.decisions import MODEL_NAME
from riskloom.plans.tuning import model_registry
from riskloom.session import limit_arrow_batches
from riskloom.sources.schemas import KEY
from riskloom.sources.store import StoredTable
from riskloom.sources.workspace import ship_package

EXPLANATIONS_TABLE = "explanations"


def explain_scores(
    scorer: Scorer, background: DataFrame, applicants: DataFrame
) -> DataFrame:
    """Return a logistic model's contributions, one row per applicant and feature. Inputs must have no missing values.

    ``base_value`` is the log odds with every feature at its ``background`` mean. Adding an applicant's ``contribution``
    values to it gives the log odds of their ``score``. ``reason_rank`` is 1 for the feature that raises the risk most,
    with ties broken by feature name. Ranking requires no shuffle.
    """
    model = scorer.model
    feature_names = list(scorer.preparation.input_schema)
    if not isinstance(model, LogisticModel):
        raise ValueError(
            "Only the scores of a logistic model are a sum over the features"
        )
    means = [
        mean.value
        for mean in compute_feature_statistic(
            FeatureMatrix.of(background, feature_names), "mean"
        ).values()
    ]
    base_value = math.fsum([model.intercept, *model.coefficients * means])
    name_expr = f"{sql.array(map(sql.text, feature_names))}[slot]"
    mean_expr, weight_expr = (
        f"{sql.array(map(sql.number, values))}[slot]"
        for values in (means, model.coefficients)
    )
    ship_package(applicants.sparkSession)
    limit_arrow_batches(applicants.sparkSession)
    vectors = applicants.selectExpr(
        f"{KEY} AS {KEY}", f"{scorer.preparation.vector(applicants)} AS features"
    )
    return (
        model.with_score(vectors, col("features"))
        .withColumn(
            "ranked",
            _rank_slots_by_contribution(
                col("features"), feature_names, model.coefficients, np.array(means)
            ),
        )
        .selectExpr(
            KEY, "score", "features", "posexplode_outer(ranked) AS (place, slot)"
        )
        .selectExpr(KEY, "score", "place", "slot", "features[slot] AS value")
        .selectExpr(
            KEY,
            f"{name_expr} AS column_name",
            "value",
            f"{mean_expr} AS train_mean",
            f"{weight_expr} AS coefficient",
            f"{weight_expr} * (value - {mean_expr}) + 0D AS contribution",
            "place + 1 AS reason_rank",
            f"{sql.number(base_value)} AS base_value",
            "score",
        )
    )


def _rank_slots_by_contribution(
    features: Column, feature_names: list[str], weights: np.ndarray, means: np.ndarray
) -> Column:
    """Sort vector slots by descending contribution, then name. Uses a UDF because Spark's struct sort has no codegen."""
    name_order = np.array(
        sorted(range(len(feature_names)), key=feature_names.__getitem__), np.int32
    )

    @arrow_udf("array<int>")
    def rank(vectors: pa.Array) -> pa.Array:
        negated_contributions = weights * (means - to_matrix(vectors))
        slots = name_order[
            negated_contributions.take(name_order, axis=1).argsort(
                axis=1, kind="stable"
            )
        ]
        return pa.ListArray.from_arrays(
            np.arange(0, slots.size + 1, len(name_order), np.int32), slots.ravel()
        )

    return rank(features)


def explain_decisions(
    spark: SparkSession, decisions_dir: str, output_dir: str
) -> StoredTable:
    """Write score explanations for the new applicants, using the model and datasets saved by ``train_and_decide``."""
    scorer = model_registry(spark, decisions_dir).load(MODEL_NAME).scorer
    labelled_df, unlabelled_df = (
        dataset_table(spark, decisions_dir, name).read()
        for name in (DRIFT_TRAIN, DRIFT_TEST)
    )
    explanations = StoredTable(spark, f"{output_dir}/{EXPLANATIONS_TABLE}")
    explanations.replace(explain_scores(scorer, labelled_df, unlabelled_df))
    return explanations

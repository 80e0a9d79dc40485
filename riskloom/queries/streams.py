"""Streaming jobs backfilled from the stored tables. Each output is written to a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.learning.registry import ModelRegistry
from riskloom.plans.application_models import fit_application_scorer
from riskloom.queries.evaluation import unpivot_agency_scores
from riskloom.sources.schemas import KEY
from riskloom.sources.tables import read_labelled_applications, read_table
from riskloom.sources.workspace import new_scratch_path
from riskloom.streaming.features import (
    update_balance_rollup,
    update_installment_features,
)
from riskloom.streaming.scoring import append_decisions, update_threshold_counts
from riskloom.streaming.streams import replay_table


def stream_installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Replay installment payments as a stream and return the final features per applicant."""
    payments = replay_table(spark, folder, "installments_payments")
    return update_installment_features(
        payments, new_scratch_path(spark, "payments")
    ).read()


def stream_balance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Replay monthly bureau balances as a stream and return the final rollup per applicant."""
    balances = replay_table(spark, folder, "bureau_balance")
    return update_balance_rollup(
        balances,
        read_table(spark, folder, "bureau"),
        new_scratch_path(spark, "reports"),
    ).read()


def stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Register a class-weighted logistic model and return its score and decision for each streamed application."""
    registry = ModelRegistry(spark, new_scratch_path(spark, "models"))
    params = {"class_weight": "balanced"}
    scorer = fit_application_scorer(
        read_labelled_applications(spark, folder), "logistic", **params
    )
    registry.register("logistic", scorer, params)
    applications = replay_table(spark, folder, "application_test")
    decisions = append_decisions(
        applications,
        registry.load("logistic").scorer,
        new_scratch_path(spark, "decisions"),
    )
    return decisions.select(KEY, "score", "refuse")


def stream_threshold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay labelled applications and return each agency's final confusion counts and cost at 100 thresholds."""
    scores = unpivot_agency_scores(replay_table(spark, folder, "application_train"))
    return update_threshold_counts(
        scores, ["scorer"], new_scratch_path(spark, "outcomes")
    ).read()

"""Queries that evaluate risk scores on labelled applicants by ranking quality and misclassification cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, row_number

from riskloom.functions import scalar
from riskloom.operators import auc, thresholds
from riskloom.operators.columns import unpivot_by_name, text_columns
from riskloom.operators.drift import unpivot_categories
from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.operators.joins import join_aggregates
from riskloom.operators.ranking import compute_range_boundaries
from riskloom.operators.sampling import FOLDS, stratified_folds
from riskloom.plans import history
from riskloom.sources.literal import create_local_dataframe
from riskloom.sources.schemas import KEY, LABEL
from riskloom.sources.tables import read_labelled_applications, read_table

# Risk scores from external agencies. The main score is available for nearly every applicant.
AGENCY_SCORES = ("ext_score_1", "ext_score_2", "ext_score_3")
MAIN_SCORE = "ext_score_2"


def unpivot_agency_scores(
    applications: DataFrame, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per application and non-null agency score, with ``scorer``, ``score`` and ``label``."""
    scores = unpivot_by_name(
        applications,
        {name: scalar.to_double_or_null(name) for name in AGENCY_SCORES},
        "scorer",
        [*id_columns, LABEL],
    )
    return scores.withColumnsRenamed({"value": "score", LABEL: "label"})


def _select_main_score(applications: DataFrame) -> DataFrame:
    scored_df = applications.selectExpr(
        "*", f"{scalar.to_double_or_null(MAIN_SCORE)} AS score", f"{LABEL} AS label"
    )
    return scored_df.where("score IS NOT NULL")


def threshold_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prediction, confusion matrix outcome and cost of each agency score at threshold 0.5."""
    decisions = thresholds.with_decisions(
        unpivot_agency_scores(read_labelled_applications(spark, folder), [KEY])
    )
    return decisions.selectExpr(
        "scorer", KEY, "score", f"label AS {LABEL}", "prediction", "outcome", "cost"
    )


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each agency's confusion counts, cost, precision, recall, F-beta and accuracy at threshold 0.5."""
    return thresholds.classification_metrics(
        unpivot_agency_scores(read_labelled_applications(spark, folder)), ["scorer"]
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each agency's exact area under the ROC curve."""
    return auc.roc_auc(
        unpivot_agency_scores(read_labelled_applications(spark, folder)), ["scorer"]
    )


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each agency's AUC with guaranteed bounds, without shuffling the scores."""
    return auc.approximate_roc_auc(
        unpivot_agency_scores(read_labelled_applications(spark, folder)), ["scorer"]
    )


def threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each agency's classification metrics at 100 thresholds from 0 to 1."""
    return thresholds.threshold_curve(
        unpivot_agency_scores(read_labelled_applications(spark, folder)), ["scorer"]
    )


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row of each agency's ``threshold_curve`` with the highest F-beta."""
    return thresholds.best_threshold(threshold_curve(spark, folder), ["scorer"])


def cross_validated_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the main score's cost on each held-out fold, using the threshold tuned on the other four."""
    folds_df = stratified_folds(read_labelled_applications(spark, folder), KEY, LABEL)
    return thresholds.cross_validated_threshold(_select_main_score(folds_df), FOLDS)


def best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each agency's AUC over five stratified folds and flag the highest mean."""
    folds_df = stratified_folds(read_labelled_applications(spark, folder), KEY, LABEL)
    fold_aucs = auc.roc_auc(
        unpivot_agency_scores(folds_df, ["fold"]), ["scorer", "fold"]
    ).select("scorer", "auc")
    candidates = create_local_dataframe(
        spark, ((name, None) for name in AGENCY_SCORES), "scorer string, auc double"
    )
    return auc.compare_candidates(fold_aucs.unionByName(candidates), "scorer")


def segment_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the main score's AUC and cost per level of each categorical column to find underperforming segments."""
    applications = read_labelled_applications(spark, folder)
    scored_df = _select_main_score(applications)
    segment_keys = ["column_name", "category"]
    scores = unpivot_categories(
        scored_df, text_columns(applications), ["score", "label"]
    )
    segment_aucs = auc.roc_auc(
        scores, segment_keys, compute_range_boundaries(scored_df, "score")
    )
    return segment_aucs.join(
        thresholds.classification_metrics(scores, segment_keys), segment_keys
    ).selectExpr(
        *segment_keys,
        "positives + negatives AS row_count",
        "positives",
        "auc",
        "fp",
        "fn",
        "cost",
    )


def feature_auc_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the loan and payment features by univariate AUC, using ``max(auc, 1 - auc)`` to ignore direction."""
    joined_df = read_labelled_applications(spark, folder).selectExpr(
        KEY, f"{LABEL} AS label"
    )
    for block in (
        history.pos_cash_features(read_table(spark, folder, "pos_cash_balance")),
        history.installment_features(
            read_table(spark, folder, "installments_payments")
        ),
    ):
        joined_df = join_aggregates(joined_df, block.frame, KEY)
    feature_names = joined_df.drop(KEY, "label").columns
    values = (
        FeatureMatrix.of(joined_df, feature_names, keep=["label"])
        .materialized()
        .finite_cells(keep=["label"])
    )
    # Round to six decimals so that floating-point summation order cannot break ties.
    aucs = auc.roc_auc(
        values.selectExpr(
            "slot", "label", f"{scalar.round_to_decimals('value', 6)} AS score"
        ),
        ["slot"],
    )
    feature_aucs = (
        create_local_dataframe(
            spark, enumerate(feature_names), "slot int, feature string"
        )
        .join(aucs, "slot", "left")
        .drop("slot")
        .fillna(0, ["positives", "negatives"])
        .withColumn("strength", expr("greatest(auc, 1 - auc)"))
    )
    # An unpartitioned window is safe here because there is only one row per feature.
    return feature_aucs.withColumn(
        "feature_rank", row_number().over(Window.orderBy(desc("strength"), "feature"))
    )

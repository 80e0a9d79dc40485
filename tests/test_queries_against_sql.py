"""Tests comparing every query expressible in SQL with its reference SQL, on typical and edge-case data."""

import pytest

from riskloom.queries import (
    applications,
    applications_sql,
    cohorts,
    cohorts_sql,
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    files,
    files_sql,
    history,
    history_sql,
    imputation,
    imputation_sql,
    quality,
    quality_sql,
    sampling,
    sampling_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    applications.application_features: applications_sql.APPLICATION_FEATURES,
    applications.application_one_hot: applications_sql.APPLICATION_INDICATORS,
    applications.factorize_flags: applications_sql.FLAG_CODES,
    applications.column_alignment: applications_sql.SHARED_COLUMNS,
    applications.category_vocabulary: applications_sql.CATEGORY_LEVELS,
    history.bureau_features: history_sql.BUREAU_FEATURES,
    history.applicant_credit_history: history_sql.APPLICANT_CREDIT_HISTORY,
    history.previous_application_features: history_sql.PREVIOUS_APPLICATION_FEATURES,
    history.pos_cash_features: history_sql.POS_CASH_FEATURES,
    history.installment_features: history_sql.INSTALLMENT_FEATURES,
    history.credit_card_features: history_sql.CREDIT_CARD_FEATURES,
    history.history_category_shares: history_sql.CATEGORY_SHARES,
    history.balance_status_shares: history_sql.BALANCE_STATUS_SHARES,
    history.card_status_features: history_sql.CARD_STATUS_FEATURES,
    history.previous_application_cleaning: history_sql.CLEANED_PREVIOUS_APPLICATIONS,
    history.payment_measures: history_sql.PAYMENT_METRICS,
    history.credit_balance_summary: history_sql.CREDIT_REPORT_SUMMARY,
    history.loan_payment_rollup: history_sql.LOAN_PAYMENT_ROLLUP,
    datasets.feature_matrix: datasets_sql.FEATURE_CELLS,
    datasets.feature_column_names: datasets_sql.STORED_NAMES,
    datasets.full_dataset: datasets_sql.FULL_DATASET_DESCRIPTION,
    datasets.debug_dataset: datasets_sql.DEBUG_DATASET_DESCRIPTION,
    datasets.drift_datasets: datasets_sql.DRIFT_DATASET_DESCRIPTIONS,
    cohorts.cohort_extract: cohorts_sql.ROWS_OF_REFUSED_APPLICANTS,
    files.application_csv_ingest: files_sql.PARSED_APPLICATIONS,
    files.csv_schema_inference: files_sql.FIELD_TYPES,
    files.csv_round_trip: files_sql.EXPORTED_PREVIOUS_APPLICATIONS,
    quality.key_uniqueness_check: quality_sql.KEY_PROFILES,
    quality.history_coverage: quality_sql.HISTORY_COVERAGE,
    quality.orphan_history_keys: quality_sql.ORPHAN_KEYS,
    quality.null_census: quality_sql.MISSING_VALUE_PROFILE,
    quality.column_statistics: quality_sql.COLUMN_STATISTICS,
    quality.numeric_drift: quality_sql.NUMERIC_DRIFT,
    quality.category_drift: quality_sql.CATEGORY_DRIFT,
    imputation.impute_median: imputation_sql.FILLED_WITH_MEDIANS,
    imputation.impute_mean: imputation_sql.FILLED_WITH_MEANS,
    imputation.impute_mode: imputation_sql.FILLED_WITH_MODES,
    imputation.replace_infinities: imputation_sql.RATIOS_WITHOUT_INFINITIES,
    evaluation.threshold_decisions: evaluation_sql.DECISIONS,
    evaluation.classification_metrics: evaluation_sql.METRICS_AT_ONE_HALF,
    evaluation.roc_auc: evaluation_sql.AUC_BY_SCORER,
    evaluation.threshold_curve: evaluation_sql.THRESHOLD_CURVES,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.cross_validated_threshold: evaluation_sql.HELD_OUT_THRESHOLD_COSTS,
    evaluation.best_candidate: evaluation_sql.FOLD_AUC_SUMMARY,
    evaluation.segment_evaluation: evaluation_sql.METRICS_BY_SEGMENT,
    evaluation.feature_auc_ranking: evaluation_sql.FEATURES_BY_STRENGTH,
    sampling.stratified_folds: sampling_sql.FOLDS,
    sampling.balanced_class_weights: sampling_sql.CLASS_WEIGHTS,
    sampling.minority_neighbours: sampling_sql.NEAREST_MINORITY_ROWS,
    streams.stream_installment_features: streams_sql.LIVE_PAYMENT_FEATURES,
    streams.stream_balance_rollup: streams_sql.REPORT_ROLLUP,
    streams.stream_threshold_counts: evaluation_sql.COUNTS_BY_THRESHOLD,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_same_rows(
        query(spark, folder).toArrow(), run_sql(folder, REFERENCE_SQL[query])
    )

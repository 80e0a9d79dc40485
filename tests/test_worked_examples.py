"""Query tests on a small synthetic dataset with hand-calculated expected results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.queries import evaluation, history, quality
from riskloom.sources.schemas import CREDIT_TABLES
from tests.support import collect_sorted_rows

# Applicants 1-5 have target 0 and applicants 6-10 have target 1, so fold n contains applicants n + 1 and n + 6.
TABLES = {
    "application_train": {
        "sk_id_curr": range(1, 11),
        "target": [0] * 5 + [1] * 5,
        "code_gender": ["F", "F", "M", "M", None, "F", "M", "M", "M", "M"],
        "ext_score_1": [0.1, *[None] * 4, 0.1, *[None] * 4],
        "ext_score_2": [0.1, 0.1, 0.1, 0.1, 0.6, 0.9, 0.9, 0.9, 0.9, 0.3],
        "days_employed": [365243] * 6 + [-1, -2, -3, -10],
    },
    "application_test": {
        "sk_id_curr": [11, 12],
        "code_gender": ["F", "XNA"],
        "days_employed": [-1, -2],
    },
    "bureau": {"sk_id_bureau": [100, 101, 102], "sk_id_curr": [11, 50, None]},
    "bureau_balance": {"sk_id_bureau": [101, 900, 900]},
    "previous_application": {
        "sk_id_prev": [20, 21, 22, 23],
        "sk_id_curr": [1, 1, 1, 2],
        "name_contract_type": ["Cash", "Cash", "Cash", None],
    },
    "installments_payments": {
        "sk_id_prev": [20, 20, 20, 21],
        "sk_id_curr": [1, 1, 1, 1],
        "days_instalment": [-30, -20, -10, -10],
        "days_entry_payment": [-24, -25, None, 0],
    },
    "pos_cash_balance": {
        "sk_id_prev": [30, 31, 32, 33],
        "sk_id_curr": [1, 2, 6, 7],
        "sk_dpd": [9, 5, 5, 0],
    },
}


@pytest.fixture(scope="module")
def worked(tiny_folder, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    for table_name in CREDIT_TABLES:
        columns = TABLES.get(table_name, {})
        rows = [dict(zip(columns, row)) for row in zip(*columns.values())]
        schema = pq.read_schema(f"{tiny_folder}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"{table_name}.parquet"
        )
    return str(folder)


def test_numeric_drift(spark, worked):
    (row,) = (
        quality.numeric_drift(spark, worked)
        .where("column_name = 'days_employed'")
        .collect()
    )
    assert row[1:] == (0.6, 0, -4, -1.5, -2.5, -1.5, 0.5)


def test_category_drift(spark, worked):
    assert collect_sorted_rows(
        quality.category_drift(spark, worked)
        .where("column_name = 'code_gender'")
        .drop("column_name")
    ) == [
        ("F", 3, 1, 0.3, 0.5, "both"),
        ("M", 6, 0, 0.6, 0, "train"),
        ("XNA", 0, 1, 0, 0.5, "test"),
        ("nan", 1, 0, 0.1, 0, "train"),
    ]


def test_orphan_history_keys(spark, worked):
    expected = [("bureau", None, 1), ("bureau", 50, 1), ("bureau_balance", 900, 2)]
    assert collect_sorted_rows(quality.orphan_history_keys(spark, worked)) == expected


def test_loan_payment_rollup_averages_over_loans_not_payments(spark, worked):
    expected = [
        (1, "Cash", 3, 2, 4, 10, (6 / 3 + 10) / 2),
        (2, "nan", 1, 0, None, None, None),
    ]
    assert collect_sorted_rows(history.loan_payment_rollup(spark, worked)) == expected


def test_cross_validated_threshold(spark, worked):
    # Every fold selects the first threshold above 0.1. The only false positive is applicant 5, in the last fold.
    expected = [(fold, 10, 10 / 99, 44 / 45, 1, 0, 0, 1, 0) for fold in range(4)] + [
        (4, 10, 10 / 99, 1, 1, 1, 0, 0, 1)
    ]
    assert collect_sorted_rows(evaluation.cross_validated_threshold(spark, worked)) == [
        *map(pytest.approx, expected)
    ]


def test_best_candidate(spark, worked):
    assert collect_sorted_rows(evaluation.best_candidate(spark, worked)) == [
        ("ext_score_1", 1, 0.5, 0.5, 0.5, False),
        ("ext_score_2", 5, 0.8, 0, 1, True),
        ("ext_score_3", 0, None, None, None, False),
    ]


def test_segment_evaluation(spark, worked):
    segments_df = (
        evaluation.segment_evaluation(spark, worked)
        .where("column_name = 'code_gender'")
        .drop("column_name")
    )
    assert collect_sorted_rows(segments_df) == [
        ("F", 3, 1, 1, 0, 0, 0),
        ("M", 6, 4, 1, 0, 1, 10),
        ("nan", 1, 0, None, 1, 0, 1),
    ]


def test_feature_auc_ranking_treats_negatively_correlated_feature_as_predictive(
    spark, worked
):
    assert collect_sorted_rows(
        evaluation.feature_auc_ranking(spark, worked).where("feature_rank <= 3")
    ) == [
        ("pos_count", 2, 2, 0.5, 0.5, 3),
        ("pos_sk_dpd_max", 2, 2, 0.125, 0.875, 1),
        ("pos_sk_dpd_mean", 2, 2, 0.125, 0.875, 2),
    ]

"""Tests that incremental jobs match batch results, including after a failure just before or after a commit."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.learning.logistic import LogisticModel
from riskloom.learning.scoring import Preparation, Scorer
from riskloom.queries import evaluation_sql, history_sql, streams_sql
from riskloom.queries.evaluation import unpivot_agency_scores
from riskloom.sources.store import Versions
from riskloom.sources.tables import read_table
from riskloom.streaming import features, scoring
from riskloom.streaming.deliveries import LoanBalanceFeatures
from riskloom.streaming.streams import read_parquet_stream, replay_table
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

JOBS = {
    "installments_payments": (
        lambda stream, folder, output_path: features.update_installment_features(
            stream, output_path
        ),
        streams_sql.LIVE_PAYMENT_FEATURES,
    ),
    "bureau_balance": (
        lambda stream, folder, output_path: features.update_balance_rollup(
            stream, read_table(stream.sparkSession, folder, "bureau"), output_path
        ),
        streams_sql.REPORT_ROLLUP,
    ),
    "application_train": (
        lambda stream, folder, output_path: scoring.update_threshold_counts(
            unpivot_agency_scores(stream), ["scorer"], output_path
        ),
        evaluation_sql.COUNTS_BY_THRESHOLD,
    ),
}


def write_half_to_landing(folder, table_name, landing_dir, half_index):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table.take(np.arange(half_index, len(arrow_table), 2)),
        landing_dir / f"half-{half_index}.parquet",
    )


def inject_publish_failure(monkeypatch, fail_after_publish):
    original_publish = Versions.publish

    def failing_publish(version_log, record):
        if fail_after_publish:
            original_publish(version_log, record)
        raise RuntimeError("stopped")

    monkeypatch.setattr(Versions, "publish", failing_publish)


@pytest.mark.parametrize("table", JOBS)
def test_stream_counts_rows_exactly_once_across_publish_failures(
    spark, awkward_folder, tmp_path, table
):
    job, expected_sql = JOBS[table]

    def run_job():
        return job(
            read_parquet_stream(spark, str(tmp_path / "in"), table),
            awkward_folder,
            str(tmp_path / "out"),
        )

    write_half_to_landing(awkward_folder, table, tmp_path / "in", 0)
    run_job()
    write_half_to_landing(awkward_folder, table, tmp_path / "in", 1)
    for fail_after_publish in (False, True):
        with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            inject_publish_failure(monkeypatch, fail_after_publish)
            run_job()
    assert_same_rows(run_job().read().toArrow(), run_sql(awkward_folder, expected_sql))


def test_decisions_are_appended_exactly_once_across_restarts(
    spark, tiny_folder, tmp_path
):
    preprocessor = Preparation({"ext_score_1": "double"}, fills={"ext_score_1": 0.5})
    scorer = Scorer(preprocessor, LogisticModel(np.array([2.0]), -1))
    for half_index in (0, 1, 1):
        write_half_to_landing(
            tiny_folder, "application_test", tmp_path / "in", half_index
        )
        stream = read_parquet_stream(spark, str(tmp_path / "in"), "application_test")
        actual = scoring.append_decisions(stream, scorer, str(tmp_path / "out"))
    expected = scorer.score(read_table(spark, tiny_folder, "application_test"))
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        expected.selectExpr("sk_id_curr", "score", "0.5D", "score >= 0.5D")
    )


def test_multi_file_table_is_replayed_in_place(spark, tiny_folder, tmp_path):
    for half_index in (0, 1):
        write_half_to_landing(
            tiny_folder,
            "installments_payments",
            tmp_path / "installments_payments.parquet",
            half_index,
        )
    stream = replay_table(spark, str(tmp_path), "installments_payments", batches=2)
    table = features.update_installment_features(stream, str(tmp_path / "out"))
    assert table.progress() == 1
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "out/checkpoint/offsets/0").read_text()
    )
    assert_same_rows(
        table.read().toArrow(), run_sql(tiny_folder, streams_sql.LIVE_PAYMENT_FEATURES)
    )


def test_deliveries_are_merged_exactly_once_across_publish_failures(
    spark, awkward_folder, tmp_path
):
    balances_df = read_table(spark, awkward_folder, "pos_cash_balance")
    table = LoanBalanceFeatures(spark, str(tmp_path))
    older_df = balances_df.where("months_balance < -30")
    remaining_df = balances_df.where("(months_balance < -30) IS NOT TRUE")
    assert table.merge(4, older_df)
    rows_before = collect_sorted_rows(table.read())
    for fail_after_publish in (False, True):
        assert collect_sorted_rows(table.read()) == rows_before
        with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            inject_publish_failure(monkeypatch, fail_after_publish)
            table.merge(2, remaining_df)
    assert not table.merge(2, remaining_df) and table.merged_deliveries() == [4, 2]
    expected_sql = f"SELECT sk_id_curr, pos_count, COLUMNS('_(max|mean)$') FROM ({history_sql.POS_CASH_FEATURES})"
    assert_same_rows(
        table.read().drop("first_delivery", "last_delivery").toArrow(),
        run_sql(awkward_folder, expected_sql),
    )

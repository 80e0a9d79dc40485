"""Monitor the saved model inputs for feature drift between labelled and new applicants."""

from __future__ import annotations

from pyspark.sql import SparkSession, Window
from pyspark.sql.functions import avg, col, greatest, lit

from riskloom.operators.drift import compute_distribution_distances
from riskloom.plans.datasets import DRIFT_TEST, DRIFT_TRAIN, LEADING, dataset_table
from riskloom.sources.store import StoredTable

DRIFT_REPORT_TABLE = "drift_report"
DRIFT_THRESHOLD = 0.1

# Keeps the score of a nearly constant feature finite.
MIN_STD = 0.001


def report_feature_drift(
    spark: SparkSession,
    datasets_dir: str,
    output_dir: str,
    threshold: float = DRIFT_THRESHOLD,
) -> StoredTable:
    """Write a per-feature drift report for the two drift datasets that the feature job saved in ``datasets_dir``.

    ``drift_score`` is the distance between the two distributions in standard deviations of the labelled one.
    ``is_drifted`` is true at or above ``threshold``, and ``drifted_share`` is the fraction of drifted features. All
    three are null if there are no new applicants.
    """
    train, test = (
        dataset_table(spark, datasets_dir, name).read()
        for name in (DRIFT_TRAIN, DRIFT_TEST)
    )
    distances = compute_distribution_distances(
        train, test, [column for column in train.columns if column not in LEADING]
    )
    scored = distances.withColumn(
        "drift_score", col("distance") / greatest("train_std", lit(MIN_STD))
    )
    flagged = scored.withColumn("is_drifted", col("drift_score") >= threshold)
    report = StoredTable(spark, f"{output_dir}/{DRIFT_REPORT_TABLE}")
    # There is only one row per feature, so an unpartitioned window is safe.
    report.replace(
        flagged.withColumn(
            "drifted_share",
            avg(flagged.is_drifted.cast("int")).over(Window.partitionBy()),
        )
    )
    return report

"""Streaming jobs that score incoming applications and track model performance as outcomes arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.learning.scoring import Scorer
from riskloom.operators.thresholds import (
    DEFAULT_THRESHOLD,
    Costs,
    score_histogram,
    threshold_counts,
)
from riskloom.plans.decisions import with_refusals
from riskloom.sources.schemas import KEY
from riskloom.sources.store import StoredTable
from riskloom.streaming.streams import run_available_now


def append_decisions(
    applications_df: DataFrame,
    scorer: Scorer,
    output_path: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score a stream of applications with a fitted model and return all decisions written so far.

    Spark's file sink logs the files of each micro-batch, so replaying one after a restart creates no duplicates.
    """
    decisions_df = with_refusals(
        scorer.score(applications_df).select(KEY, "score"), threshold
    )
    decisions_path = f"{output_path}/decisions"
    run_available_now(
        decisions_df.writeStream.format("parquet").option("path", decisions_path),
        output_path,
    )
    return applications_df.sparkSession.read.schema(decisions_df.schema).parquet(
        decisions_path
    )


def update_threshold_counts(
    scores_df: DataFrame,
    group_columns: Sequence[str],
    output_path: str,
    costs: Costs = Costs(),
) -> StoredTable:
    """Update the stored confusion counts and cost at all 100 thresholds from a stream of ``score`` and ``label``.

    State is bounded to a 101-row histogram per group, regardless of input size.
    """
    table = StoredTable(scores_df.sparkSession, f"{output_path}/counts")

    def write_counts(histogram_df: DataFrame, _: int) -> None:
        table.replace(
            threshold_counts(histogram_df, group_columns).selectExpr(
                "*", f"{costs.total()} AS cost"
            )
        )

    run_available_now(
        score_histogram(scores_df, group_columns)
        .writeStream.outputMode("complete")
        .foreachBatch(write_counts),
        output_path,
    )
    return table

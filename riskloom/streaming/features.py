"""Incrementally update history features from streaming input.

Running aggregates are kept in Spark's state store, which is checkpointed with the input offsets, so no row is lost or
double-counted after a restart. Each micro-batch is pre-aggregated before updating the state, and only changed
applicants are written. There is no watermark, because late data must always be included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from riskloom.operators.aggregate import (
    cast_to_doubles,
    row_count,
    statistic_exprs,
    aggregate_by_key,
)
from riskloom.plans.history import with_payment_metrics
from riskloom.sources.schemas import CREDIT_KEY, KEY
from riskloom.sources.store import NUM_BUCKETS, KeyedTable
from riskloom.sources.workspace import materialize
from riskloom.streaming.streams import run_available_now, make_upsert_handler

# Payment statistics maintained by the streaming job.
STREAMING_PAYMENT_SPEC = {
    "dpd": ("max", "mean", "sum"),
    "dbd": ("max", "mean", "sum"),
    "payment_diff": ("max", "mean", "sum", "var"),
    "amt_payment": ("min", "max", "mean", "sum"),
    "days_entry_payment": ("max",),
}


def update_installment_features(
    payments_df: DataFrame, output_path: str, buckets: int = NUM_BUCKETS
) -> KeyedTable:
    """Aggregate a stream of payments by applicant and upsert the results into the feature table."""
    feature_exprs = row_count("INSTAL") | statistic_exprs(
        "INSTAL", STREAMING_PAYMENT_SPEC
    )
    aggregates_df = aggregate_by_key(
        cast_to_doubles(with_payment_metrics(payments_df), STREAMING_PAYMENT_SPEC),
        KEY,
        feature_exprs,
    ).frame
    table = KeyedTable(
        payments_df.sparkSession, f"{output_path}/features", KEY, buckets=buckets
    )
    run_available_now(
        aggregates_df.writeStream.outputMode("update").foreachBatch(
            make_upsert_handler(table)
        ),
        output_path,
    )
    return table


def update_balance_rollup(
    reports_df: DataFrame,
    bureau_df: DataFrame,
    output_path: str,
    buckets: int = NUM_BUCKETS,
) -> KeyedTable:
    """Update the per-applicant rollup table from a stream of monthly credit reports.

    State is keyed by credit, which avoids an unbounded set per applicant for counting distinct credits. Only the
    credits updated in a micro-batch are joined to ``bureau_df``, and only their applicants are re-aggregated.
    """
    spark = reports_df.sparkSession
    credit_table = KeyedTable(
        spark, f"{output_path}/credits", CREDIT_KEY, buckets=buckets, bucket_by=KEY
    )
    applicant_table = KeyedTable(spark, f"{output_path}/rollup", KEY, buckets=buckets)
    applicant_lookup_df = bureau_df.where(col(KEY).isNotNull()).select(CREDIT_KEY, KEY)

    def upsert_rollup(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df.join(applicant_lookup_df, CREDIT_KEY))
        credit_table.upsert(updates_df, batch_id)
        rollup_df = (
            credit_table.read(matching=updates_df.select(KEY).distinct())
            .groupBy(KEY)
            .agg(
                count("*").alias("reported_credits"),
                F.min("first_month").alias("months_balance_min"),
                F.max("last_month").alias("months_balance_max"),
                F.sum("reports").alias("months_balance_size_sum"),
                avg("reports").alias("months_balance_size_mean"),
            )
        )
        applicant_table.upsert(rollup_df, batch_id)

    aggregates_df = (
        reports_df.where(col(CREDIT_KEY).isNotNull())
        .groupBy(CREDIT_KEY)
        .agg(
            F.min("months_balance").alias("first_month"),
            F.max("months_balance").alias("last_month"),
            count("*").alias("reports"),
        )
    )
    run_available_now(
        aggregates_df.writeStream.outputMode("update").foreachBatch(upsert_rollup),
        output_path,
    )
    return applicant_table

"""Incrementally merge numbered loan balance deliveries into a feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from riskloom.operators.aggregate import cast_to_doubles
from riskloom.plans.history import POS_SPEC
from riskloom.sources.schemas import KEY
from riskloom.sources.store import NUM_BUCKETS, KeyedTable
from riskloom.sources.workspace import materialize

# Partial aggregates stored per applicant: column name -> (per-delivery aggregate expression, merge function).
_MERGEABLE_AGGREGATES = {
    "pos_count": ("count(1)", "sum"),
    **{f"{column}_max": (f"max({column})", "max") for column in POS_SPEC},
    **{f"{column}_sum": (f"sum({column})", "sum") for column in POS_SPEC},
    **{f"{column}_values": (f"count({column})", "sum") for column in POS_SPEC},
    "first_delivery": ("min(delivery)", "min"),
    "last_delivery": ("max(delivery)", "max"),
}


class LoanBalanceFeatures:
    """Point-of-sale (POS) and cash loan features, updated incrementally without rereading earlier deliveries.

    The table stores mergeable sums and counts, and means are derived at read time. Delivery IDs are committed
    atomically with their rows, so each delivery is applied exactly once.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = NUM_BUCKETS):
        self._table = KeyedTable(spark, path, KEY, buckets=buckets)

    def merged_deliveries(self) -> list[int]:
        """Return the IDs of the merged deliveries, in merge order."""
        return self._table.progress() or []

    def merge(self, delivery_id: int, balances_df: DataFrame) -> bool:
        """Upsert a delivery's per-applicant aggregates. Return False without writing if it was already merged."""
        merged_ids = self.merged_deliveries()
        if delivery_id in merged_ids:
            return False
        aggregates_df = (
            cast_to_doubles(balances_df.where(col(KEY).isNotNull()), POS_SPEC)
            .withColumn("delivery", lit(delivery_id))
            .groupBy(KEY)
            .agg(
                *(
                    expr(f"{agg_expr} AS {name}")
                    for name, (agg_expr, _) in _MERGEABLE_AGGREGATES.items()
                )
            )
        )
        if merged_ids:
            aggregates_df = materialize(aggregates_df)
            existing_df = self._table.read(matching=aggregates_df.select(KEY))
            merge_exprs = (
                expr(f"{merge_func}({name}) AS {name}")
                for name, (_, merge_func) in _MERGEABLE_AGGREGATES.items()
            )
            aggregates_df = (
                existing_df.unionByName(aggregates_df).groupBy(KEY).agg(*merge_exprs)
            )
        self._table.upsert(aggregates_df, progress=[*merged_ids, delivery_id])
        return True

    def read(self) -> DataFrame:
        """Return the current features for every applicant."""
        feature_exprs = []
        for column in POS_SPEC:
            feature_exprs.append(f"{column}_max AS pos_{column}_max")
            feature_exprs.append(
                f"try_divide({column}_sum, {column}_values) AS pos_{column}_mean"
            )
        return self._table.read().selectExpr(
            KEY, "pos_count", *feature_exprs, "first_delivery", "last_delivery"
        )

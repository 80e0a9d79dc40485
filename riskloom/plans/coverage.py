"""Join coverage between the history tables and the applicants. Rows are counted per key before any join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from riskloom.operators.columns import stack_tables, union_all
from riskloom.operators.joins import join_aggregates, anti_join, require_unique_key
from riskloom.operators.profile import count_rows_per_key
from riskloom.session import map_concurrently
from riskloom.sources.schemas import APPLICATION_TABLES, CREDIT_KEY, KEY

# Maps each history table that contains the applicant key to its row count column.
ROW_COUNT_COLUMNS = {
    "bureau": "bureau_rows",
    "previous_application": "previous_rows",
    "pos_cash_balance": "pos_rows",
    "installments_payments": "payment_rows",
    "credit_card_balance": "card_rows",
}


def _union_applicant_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    return stack_tables(
        {name: tables[name].select(KEY) for name in ROW_COUNT_COLUMNS}, "table_name"
    )


def compute_history_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each applicant's row count per history table (null if none) and the number of ``blocks`` with data."""
    spark = tables["bureau"].sparkSession
    map_concurrently(
        spark,
        lambda name: require_unique_key(tables[name], KEY, name),
        APPLICATION_TABLES.values(),
    )
    applicants_df = stack_tables(
        {split: tables[name].select(KEY) for split, name in APPLICATION_TABLES.items()},
        "dataset",
    )
    count_exprs = (
        expr(f"sum(if(table_name = '{name}', 1, NULL)) AS {column}")
        for name, column in ROW_COUNT_COLUMNS.items()
    )
    history_counts_df = _union_applicant_keys(tables).groupBy(KEY).agg(*count_exprs)
    balance_counts_df = (
        tables["bureau"]
        .join(count_rows_per_key(tables["bureau_balance"], CREDIT_KEY), CREDIT_KEY)
        .groupBy(KEY)
        .agg(F.sum("row_count").alias("balance_rows"))
    )
    block_count_expr = " + ".join(
        f"CAST({column} IS NOT NULL AS INT)" for column in ROW_COUNT_COLUMNS.values()
    )
    return join_aggregates(
        join_aggregates(applicants_df, history_counts_df, KEY), balance_counts_df, KEY
    ).selectExpr(
        "dataset",
        KEY,
        *ROW_COUNT_COLUMNS.values(),
        "balance_rows",
        f"{block_count_expr} AS blocks",
    )


def find_orphan_history_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the history foreign keys, including null, that match no applicant or credit, with their row counts."""
    applicants_df = union_all(
        tables[name].select(KEY) for name in APPLICATION_TABLES.values()
    )
    history_counts_df = (
        _union_applicant_keys(tables)
        .groupBy("table_name", KEY)
        .agg(count("*").alias("row_count"))
    )
    balance_counts_df = count_rows_per_key(
        tables["bureau_balance"], CREDIT_KEY
    ).withColumn("table_name", lit("bureau_balance"))
    return union_all(
        anti_join(counts_df, parent_df, key).selectExpr(
            "table_name", f"{key} AS orphan_key", "row_count"
        )
        for counts_df, parent_df, key in (
            (history_counts_df, applicants_df, KEY),
            (balance_counts_df, tables["bureau"], CREDIT_KEY),
        )
    )

"""Extraction of a referentially consistent subset of the tables for a cohort of applicants, for audits or studies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.operators.joins import semi_join
from riskloom.plans.matrix import Tables
from riskloom.session import map_concurrently
from riskloom.sources.schemas import CREDIT_KEY, KEY
from riskloom.sources.store import StoredTable
from riskloom.sources.workspace import materialize

SMALL_KEY_SET_THRESHOLD = 10_000


def _prepare_lookup_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize the keys and hint a hash join, so that the wide rows are never sorted and cannot spill."""
    lookup_df = materialize(keys_df)
    return lookup_df.hint(
        "broadcast" if lookup_df.count() <= SMALL_KEY_SET_THRESHOLD else "shuffle_hash"
    )


def extract_cohort(
    tables: Tables, keys_df: DataFrame, output_dir: str
) -> dict[str, StoredTable]:
    """Write each table's rows for the applicants in ``keys_df``, unchanged and including duplicates.

    ``bureau_balance`` is matched by credit key. Null keys never match. The key set can be any size: a small one is
    broadcast, while a large one shuffles each table once and adaptive query execution splits skewed partitions.
    """
    spark = keys_df.sparkSession
    applicant_keys_df = _prepare_lookup_keys(keys_df.select(KEY).dropna().distinct())
    credit_keys_df = _prepare_lookup_keys(
        semi_join(tables["bureau"], applicant_keys_df, KEY).select(CREDIT_KEY)
    )

    def extract_table(name: str) -> StoredTable:
        lookup_df, join_key = (
            (credit_keys_df, CREDIT_KEY)
            if name == "bureau_balance"
            else (applicant_keys_df, KEY)
        )
        output_table = StoredTable(spark, f"{output_dir}/{name}")
        output_table.replace(
            semi_join(tables[name], lookup_df, join_key).select(tables[name].columns)
        )
        return output_table

    return dict(zip(tables, map_concurrently(spark, extract_table, tables)))

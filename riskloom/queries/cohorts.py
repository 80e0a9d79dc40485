"""Extracts of the input tables for applicant cohorts. Outputs are written to a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import stack_tables
from riskloom.operators.profile import count_rows_per_key
from riskloom.operators.rows import has_level
from riskloom.plans.cohorts import extract_cohort
from riskloom.sources.schemas import CREDIT_KEY, KEY
from riskloom.sources.tables import read_tables_with_all_columns
from riskloom.sources.workspace import new_scratch_path


def cohort_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Save all tables filtered to previously refused applicants, and count the saved rows per table and key."""
    tables = read_tables_with_all_columns(spark, folder)
    refused = tables["previous_application"].where(
        has_level("name_contract_status", "Refused")
    )
    counts = {}
    for name, cohort_table in extract_cohort(
        tables, refused, new_scratch_path(spark, "cohort")
    ).items():
        key = KEY if KEY in tables[name].columns else CREDIT_KEY
        counts[name] = count_rows_per_key(cohort_table.read(), key).withColumnRenamed(
            key, "key_value"
        )
    return stack_tables(counts, "table_name")

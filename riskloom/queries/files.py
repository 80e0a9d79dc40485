"""Queries for CSV ingestion, schema inference and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import scalar
from riskloom.operators.columns import nan_to_null, with_expressions
from riskloom.plans.intake import ingest_lines
from riskloom.sources.csv_lines import infer_field_types
from riskloom.sources.schemas import APPLICATION_FILE_FIELDS
from riskloom.sources.store import CsvExport
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import new_scratch_path


def application_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw application files, returning each record's typed values or its quarantine reason."""
    parsed_df = ingest_lines(
        read_table(spark, folder, "application_csv"), new_scratch_path(spark, "intake")
    )
    return parsed_df.select("line_id", "problem", *APPLICATION_FILE_FIELDS)


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the field types of each raw application file. String fields are treated as categorical downstream."""
    return infer_field_types(
        read_table(spark, folder, "application_csv"), len(APPLICATION_FILE_FIELDS)
    )


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export previous applications to CSV with a possibly infinite ratio, then read them as a downstream job would."""
    previous_df = nan_to_null(read_table(spark, folder, "previous_application"))
    export = CsvExport(spark, new_scratch_path(spark, "previous-applications") + ".csv")
    export.replace(
        with_expressions(
            previous_df,
            {"app_credit_perc": scalar.ratio("amt_application", "amt_credit")},
        )
    )
    return export.read()

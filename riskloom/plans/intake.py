"""Raw CSV ingestion for first-time applications and full deliveries of the credit tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import stack_tables
from riskloom.session import map_concurrently, run_concurrently
from riskloom.sources.csv_deliveries import parse_files
from riskloom.sources.csv_lines import parse_records, read_lines
from riskloom.sources.schemas import (
    APPLICATION_FILE_FIELDS,
    KEY,
    REQUIRED_COLUMNS,
    SCHEMAS,
)
from riskloom.sources.store import StoredTable
from riskloom.sources.workspace import materialize

ACCEPTED_TABLE = "applications"
QUARANTINE_TABLE = "applications_quarantine"
DELIVERY_QUARANTINE_TABLE = "deliveries_quarantine"


def ingest_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to a typed table, quarantine the rest, and return the parse results for all lines.

    ``lines`` has the columns ``file_name``, ``line_no`` and ``line_text``. Each line is parsed once.
    """
    spark = lines.sparkSession
    parsed = materialize(parse_records(lines, APPLICATION_FILE_FIELDS, KEY))
    accepted = parsed.where("problem IS NULL").select(*APPLICATION_FILE_FIELDS)
    rejected = parsed.where("problem IS NOT NULL").select(
        "file_name", "line_no", "problem", "line_text"
    )
    run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{output_dir}/{ACCEPTED_TABLE}").replace(accepted),
        lambda: StoredTable(spark, f"{output_dir}/{QUARANTINE_TABLE}").replace(
            rejected
        ),
    )
    return parsed


def ingest_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run ``ingest_lines`` on a directory of UTF-8 CSV files, each with a header row."""
    return ingest_lines(read_lines(spark, input_dir), output_dir)


def ingest_deliveries(
    files: DataFrame, table_names: Sequence[str], output_dir: str
) -> tuple[dict[str, DataFrame], StoredTable]:
    """Parse files (``table_name``, ``file_path``, ``content``) into the named credit tables and a stored quarantine table.

    The quarantine holds the table, file, reason and text of every rejected record. Each record is parsed once.
    """

    def parse_table(name: str) -> DataFrame:
        return materialize(
            parse_files(
                files.where(files.table_name == name),
                SCHEMAS[name],
                REQUIRED_COLUMNS[name],
            )
        )

    parsed = dict(
        zip(table_names, map_concurrently(files.sparkSession, parse_table, table_names))
    )
    rejected = {
        name: records.where("reason IS NOT NULL").drop("values")
        for name, records in parsed.items()
    }
    quarantine = StoredTable(
        files.sparkSession, f"{output_dir}/{DELIVERY_QUARANTINE_TABLE}"
    )
    quarantine.replace(stack_tables(rejected, "table_name"))
    return {
        name: records.where("reason IS NULL").select("values.*")
        for name, records in parsed.items()
    }, quarantine

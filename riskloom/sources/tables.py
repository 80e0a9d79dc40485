"""Readers for input tables, stored in one folder as ``<name>.parquet`` or ``<name>.csv`` files or subfolders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files
from riskloom.sources.csv_files import read_delivered_csv
from riskloom.sources.schemas import APPLICATION_TABLES, CREDIT_TABLES, LABEL, SCHEMAS

# "single-line-csv" assumes no line breaks inside fields, which lets Spark split a large file across tasks.
INPUT_FORMATS = ("parquet", "csv", "single-line-csv")


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    input_format: str = "parquet",
    declared: bool = True,
) -> DataFrame:
    """Read an input table with its declared schema, or with the columns in its files if ``declared`` is False."""
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"Unknown input format {input_format!r}; choose from {', '.join(INPUT_FORMATS)}"
        )
    if input_format != "parquet":
        names_by_lowercase = {
            entry.lower(): entry for entry in files.list_names(spark, folder)
        }
        file_name = names_by_lowercase.get(f"{name}.csv", f"{name}.csv")
        schema = SCHEMAS[name] if declared else None
        df = read_delivered_csv(
            spark, f"{folder}/{file_name}", schema, multi_line=input_format == "csv"
        )
    elif declared:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    else:
        df = spark.read.parquet(table_path(folder, name))
        df = df.toDF(*(column.lower() for column in df.columns))
    # Treat new applications as unlabelled even if their files contain a label column.
    return df.drop(LABEL) if name == APPLICATION_TABLES["test"] else df


def read_tables(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] = CREDIT_TABLES,
    input_format: str = "parquet",
    declared: bool = True,
) -> dict[str, DataFrame]:
    """Read the given input tables into a dict keyed by table name."""
    return {
        name: read_table(spark, folder, name, input_format, declared) for name in names
    }


def read_tables_with_all_columns(
    spark: SparkSession, folder: str
) -> dict[str, DataFrame]:
    """Read the credit tables, including undeclared columns, for profiling and copying."""
    return {
        name: spark.read.parquet(table_path(folder, name)) for name in CREDIT_TABLES
    }


def read_applications(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the applications, keyed by dataset: ``train`` (labelled) and ``test`` (new)."""
    return {
        dataset: read_table(spark, folder, name)
        for dataset, name in APPLICATION_TABLES.items()
    }


def read_labelled_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled training applications."""
    return read_table(spark, folder, APPLICATION_TABLES["train"])

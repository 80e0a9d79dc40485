"""Ingest batches of CSV files with varying headers, varying column order and malformed records.

Spark's CSV reader applies one header to all files and silently repairs stray quotes. This module loads each file as one
row and splits it into records with built-in regex functions, so malformed records retain their file path and rejection
reason. Each file must fit in a task's memory; use ``csv_files.read_delivered_csv`` to stream larger files.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, substring_index
from pyspark.sql.types import StructType

from riskloom.functions import sql
from riskloom.sources.csv_files import DECIMAL_PATTERN, normalize_null_markers
from riskloom.sources.csv_lines import split_fields, is_misquoted, relative_file_path

# A record ends at the first LF or CRLF outside a quoted field. A stray quote invalidates only its own line.
_RECORD_PATTERN = (
    r"""(?:(?<![^,\n])"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|[^"\r\n]++|\r(?!\n)|")++"""
)
_LARGE_EXPONENT_PATTERN = "[eE][+-]?0*[1-9][0-9]{3}"


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files recursively as ``table_name``, ``file_path`` and ``content``, assuming one subfolder per table."""
    path = relative_file_path(spark, folder)
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        lower(substring_index(path, "/", 1)).alias("table_name"),
        path.alias("file_path"),
        col("value").alias("content"),
    )


def parse_files(
    files: DataFrame, schema: str, required: Collection[str] = ()
) -> DataFrame:
    """Parse each record into ``file_path``, typed ``values`` and, if rejected, a ``reason`` and the raw ``record``.

    Each file's header maps its fields to the schema's columns, ignoring case and order. Unknown columns are ignored and
    missing fields are null. The reason is the first failed check: ``quoting``, ``extra_fields``, ``number`` or
    ``missing_value``.
    """
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    content = f"regexp_replace(content, {sql.text('^\ufeff')}, '')"
    indices = f"transform({sql.array(map(sql.text, types))}, name -> CAST(array_position(header, name) - 1 AS INT))"
    fields = f"transform(transform(places, place -> get(texts, place)), text -> {normalize_null_markers('text')})"
    values = (
        f"{_try_cast_field(f'fields[{n}]', dtype)} AS {name}"
        for n, (name, dtype) in enumerate(types.items())
    )
    cast_failed = " OR ".join(
        f"(fields[{n}] IS NOT NULL AND values.{name} IS NULL)"
        for n, name in enumerate(types)
    )
    reason = f"""CASE
        WHEN {is_misquoted("record")} THEN 'quoting'
        WHEN size(texts) > width THEN 'extra_fields'
        WHEN {cast_failed} THEN 'number'
        WHEN {" OR ".join(f"values.{name} IS NULL" for name in required) or "false"} THEN 'missing_value' END"""
    return (
        files.selectExpr(
            "file_path",
            f"regexp_extract_all({content}, {sql.text(_RECORD_PATTERN)}, 0) AS records",
        )
        .selectExpr("*", f"{split_fields('lower(get(records, 0))')} AS header")
        .selectExpr(
            "file_path", "records", "size(header) AS width", f"{indices} AS places"
        )
        .selectExpr(
            "file_path",
            "width",
            "places",
            "explode(slice(records, 2, size(records))) AS record",
        )
        .selectExpr("*", f"{split_fields('record')} AS texts")
        .selectExpr("*", f"{fields} AS fields")
        .selectExpr("*", f"struct({', '.join(values)}) AS values")
        .selectExpr("*", f"{reason} AS reason")
        .selectExpr(
            "file_path",
            "values",
            "reason",
            "if(reason IS NULL, NULL, record) AS record",
        )
    )


def _try_cast_field(field: str, dtype: str) -> str:
    """Build a SQL cast that yields null for invalid values. Integer types also accept forms such as 3.0 or 1.2e+05."""
    if dtype == "string":
        return field
    is_number = f"{field} RLIKE {sql.text(DECIMAL_PATTERN)}"
    if dtype == "double":
        return f"CASE WHEN {is_number} THEN try_cast({field} AS DOUBLE) END"
    is_integer = f"{is_number} AND try_cast({field} AS DOUBLE) % 1 = 0 AND {field} NOT RLIKE {sql.text(_LARGE_EXPONENT_PATTERN)}"
    return f"CASE WHEN {is_integer} THEN try_cast(try_cast({field} AS DECIMAL(38, 0)) AS {dtype}) END"

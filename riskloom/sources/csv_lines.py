"""Strict, line-by-line ingestion of untrusted CSV files.

Spark's CSV reader silently repairs stray quotes and does not report where a malformed record occurred. This module
validates each line with built-in regex functions, so malformed lines retain their file name, line number and
rejection reason.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    replace,
    row_number,
    substr,
    url_decode,
)

from riskloom.functions import sql
from riskloom.sources import files
from riskloom.sources.csv_files import (
    DECIMAL_PATTERN,
    infer_narrowest_type,
    normalize_null_markers,
)

# A field is either fully quoted, with inner quotes doubled, or has no quotes.
# Possessive quantifiers keep matching time linear.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:,(?:{_FIELD_PATTERN}))++\z"
_KEY_PATTERN = r"\A[0-9]{1,18}\z"


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return a column with each row's source file path, relative to the scanned folder."""
    decoded = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    absolute = regexp_replace(decoded, "^[^/]*(?://[^/]*)?", "")
    relative = substr(
        absolute, lit(len(files.absolute_path(spark, folder).rstrip("/")) + 2)
    )
    return coalesce(nullif(relative, lit("")), "_metadata.file_name")


def split_fields(record: str) -> str:
    """Build a SQL expression that splits a record into fields and unquotes them."""
    unquoted = """if(startswith(token, '"'), replace(substring(token, 2, length(token) - 2), '""', '"'), token)"""
    tokens = (
        f"regexp_extract_all(concat(',', {record}), {sql.text(f',({_FIELD_PATTERN})')})"
    )
    return f"""if(contains({record}, '"'), transform({tokens}, token -> {unquoted}), split({record}, ','))"""


def is_misquoted(record: str) -> str:
    """Build a SQL predicate that is true if any field in the record has invalid quoting."""
    return f"""(contains({record}, '"') AND concat(',', {record}) NOT RLIKE {sql.text(_LINE_PATTERN)})"""


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read files recursively, one row per line: ``file_name`` (relative path), 0-based ``line_no`` and ``line_text``.

    Lines are numbered within each input split and offset by the line counts of the preceding splits, so a large file
    is never processed by a single task.
    """
    split_keys = ["file_name", "split_start"]
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        relative_file_path(spark, folder).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    lines_before = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - col("count")
    offsets = (
        lines.groupBy(*split_keys)
        .count()
        .select(*split_keys, lines_before.alias("lines_before"))
    )
    index_in_split = (
        row_number().over(Window.partitionBy(*split_keys).orderBy("read_order")) - 1
    )
    return lines.join(offsets, split_keys).select(
        "file_name",
        (col("lines_before") + index_in_split).alias("line_no"),
        "line_text",
    )


def split_records(lines: DataFrame, num_fields: int) -> DataFrame:
    """Split lines into ``fields`` (``num_fields`` nullable strings) and report structural errors in ``problem``.

    Headers and empty lines are dropped.
    """
    fields = f"""transform(
        slice(concat(texts, array_repeat('', {num_fields})), 1, {num_fields}), text -> {normalize_null_markers("text")})"""
    reason = f"""CASE
        WHEN {is_misquoted("line_text")} THEN 'quoting'
        WHEN size(texts) > {num_fields} THEN 'extra_fields' END"""
    return (
        lines.where("line_no != 0 AND line_text != ''")
        .selectExpr("*", f"{split_fields('line_text')} AS texts")
        .selectExpr(*lines.columns, f"{fields} AS fields", f"{reason} AS problem")
    )


def parse_records(lines: DataFrame, types: Mapping[str, str], key: str) -> DataFrame:
    """Validate each record and add ``problem`` and one typed column per field. All fields are null if it is invalid.

    ``problem`` is the first failed check: ``quoting``, ``extra_fields``, ``key`` or ``number``.
    """
    fields = {name: f"fields[{position}]" for position, name in enumerate(types)}
    valid_key = f"{fields[key]} RLIKE {sql.text(_KEY_PATTERN)}"
    numeric_columns = [name for name, dtype in types.items() if dtype != "string"]
    invalid_number = " OR ".join(
        f"{fields[name]} NOT RLIKE {sql.text(DECIMAL_PATTERN)}"
        for name in numeric_columns
    )
    reason = f"coalesce(problem, CASE WHEN ({valid_key}) IS NOT TRUE THEN 'key' WHEN {invalid_number} THEN 'number' END)"
    values = [
        f"CASE WHEN problem IS NULL THEN try_cast({fields[name]} AS {dtype}) END AS {sql.quoted(name)}"
        for name, dtype in types.items()
    ]
    validated = split_records(lines, len(types)).withColumn("problem", expr(reason))
    return validated.selectExpr(*lines.columns, "problem", *values)


def infer_field_types(lines: DataFrame, num_fields: int) -> DataFrame:
    """Infer the narrowest type for each field in each file, using all of the file's well-formed lines."""
    cells = split_records(lines, num_fields).selectExpr(
        "file_name",
        "posexplode(CASE WHEN problem IS NULL THEN fields END) AS (position, field)",
    )
    return cells.groupBy("file_name", (col("position") + 1).alias("field_no")).agg(
        infer_narrowest_type(col("field")).alias("inferred_type"),
        count("*").alias("row_count"),
        count_if(col("field").isNull()).alias("null_count"),
    )

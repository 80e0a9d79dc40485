"""Read and write UTF-8 CSV files with a header: lossless exports and imports of third-party files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType, StructType

from riskloom.functions import sql

# Strings treated as null in third-party files, in addition to the empty string.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INFINITY_PATTERN = r"(?i)\A[+-]?inf(?:inity)?\z"

# Type widening order: each type accepts every value of the preceding types.
TYPES_BY_WIDTH = ("bigint", "double", "string")

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def normalize_null_markers(field: str) -> str:
    """Build a SQL expression that converts empty strings and null markers to null."""
    return f"CASE WHEN {field} NOT IN ('', {', '.join(map(sql.text, NULL_MARKERS))}) THEN {field} END"


def infer_narrowest_type(field: Column) -> Column:
    """Build an aggregate that infers the narrowest type for a column's values. Nulls widen integers to double."""
    rank = (
        when(field.rlike(INTEGER_PATTERN), 0)
        .when(field.isNull() | field.rlike(DECIMAL_PATTERN), 1)
        .otherwise(2)
    )
    return lit(list(TYPES_BY_WIDTH))[F.max(rank)]


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a DataFrame as CSV to a new folder. Empty strings and nulls are both written as empty fields."""
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        **_FAST_GZIP_OPTIONS if compressed else {},
    ).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output. Use ``multiLine`` only if newlines are possible, so numeric files stay splittable."""
    multi_line = any(
        isinstance(field.dataType, StringType) or "\n" in field.name for field in schema
    )
    return spark.read.options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=multi_line, mode="FAILFAST"
    ).csv(path, schema)


def read_delivered_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, converting null markers to null.

    Column names are case-insensitive. A mismatched header, a wrong field count or a value that cannot be cast fails
    the job; use ``csv_deliveries`` for such files. Without a schema, types are inferred in an extra full scan.
    Disable ``multi_line`` if no field contains a newline, so that Spark can split large files across tasks.
    """
    # Disable column pruning, which prevents the parser from validating each record's field count.
    strict_options = {
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "columnPruning": "false",
    }
    raw = spark.read.options(
        **_CSV_OPTIONS, **strict_options, multiLine=multi_line
    ).csv(path)
    fields = {
        name.lower(): normalize_null_markers(sql.quoted(name)) for name in raw.columns
    }
    if schema is None:
        cells = raw.selectExpr(
            f"posexplode({sql.array(fields.values())}) AS (position, field)"
        )
        finite_field = when(~col("field").rlike(_INFINITY_PATTERN), col("field"))
        inferred = dict(
            cells.groupBy("position").agg(infer_narrowest_type(finite_field)).collect()
        )
        types = {
            name: inferred.get(position, "double")
            for position, name in enumerate(fields)
        }
    else:
        types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
    if missing_columns := [name for name in types if name not in fields]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return raw.selectExpr(
        *(
            f"{_parse_field(fields[name], dtype)} AS {sql.quoted(name)}"
            for name, dtype in types.items()
        )
    )


def _parse_field(field: str, dtype: str) -> str:
    if dtype in ("int", "bigint"):
        # Exporters write integers as "3.0" when the column contains nulls.
        field = f"regexp_replace({field}, '[.]0*$', '')"
    return f"CAST({field} AS {dtype})"

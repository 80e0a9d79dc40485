"""Helpers for selecting, projecting and unpivoting columns and for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from riskloom.functions import scalar, sql

VALUES_COLUMN = "_values"


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, which are treated as categorical."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the columns is missing, ignoring case."""
    existing_columns = {column.lower() for column in df.columns}
    if missing_columns := [
        column for column in columns if column.lower() not in existing_columns
    ]:
        raise ValueError(f"The input lacks the columns {', '.join(missing_columns)}")


def with_expressions(
    df: DataFrame, expressions: Mapping[str, str], drop: Collection[str] = ()
) -> DataFrame:
    """Replace, append and drop any number of columns in a single projection."""
    output_columns = dict.fromkeys(
        [*(name for name in df.columns if name not in drop), *expressions]
    )
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {sql.quoted(name)}"
                if name in expressions
                else sql.quoted(name)
            )
            for name in output_columns
        )
    )


def booleans_to_integers(df: DataFrame) -> DataFrame:
    """Cast boolean columns to 0/1 so they are treated as numeric."""
    casts = {
        name: f"CAST({sql.quoted(name)} AS TINYINT)"
        for name, dtype in df.dtypes
        if dtype == "boolean"
    }
    return with_expressions(df, casts) if casts else df


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return with_expressions(
        df,
        {name: scalar.to_double_or_null(sql.quoted(name)) for name in double_columns},
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def stack_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union tables, adding the source table name as the first column. Missing columns are filled with null."""
    tagged_dfs = (
        table.selectExpr(f"{sql.text(name)} AS {name_column}", "*")
        for name, table in tables.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def explode_values(
    packed_df: DataFrame, keep: Sequence[str] = (), keep_missing: bool = False
) -> DataFrame:
    """Explode ``VALUES_COLUMN`` into rows with the ``keep`` columns, the 0-based array index ``slot`` and ``value``.

    Table-wide statistics group these narrow rows by slot. Unlike a single aggregation over hundreds of columns, this
    keeps whole-stage codegen enabled and distributes the final merge across many tasks.
    """
    # posexplode_outer stops the optimizer from evaluating the array a second time to check that it is non-empty.
    exploded_df = packed_df.selectExpr(
        *keep, f"posexplode_outer({VALUES_COLUMN}) AS (slot, value)"
    )
    return exploded_df.where(
        "slot IS NOT NULL" if keep_missing else "value IS NOT NULL"
    )


def unpivot_by_slot(
    df: DataFrame,
    expressions: Iterable[str],
    keep: Sequence[str] = (),
    keep_missing: bool = False,
) -> DataFrame:
    """Unpivot expressions of the same type into ``slot`` and ``value`` rows using ``explode_values``."""
    return explode_values(
        df.selectExpr(*keep, f"{sql.array(expressions)} AS {VALUES_COLUMN}"),
        keep,
        keep_missing,
    )


def union_unpivoted(dfs_with_slot_counts: Iterable[tuple[DataFrame, int]]) -> DataFrame:
    """Union unpivoted DataFrames, each paired with its slot count, offsetting slots to keep them unique."""
    dfs, slot_counts = zip(*dfs_with_slot_counts)
    offsets = accumulate(slot_counts, initial=0)
    return union_all(
        df.selectExpr(f"slot + {offset} AS slot", "value")
        for df, offset in zip(dfs, offsets)
    )


def slot_name(names: Iterable[str]) -> str:
    """Build an expression that maps a ``slot`` index to its name."""
    return f"CAST({sql.array(map(sql.text, names))}[slot] AS STRING)"


def unpivot_by_name(
    df: DataFrame,
    expressions: Mapping[str, str],
    name_column: str,
    keep: Sequence[str] = (),
    keep_missing: bool = False,
) -> DataFrame:
    """Unpivot like ``unpivot_by_slot``, but identify each value by name instead of by slot."""
    unpivoted_df = unpivot_by_slot(df, expressions.values(), keep, keep_missing)
    return unpivoted_df.selectExpr(
        *keep, f"{slot_name(expressions)} AS {name_column}", "value"
    )

"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
)


def text_or_empty(column: Column | str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 with the Unicode replacement character."""
    return coalesce(make_valid_utf8(column), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if array lambdas in ``body`` reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers.

    Uses a Hillis-Steele scan, which doubles the lookback distance at each step. This takes O(n log n) work, whereas
    appending to an array in a fold would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        distance = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - distance), lit(0)))
        )

    return let(
        values,
        lambda xs: aggregate(
            sequence(lit(0), log2(size(xs) + 1).cast("int")), xs, scan_step
        ),
    )

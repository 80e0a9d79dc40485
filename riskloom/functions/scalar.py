"""Arithmetic expressions that always represent missing values as null and do not fail on division by zero."""

from __future__ import annotations

import math

from riskloom.functions import sql

INFINITY = sql.number(math.inf)


def to_double_or_null(value: str) -> str:
    """Cast to double and replace NaN with null, since Spark treats NaN as the largest number."""
    return f"nanvl(CAST({value} AS DOUBLE), {sql.number(None)})"


def finite(value: str) -> str:
    """Cast to double and replace NaN and infinities with null."""
    return finite_or(value, None)


def finite_or(value: str, fallback: float | None) -> str:
    """Cast to double and replace null, NaN and infinities with ``fallback``."""
    double_expr = f"CAST({value} AS DOUBLE)"
    return f"CASE WHEN abs({double_expr}) < {INFINITY} THEN {double_expr} ELSE {sql.number(fallback)} END"


def is_infinite(value: str) -> str:
    """Check whether the value is positive or negative infinity."""
    return f"(abs(CAST({value} AS DOUBLE)) = {INFINITY})"


def sentinel_to_null(value: str, sentinel: float) -> str:
    """Replace a missing-value sentinel with null."""
    return f"CASE WHEN {value} != {sentinel} THEN {value} END"


def ratio(numerator: str, denominator: str) -> str:
    """Divide, returning null if undefined (0/0) and infinity with the numerator's sign for any other x/0."""
    return to_double_or_null(
        f"if({denominator} = 0, ({numerator}) * {INFINITY}, try_divide({numerator}, {denominator}))"
    )


def difference(left: str, right: str) -> str:
    """Compute ``left - right``, returning null if either operand is missing or the result is undefined."""
    return to_double_or_null(f"CAST({left} AS DOUBLE) - ({right})")


def round_to_decimals(value: str, decimals: int) -> str:
    """Round half away from zero to ``decimals`` places, avoiding Spark's slow BigDecimal conversion."""
    scaled = f"abs({value}) * 1e{decimals}D"
    return f"sign({value}) * if({scaled} < 1e15D, floor({scaled} + 0.5D), {scaled}) / 1e{decimals}D"


def positive_part(value: str) -> str:
    """Replace negative and missing values with 0."""
    return f"greatest({to_double_or_null(value)}, 0D)"

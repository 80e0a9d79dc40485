"""Aggregate expressions available to feature specs."""

from __future__ import annotations

from riskloom.functions.scalar import to_double_or_null

# Input must be a double column without NaN. An empty sum is 0; undefined results caused by infinities become null.
_VALUE_AGG_TEMPLATES = {
    "min": "min({value})",
    "max": "max({value})",
    "mean": to_double_or_null("avg({value})"),
    "sum": to_double_or_null("coalesce(sum({value}), 0D)"),
    "var": to_double_or_null("var_samp({value})"),
    "size": "{rows}",
    "nunique": "count(DISTINCT {value})",
}
_ZERO_DEFAULT_STATISTICS = ("sum", "size", "nunique")

# Aggregates of a 0/1 indicator. All five derive from two counts, so each category adds only one counter to the shuffle.
_INDICATOR_AGG_TEMPLATES = {
    "min": "CAST({hits} = {rows} AS DOUBLE)",
    "max": "CAST({hits} > 0 AS DOUBLE)",
    "mean": "{hits} / {rows}",
    "sum": "CAST({hits} AS DOUBLE)",
    "var": "try_divide({hits} / {rows} * ({rows} - {hits}), {rows} - 1)",
}


def count_where(condition: str) -> str:
    """Count the rows that match ``condition``."""
    return f"count(CASE WHEN {condition} THEN 1 END)"


def statistic_expr(name: str, value: str, where: str | None = None) -> str:
    """Aggregate ``value``, optionally filtered by ``where``. The result is null for groups with no matching rows."""
    if name not in _VALUE_AGG_TEMPLATES:
        raise ValueError(
            f"Unknown statistic {name!r}; choose from {', '.join(_VALUE_AGG_TEMPLATES)}"
        )
    if where is None:
        return _VALUE_AGG_TEMPLATES[name].format(value=value, rows="count(1)")
    row_count = count_where(where)
    agg_expr = _VALUE_AGG_TEMPLATES[name].format(
        value=f"CASE WHEN {where} THEN {value} END", rows=row_count
    )
    return (
        f"CASE WHEN {row_count} > 0 THEN {agg_expr} END"
        if name in _ZERO_DEFAULT_STATISTICS
        else agg_expr
    )


def indicator_statistic_expr(
    name: str, condition: str, where: str | None = None
) -> str:
    """Aggregate an indicator that is 1 when ``condition`` is true and 0 otherwise.

    If ``where`` is given, only matching rows are aggregated, and every group must contain at least one.
    """
    if name not in _INDICATOR_AGG_TEMPLATES:
        raise ValueError(
            f"Unknown indicator statistic {name!r}; choose from {', '.join(_INDICATOR_AGG_TEMPLATES)}"
        )
    if where is None:
        return _INDICATOR_AGG_TEMPLATES[name].format(
            hits=count_where(condition), rows="count(1)"
        )
    return _INDICATOR_AGG_TEMPLATES[name].format(
        hits=count_where(f"({where}) AND ({condition})"), rows=count_where(where)
    )

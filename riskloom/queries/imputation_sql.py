"""DuckDB SQL equivalents of the imputation queries."""

from riskloom.queries.applications_sql import (
    NUMERIC_COLUMNS,
    SIDES,
    UNION_ALL,
    clean_numeric_expr,
    render_each,
    ieee_divide,
)
from riskloom.queries.quality_sql import summary_statistics_query

_APPLICATION_SELECT_TEMPLATE = f"SELECT '{{0}}' AS dataset, sk_id_curr, {', '.join(NUMERIC_COLUMNS)} FROM application_{{0}}"
_ALL_APPLICATIONS = f"({render_each(_APPLICATION_SELECT_TEMPLATE, SIDES, UNION_ALL)})"
_RATIOS = {
    "income_credit_perc": ieee_divide("amt_income_total", "amt_credit"),
    "income_per_person": ieee_divide("amt_income_total", "cnt_fam_members"),
    "annuity_income_perc": ieee_divide("amt_annuity", "amt_income_total"),
    "payment_rate": ieee_divide("amt_annuity", "amt_credit"),
}


def train_statistic_query(method, expr):
    """Build a scalar subquery for the mean, median or mode of ``expr`` over the training set."""
    return f"(SELECT {method}_value FROM {summary_statistics_query(expr, 'application_train')})"


def _imputation_query(method):
    feature_exprs = {
        **{name: clean_numeric_expr(name) for name in NUMERIC_COLUMNS},
        "payment_rate": _RATIOS["payment_rate"],
    }
    imputed_exprs = (
        f"CASE WHEN {train_statistic_query(method, expr)} IS NULL THEN NULL WHEN isfinite({expr}) THEN {expr} "
        f"ELSE {train_statistic_query(method, expr)} END AS {name}"
        for name, expr in feature_exprs.items()
    )
    return f"SELECT dataset, sk_id_curr, {', '.join(imputed_exprs)} FROM {_ALL_APPLICATIONS}"


FILLED_WITH_MEDIANS = _imputation_query("median")
FILLED_WITH_MEANS = _imputation_query("mean")
FILLED_WITH_MODES = _imputation_query("mode")

RATIOS_WITHOUT_INFINITIES = UNION_ALL.join(f"""
    SELECT dataset, sk_id_curr, '{name}' AS feature, if(isinf({ratio}), NULL, {ratio}) AS by_null,
        if(isinf({ratio}), {train_statistic_query("mean", ratio)}, {ratio}) AS by_mean,
        if(isinf({ratio}), {train_statistic_query("median", ratio)}, {ratio}) AS by_median,
        if(isinf({ratio}), {train_statistic_query("mode", ratio)}, {ratio}) AS by_mode
    FROM {_ALL_APPLICATIONS}""" for name, ratio in _RATIOS.items())

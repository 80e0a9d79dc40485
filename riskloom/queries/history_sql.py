"""DuckDB SQL equivalents of the history queries."""

from riskloom.queries.applications_sql import (
    TEXT_COLUMNS,
    UNION_ALL,
    render_each,
    ieee_divide,
    nan_to_null,
)

_AGGREGATE_TEMPLATES = {
    "min": "min({0})",
    "max": "max({0})",
    "mean": nan_to_null("avg({0})"),
    "sum": nan_to_null("coalesce(sum({0}), 0)"),
    "var": "CASE WHEN bool_and(isfinite({0})) THEN var_samp({0}) FILTER (isfinite({0})) END",
    "size": "count(*)",
    "nunique": "count(DISTINCT {0})",
}


def render_aggregates(prefix, **agg_spec):
    """Render a SELECT list from a mapping of columns to space-separated aggregate names."""
    return ", ".join(
        f"{_AGGREGATE_TEMPLATES[agg_name].format(nan_to_null(column))} AS {prefix}_{column}_{agg_name}"
        for column, agg_names in agg_spec.items()
        for agg_name in agg_names.split()
    )


def aggregate_by_applicant(select_list, source, condition="true"):
    """Build SQL that aggregates the rows matching ``condition`` by applicant, excluding null keys."""
    return f"SELECT sk_id_curr, {select_list} FROM {source} WHERE sk_id_curr IS NOT NULL AND {condition} GROUP BY 1"


def _aggregate_with_segments(source, prefix, segment_column, segments, **agg_spec):
    segment_queries = [
        aggregate_by_applicant(
            render_aggregates(level.lower(), **agg_spec),
            source,
            f"{segment_column} = '{level}'",
        )
        for level in segments
    ]
    overall_query = aggregate_by_applicant(
        render_aggregates(prefix, **agg_spec), source
    )
    return f"SELECT * FROM ({overall_query}) " + " ".join(
        f"LEFT JOIN ({query}) USING (sk_id_curr)" for query in segment_queries
    )


CREDIT_REPORT_SUMMARY = """
SELECT sk_id_bureau, sk_id_curr, credit_active,
    months_balance_min, months_balance_max, months_balance_size, distinct_months
FROM bureau LEFT JOIN (
    SELECT sk_id_bureau, min(months_balance) AS months_balance_min, max(months_balance) AS months_balance_max,
        count(*) AS months_balance_size, count(DISTINCT months_balance) AS distinct_months
    FROM bureau_balance GROUP BY 1
) USING (sk_id_bureau)"""

BUREAU_FEATURES = _aggregate_with_segments(
    f"bureau JOIN (SELECT * EXCLUDE (sk_id_curr, credit_active) FROM ({CREDIT_REPORT_SUMMARY})) USING (sk_id_bureau)",
    "buro",
    "credit_active",
    ("Active", "Closed"),
    days_credit="min max mean var",
    days_credit_enddate="min max mean",
    days_credit_update="mean",
    credit_day_overdue="max mean",
    amt_credit_max_overdue="mean",
    amt_credit_sum="max mean sum",
    amt_credit_sum_debt="max mean sum",
    amt_credit_sum_overdue="mean",
    amt_credit_sum_limit="mean sum",
    amt_annuity="max mean",
    cnt_credit_prolong="sum",
    months_balance_min="min",
    months_balance_max="max",
    months_balance_size="mean sum",
)

APPLICANT_CREDIT_HISTORY = f"""
SELECT * FROM (SELECT sk_id_curr, target FROM application_train) LEFT JOIN ({BUREAU_FEATURES}) USING (sk_id_curr)"""

PREVIOUS_APPLICATION_FEATURES = _aggregate_with_segments(
    f"(SELECT *, {ieee_divide('amt_application', 'amt_credit')} AS app_credit_perc FROM previous_application)",
    "prev",
    "name_contract_status",
    ("Approved", "Refused"),
    amt_annuity="min max mean",
    amt_application="min max mean",
    amt_credit="min max mean",
    app_credit_perc="min max mean var",
    amt_down_payment="min max mean",
    amt_goods_price="min max mean",
    hour_appr_process_start="min max mean",
    rate_down_payment="min max mean",
    days_decision="min max mean",
    cnt_payment="mean sum",
)

POS_CASH_FEATURES = aggregate_by_applicant(
    render_aggregates(
        "pos", months_balance="max mean size", sk_dpd="max mean", sk_dpd_def="max mean"
    )
    + ", count(*) AS pos_count",
    "pos_cash_balance",
)

PAYMENTS_WITH_METRICS = f"""(
    SELECT *, {ieee_divide("amt_payment", "amt_instalment")} AS payment_perc,
        {nan_to_null("amt_instalment - amt_payment")} AS payment_diff,
        greatest({nan_to_null("days_entry_payment - days_instalment")}, 0) AS dpd,
        greatest({nan_to_null("days_instalment - days_entry_payment")}, 0) AS dbd
    FROM installments_payments)"""

PAYMENT_METRICS = f"""
SELECT sk_id_prev, sk_id_curr, num_instalment_number, payment_perc, payment_diff, dpd, dbd FROM {PAYMENTS_WITH_METRICS}"""

INSTALLMENT_FEATURES = aggregate_by_applicant(
    render_aggregates(
        "instal",
        num_instalment_version="nunique",
        dpd="max mean sum",
        dbd="max mean sum",
        payment_perc="max mean sum var",
        payment_diff="max mean sum var",
        amt_instalment="max mean sum",
        amt_payment="min max mean sum",
        days_entry_payment="max mean sum",
    )
    + ", count(*) AS instal_count",
    PAYMENTS_WITH_METRICS,
)

_CARD_NUMERIC_COLUMNS = (
    "months_balance",
    "amt_balance",
    "amt_credit_limit_actual",
    "amt_drawings_atm_current",
    "amt_drawings_current",
    "amt_payment_current",
    "cnt_drawings_current",
    "sk_dpd",
    "sk_dpd_def",
)
CREDIT_CARD_FEATURES = aggregate_by_applicant(
    render_aggregates(
        "cc", **dict.fromkeys(_CARD_NUMERIC_COLUMNS, "min max mean sum var")
    )
    + ", count(*) AS cc_count",
    "credit_card_balance",
)


def _indicators_query(table, expr, missing_level="nan"):
    """Build SQL that one-hot encodes ``expr`` in long format, with ``hit`` set to 1 for each row's matching level."""
    level_expr = f"coalesce({expr}, '{missing_level}')"
    levels_query = f"(SELECT list_distinct(list_append(list(DISTINCT {level_expr}), '{missing_level}')) FROM {table})"
    return f"(SELECT *, ({level_expr} = level)::DOUBLE AS hit FROM (SELECT *, unnest({levels_query}) AS level FROM {table}))"


CATEGORY_SHARES = UNION_ALL.join(
    f"""
    SELECT sk_id_curr, '{prefix}_{column.upper()}_' || level || '_MEAN' AS feature, avg(hit) AS value
    FROM {_indicators_query(table, column)} WHERE sk_id_curr IS NOT NULL GROUP BY 1, 2"""
    for table, prefix in (
        ("bureau", "BURO"),
        ("previous_application", "PREV"),
        ("pos_cash_balance", "POS"),
    )
    for column in TEXT_COLUMNS[table]
)

BALANCE_STATUS_SHARES = f"""
WITH per_credit AS (
    SELECT sk_id_bureau, level, avg(hit) AS share FROM {_indicators_query("bureau_balance", "month_status")} GROUP BY 1, 2
), wanted AS (
    SELECT *, unnest((SELECT list_distinct(list_append(list(DISTINCT level), 'nan')) FROM per_credit)) AS level
    FROM bureau WHERE sk_id_curr IS NOT NULL
)
SELECT sk_id_curr, 'BURO_MONTH_STATUS_' || level || '_MEAN_MEAN' AS feature, avg(share) AS value
FROM wanted LEFT JOIN per_credit USING (sk_id_bureau, level) GROUP BY 1, 2"""

CARD_STATUS_FEATURES = f"""
SELECT sk_id_curr,
    'CC_NAME_CONTRACT_STATUS_' || level || '_' || unnest(['MIN', 'MAX', 'MEAN', 'SUM', 'VAR']) AS feature,
    unnest(statistics) AS value
FROM (
    SELECT sk_id_curr, level, [min(hit), max(hit), avg(hit), sum(hit), var_samp(hit)] AS statistics
    FROM {_indicators_query("credit_card_balance", "upper(name_contract_status)", "NAN")}
    WHERE sk_id_curr IS NOT NULL GROUP BY 1, 2)"""

_LOAN_DAY_SUFFIXES = (
    "first_drawing",
    "first_due",
    "last_due_1st_version",
    "last_due",
    "termination",
)
CLEANED_PREVIOUS_APPLICATIONS = f"""
SELECT sk_id_prev, sk_id_curr, {render_each(nan_to_null("nullif(days_{0}, 365243)") + " AS days_{0}", _LOAN_DAY_SUFFIXES)},
    {ieee_divide("amt_application", "amt_credit")} AS app_credit_perc
FROM previous_application"""

LOAN_PAYMENT_ROLLUP = f"""
SELECT sk_id_curr, coalesce(name_contract_type, 'nan') AS contract_type, count(*) AS loans,
    count(payments) AS paid_loans, sum(payments)::BIGINT AS payment_rows,
    max(worst) AS dpd_max, avg(usual) AS dpd_mean_mean
FROM previous_application LEFT JOIN (
    SELECT sk_id_prev, count(*) AS payments, max(dpd) AS worst, avg(dpd) AS usual FROM {PAYMENTS_WITH_METRICS} GROUP BY 1
) USING (sk_id_prev)
WHERE sk_id_curr IS NOT NULL GROUP BY 1, 2"""

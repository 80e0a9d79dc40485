"""DuckDB SQL equivalents of the data quality and drift queries."""

from riskloom.queries.applications_sql import (
    NUMERIC_COLUMNS,
    SIDES,
    TEXT_COLUMNS,
    UNION_ALL,
    clean_numeric_expr,
    render_each,
)
from riskloom.sources.schemas import CREDIT_TABLES, SCHEMAS

COLUMNS = [
    (table, *field.split())
    for table in CREDIT_TABLES
    for field in SCHEMAS[table].split(",")
]
COLUMNS.append(("application_test", "target", "int"))

_DIRECT_HISTORY = {
    "bureau": "bureau_rows",
    "previous_application": "previous_rows",
    "pos_cash_balance": "pos_rows",
    "installments_payments": "payment_rows",
    "credit_card_balance": "card_rows",
}
_APPLICANTS = render_each(
    "SELECT '{0}' AS dataset, sk_id_curr FROM application_{0}", SIDES, UNION_ALL
)

KEY_PROFILES = UNION_ALL.join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (k IS NULL), 0)::BIGINT AS null_keys, count(k) AS distinct_keys,
        count(k) FILTER (n > 1) AS repeated_keys, first(k ORDER BY n DESC, k) FILTER (k IS NOT NULL) AS top_key,
        coalesce(max(n) FILTER (k IS NOT NULL), 0) AS top_key_rows, repeated_keys = 0 AS is_unique
    FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY 1)"""
    for table, key, _ in COLUMNS
    if key in ("sk_id_curr", "sk_id_bureau")
)

_ROW_COUNTS = ", ".join(
    f"nullif((SELECT count(*) FROM {table} WHERE sk_id_curr = applicant.sk_id_curr), 0) AS {name}"
    for table, name in {
        **_DIRECT_HISTORY,
        "bureau JOIN bureau_balance USING (sk_id_bureau)": "balance_rows",
    }.items()
)
HISTORY_COVERAGE = f"""
SELECT *, {render_each("({0} IS NOT NULL)::INT", _DIRECT_HISTORY.values(), " + ")} AS blocks
FROM (SELECT *, {_ROW_COUNTS} FROM ({_APPLICANTS}) applicant)"""

ORPHAN_KEYS = UNION_ALL.join(
    f"""
    SELECT '{table}' AS table_name, {key} AS orphan_key, count(*) AS row_count
    FROM {table} ANTI JOIN {parent_table} USING ({key}) GROUP BY 2"""
    for table, parent_table, key in (
        *((table, f"({_APPLICANTS})", "sk_id_curr") for table in _DIRECT_HISTORY),
        ("bureau_balance", "bureau", "sk_id_bureau"),
    )
)

MISSING_VALUE_PROFILE = UNION_ALL.join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({name} IS NULL OR {f"isnan({name})" if dtype == "double" else "false"}) AS missing_cells,
        count(*) FILTER ({f"isinf({name})" if dtype == "double" else "false"}) AS infinite_cells,
        count(*) FILTER ({f"{name} = 365243" if name.startswith("days_") else "false"}) AS sentinel_cells,
        missing_cells = row_count AS is_empty
    FROM {table}""" for table, name, dtype in COLUMNS)

DISTINCT_COUNTS = UNION_ALL.join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name,
        count({name}) AS value_count, count(DISTINCT {name}) AS distinct_count
    FROM {table} WHERE {f"NOT isnan({name})" if dtype == "double" else "true"}"""
    for table, name, dtype in COLUMNS
)


def summary_statistics_query(expr, source):
    """Build a single-row subquery with the count, mean, median and mode of the finite values of ``expr``."""
    return f"""(
    WITH usable AS (SELECT ({expr})::DOUBLE AS value FROM {source} WHERE isfinite(({expr})::DOUBLE))
    SELECT count(*) AS value_count, avg(value) AS mean_value, median(value) AS median_value,
        (SELECT value FROM usable GROUP BY 1 ORDER BY count(*) DESC, value LIMIT 1) AS mode_value
    FROM usable)"""


COLUMN_STATISTICS = UNION_ALL.join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, * FROM "
    + summary_statistics_query(
        f"nullif({name}, 365243)" if name.startswith("days_") else name, table
    )
    for table, name, dtype in COLUMNS
    if dtype != "string" and name != "target" and not name.startswith("sk_id_")
)


def _union_train_test(expr):
    return UNION_ALL.join(
        f"SELECT '{split}' AS side, {expr} AS value FROM application_{split}"
        for split in SIDES
    )


_CDF_TEMPLATE = """
    count(*) FILTER (side = '{0}') OVER (ORDER BY value) / nullif(count(*) FILTER (side = '{0}') OVER (), 0)"""
NUMERIC_DRIFT = UNION_ALL.join(f"""(
    WITH cells AS ({_union_train_test(f"if(isfinite({clean_numeric_expr(name)}), {clean_numeric_expr(name)}, NULL)")})
    SELECT '{name}' AS column_name,
        {render_each("avg((value IS NULL)::INT) FILTER (side = '{0}') AS {0}_missing_share", SIDES)},
        {render_each("avg(value) FILTER (side = '{0}') AS {0}_mean", SIDES)},
        {render_each("median(value) FILTER (side = '{0}') AS {0}_median", SIDES)},
        (SELECT max(abs(gap)) FROM (
            SELECT {render_each(_CDF_TEMPLATE, SIDES, " - ")} AS gap FROM cells WHERE value IS NOT NULL)) AS max_cdf_gap
    FROM cells)""" for name in NUMERIC_COLUMNS)

CATEGORY_DRIFT = UNION_ALL.join(
    f"""
    SELECT '{name}' AS column_name, value AS category, {render_each("count(*) FILTER (side = '{0}') AS {0}_rows", SIDES)},
        {render_each("{0}_rows / sum({0}_rows) OVER () AS {0}_share", SIDES)},
        if(count(DISTINCT side) = 2, 'both', min(side)) AS seen_in
    FROM ({_union_train_test(f"coalesce({name}, 'nan')")}) GROUP BY value"""
    for name in TEXT_COLUMNS["application_train"]
)

"""DuckDB SQL for the feature matrix and the summary statistics of the saved datasets."""

from riskloom.queries import history_sql
from riskloom.queries.applications_sql import (
    UNION_ALL,
    application_features,
    application_indicators,
)

_WIDE_BLOCKS = (
    history_sql.BUREAU_FEATURES,
    history_sql.PREVIOUS_APPLICATION_FEATURES,
    history_sql.POS_CASH_FEATURES,
    history_sql.INSTALLMENT_FEATURES,
    history_sql.CREDIT_CARD_FEATURES,
)
_LONG_BLOCKS = (
    history_sql.CATEGORY_SHARES,
    history_sql.BALANCE_STATUS_SHARES,
    history_sql.CARD_STATUS_FEATURES,
)


def long_form(wide):
    """Build SQL that unpivots a wide query to one row per applicant and feature, including nulls."""
    return f"""
    SELECT sk_id_curr, upper(feature) AS feature, value
    FROM (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE FROM ({wide}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))"""


_HISTORY = UNION_ALL.join(
    [
        *map(long_form, _WIDE_BLOCKS),
        *(f"SELECT * FROM ({block})" for block in _LONG_BLOCKS),
    ]
)


def _feature_cells_query(split):
    """Build SQL for the long-format feature matrix of the train or test split, including missing values."""
    return f"""
    WITH spine AS MATERIALIZED ({application_features(split)}),
    history AS MATERIALIZED ({_HISTORY}),
    attached AS MATERIALIZED (
        SELECT sk_id_curr, feature, value,
            regexp_matches(feature, '(?s)^CC_NAME_CONTRACT_STATUS_.*_(MIN|MAX)$')
                AND bool_or(value IS NULL) OVER (PARTITION BY feature) AS is_gapped_flag,
            CASE value WHEN 0 THEN 'False' WHEN 1 THEN 'True' ELSE 'nan' END AS state
        FROM (SELECT sk_id_curr, unnest((SELECT list(DISTINCT feature) FROM history)) AS feature FROM spine)
        LEFT JOIN history USING (sk_id_curr, feature))
    {long_form("SELECT COLUMNS(lambda c: c NOT IN ('row_index', 'target')) FROM spine")}
    UNION ALL SELECT * FROM ({application_indicators(split)})
    UNION ALL SELECT sk_id_curr, feature, value FROM attached WHERE NOT is_gapped_flag
    UNION ALL SELECT sk_id_curr, feature || '_' || seen, (state = seen)::DOUBLE
        FROM attached
        JOIN (SELECT DISTINCT feature, state AS seen FROM attached WHERE is_gapped_flag) USING (feature)"""


def _stored_names_query(features_query, first_position):
    """Build SQL for the stored column names and positions. Assumes suffixed names do not collide with existing ones."""
    return f"""
    SELECT *, (row_number() OVER (ORDER BY column_name) + {first_position - 1})::INT AS column_position
    FROM (
        SELECT * EXCLUDE (plain), plain || coalesce('_' || nullif(
            row_number() OVER (PARTITION BY lower(plain) ORDER BY length(feature), feature), 1), '') AS column_name
        FROM (SELECT *, replace(translate(feature, ',:-/ ()+"', '_____'), '__', '_') AS plain FROM ({features_query})))"""


FEATURE_CELLS = f"SELECT sk_id_curr, feature, value FROM ({_feature_cells_query('train')}) WHERE value IS NOT NULL"

STORED_NAMES = f"""
SELECT feature AS raw_name, column_name, column_position
FROM ({_stored_names_query(f"SELECT DISTINCT feature FROM ({_feature_cells_query('train')})", 3)})
UNION ALL VALUES ('SK_ID_CURR', 'SK_ID_CURR', 0), ('index', 'index', 1), ('TARGET', 'TARGET', 2)"""

_IMPUTED_VALUE = "if(isfinite(value), value, fill_value)"
_DESCRIPTION_COLUMNS = f"""
    column_name, column_position, count(*) AS row_count,
    count(*) FILTER (isfinite(value) IS NOT TRUE) AS filled_cells, fill_value,
    min({_IMPUTED_VALUE}) AS min_value, max({_IMPUTED_VALUE}) AS max_value, avg({_IMPUTED_VALUE}) AS mean_value"""
_MEDIANS = "SELECT feature, median(value) AS fill_value FROM train WHERE isfinite(value) GROUP BY 1"

FULL_DATASET_DESCRIPTION = f"""
WITH train AS MATERIALIZED ({_feature_cells_query("train")})
SELECT {_DESCRIPTION_COLUMNS}, avg({_IMPUTED_VALUE}) FILTER (target = 1) AS mean_positive
FROM train JOIN ({_stored_names_query(_MEDIANS, 3)}) USING (feature) JOIN application_train USING (sk_id_curr)
GROUP BY ALL"""

_HEAD_ROWS_CTES = ", ".join(
    f"""{table} AS MATERIALIZED (
        SELECT * FROM (SELECT CASE WHEN typeof(COLUMNS(*)) != 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
            THEN COLUMNS(*) END AS '\\0' FROM main.{table})
        ORDER BY ALL NULLS LAST LIMIT 10000)"""
    for table in (
        "application_train",
        "bureau",
        "bureau_balance",
        "previous_application",
        "pos_cash_balance",
        "installments_payments",
        "credit_card_balance",
    )
)
DEBUG_DATASET_DESCRIPTION = (
    f"WITH {_HEAD_ROWS_CTES} SELECT * FROM ({FULL_DATASET_DESCRIPTION})"
)

DRIFT_DATASET_DESCRIPTIONS = f"""
WITH train AS MATERIALIZED ({_feature_cells_query("train")}), test AS MATERIALIZED ({_feature_cells_query("test")})
SELECT dataset, {_DESCRIPTION_COLUMNS}
FROM (SELECT 'full_train_df' AS dataset, * FROM train UNION ALL SELECT 'full_test_df', * FROM test)
JOIN ({_stored_names_query(_MEDIANS + " HAVING feature IN (SELECT feature FROM test)", 2)}) USING (feature)
GROUP BY ALL"""

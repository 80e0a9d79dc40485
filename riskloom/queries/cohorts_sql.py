"""DuckDB reference SQL for the cohort row counts."""

from riskloom.queries.applications_sql import UNION_ALL
from riskloom.sources.schemas import CREDIT_TABLES

_REFUSED_APPLICANT_KEYS = (
    "SELECT sk_id_curr FROM previous_application WHERE name_contract_status = 'Refused'"
)
_KEY_FILTERS = dict.fromkeys(CREDIT_TABLES, ("sk_id_curr", _REFUSED_APPLICANT_KEYS))
_KEY_FILTERS["bureau_balance"] = (
    "sk_id_bureau",
    f"SELECT sk_id_bureau FROM bureau WHERE sk_id_curr IN ({_REFUSED_APPLICANT_KEYS})",
)

ROWS_OF_REFUSED_APPLICANTS = UNION_ALL.join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count
    FROM {table} WHERE {key} IN ({key_subquery}) GROUP BY 2"""
    for table, (key, key_subquery) in _KEY_FILTERS.items()
)

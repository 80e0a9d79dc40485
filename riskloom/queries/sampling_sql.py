"""DuckDB reference SQL for the sampling queries that involve no randomness."""

from riskloom.queries.applications_sql import (
    NUMERIC_COLUMNS,
    clean_numeric_expr,
    render_each,
)
from riskloom.queries.imputation_sql import train_statistic_query

FOLDS = """
WITH lined_up AS (
    SELECT sk_id_curr, target, row_number() OVER (PARTITION BY target ORDER BY sk_id_curr) AS place,
        ((row_number() OVER (ORDER BY class_start, sk_id_curr) - 1) % 5)::INT AS dealt
    FROM (SELECT *, min(sk_id_curr) OVER (PARTITION BY target) AS class_start FROM application_train)
), seats AS (
    SELECT target, dealt AS fold, row_number() OVER (PARTITION BY target ORDER BY dealt) AS place FROM lined_up
)
SELECT sk_id_curr, target, fold FROM lined_up JOIN seats USING (target, place)"""

CLASS_WEIGHTS = """
SELECT sk_id_curr, target,
    count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS weight
FROM application_train"""

_FILLED_COLUMNS = ", ".join(
    f"if(isfinite({clean_numeric_expr(name)}), {clean_numeric_expr(name)}, coalesce({train_statistic_query('median', clean_numeric_expr(name))}, 0)) AS {name}"
    for name in NUMERIC_COLUMNS
)
FILLED_FEATURES = f"SELECT sk_id_curr, target, {_FILLED_COLUMNS} FROM application_train"

# Brute-force search, only suitable for validating results on small tables.
NEAREST_MINORITY_ROWS = f"""
WITH minority AS MATERIALIZED (
    SELECT * FROM ({FILLED_FEATURES})
    WHERE target = (SELECT target FROM application_train GROUP BY 1 ORDER BY count(*), target DESC LIMIT 1)
), pairs AS (
    SELECT a.sk_id_curr, b.sk_id_curr AS neighbour_id,
        sqrt({render_each("(a.{0} - b.{0}) * (a.{0} - b.{0})", NUMERIC_COLUMNS, " + ")}) AS distance
    FROM minority a JOIN minority b ON a.sk_id_curr != b.sk_id_curr
)
SELECT sk_id_curr, (row_number() OVER (PARTITION BY sk_id_curr ORDER BY distance, neighbour_id))::INT AS neighbour_rank,
    neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 5"""

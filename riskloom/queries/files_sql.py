"""DuckDB SQL equivalents of the CSV queries."""

from riskloom.queries.applications_sql import (
    TEXT_COLUMNS,
    render_each,
    ieee_divide,
    nan_to_null,
)
from riskloom.sources.csv_files import NULL_MARKERS
from riskloom.sources.schemas import APPLICATION_FILE_FIELDS

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

_RECORDS = f"""(
    SELECT line_id, file_name,
        list_transform(texts, lambda text: if(text IN ('', {render_each("'{0}'", NULL_MARKERS)}), NULL, text)) AS fields,
        CASE WHEN NOT regexp_full_match(line_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN 'quoting'
            WHEN len(texts) > 12 THEN 'extra_fields' END AS layout_problem
    FROM (
        SELECT *, list_transform(regexp_extract_all(',' || line_text, ',({_FIELD_PATTERN})', 1),
            lambda token: if(token LIKE '"%', replace(token[2:-2], '""', '"'), token)) AS texts
        FROM application_csv WHERE line_no != 0 AND line_text != ''))"""

_TYPED_FIELDS = ", ".join(
    f"if(problem IS NULL, try_cast(fields[{position}] AS {dtype}), NULL) AS {name}"
    for position, (name, dtype) in enumerate(APPLICATION_FILE_FIELDS.items(), start=1)
)
PARSED_APPLICATIONS = f"""
SELECT line_id, problem, {_TYPED_FIELDS}
FROM (
    SELECT *, coalesce(layout_problem, CASE
        WHEN NOT regexp_full_match(coalesce(fields[1], ''), '[0-9]{{1,18}}') THEN 'key'
        WHEN len(list_filter(fields[5:10], lambda field: NOT regexp_full_match(field, '{_DECIMAL_PATTERN}'))) > 0 THEN 'number'
    END) AS problem
    FROM {_RECORDS})"""

FIELD_TYPES = f"""
SELECT file_name, field_no::INT AS field_no,
    CASE WHEN bool_and(coalesce(regexp_full_match(field, '[+-]?[0-9]{{1,18}}'), false)) THEN 'bigint'
        WHEN bool_and(coalesce(regexp_full_match(field, '{_DECIMAL_PATTERN}'), true)) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) AS row_count, count(*) - count(field) AS null_count
FROM (
    SELECT file_name, field_no, fields[field_no] AS field
    FROM (SELECT *, unnest(range(1, 13)) AS field_no FROM {_RECORDS} WHERE layout_problem IS NULL))
GROUP BY 1, 2"""

_DOUBLE_COLUMNS = (
    "amt_annuity",
    "amt_application",
    "amt_credit",
    "amt_down_payment",
    "amt_goods_price",
    "rate_down_payment",
    "cnt_payment",
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)
EXPORTED_PREVIOUS_APPLICATIONS = f"""
SELECT * REPLACE (
        {render_each("nullif({0}, '') AS {0}", TEXT_COLUMNS["previous_application"])},
        {render_each(nan_to_null("{0}") + " AS {0}", _DOUBLE_COLUMNS)}),
    {ieee_divide("amt_application", "amt_credit")} AS app_credit_perc
FROM previous_application"""

"""DuckDB reference SQL for the application queries, and SQL fragments shared with other modules."""

NUMERIC_COLUMNS = (
    "cnt_children",
    "cnt_fam_members",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "days_birth",
    "days_employed",
    "days_id_publish",
    "days_last_phone_change",
    "own_car_age",
    "region_rating",
    "region_density",
    "cnt_bureau_enquiries",
    "living_area",
    "landline_years",
    "device_age_months",
    "ext_score_1",
    "ext_score_2",
    "ext_score_3",
)
FLAG_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty")
CATEGORY_COLUMNS = (
    "name_contract_type",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
    "occupation_type",
    "organization_type",
    "weekday_appr_process_start",
)
TEXT_COLUMNS = {
    "application_train": FLAG_COLUMNS + CATEGORY_COLUMNS,
    "application_test": FLAG_COLUMNS + CATEGORY_COLUMNS,
    "bureau": ("credit_active", "credit_currency", "credit_type"),
    "bureau_balance": ("month_status",),
    "previous_application": (
        "name_contract_type",
        "name_contract_status",
        "code_reject_reason",
        "name_goods_category",
        "channel_type",
        "product_combination",
    ),
    "pos_cash_balance": ("name_contract_status",),
    "credit_card_balance": ("name_contract_status",),
}
SIDES = ("train", "test")
ELIGIBLE_CONDITION = "code_gender IS DISTINCT FROM 'XNA'"
UNION_ALL = "\nUNION ALL "


def render_each(template, items, separator=", "):
    """Format the template with each item and join the results."""
    return separator.join(template.format(item) for item in items)


def nan_to_null(expr):
    """Return SQL that casts an expression to double and replaces NaN with null."""
    return f"CASE WHEN NOT isnan(({expr})::DOUBLE) THEN ({expr})::DOUBLE END"


def ieee_divide(numerator, denominator):
    """Return SQL for IEEE division, replacing a NaN result with null."""
    return nan_to_null(f"({numerator})::DOUBLE / ({denominator})::DOUBLE")


def clean_numeric_expr(column):
    """Return SQL that replaces NaN and the unknown-day sentinel with null in a numeric application column."""
    return nan_to_null(
        "nullif(days_employed, 365243)" if column == "days_employed" else column
    )


def _encoded_flags_query(split):
    code_exprs = render_each(
        f"""coalesce((SELECT code FROM (
                SELECT {{0}} AS level, row_number() OVER (ORDER BY min(sk_id_curr)) - 1 AS code
                FROM application_train WHERE {ELIGIBLE_CONDITION} AND {{0}} IS NOT NULL GROUP BY 1
            ) WHERE level = indexed.{{0}}), -1)::INT AS {{0}}""",
        FLAG_COLUMNS,
    )
    return f"""
    SELECT * REPLACE ({code_exprs})
    FROM (SELECT *, row_number() OVER (ORDER BY sk_id_curr) - 1 AS row_index FROM application_{split}) indexed
    WHERE indexed.{ELIGIBLE_CONDITION}"""


def application_features(split):
    """Build the feature query for the labelled (``train``) or new (``test``) applications."""
    return f"""
    SELECT sk_id_curr, row_index, {"target," if split == "train" else ""} {", ".join(FLAG_COLUMNS)},
        {", ".join(f"{clean_numeric_expr(column)} AS {column}" for column in NUMERIC_COLUMNS)},
        {ieee_divide(clean_numeric_expr("days_employed"), "days_birth")} AS days_employed_perc,
        {ieee_divide("amt_income_total", "amt_credit")} AS income_credit_perc,
        {ieee_divide("amt_income_total", "cnt_fam_members")} AS income_per_person,
        {ieee_divide("amt_annuity", "amt_income_total")} AS annuity_income_perc,
        {ieee_divide("amt_annuity", "amt_credit")} AS payment_rate
    FROM ({_encoded_flags_query(split)})"""


def application_indicators(split):
    """Build the one-hot encoding query for the labelled or new applications, using that split's own levels."""
    from_clause = f"FROM application_{split} WHERE {ELIGIBLE_CONDITION}"
    template = f"""
    SELECT sk_id_curr, upper('{{0}}') || '_' || level AS feature, ({{0}} IS NOT DISTINCT FROM level)::INT AS value
    FROM (SELECT *, unnest((SELECT list(DISTINCT {{0}}) {from_clause} AND {{0}} IS NOT NULL)) AS level {from_clause})"""
    return render_each(template, CATEGORY_COLUMNS, UNION_ALL)


APPLICATION_FEATURES = application_features("train")

APPLICATION_INDICATORS = application_indicators("train")

FLAG_CODES = UNION_ALL.join(
    f"SELECT '{split}' AS dataset, sk_id_curr, row_index, {', '.join(FLAG_COLUMNS)} FROM ({_encoded_flags_query(split)})"
    for split in SIDES
)


def _encoded_columns_query(split):
    from_clause = f"FROM application_{split} WHERE {ELIGIBLE_CONDITION}"
    numeric_columns = (
        (*NUMERIC_COLUMNS, "target") if split == "train" else NUMERIC_COLUMNS
    )
    subqueries = [
        *(
            f"SELECT upper('{name}'), count(*) FILTER (isfinite({clean_numeric_expr(name)})) = 0 {from_clause}"
            for name in numeric_columns
        ),
        *(f"SELECT upper('{name}'), false" for name in FLAG_COLUMNS),
        *(
            f"SELECT DISTINCT upper('{name}') || '_' || {name}, false {from_clause} AND {name} NOT NULL"
            for name in CATEGORY_COLUMNS
        ),
    ]
    return f"({UNION_ALL.join(subqueries)}) {split}(column_name, is_empty)"


SHARED_COLUMNS = f"""
SELECT column_name, train.is_empty IS NOT NULL AS in_train, test.is_empty IS NOT NULL AS in_test,
    train.is_empty IS TRUE AS empty_in_train, test.is_empty IS TRUE AS empty_in_test,
    in_train AND in_test AND NOT empty_in_train AS kept
FROM {_encoded_columns_query("train")} FULL JOIN {_encoded_columns_query("test")} USING (column_name)"""

CATEGORY_LEVELS = UNION_ALL.join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS category,
        (row_number() OVER (ORDER BY {column}) - 1)::INT AS category_position, count(*) AS row_count
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, columns in TEXT_COLUMNS.items()
    for column in columns
)

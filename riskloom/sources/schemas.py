"""Input table schemas. Only the columns declared here are read."""

KEY = "sk_id_curr"
LABEL = "target"
CREDIT_KEY = "sk_id_bureau"
LOAN_KEY = "sk_id_prev"

# Sentinel value that the source systems use for an unknown day offset.
UNKNOWN_DAY_SENTINEL = 365243

_APPLICATION_FIELDS = """
    name_contract_type string, code_gender string, flag_own_car string, flag_own_realty string,
    name_income_type string, name_education_type string, name_family_status string, name_housing_type string,
    occupation_type string, organization_type string, weekday_appr_process_start string,
    cnt_children bigint, cnt_fam_members double, amt_income_total double, amt_credit double, amt_annuity double,
    amt_goods_price double, days_birth bigint, days_employed bigint, days_id_publish bigint,
    days_last_phone_change double, own_car_age double, region_rating bigint, region_density double,
    cnt_bureau_enquiries double, living_area double, landline_years double, device_age_months double,
    ext_score_1 double, ext_score_2 double, ext_score_3 double"""

SCHEMAS = {
    "application_train": f"sk_id_curr bigint, target int, {_APPLICATION_FIELDS}",
    "application_test": f"sk_id_curr bigint, {_APPLICATION_FIELDS}",
    "bureau": """
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_currency string, credit_type string,
        days_credit bigint, days_credit_enddate double, days_credit_update bigint, credit_day_overdue bigint,
        cnt_credit_prolong bigint, amt_credit_max_overdue double, amt_credit_sum double, amt_credit_sum_debt double,
        amt_credit_sum_limit double, amt_credit_sum_overdue double, amt_annuity double""",
    "bureau_balance": "sk_id_bureau bigint, months_balance bigint, month_status string",
    "previous_application": """
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, name_contract_status string,
        code_reject_reason string, name_goods_category string, channel_type string, product_combination string,
        amt_annuity double, amt_application double, amt_credit double, amt_down_payment double,
        amt_goods_price double, rate_down_payment double, hour_appr_process_start bigint, days_decision bigint,
        cnt_payment double, days_first_drawing double, days_first_due double, days_last_due_1st_version double,
        days_last_due double, days_termination double""",
    "pos_cash_balance": """
        sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, cnt_instalment double,
        cnt_instalment_future double, name_contract_status string, sk_dpd bigint, sk_dpd_def bigint""",
    "installments_payments": """
        sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double, num_instalment_number bigint,
        days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double""",
    "credit_card_balance": """
        sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, amt_balance double,
        amt_credit_limit_actual bigint, amt_drawings_atm_current double, amt_drawings_current double,
        amt_payment_current double, cnt_drawings_current bigint, name_contract_status string,
        sk_dpd bigint, sk_dpd_def bigint""",
    "application_csv": "line_id bigint, file_name string, line_no bigint, line_text string",
    "credit_csv": "file_id bigint, table_name string, file_path string, content string",
}

# Columns that must be non-null in each table.
REQUIRED_COLUMNS = {
    "application_train": (KEY, LABEL),
    "application_test": (KEY,),
    "bureau": (CREDIT_KEY,),
    "bureau_balance": (),
    "previous_application": (LOAN_KEY,),
    "pos_cash_balance": (LOAN_KEY,),
    "installments_payments": (LOAN_KEY,),
    "credit_card_balance": (LOAN_KEY,),
}

APPLICATION_TABLES = {"train": "application_train", "test": "application_test"}
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
CREDIT_TABLES = (*APPLICATION_TABLES.values(), *HISTORY_TABLES)

# Schema of the raw first-time application files, in column order.
APPLICATION_FILE_FIELDS = {
    "sk_id_curr": "bigint",
    "code_gender": "string",
    "flag_own_car": "string",
    "flag_own_realty": "string",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "days_birth": "double",
    "days_employed": "double",
    "cnt_fam_members": "double",
    "occupation_type": "string",
    "organization_type": "string",
}

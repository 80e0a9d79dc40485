"""Queries that aggregate the applicants' credit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, lit

from riskloom.operators.aggregate import indicator_statistic_exprs, aggregate_by_key
from riskloom.operators.columns import union_all
from riskloom.operators.encode import MISSING_LEVEL, indicators, fit_levels
from riskloom.operators.joins import join_aggregates, require_unique_key
from riskloom.plans import history
from riskloom.sources.schemas import CREDIT_KEY, KEY, LABEL, LOAN_KEY
from riskloom.sources.tables import read_table, read_tables

SHARE_PREFIXES = {
    "bureau": "BURO",
    "previous_application": "PREV",
    "pos_cash_balance": "POS",
}


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 27 aggregates per applicant over all, active and closed bureau credits (those with other lenders)."""
    return history.bureau_features(
        *read_tables(spark, folder, ("bureau", "bureau_balance")).values()
    ).frame


def applicant_credit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Join each training applicant's label to their ``bureau_features``, which are null without bureau credits."""
    applicants = read_table(spark, folder, "application_train").select(KEY, LABEL)
    require_unique_key(applicants, KEY, "application_train")
    return join_aggregates(applicants, bureau_features(spark, folder), KEY)


def previous_application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 30 aggregates per applicant over all, approved and refused previous applications."""
    return history.previous_application_features(
        read_table(spark, folder, "previous_application")
    ).frame


def pos_cash_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the length, recency and days past due of each applicant's previous POS and cash loans."""
    return history.pos_cash_features(
        read_table(spark, folder, "pos_cash_balance")
    ).frame


def installment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the completeness and timeliness of each applicant's previous installment payments."""
    return history.installment_features(
        read_table(spark, folder, "installments_payments")
    ).frame


def credit_card_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five aggregates per applicant for each numeric column of the monthly card balances."""
    return history.credit_card_features(
        read_table(spark, folder, "credit_card_balance")
    ).frame


def history_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each applicant's bureau credits, previous applications and loan months in each category."""
    tables = read_tables(spark, folder, SHARE_PREFIXES)
    levels = fit_levels(tables)
    return union_all(
        aggregate_by_key(
            tables[name],
            KEY,
            indicator_statistic_exprs(prefix, indicators(levels[name], MISSING_LEVEL)),
        ).long(KEY)
        for name, prefix in SHARE_PREFIXES.items()
    )


def balance_status_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each applicant's share of monthly balance records per status, weighting reported credits equally."""
    tables = read_tables(spark, folder, ["bureau_balance"])
    levels = fit_levels(tables)["bureau_balance"]
    shares = history.compute_balance_status_shares(
        read_table(spark, folder, "bureau"), tables["bureau_balance"], levels
    )
    return shares.long(KEY, keep_missing=True)


def card_status_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five aggregates per applicant for each card status indicator."""
    card_balances = read_table(spark, folder, "credit_card_balance")
    agg_exprs = history.card_status_aggs(fit_levels({"cards": card_balances})["cards"])
    return aggregate_by_key(card_balances, KEY, agg_exprs).long(KEY, keep_missing=True)


def previous_application_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Return previous applications' day columns with sentinels set to null, and the requested-to-offered ratio."""
    cleaned_df = history.clean_previous_applications(
        read_table(spark, folder, "previous_application")
    )
    return cleaned_df.select(
        LOAN_KEY, KEY, *history.LOAN_DAY_COLUMNS, "app_credit_perc"
    )


def payment_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction paid, shortfall, days past due and days before due for each payment."""
    payments = history.with_payment_metrics(
        read_table(spark, folder, "installments_payments")
    )
    return payments.select(
        LOAN_KEY,
        KEY,
        "num_instalment_number",
        "payment_perc",
        "payment_diff",
        "dpd",
        "dbd",
    )


def credit_balance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bureau credit with the month range and count of its balance records."""
    balance_stats = (
        read_table(spark, folder, "bureau_balance")
        .groupBy(CREDIT_KEY)
        .agg(
            F.min("months_balance").alias("months_balance_min"),
            F.max("months_balance").alias("months_balance_max"),
            count("*").alias("months_balance_size"),
            count_distinct("months_balance").alias("distinct_months"),
        )
    )
    bureau_credits = read_table(spark, folder, "bureau").select(
        CREDIT_KEY, KEY, "credit_active"
    )
    return join_aggregates(bureau_credits, balance_stats, CREDIT_KEY)


def loan_payment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate days past due by applicant and contract type, weighting loans equally regardless of length."""
    loan_stats = (
        history.with_payment_metrics(read_table(spark, folder, "installments_payments"))
        .groupBy(LOAN_KEY)
        .agg(
            count("*").alias("payments"),
            F.max("dpd").alias("dpd_max"),
            avg("dpd").alias("dpd_mean"),
        )
    )
    loans = read_table(spark, folder, "previous_application").where(
        col(KEY).isNotNull()
    )
    return (
        join_aggregates(loans, loan_stats, LOAN_KEY)
        .groupBy(
            KEY,
            coalesce("name_contract_type", lit(MISSING_LEVEL)).alias("contract_type"),
        )
        .agg(
            count("*").alias("loans"),
            count("payments").alias("paid_loans"),
            F.sum("payments").alias("payment_rows"),
            F.max("dpd_max").alias("dpd_max"),
            avg("dpd_mean").alias("dpd_mean_mean"),
        )
    )

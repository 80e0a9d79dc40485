"""Five feature blocks that aggregate credit history to one row per applicant.

Each block aggregates its table in a single pass, using conditional aggregates for segments and category shares.
``levels`` lists the category levels to encode; if it is omitted, the block has numeric features only. With
``nan_as_category``, missing values are a separate level. Otherwise they count only in the denominators.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions import scalar
from riskloom.operators.aggregate import (
    SUMMARY_STATISTICS,
    AggregationSpec,
    cast_to_doubles,
    distinct_count,
    repartition_for_aggregation,
    indicator_statistic_exprs,
    means_from_sums,
    rollup_exprs,
    row_count,
    spec_for_all_columns,
    statistic_exprs,
    aggregate_by_key,
)
from riskloom.operators.codebook import Codebook
from riskloom.operators.columns import booleans_to_integers, with_expressions
from riskloom.operators.encode import MISSING_LEVEL, Levels, indicators
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.joins import join_aggregates
from riskloom.operators.rows import has_level
from riskloom.sources.schemas import CREDIT_KEY, KEY, LOAN_KEY, UNKNOWN_DAY_SENTINEL

# The payment plan that an instalment belongs to.
PLAN_VERSION = "num_instalment_version"

# Aggregations to compute per column, for each block.
BALANCE_SPEC = {"months_balance": ("min", "max", "size")}
BUREAU_SPEC = {
    "days_credit": ("min", "max", "mean", "var"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("max", "mean"),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}
PREVIOUS_SPEC = {
    "amt_annuity": ("min", "max", "mean"),
    "amt_application": ("min", "max", "mean"),
    "amt_credit": ("min", "max", "mean"),
    "app_credit_perc": ("min", "max", "mean", "var"),
    "amt_down_payment": ("min", "max", "mean"),
    "amt_goods_price": ("min", "max", "mean"),
    "hour_appr_process_start": ("min", "max", "mean"),
    "rate_down_payment": ("min", "max", "mean"),
    "days_decision": ("min", "max", "mean"),
    "cnt_payment": ("mean", "sum"),
}
POS_SPEC = {
    "months_balance": ("max", "mean", "size"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
}
INSTALLMENT_SPEC = {
    PLAN_VERSION: ("nunique",),
    "dpd": ("max", "mean", "sum"),
    "dbd": ("max", "mean", "sum"),
    "payment_perc": ("max", "mean", "sum", "var"),
    "payment_diff": ("max", "mean", "sum", "var"),
    "amt_instalment": ("max", "mean", "sum"),
    "amt_payment": ("min", "max", "mean", "sum"),
    "days_entry_payment": ("max", "mean", "sum"),
}

# Statuses that are also aggregated as separate segments, keyed by feature prefix.
BUREAU_SEGMENTS = {"ACTIVE": "Active", "CLOSED": "Closed"}
PREVIOUS_SEGMENTS = {"APPROVED": "Approved", "REFUSED": "Refused"}

# Day columns of previous applications that may contain the unknown-day sentinel.
LOAN_DAY_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)


def _category_share_aggs(
    prefix: str,
    levels: Levels | None,
    nan_as_category: bool = True,
    among: str | None = None,
) -> dict[str, str]:
    conditions = indicators(levels or {}, MISSING_LEVEL if nan_as_category else None)
    return indicator_statistic_exprs(prefix, conditions, among=among)


def _segment_aggs(
    spec: AggregationSpec, column: str, segments: Mapping[str, str]
) -> dict[str, str]:
    aggs = {}
    for prefix, level in segments.items():
        aggs |= statistic_exprs(prefix, spec, where=has_level(column, level))
    return aggs


def compute_balance_status_shares(
    bureau: DataFrame, balance: DataFrame, balance_levels: Levels
) -> FeatureTable:
    """Compute the share of monthly balances in each status, averaged over the applicant's credits that have balances."""
    shares = aggregate_by_key(
        balance, CREDIT_KEY, _category_share_aggs("", balance_levels)
    )
    return aggregate_by_key(
        join_aggregates(bureau, shares.frame, CREDIT_KEY),
        KEY,
        rollup_exprs("BURO", shares.features),
    )


def bureau_features(
    bureau: DataFrame,
    balance: DataFrame,
    levels: Levels | None = None,
    balance_levels: Levels | None = None,
    nan_as_category: bool = True,
    rescan_keys: bool = False,
) -> FeatureTable:
    """Aggregate all, active and closed credits with other lenders. Monthly balances are rolled up per credit first.

    With ``rescan_keys``, the balance aggregates are joined to a second scan of the credits' keys and status, then
    unioned with the credits as separate rows. The other credit columns are then shuffled once instead of twice.
    """
    monthly_shares = _category_share_aggs("", balance_levels, nan_as_category)
    balance_stats = aggregate_by_key(
        cast_to_doubles(balance, BALANCE_SPEC),
        CREDIT_KEY,
        statistic_exprs("", BALANCE_SPEC) | monthly_shares,
    )
    codebook = Codebook(levels, also=BUREAU_SEGMENTS.values())
    credits = codebook.encode(bureau)
    if rescan_keys:
        credit_keys = credits.select(CREDIT_KEY, KEY, "credit_active")
        balance_rows = join_aggregates(
            credit_keys, balance_stats.frame, CREDIT_KEY
        ).dropna(subset=[KEY, "months_balance_size"])
        combined_df = credits.unionByName(balance_rows, allowMissingColumns=True)
        is_credit_row = "months_balance_size IS NULL"
    else:
        combined_df = join_aggregates(credits, balance_stats.frame, CREDIT_KEY)
        is_credit_row = None
    aggs = (
        statistic_exprs("BURO", BUREAU_SPEC)
        | _category_share_aggs("BURO", levels, nan_as_category, among=is_credit_row)
        | rollup_exprs("BURO", monthly_shares)
        | _segment_aggs(BUREAU_SPEC, "credit_active", BUREAU_SEGMENTS)
    )
    return aggregate_by_key(
        cast_to_doubles(
            codebook.decode(repartition_for_aggregation(combined_df, KEY, bureau)),
            BUREAU_SPEC,
        ),
        KEY,
        aggs,
    )


def clean_previous_applications(previous: DataFrame) -> DataFrame:
    """Replace unknown-day sentinels with null and add ``app_credit_perc``, the ratio of requested to offered amount."""
    day_exprs = {
        column: scalar.to_double_or_null(
            scalar.sentinel_to_null(column, UNKNOWN_DAY_SENTINEL)
        )
        for column in LOAN_DAY_COLUMNS
    }
    return with_expressions(
        previous,
        {**day_exprs, "app_credit_perc": scalar.ratio("amt_application", "amt_credit")},
    )


def previous_application_features(
    previous: DataFrame, levels: Levels | None = None, nan_as_category: bool = True
) -> FeatureTable:
    """Aggregate all, approved and refused previous applications to this lender."""
    aggs = (
        statistic_exprs("PREV", PREVIOUS_SPEC)
        | _category_share_aggs("PREV", levels, nan_as_category)
        | _segment_aggs(PREVIOUS_SPEC, "name_contract_status", PREVIOUS_SEGMENTS)
    )
    codebook = Codebook(levels, also=PREVIOUS_SEGMENTS.values())
    partitioned_df = codebook.decode(
        repartition_for_aggregation(codebook.encode(previous), KEY)
    )
    return aggregate_by_key(
        cast_to_doubles(clean_previous_applications(partitioned_df), PREVIOUS_SPEC),
        KEY,
        aggs,
    )


def pos_cash_features(
    balances: DataFrame, levels: Levels | None = None, nan_as_category: bool = True
) -> FeatureTable:
    """Aggregate the monthly balances of previous point-of-sale and cash loans."""
    aggs = (
        statistic_exprs("POS", POS_SPEC)
        | _category_share_aggs("POS", levels, nan_as_category)
        | row_count("POS")
    )
    return aggregate_by_key(cast_to_doubles(balances, POS_SPEC), KEY, aggs)


def with_payment_metrics(payments: DataFrame) -> DataFrame:
    """Add each payment's fraction paid, shortfall, days past due (``dpd``) and days before due (``dbd``)."""
    return with_expressions(
        payments,
        {
            "payment_perc": scalar.ratio("amt_payment", "amt_instalment"),
            "payment_diff": scalar.difference("amt_instalment", "amt_payment"),
            "dpd": scalar.positive_part(
                scalar.difference("days_entry_payment", "days_instalment")
            ),
            "dbd": scalar.positive_part(
                scalar.difference("days_instalment", "days_entry_payment")
            ),
        },
    )


def installment_features(
    payments: DataFrame,
    levels: Levels | None = None,
    nan_as_category: bool = True,
    versions: Sequence[float] | None = None,
) -> FeatureTable:
    """Aggregate instalment payment amounts and timeliness. Passing all plan ``versions`` avoids a shuffle."""
    aggs = (
        statistic_exprs("INSTAL", INSTALLMENT_SPEC)
        | _category_share_aggs("INSTAL", levels, nan_as_category)
        | row_count("INSTAL")
    )
    aggs |= means_from_sums("INSTAL", INSTALLMENT_SPEC)
    if versions is not None:
        aggs |= distinct_count("INSTAL", PLAN_VERSION, versions)
    return aggregate_by_key(
        cast_to_doubles(with_payment_metrics(payments), INSTALLMENT_SPEC), KEY, aggs
    )


def card_status_aggs(
    levels: Levels,
    statistics: tuple[str, ...] = SUMMARY_STATISTICS,
    nan_as_category: bool = True,
) -> dict[str, str]:
    """Build aggregate expressions for each card category indicator, merging levels that differ only in case."""
    conditions_by_name = defaultdict(list)
    for name, condition in indicators(
        levels, MISSING_LEVEL if nan_as_category else None
    ).items():
        conditions_by_name[name.upper()].append(condition)
    return indicator_statistic_exprs(
        "CC",
        {
            name: " OR ".join(conditions)
            for name, conditions in conditions_by_name.items()
        },
        statistics,
    )


def credit_card_features(
    cards: DataFrame, levels: Levels | None = None, nan_as_category: bool = True
) -> FeatureTable:
    """Compute five summary statistics for every non-ID column of the monthly card balances."""
    cards = booleans_to_integers(cards)
    spec = spec_for_all_columns(cards, exclude=(KEY, LOAN_KEY))
    status_aggs = card_status_aggs(levels or {}, nan_as_category=nan_as_category)
    aggs = (
        statistic_exprs("CC", spec)
        | means_from_sums("CC", spec)
        | status_aggs
        | row_count("CC")
    )
    return aggregate_by_key(cast_to_doubles(cards, spec), KEY, aggs)

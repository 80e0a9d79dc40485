"""DuckDB reference SQL for the final state of the streaming feature jobs."""

from riskloom.queries.history_sql import (
    PAYMENTS_WITH_METRICS,
    aggregate_by_applicant,
    render_aggregates,
)

LIVE_PAYMENT_FEATURES = aggregate_by_applicant(
    "count(*) AS instal_count, "
    + render_aggregates(
        "instal",
        dpd="max mean sum",
        dbd="max mean sum",
        payment_diff="max mean sum var",
        amt_payment="min max mean sum",
        days_entry_payment="max",
    ),
    PAYMENTS_WITH_METRICS,
)

REPORT_ROLLUP = """
SELECT sk_id_curr, count(DISTINCT sk_id_bureau) AS reported_credits,
    min(months_balance) AS months_balance_min, max(months_balance) AS months_balance_max,
    count(*) AS months_balance_size_sum, count(*) / reported_credits AS months_balance_size_mean
FROM bureau_balance JOIN bureau USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL GROUP BY 1"""

"""DuckDB SQL equivalents of the evaluation queries."""

from riskloom.queries.applications_sql import (
    TEXT_COLUMNS,
    UNION_ALL,
    render_each,
    nan_to_null,
)
from riskloom.queries.datasets_sql import long_form
from riskloom.queries.history_sql import INSTALLMENT_FEATURES, POS_CASH_FEATURES
from riskloom.queries.sampling_sql import FOLDS

_SCORERS = ("ext_score_1", "ext_score_2", "ext_score_3")
_SCORER = "SELECT '{0}' AS scorer, sk_id_curr, {0} AS score, target FROM application_train WHERE NOT isnan({0})"
_SCORES = f"({render_each(_SCORER, _SCORERS, UNION_ALL)})"

_CONFUSION_COUNTS = """
    count(*) FILTER (score >= {0} AND target = 1) AS tp, count(*) FILTER (score >= {0} AND target = 0) AS fp,
    count(*) FILTER (score < {0} AND target = 1) AS fn, count(*) FILTER (score < {0} AND target = 0) AS tn"""
_FBETA = "coalesce(11 * tp / nullif(11 * tp + 10 * fn + fp, 0), 0)"
_PRECISION_RECALL = "coalesce(tp / nullif(tp + fp, 0), 1) AS precision, coalesce(tp / nullif(tp + fn, 0), 1) AS recall"
_ACCURACY = "(tp + tn) / (tp + fp + fn + tn) AS accuracy"
_THRESHOLD = (
    "threshold_no::INT AS threshold_no, threshold_no * (1::DOUBLE / 99) AS threshold"
)


def _auc_query(source, group_by):
    """Build SQL for AUC using the rank-sum formula. Null scores are ignored, but their groups are still returned."""
    return f"""(
    SELECT {group_by}, count(score) FILTER (target = 1) AS positives, count(score) FILTER (target = 0) AS negatives,
        (sum(midrank) FILTER (target = 1 AND score IS NOT NULL) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score NULLS LAST)
            + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS midrank
        FROM {source})
    GROUP BY {group_by})"""


DECISIONS = f"""
SELECT *, (score >= 0.5)::INT AS prediction,
    ['TN', 'FN', 'FP', 'TP'][2 * prediction + target + 1] AS outcome,
    [0, 10, 1, 0][2 * prediction + target + 1] AS cost
FROM {_SCORES}"""

METRICS_AT_ONE_HALF = f"""
SELECT *, fp + 10 * fn AS cost, {_PRECISION_RECALL}, {_FBETA} AS fbeta_score, {_ACCURACY}
FROM (SELECT scorer, {_CONFUSION_COUNTS.format(0.5)} FROM {_SCORES} GROUP BY 1)"""

AUC_BY_SCORER = f"SELECT * FROM {_auc_query(_SCORES, 'scorer')}"

COUNTS_BY_THRESHOLD = f"""
SELECT *, fp + 10 * fn AS cost FROM (
    SELECT scorer, threshold_no, threshold, {_CONFUSION_COUNTS.format("threshold")}
    FROM (SELECT scorer, score, target, {_THRESHOLD} FROM (SELECT *, unnest(range(100)) AS threshold_no FROM {_SCORES}))
    GROUP BY ALL)"""

THRESHOLD_CURVES = f"""
SELECT scorer, threshold_no, threshold, {_FBETA} AS fbeta_score, {_PRECISION_RECALL},
    coalesce(cost / nullif(max(cost) OVER (PARTITION BY scorer), 0), 0) AS cost, {_ACCURACY}
FROM ({COUNTS_BY_THRESHOLD})"""

BEST_THRESHOLDS = f"""
SELECT * FROM ({THRESHOLD_CURVES})
QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY fbeta_score DESC, threshold_no) = 1"""

HELD_OUT_THRESHOLD_COSTS = f"""
WITH trials AS (
    SELECT held_out, fold, {nan_to_null("ext_score_2")} AS score, target, {_THRESHOLD}
    FROM (SELECT *, unnest(range(100)) AS threshold_no FROM (
        SELECT *, unnest(range(5))::INT AS held_out FROM application_train JOIN ({FOLDS}) USING (sk_id_curr, target)))
), chosen AS (
    SELECT held_out, threshold_no, threshold, {_FBETA} AS fbeta_chosen
    FROM (SELECT held_out, threshold_no, threshold, {_CONFUSION_COUNTS.format("threshold AND fold != held_out")}
        FROM trials GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY held_out ORDER BY fbeta_chosen DESC, threshold_no) = 1
)
SELECT held_out AS fold, threshold_no, threshold, fbeta_chosen,
    {_CONFUSION_COUNTS.format("threshold AND trials.fold = held_out")}, fp + 10 * fn AS cost
FROM chosen JOIN trials USING (held_out, threshold_no, threshold) GROUP BY 1, 2, 3, 4"""

FOLD_AUC_SUMMARY = f"""
SELECT scorer, count(auc)::INT AS folds_used, avg(auc) AS mean_auc, min(auc) AS min_auc, max(auc) AS max_auc,
    mean_auc IS NOT NULL AND row_number() OVER (ORDER BY mean_auc DESC NULLS LAST, scorer) = 1 AS is_best
FROM (SELECT unnest({list(_SCORERS)}) AS scorer)
LEFT JOIN {_auc_query(f"{_SCORES} JOIN ({FOLDS}) USING (sk_id_curr, target)", "scorer, fold")} USING (scorer)
GROUP BY 1"""

_SEGMENT = """
    SELECT '{0}' AS column_name, coalesce({0}, 'nan') AS category, ext_score_2 AS score, target
    FROM application_train WHERE NOT isnan(ext_score_2)"""
METRICS_BY_SEGMENT = f"""
WITH segments AS ({render_each(_SEGMENT, TEXT_COLUMNS["application_train"], UNION_ALL)})
SELECT column_name, category, positives + negatives AS row_count, positives, auc, fp, fn, fp + 10 * fn AS cost
FROM {_auc_query("segments", "column_name, category")}
JOIN (SELECT column_name, category, {_CONFUSION_COUNTS.format(0.5)} FROM segments GROUP BY ALL)
    USING (column_name, category)"""

_LOAN_FEATURES = f"""
    SELECT * FROM (SELECT sk_id_curr FROM application_train)
    LEFT JOIN ({POS_CASH_FEATURES}) USING (sk_id_curr) LEFT JOIN ({INSTALLMENT_FEATURES}) USING (sk_id_curr)"""
FEATURES_BY_STRENGTH = f"""
WITH scores AS (
    SELECT lower(feature) AS feature, if(isfinite(value), round(value, 6), NULL) AS score, target
    FROM ({long_form(_LOAN_FEATURES)}) JOIN application_train USING (sk_id_curr))
SELECT *, greatest(auc, 1 - auc) AS strength,
    (row_number() OVER (ORDER BY strength DESC NULLS LAST, feature))::INT AS feature_rank
FROM {_auc_query("scores", "feature")}"""

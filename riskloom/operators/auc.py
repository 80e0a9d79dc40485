"""ROC AUC: the fraction of positive-negative pairs in which the positive scores higher, with ties counted as half.

The input must have a non-missing ``score`` and a 0/1 ``label``. Pairs are counted without being materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, row_number, struct

from riskloom.functions import sql
from riskloom.operators.ranking import RANGE_ID, compute_range_boundaries, with_range_id
from riskloom.sources.workspace import materialize

MAX_BROADCAST_CUTS = 2_000_000

_PAIR_COUNT = "CAST(positives AS DOUBLE) * negatives"
_FLOATING_POINT_TOLERANCE = 1e-12


def class_totals() -> list[Column]:
    """Return aggregates that count the ``positives`` and ``negatives`` of a 0/1 ``label``."""
    return [
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    ]


def _merge_in_order(
    parts: DataFrame, group_by: Sequence[str], order: str, *extra_sum_columns: str
) -> DataFrame:
    """Merge adjacent score intervals, adding a concordant pair for each positive and every negative in a lower interval."""
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    concordant_pairs = expr(
        "sum(wins + CAST(positives AS DOUBLE) * coalesce(negatives_below, 0)) AS wins"
    )
    totals = [
        expr(f"sum({name}) AS {name}")
        for name in ("positives", "negatives", *extra_sum_columns)
    ]
    return (
        parts.withColumn("negatives_below", F.sum("negatives").over(preceding_window))
        .groupBy(*group_by)
        .agg(concordant_pairs, *totals)
    )


def roc_auc(
    scores: DataFrame, group_by: Sequence[str] = (), cuts: Iterable[float] | None = None
) -> DataFrame:
    """Compute the exact ``auc``, ``positives`` and ``negatives`` per group. The AUC is null if a class is absent.

    Scores are sorted only within similarly sized ranges, so a large group is distributed across many tasks. The range
    boundaries (``cuts``) are estimated from the scores unless provided.
    """
    score_counts = (
        scores.groupBy(*group_by, "score")
        .agg(*class_totals())
        .withColumn("wins", expr(f"{_PAIR_COUNT} / 2"))
    )
    ranged_df = with_range_id(
        score_counts,
        "score",
        compute_range_boundaries(scores, "score") if cuts is None else cuts,
    )
    group_totals = _merge_in_order(
        _merge_in_order(ranged_df, [*group_by, RANGE_ID], "score"), group_by, RANGE_ID
    )
    return group_totals.selectExpr(
        *group_by, "positives", "negatives", f"try_divide(wins, {_PAIR_COUNT}) AS auc"
    )


def approximate_roc_auc(
    scores: DataFrame, group_by: Sequence[str] = (), max_width: float = 0.005
) -> DataFrame:
    """Compute ``auc_estimate`` per group, with guaranteed bounds on the exact AUC at most ``max_width`` apart.

    Scores are binned at quantiles of the positive class, so only pairs within a bin have an unknown order. Each
    boundary value gets its own bin, where all pairs tie, and no other bin holds more than ``max_width`` of the positives.
    """
    num_bins = math.ceil(2.5 / max_width)
    probabilities = sql.array(sql.number(i / num_bins) for i in range(num_bins + 1))
    quantiles = expr(
        f"percentile_approx(score, {probabilities}, {8 * num_bins}) AS cuts"
    )
    keyed_df = scores.withColumn("_group", struct(lit(0), *group_by))
    boundaries = materialize(
        keyed_df.where("label = 1").groupBy("_group").agg(quantiles)
    )
    if boundaries.count() * num_bins <= MAX_BROADCAST_CUTS:
        boundaries = broadcast(boundaries)
    search_steps = sql.array(
        str(2**power) for power in reversed(range((num_bins + 1).bit_length()))
    )
    binary_search_expr = f"aggregate({search_steps}, 0, (n, step) -> if(get(cuts, n + step - 1) <= score, n + step, n))"
    bin_counts = (
        keyed_df.join(boundaries, "_group", "left")
        .selectExpr("*", f"{binary_search_expr} AS _reached")
        .selectExpr(
            "*",
            f"2 * _reached - CAST(get(cuts, _reached - 1) <=> score AS INT) AS {RANGE_ID}",
        )
        .groupBy(*group_by, RANGE_ID)
        .agg(*class_totals(), expr("min(score) < max(score) AS is_mixed"))
        .selectExpr(
            "*",
            f"{_PAIR_COUNT} / 2 AS wins",
            f"if(is_mixed, {_PAIR_COUNT} / 2, 0) AS doubt",
        )
    )

    def bound_expr(sign: str) -> str:
        unclamped = f"(wins {sign} doubt) / ({_PAIR_COUNT}) {sign} {sql.number(_FLOATING_POINT_TOLERANCE)}"
        return (
            f"CASE WHEN {_PAIR_COUNT} > 0 THEN least(greatest({unclamped}, 0D), 1D) END"
        )

    return _merge_in_order(bin_counts, group_by, RANGE_ID, "doubt").selectExpr(
        *group_by,
        "positives",
        "negatives",
        f"try_divide(wins, {_PAIR_COUNT}) AS auc_estimate",
        f"{bound_expr('-')} AS auc_low",
        f"{bound_expr('+')} AS auc_high",
    )


def compare_candidates(fold_aucs: DataFrame, candidate_column: str) -> DataFrame:
    """Summarize each candidate's ``auc`` across folds. ``is_best`` flags the highest mean, breaking ties by name.

    The input has one row per candidate and fold. AUCs are summed in sorted order, so identical fold results tie exactly.
    """
    summary = (
        fold_aucs.groupBy(candidate_column)
        .agg(expr("sort_array(collect_list(auc)) AS aucs"))
        .selectExpr(
            candidate_column,
            "size(aucs) AS folds_used",
            "try_divide(aggregate(aucs, 0D, (total, auc) -> total + auc), size(aucs)) AS mean_auc",
            "array_min(aucs) AS min_auc",
            "array_max(aucs) AS max_auc",
        )
    )
    rank = row_number().over(Window.orderBy(desc("mean_auc"), candidate_column))
    return summary.withColumn("is_best", col("mean_auc").isNotNull() & (rank == 1))

"""Stratified splits, folds and class balancing with exact sizes.

These operators never sort or shuffle the input rows. Each finds exact per-class cutoffs and returns a plain
expression, which adds no overhead on a wide table and selects the same rows under any partitioning. The key must be a
unique integer and the label a non-null integer.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.draws import random_sort_key
from riskloom.operators.selection import OrderStatistics

SPLIT_SEED = 13
BALANCE_SEED = 42
TEST_SHARE = 0.3
FOLDS = 5
MAX_CLASSES = 100


def _validated_label_expr(label: str) -> str:
    """Cast the label to int, failing outside ``[0, MAX_CLASSES)`` to bound the per-class data sent to the driver."""
    error_expr = (
        f"raise_error('Labels must be whole numbers from 0 to {MAX_CLASSES - 1}')"
    )
    return f"if({label} >= 0 AND {label} < {MAX_CLASSES}, CAST({label} AS INT), {error_expr})"


def _case_by_class(
    label: str, exprs_by_class: Mapping[int, str], otherwise: str
) -> str:
    cases = " ".join(
        f"WHEN {label} = {class_id} THEN {expr}"
        for class_id, expr in exprs_by_class.items()
    )
    return f"CASE {cases} ELSE {otherwise} END" if cases else otherwise


def _build_class_order_statistics(
    df: DataFrame, label: str, value_expr: str
) -> OrderStatistics:
    cells = df.selectExpr(
        f"{_validated_label_expr(label)} AS slot",
        f"CAST({value_expr} AS BIGINT) AS value",
    )
    return OrderStatistics(cells)


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row count of each class present in ``df``."""
    return dict(df.groupBy(F.expr(_validated_label_expr(label))).count().collect())


def allocate_proportional_quotas(
    counts: Mapping[int, int], sample_size: int
) -> dict[int, int]:
    """Allocate ``sample_size`` rows across classes in proportion to their size, using the largest remainder method."""
    total = sum(counts.values())
    quotas = {
        class_id: count * sample_size // total for class_id, count in counts.items()
    }
    by_remainder = sorted(
        counts,
        key=lambda class_id: (-(counts[class_id] * sample_size % total), class_id),
    )
    for class_id in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[class_id] += 1
    return quotas


def train_condition(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> str:
    """Build the predicate that selects the training rows of a stratified split. The test set size is rounded up."""
    if not 0 < test_fraction < 1:
        raise ValueError("The test share must lie between 0 and 1")
    sort_key = random_sort_key(key, seed)
    stats = _build_class_order_statistics(df, label, sort_key)
    num_rows = sum(stats.counts.values())
    quotas = allocate_proportional_quotas(
        stats.counts, num_rows - math.ceil(num_rows * Fraction(str(test_fraction)))
    )
    cutoffs = stats.values_at((c, quota - 1) for c, quota in quotas.items() if quota)
    return _case_by_class(
        label,
        {c: f"{sort_key} <= {cutoff}L" for (c, _), cutoff in cutoffs.items()},
        "false",
    )


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split all rows into disjoint train and test sets that preserve the class proportions."""
    is_train = train_condition(df, key, label, test_fraction, seed)
    return df.where(is_train), df.where(f"NOT {is_train}")


def fold_expression(df: DataFrame, key: str, label: str, num_folds: int = FOLDS) -> str:
    """Build the fold index expression. Each fold gets a contiguous key range per class; sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    stats = _build_class_order_statistics(df, label, key)
    start_ranks, offset = {}, 0
    for class_id in sorted(stats.counts, key=stats.minimum):
        # Continue the round-robin allocation across classes to spread their remainders over different folds.
        quotas = [
            len(range((fold - offset) % num_folds, stats.counts[class_id], num_folds))
            for fold in range(num_folds - 1)
        ]
        start_ranks[class_id] = [
            rank for rank in accumulate(quotas) if rank < stats.counts[class_id]
        ]
        offset += stats.counts[class_id]
    boundaries = stats.values_at(
        (c, rank) for c, ranks in start_ranks.items() for rank in ranks
    )
    exprs = {
        c: _bucket_index_expr(key, (boundaries[c, rank] for rank in ranks))
        for c, ranks in start_ranks.items()
    }
    return _case_by_class(label, exprs, "0")


def _bucket_index_expr(key: str, boundaries: Iterable[int]) -> str:
    return " + ".join(
        ["0", *(f"CAST({key} >= {boundary}L AS INT)" for boundary in boundaries)]
    )


def stratified_folds(
    df: DataFrame, key: str, label: str, num_folds: int = FOLDS
) -> DataFrame:
    """Add a ``fold`` column from 0 to ``num_folds - 1``, assigned deterministically in key order."""
    return df.withColumn("fold", F.expr(fold_expression(df, key, label, num_folds)))


def undersample_conditions(
    df: DataFrame,
    key: str,
    label: str,
    subsets: Sequence[str] = ("true",),
    seed: int = BALANCE_SEED,
) -> list[str]:
    """For each row subset, build a predicate that undersamples every class to the size of its minority class.

    Subsets are SQL predicates and may overlap, as cross-validation training sets do. They all share the same passes.
    """
    sort_key = random_sort_key(key, seed)
    slot_exprs = (
        f"CASE WHEN {subset} THEN {i * MAX_CLASSES} + {_validated_label_expr(label)} END"
        for i, subset in enumerate(subsets)
    )
    cells = df.selectExpr(
        f"explode({sql.array(slot_exprs)}) AS slot", f"{sort_key} AS value"
    ).where("slot IS NOT NULL")
    stats = OrderStatistics(cells)
    subset_slots = [
        [slot for slot in stats.counts if slot // MAX_CLASSES == i]
        for i in range(len(subsets))
    ]
    ranks = {
        slot: min(map(stats.counts.get, slots)) - 1
        for slots in subset_slots
        for slot in slots
    }
    cutoffs = stats.values_at(ranks.items())
    predicates = [
        {
            slot % MAX_CLASSES: f"{sort_key} <= {cutoffs[slot, ranks[slot]]}L"
            for slot in slots
        }
        for slots in subset_slots
    ]
    return [
        f"(({subset}) AND {_case_by_class(label, by_class, 'false')})"
        for subset, by_class in zip(subsets, predicates)
    ]


def random_undersample(
    df: DataFrame, key: str, label: str, seed: int = BALANCE_SEED
) -> DataFrame:
    """Randomly undersample every class to the size of the minority class, without replacement."""
    return df.where(undersample_conditions(df, key, label, seed=seed)[0])


def compute_balanced_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Compute class weights that give every class the same total weight and keep the mean row weight at 1."""
    return {
        class_id: sum(counts.values()) / (len(counts) * count)
        for class_id, count in counts.items()
    }


def with_balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Add a ``weight`` column that gives every class the same total weight."""
    weights = {
        c: sql.number(weight)
        for c, weight in compute_balanced_weights(class_counts(df, label)).items()
    }
    return df.withColumn(
        "weight", F.expr(_case_by_class(label, weights, sql.number(None)))
    )

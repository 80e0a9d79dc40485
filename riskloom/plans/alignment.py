"""Alignment of encoded feature columns between the train and test application tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.operators.columns import numeric_columns
from riskloom.operators.encode import factorize, fit_levels, one_hot_encode
from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.operators.feature_table import FeatureTable, common_features
from riskloom.operators.statistics import count_finite_values
from riskloom.plans.applications import (
    FLAG_COLUMNS,
    select_categories_to_encode,
    filter_eligible,
    fit_flag_codes,
    clean_numeric_expr,
)
from riskloom.session import run_concurrently
from riskloom.sources.literal import create_local_dataframe
from riskloom.sources.schemas import KEY


@dataclass(frozen=True)
class Alignment:
    """Both encoded tables with the same features in the same order, and a report of why each was kept or dropped."""

    train: FeatureTable
    test: FeatureTable
    report: DataFrame


def align_applications(train: DataFrame, test: DataFrame) -> Alignment:
    """Encode each table with its own levels and keep the common columns that are not empty in ``train``.

    A column that is empty only in ``test`` is kept, because it can be imputed from ``train``.
    """
    tables = {"train": train, "test": test}
    numeric_exprs = {
        split: {name: clean_numeric_expr(name) for name in numeric_columns(df, [KEY])}
        for split, df in tables.items()
    }

    def find_empty_columns(split: str) -> set[str]:
        counts = count_finite_values(
            FeatureMatrix.of(filter_eligible(tables[split]), numeric_exprs[split])
        )
        return {name.upper() for name, count in counts.items() if not count}

    levels, codes, empty_in_train, empty_in_test = run_concurrently(
        train.sparkSession,
        lambda: fit_levels(
            {split: select_categories_to_encode(df) for split, df in tables.items()}
        ),
        lambda: fit_flag_codes(train),
        lambda: find_empty_columns("train"),
        lambda: find_empty_columns("test"),
    )

    def encode_split(split: str) -> FeatureTable:
        exprs = {**{flag: flag for flag in FLAG_COLUMNS}, **numeric_exprs[split]}
        table = FeatureTable(factorize(filter_eligible(tables[split]), codes))
        return one_hot_encode(
            table.derive({name.upper(): expr for name, expr in exprs.items()}, exprs),
            levels[split],
        )

    train_table = encode_split("train")
    test_table = encode_split("test")
    selected_features = [
        name
        for name in common_features(train_table, test_table)
        if name not in empty_in_train
    ]
    column_sets = [
        set(train_table.features),
        set(test_table.features),
        empty_in_train,
        empty_in_test,
        set(selected_features),
    ]
    report_df = create_local_dataframe(
        train.sparkSession,
        (
            (name, *(name in cols for cols in column_sets))
            for name in dict.fromkeys(train_table.features + test_table.features)
        ),
        "column_name string, in_train boolean, in_test boolean, "
        "empty_in_train boolean, empty_in_test boolean, kept boolean",
    )
    return Alignment(
        train_table.select([KEY], selected_features),
        test_table.select([KEY], selected_features),
        report_df,
    )

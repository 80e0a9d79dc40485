"""Queries that impute missing values in train and test applications using training set statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.operators.columns import (
    unpivot_by_slot,
    slot_name,
    stack_tables,
    with_expressions,
)
from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.operators.impute import impute, replace_infinity_expr, learn_fills
from riskloom.operators.statistics import STATISTICS
from riskloom.plans import applications
from riskloom.session import map_concurrently
from riskloom.sources.schemas import KEY
from riskloom.sources.tables import read_applications

# The ratios whose denominator can be zero.
AMOUNT_RATIOS = (
    "income_credit_perc",
    "income_per_person",
    "annuity_income_perc",
    "payment_rate",
)


def _impute_applications(spark: SparkSession, folder: str, method: str) -> DataFrame:
    """Impute and union the train and test tables. Dropped columns are restored as nulls to keep the schema fixed."""
    tables = read_applications(spark, folder)
    feature_exprs = {
        **applications.numeric_feature_exprs(tables["train"]),
        "payment_rate": applications.ratio_exprs()["payment_rate"],
    }
    numeric_dfs = [
        df.selectExpr(
            KEY, *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
        )
        for df in tables.values()
    ]
    imputed_df = stack_tables(
        dict(
            zip(
                tables,
                impute(*numeric_dfs, columns=list(feature_exprs), missing=method),
            )
        ),
        "dataset",
    )
    null_exprs = dict.fromkeys(
        feature_exprs.keys() - set(imputed_df.columns), sql.number(None)
    )
    return with_expressions(imputed_df, null_exprs).selectExpr(
        "dataset", KEY, *feature_exprs
    )


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in numeric application columns with the exact median."""
    return _impute_applications(spark, folder, "median")


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in numeric application columns with the mean."""
    return _impute_applications(spark, folder, "mean")


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in numeric application columns with the mode."""
    return _impute_applications(spark, folder, "mode")


def replace_infinities(spark: SparkSession, folder: str) -> DataFrame:
    """Replace infinities in each applicant's amount ratios using each strategy: null, mean, median and mode."""
    tables = read_applications(spark, folder)
    ratios = {name: applications.ratio_exprs()[name] for name in AMOUNT_RATIOS}
    fill_values = map_concurrently(
        spark,
        partial(learn_fills, FeatureMatrix.of(tables["train"], ratios)),
        STATISTICS,
    )
    replacements = {"null": sql.number(None)} | {
        method: f"{sql.array(map(sql.number, fills.values()))}[slot]"
        for method, fills in zip(STATISTICS, fill_values)
    }
    return unpivot_by_slot(
        stack_tables(tables, "dataset"),
        ratios.values(),
        ["dataset", KEY],
        keep_missing=True,
    ).selectExpr(
        "dataset",
        KEY,
        f"{slot_name(ratios)} AS feature",
        *(
            f"{replace_infinity_expr('value', replacement)} AS by_{method}"
            for method, replacement in replacements.items()
        ),
    )

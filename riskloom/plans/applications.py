"""Features derived from the application table. All functions accept both labelled and unlabelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count_if, isnull

from riskloom.functions import scalar, sql
from riskloom.operators.codebook import Codebook
from riskloom.operators.columns import booleans_to_integers, numeric_columns
from riskloom.operators.encode import Levels, factorize, fit_codes
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.ranking import with_row_index
from riskloom.operators.rows import exclude_level
from riskloom.sources.schemas import KEY, LABEL, UNKNOWN_DAY_SENTINEL

ROW_INDEX = "row_index"

# Binary categorical columns, which are label-encoded instead of one-hot encoded.
FLAG_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty")

# Sentinel values that mean "unknown", by column.
SENTINELS = {"days_employed": UNKNOWN_DAY_SENTINEL}

# Each ratio's numerator and denominator.
RATIOS = {
    "days_employed_perc": ("days_employed", "days_birth"),
    "income_credit_perc": ("amt_income_total", "amt_credit"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "annuity_income_perc": ("amt_annuity", "amt_income_total"),
    "payment_rate": ("amt_annuity", "amt_credit"),
}


def filter_eligible(applications: DataFrame) -> DataFrame:
    """Drop the few applications whose gender is recorded as not available (``XNA``)."""
    return exclude_level(applications, "code_gender", "XNA")


def clean_numeric_expr(column: str) -> str:
    """Build an expression that casts a numeric column to double, mapping missing and sentinel values to null."""
    expr = sql.quoted(column)
    return scalar.to_double_or_null(
        scalar.sentinel_to_null(expr, SENTINELS[column])
        if column in SENTINELS
        else expr
    )


def numeric_feature_exprs(applications: DataFrame) -> dict[str, str]:
    """Return ``clean_numeric_expr`` for every numeric column except the key and label."""
    return {
        column: clean_numeric_expr(column)
        for column in numeric_columns(applications, exclude=(KEY, LABEL))
    }


def ratio_exprs() -> dict[str, str]:
    """Return the SQL expression for each ratio feature."""
    return {
        name: scalar.ratio(clean_numeric_expr(num), clean_numeric_expr(denom))
        for name, (num, denom) in RATIOS.items()
    }


def select_categories_to_encode(applications: DataFrame) -> DataFrame:
    """Select the rows and columns used to fit the one-hot encoding levels."""
    return filter_eligible(applications).drop(*FLAG_COLUMNS)


def fit_flag_codes(applications: DataFrame) -> Levels:
    """Return the levels of each flag, in order of first appearance among the eligible applications."""
    return fit_codes(filter_eligible(applications), FLAG_COLUMNS, KEY)


def application_feature_exprs(applications: DataFrame) -> dict[str, str]:
    """Return the flag, numeric and ratio feature expressions, keyed by lower-case name."""
    return {
        **{flag: flag for flag in FLAG_COLUMNS},
        **numeric_feature_exprs(booleans_to_integers(applications)),
        **ratio_exprs(),
    }


def _repartition_by_key(df: DataFrame, num_partitions: int | None) -> DataFrame:
    return df.repartition(num_partitions, KEY) if num_partitions else df


def _with_row_index(
    df: DataFrame, index_df: DataFrame, num_partitions: int | None
) -> DataFrame:
    """Add ``row_index`` from ``index_df`` by key. A union and window need one sort, whereas a join needs two."""
    union_df = _repartition_by_key(
        df.unionByName(index_df.dropna(subset=ROW_INDEX), allowMissingColumns=True),
        num_partitions,
    )
    window = (
        Window.partitionBy(KEY)
        .orderBy(asc_nulls_last(ROW_INDEX))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Within a key, index rows sort before data rows. Rows with a duplicate key get consecutive indexes.
    indexed_df = union_df.withColumn(
        "_place",
        F.min(ROW_INDEX).over(window) + count_if(isnull(ROW_INDEX)).over(window),
    )
    return (
        indexed_df.where(f"{ROW_INDEX} IS NULL")
        .drop(ROW_INDEX)
        .withColumnRenamed("_place", ROW_INDEX)
    )


def build_application_features(
    applications: DataFrame,
    codes: Levels,
    levels: Levels | None = None,
    num_partitions: int | None = None,
    rescan_keys: bool = False,
) -> FeatureTable:
    """Build encoded flags, cleaned numerics and ratios for eligible applications. Other categoricals stay as strings.

    ``row_index`` is the position in key order among all applications, so ineligible ones leave gaps.
    Categoricals with known ``levels`` are dictionary-encoded with a ``Codebook`` during shuffles. ``num_partitions``
    repartitions the result by key before the ratios widen the rows. ``rescan_keys`` computes the index from a
    second scan of the keys, which avoids shuffling the other columns just to number the rows.
    """
    applications = booleans_to_integers(applications)
    codebook = Codebook(levels)
    encoded_df = codebook.encode(applications)
    if rescan_keys:
        index_df = with_row_index(encoded_df.select(KEY), KEY, ROW_INDEX)
        factorized_df = _with_row_index(
            factorize(filter_eligible(encoded_df), codes), index_df, num_partitions
        )
    else:
        factorized_df = _repartition_by_key(
            factorize(
                filter_eligible(with_row_index(encoded_df, KEY, ROW_INDEX)), codes
            ),
            num_partitions,
        )
    table = FeatureTable(codebook.decode(factorized_df))
    feature_exprs = application_feature_exprs(applications)
    return table.derive(
        {name.upper(): expr for name, expr in feature_exprs.items()}, drop=feature_exprs
    )

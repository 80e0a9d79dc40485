"""Queries that clean and encode the applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import stack_tables
from riskloom.operators.encode import fit_levels, one_hot_encode, build_vocabulary
from riskloom.operators.feature_table import FeatureTable
from riskloom.plans import applications
from riskloom.plans.alignment import align_applications
from riskloom.plans.applications import FLAG_COLUMNS, ROW_INDEX
from riskloom.sources.schemas import KEY, LABEL
from riskloom.sources.store import StoredTable
from riskloom.sources.tables import read_applications, read_table, read_tables
from riskloom.sources.workspace import new_scratch_path


def application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return eligible labelled applications with a row index, encoded flags, cleaned numeric columns and five ratios."""
    train = read_table(spark, folder, "application_train")
    table = applications.build_application_features(
        train, applications.fit_flag_codes(train)
    )
    return table.select([KEY, ROW_INDEX, LABEL], table.features).frame


def application_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the non-flag categorical columns of eligible applicants, in long format."""
    categories = applications.select_categories_to_encode(
        read_table(spark, folder, "application_train")
    )
    encoded = one_hot_encode(
        FeatureTable(categories),
        fit_levels({"applications": categories})["applications"],
    )
    return encoded.long(KEY).selectExpr(KEY, "feature", "CAST(value AS INT)")


def factorize_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode the flags of labelled and new applicants, fitting on the labelled set so that the codes match."""
    tables = read_applications(spark, folder)
    codes = applications.fit_flag_codes(tables["train"])
    encoded = {
        split: applications.build_application_features(table, codes).frame
        for split, table in tables.items()
    }
    return stack_tables(
        {
            split: table.select(KEY, ROW_INDEX, *FLAG_COLUMNS)
            for split, table in encoded.items()
        },
        "dataset",
    )


def column_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each encoded application column is present or empty, and whether alignment retains it."""
    return align_applications(**read_applications(spark, folder)).report


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the levels of all string columns with their index and frequency, and save them for encoding new data."""
    vocabulary_table = StoredTable(spark, new_scratch_path(spark, "vocabulary"))
    vocabulary_table.replace(build_vocabulary(read_tables(spark, folder)))
    return vocabulary_table.read()

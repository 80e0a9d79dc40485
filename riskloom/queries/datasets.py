"""Queries for the feature matrix and the datasets built from it. Outputs are written to a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from riskloom.functions import scalar, sql
from riskloom.functions.names import build_ordered_name_mapping
from riskloom.operators.columns import VALUES_COLUMN, slot_name, stack_tables, union_all
from riskloom.operators.feature_matrix import FeatureMatrix
from riskloom.operators.statistics import approximate_medians
from riskloom.plans.applications import ROW_INDEX
from riskloom.plans.datasets import (
    FULL,
    LEADING,
    TEST,
    TRAIN,
    SavedDataset,
    build_datasets,
    input_tables,
    run_feature_job,
)
from riskloom.plans.intake import ingest_deliveries
from riskloom.plans.matrix import (
    BLOCKS,
    LABELLED_TABLE,
    category_feature_names,
    build_feature_matrices,
    feature_names,
    drop_missing_level_features,
)
from riskloom.plans.monitoring import report_feature_drift
from riskloom.session import map_concurrently
from riskloom.sources.literal import create_local_dataframe
from riskloom.sources.schemas import KEY, LABEL
from riskloom.sources.tables import read_table, read_tables
from riskloom.sources.workspace import new_scratch_path

# One application feature and one from each history block, used to spot-check a saved split.
SPOT_CHECK_FEATURES = (
    "PAYMENT_RATE",
    "BURO_DAYS_CREDIT_MEAN",
    "PREV_APP_CREDIT_PERC_MEAN",
    "POS_MONTHS_BALANCE_MEAN",
    "INSTAL_PAYMENT_PERC_MEAN",
    "CC_AMT_BALANCE_MEAN",
)


def build_labelled_matrix(spark: SparkSession, folder: str) -> FeatureMatrix:
    """Build the feature matrix for labelled applicants. Call ``wide(LEADING)`` on it for one column per feature."""
    matrices, _ = build_feature_matrices(read_tables(spark, folder, input_tables()))
    return matrices[LABELLED_TABLE]


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-missing values of the labelled matrix in long format, with raw feature names."""
    return build_labelled_matrix(spark, folder).long(KEY)


def feature_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored name and position of every matrix column."""
    name_mapping = build_ordered_name_mapping(
        LEADING, feature_names(read_tables(spark, folder, input_tables()))
    )
    rows = (
        (raw_name, name, position)
        for position, (raw_name, name) in enumerate(name_mapping.items())
    )
    return create_local_dataframe(
        spark, rows, "raw_name string, column_name string, column_position int"
    )


def missing_category_switch(spark: SparkSession, folder: str) -> DataFrame:
    """Return each categorical feature's count, min, max and mean, with ``nan_as_category`` on and off for all blocks."""
    tables = read_tables(spark, folder, input_tables())
    matrices, encoding = build_feature_matrices(tables, BLOCKS)

    def summarise_features(nan_as_category: bool) -> DataFrame:
        matrix = (
            matrices[LABELLED_TABLE]
            if nan_as_category
            else drop_missing_level_features(tables, matrices[LABELLED_TABLE], encoding)
        )
        cells = matrix.cells_of(
            [*map(matrix.features.index, category_feature_names(tables, matrix))]
        )
        agg_funcs = {
            "value_count": count,
            "min_value": F.min,
            "max_value": F.max,
            "mean_value": avg,
        }
        summary = cells.groupBy("slot").agg(
            *(agg_func("value").alias(name) for name, agg_func in agg_funcs.items())
        )
        return summary.selectExpr(
            f"{nan_as_category} AS nan_as_category",
            f"{slot_name(matrix.features)} AS feature",
            *agg_funcs,
        )

    return union_all(map_concurrently(spark, summarise_features, (True, False)))


def approx_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each feature's median in one pass, with a rank error well below 0.1%."""
    return approximate_medians(build_labelled_matrix(spark, folder))


def full_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Save all labelled applicants as one fully imputed dataset, and summarise its features."""
    return run_feature_job(
        spark, folder, new_scratch_path(spark, "datasets"), split=False
    )[FULL].describe()


def dataset_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``full_dataset`` result from a branch's raw CSV files, adding the number of quarantined records."""
    output_dir = new_scratch_path(spark, "datasets")
    tables, quarantine = ingest_deliveries(
        read_table(spark, folder, "credit_csv"), input_tables(), output_dir
    )
    summary = build_datasets(tables, output_dir, split=False)[FULL].describe()
    return summary.selectExpr("*", f"{quarantine.read().count()}L AS rejected_records")


def debug_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ``full_dataset`` job in debug mode, on the first 10,000 rows of each table."""
    return run_feature_job(
        spark, folder, new_scratch_path(spark, "datasets"), split=False, debug=True
    )[FULL].describe()


def drift_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Save labelled and new applicants with the same schema and no label, and summarise the features of both."""
    datasets = run_feature_job(
        spark, folder, new_scratch_path(spark, "datasets"), drift=True
    )
    return stack_tables(
        {name: dataset.describe() for name, dataset in datasets.items()}, "dataset"
    )


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save the drift datasets, and report feature drift between labelled and new applicants."""
    output_dir = new_scratch_path(spark, "datasets")
    run_feature_job(spark, folder, output_dir, drift=True)
    return report_feature_drift(spark, output_dir, output_dir).read()


def train_test_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Save a 70/30 split imputed from its training set; return each applicant's split, missing count and spot checks."""
    datasets = run_feature_job(spark, folder, new_scratch_path(spark, "datasets"))
    combined_df = stack_tables(
        {
            "train": _select_spot_check_features(datasets[TRAIN]),
            "test": _select_spot_check_features(datasets[TEST]),
        },
        "dataset",
    )
    return combined_df.select(
        KEY,
        "dataset",
        ROW_INDEX,
        LABEL,
        "missing_cells",
        *map(str.lower, SPOT_CHECK_FEATURES),
    )


def _select_spot_check_features(dataset: SavedDataset) -> DataFrame:
    missing_count_expr = f"size({VALUES_COLUMN}) - size(filter({VALUES_COLUMN}, cell -> abs(cell) < {scalar.INFINITY}))"
    missing_counts = dataset.matrix.frame.selectExpr(
        KEY, f"CAST({missing_count_expr} AS BIGINT) AS missing_cells"
    )
    stored_names = {
        raw_name: sql.quoted(name) for raw_name, name in dataset.recipe.layout.items()
    }
    aliases = {**LEADING, **{name: name.lower() for name in SPOT_CHECK_FEATURES}}
    select_exprs = (
        f"{stored_names.get(raw_name, sql.number(None))} AS {alias}"
        for raw_name, alias in aliases.items()
    )
    return dataset.table.read().selectExpr(*select_exprs).join(missing_counts, KEY)

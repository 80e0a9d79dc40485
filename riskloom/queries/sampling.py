"""Train/test splits, folds and class balancing for the labelled applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import sampling
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.smote import minority_label, synthetic_rows
from riskloom.plans.application_models import build_training_examples, fit_preprocessing
from riskloom.session import run_concurrently
from riskloom.sources.schemas import KEY, LABEL
from riskloom.sources.tables import read_labelled_applications

# An approximate neighbour's distance is at most 1.5x the exact neighbour's. Nearly all matches are exact.
NEIGHBOUR_DISTANCE_TOLERANCE = 0.5


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each applicant to train or test using a stratified 70/30 split with exact sizes."""
    train = read_labelled_applications(spark, folder)
    in_train = sampling.train_condition(train, KEY, LABEL)
    return train.selectExpr(KEY, LABEL, f"if({in_train}, 'train', 'test') AS dataset")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each applicant to one of five stratified folds, in key order."""
    return sampling.stratified_folds(
        read_labelled_applications(spark, folder), KEY, LABEL
    ).select(KEY, LABEL, "fold")


def random_undersample(spark: SparkSession, folder: str) -> DataFrame:
    """Return all minority-class applicants and an equally sized random sample of the majority class."""
    return sampling.random_undersample(
        read_labelled_applications(spark, folder), KEY, LABEL
    ).select(KEY, LABEL)


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-applicant sample weights that give both classes the same total weight."""
    return sampling.with_balanced_weights(
        read_labelled_applications(spark, folder), LABEL
    ).select(KEY, LABEL, "weight")


def _find_minority_neighbours(train: DataFrame, **search_options) -> DataFrame:
    examples, counts = run_concurrently(
        train.sparkSession,
        lambda: build_training_examples(train),
        lambda: sampling.class_counts(train, LABEL),
    )
    minority = examples.where(f"label = {minority_label(counts)}")
    return nearest_neighbours(minority, **search_options).withColumnRenamed("id", KEY)


def minority_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each minority-class applicant's five exact nearest neighbours within that class."""
    return _find_minority_neighbours(read_labelled_applications(spark, folder))


def approx_minority_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate same-class neighbours per minority-class applicant, within 1.5x the exact distance."""
    return _find_minority_neighbours(
        read_labelled_applications(spark, folder), slack=NEIGHBOUR_DISTANCE_TOLERANCE
    )


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Return all applicants plus enough synthetic minority-class rows (SMOTE) to balance the classes."""
    train = read_labelled_applications(spark, folder)
    preprocessor = fit_preprocessing(train)
    examples = preprocessor.examples(train, KEY, LABEL)
    synthetic = synthetic_rows(examples).withColumnRenamed("parent_id", "id")
    return examples.unionByName(synthetic, allowMissingColumns=True).selectExpr(
        f"id AS {KEY}",
        "draw IS NOT NULL AS is_synthetic",
        "neighbour_id",
        "gap",
        f"label AS {LABEL}",
        *(
            f"features[{position}] AS {name}"
            for position, name in enumerate(preprocessor.input_schema)
        ),
    )

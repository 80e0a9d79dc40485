"""Helpers for comparing results against DuckDB and brute-force reference implementations."""

from contextlib import contextmanager
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.sources.schemas import SCHEMAS


@cache
def run_sql(folder, statement):
    """Run a DuckDB statement over the input tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and float rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (f"c{actual.schema.get_field_index(field.name)}", "ascending")
        for field in fields_floats_last
    ]
    positional_names = [f"c{n}" for n in range(actual.num_columns)]
    left, right = (
        table.rename_columns(positional_names).sort_by(sort_keys)
        for table in (actual, expected)
    )
    for field, actual_col, expected_col in zip(
        actual.schema, left.columns, right.columns
    ):
        if pa.types.is_floating(field.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-8,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], field.name


@contextmanager
def session_setting(spark, name, value):
    """Temporarily override a Spark session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def brute_force_auc(labels, scores):
    """Compute AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    return np.mean(positives > negatives) + np.mean(positives == negatives) / 2


def make_training_examples(spark, values, labels=None):
    """Build a training DataFrame from a feature matrix, using row indices as ids."""
    columns = {
        "id": pa.array(range(len(values)), pa.int64()),
        "label": pa.array(
            np.zeros(len(values), int) if labels is None else labels, pa.int32()
        ),
        "features": pa.array(values.tolist(), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def _loss_weights(labels, c, class_weight):
    return c * (
        len(labels) / (2 * np.bincount(labels)[labels])
        if class_weight == "balanced"
        else np.ones(len(labels))
    )


def logistic_objective(
    terms, values, labels, c=1.0, class_weight="none", fit_intercept=True
):
    """Return the weighted log loss plus the L2 penalty ||w||^2 / 2. ``terms`` holds the weights, then the intercept."""
    weights = np.asarray(terms[:-1])
    margins = values @ weights + terms[-1] * fit_intercept
    return weights @ weights / 2 + _loss_weights(
        labels, c, class_weight
    ) @ np.logaddexp(0, (1 - 2 * labels) * margins)


def solve_logistic(values, labels, c=1.0, class_weight="none", fit_intercept=True):
    """Find the coefficients that minimise ``logistic_objective`` locally, by iteratively reweighted least squares."""
    design = np.column_stack([values, np.full(len(values), float(fit_intercept))])
    scale = np.abs(design).max(axis=0) + 1
    penalty = np.eye(design.shape[1])[:-1]
    terms = np.zeros(design.shape[1])
    for _ in range(80):
        signs = 1 - 2 * labels
        sqrt_odds = np.exp(np.clip(signs * (design @ terms), -600, 600) / 2)
        sqrt_weights = np.sqrt(_loss_weights(labels, c, class_weight))
        lhs = np.vstack(
            [design * (sqrt_weights / (sqrt_odds + 1 / sqrt_odds))[:, None], penalty]
        )
        step = (
            np.linalg.lstsq(
                lhs / scale,
                np.concatenate([-signs * sqrt_weights * sqrt_odds, -terms[:-1]]),
            )[0]
            / scale
        )
        candidates = [terms + step / 2**halvings for halvings in range(8)]
        best = min(
            [terms, *candidates],
            key=lambda t: logistic_objective(
                t, values, labels, c, class_weight, fit_intercept
            ),
        )
        if best is terms:
            break
        terms = best
    return terms


def logistic_scores(terms, values):
    """Return predicted probabilities for the given weights and intercept."""
    return 1 / (1 + np.exp(-(values @ terms[:-1] + terms[-1])))

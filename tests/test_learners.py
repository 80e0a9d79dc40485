"""Tests comparing the learners with single-machine reference implementations."""

import numpy as np
import pytest

from riskloom.learning import blocks
from riskloom.learning.logistic import LogisticTrainer
from riskloom.learning.scoring import score_examples
from riskloom.learning.training import FitSpec, TrainingSet
from tests.support import make_training_examples, logistic_objective, solve_logistic


def generate_dataset(rows, seed=0):
    """Generate four features with 12 possible values each, and labels that depend on a linear term and an interaction."""
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 12, (rows, 4)).astype(float)
    margins = (
        0.4 * (values[:, 0] - 7) + 2.5 * ((values[:, 1] > 5) & (values[:, 2] > 3)) - 1
    )
    return values, (rng.random(rows) < 1 / (1 + np.exp(-margins))).astype(int)


VALUES, LABELS = generate_dataset(900)


@pytest.fixture(scope="module")
def training(spark):
    with TrainingSet(
        make_training_examples(spark, VALUES, LABELS), ["true", "id < 600"]
    ) as training_set:
        yield training_set


def predict(spark, model, values):
    return (
        score_examples(make_training_examples(spark, values), model)
        .orderBy("id")
        .toArrow()["score"]
        .to_numpy()
    )


def brute_force_tree(targets, depth, rows=1, part=np.ones(900, bool)):
    """Fit a least-squares regression tree by exhaustive split search and return each row's leaf mean."""

    def node_score(mask):
        return targets[mask].sum() ** 2 / mask.sum()

    splits = [
        (part & (column <= threshold), part & (column > threshold))
        for column in VALUES.T
        for threshold in range(11)
    ]
    splits = [split for split in splits if depth and min(map(np.sum, split)) >= rows]
    best_split = max(
        splits, key=lambda split: sum(map(node_score, split)), default=None
    )
    if (
        best_split is None
        or sum(map(node_score, best_split)) <= node_score(part) + 1e-9
    ):
        return part * targets[part].mean()
    return sum(brute_force_tree(targets, depth - 1, rows, mask) for mask in best_split)


def brute_force_boosting(num_trees, learning_rate, **tree_params):
    """Return predicted probabilities from Friedman's gradient boosting, with labels encoded as -1 and 1."""
    signed_labels = 2.0 * LABELS - 1
    margins = brute_force_tree(signed_labels, **tree_params)
    for _ in range(num_trees - 1):
        margins += learning_rate * brute_force_tree(
            4 * signed_labels / (1 + np.exp(2 * signed_labels * margins)), **tree_params
        )
    return 1 / (1 + np.exp(-2 * margins))


def test_logistic_regression_converges_with_poorly_scaled_and_duplicate_columns(spark):
    values = np.column_stack(
        [
            VALUES * [1e7, 1e-3, 1, 1e3],
            VALUES[:, 0] * 1e7,
            np.zeros(900),
            np.full(900, 365.0),
        ]
    )
    specs = [
        FitSpec({}),
        FitSpec({"c": 0.1, "fit_intercept": False}),
        FitSpec({"c": 10.0, "class_weight": "balanced"}, 1),
    ]
    with TrainingSet(
        make_training_examples(spark, values, LABELS),
        ["true", "id < 600"],
        partitions=3,
    ) as training_set:
        models = LogisticTrainer(training_set).fit(specs)
    for spec, model in zip(specs, models):
        data = (values[:600], LABELS[:600]) if spec.subset else (values, LABELS)
        min_objective = logistic_objective(
            solve_logistic(*data, **spec.settings), *data, **spec.settings
        )
        assert logistic_objective(
            [*model.coefficients, model.intercept], *data, **spec.settings
        ) <= min_objective * (1 + 1e-9)
    assert models[1].intercept == 0


def test_block_statistics_are_summed_by_spark_aggregation(spark, monkeypatch, capsys):
    def compute_partial_sums(block):
        return ((model, model * block.values.sum(axis=0)) for model in range(3))

    examples = make_training_examples(spark, VALUES, LABELS)
    original_collect = type(examples).collect
    with TrainingSet(examples, partitions=5) as training_set:
        monkeypatch.setattr(
            type(examples), "collect", lambda df: df.explain() or original_collect(df)
        )
        totals = training_set.blocks.aggregate(
            compute_partial_sums, lambda model, total: total
        )
    np.testing.assert_allclose(
        [totals[model] for model in range(3)],
        np.outer(range(3), VALUES.sum(axis=0)),
        1e-14,
    )
    plan = capsys.readouterr().out
    assert "Aggregate(keys=[model" in plan and "Sort [model" in plan

"""L2 logistic regression on unscaled features.

The objective is half the sum of squared weights plus ``c`` times the summed log loss; the intercept is free. Incomes
and shares differ by ten orders of magnitude, which stalls the quasi-Newton line search of MLlib. Newton's method does
not depend on scale: it converges in about ten passes, which all folds and candidates share. Its cost grows with the
square of the feature count, so it suits up to a few thousand features.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, exp, expr, lit, zip_with

from riskloom.functions import sql
from riskloom.learning.training import (
    TrainingBlock,
    FitSpec,
    Trainer,
    TrainingSet,
    sigmoid,
)
from riskloom.operators.sampling import compute_balanced_weights

CLASS_WEIGHTS = ("none", "balanced")
MAX_PASSES = 500

# A fit is at its minimum when the next step promises less than this share of the objective.
CONVERGENCE_TOLERANCE = 1e-9

# Keeps the step defined when columns are exact multiples of each other. It does not move the minimum. It is a share of
# each curvature, because on separable rows any fixed amount would outweigh that of the intercept and stall the fit.
_DAMPING = 1e-12
_MIN_STEP_FRACTION = 1e-6
_HESSIAN_CELLS_PER_PASS = 16_000_000


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """Weights on the features' own scale, and an intercept."""

    coefficients: np.ndarray
    intercept: float

    def predict(self, values: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of a matrix."""
        return sigmoid((values * self.coefficients).sum(axis=1) + self.intercept)

    def score(self, features: Column) -> Column:
        """The probability of class 1 as a built-in expression, so scoring needs no Python."""
        weights = expr(sql.array(map(sql.number, self.coefficients)))
        terms = zip_with(features, weights, lambda value, weight: value * weight)
        return 1 / (
            1
            + exp(
                -aggregate(
                    terms, lit(float(self.intercept)), lambda total, term: total + term
                )
            )
        )

    def with_score(self, df: DataFrame, features: Column) -> DataFrame:
        """Add ``score``, the probability of class 1 for an ``array<double>`` column."""
        return df.withColumn("score", self.score(features))

    def save(self, path: str) -> dict:
        """The whole model as JSON data. It needs no folder."""
        return {"coefficients": self.coefficients.tolist(), "intercept": self.intercept}

    @classmethod
    def load(cls, path: str, record: dict) -> LogisticModel:
        """The inverse of ``save``."""
        return cls(np.array(record["coefficients"]), record["intercept"])


class ConvergenceError(RuntimeError):
    """A fit did not reach its minimum."""


@dataclass(frozen=True, eq=False)
class _NewtonState:
    """One fit under way. It stands at ``point`` (weights, then intercept) and tries ``point + step`` next."""

    subset: int
    loss_weights: np.ndarray
    fit_intercept: bool
    point: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    converged: bool = False


def _compute_loss_and_derivatives(
    descents: Mapping[int, _NewtonState], block: TrainingBlock
) -> Iterator[tuple[int, np.ndarray]]:
    """The weighted loss of a block's rows, its gradient and the upper half of its Hessian, as one vector per fit.

    Fits that try the same point on the same rows, with class weights in the same ratio, differ only by a factor.
    """
    upper = ~np.tri(block.values.shape[1] + 1, k=-1, dtype=bool)
    by_subset = sorted(descents, key=lambda number: descents[number].subset)
    for subset, numbers in groupby(
        by_subset, key=lambda number: descents[number].subset
    ):
        members = block.members(subset)
        design = np.column_stack([block.values[members], np.ones(len(members))])
        labels = block.labels[members]
        scaled = np.empty_like(design)
        alike = defaultdict(list)
        for number in numbers:
            descent = descents[number]
            ratio = descent.loss_weights[1] / descent.loss_weights[0]
            alike[(descent.point + descent.step).tobytes(), ratio].append(number)
        for first, *others in alike.values():
            descent = descents[first]
            signs = 1 - 2 * labels
            weights = descent.loss_weights[labels]
            errors = signs * (design @ (descent.point + descent.step))
            wrong = sigmoid(errors)
            np.multiply(
                design, np.sqrt(weights * wrong * (1 - wrong))[:, None], out=scaled
            )
            loss = weights @ np.logaddexp(0, errors)
            gradient = (weights * signs * wrong) @ design
            measured = np.concatenate([[loss], gradient, (scaled.T @ scaled)[upper]])
            yield first, measured
            for number in others:
                yield number, measured * (
                    descents[number].loss_weights[0] / descent.loss_weights[0]
                )


def _update_newton_state(
    descents: Mapping[int, _NewtonState], number: int, totals: np.ndarray
) -> _NewtonState:
    """Accept the tried point and plan a Newton step from it, or shorten the step if the objective rose."""
    descent = descents[number]
    tried = descent.point + descent.step
    size = len(descent.point)
    penalised = np.append(np.ones(size - 1), 0)
    objective = totals[0] + penalised @ tried**2 / 2
    gradient = totals[1 : size + 1] + penalised * tried
    if not objective <= descent.objective * (1 + CONVERGENCE_TOLERANCE / 100):
        return replace(
            descent,
            step=descent.step
            * _compute_backtrack_fraction(
                objective - descent.objective, gradient @ descent.step
            ),
        )

    hessian = np.empty((size, size))
    upper = ~np.tri(size, k=-1, dtype=bool)
    hessian[upper] = hessian.T[upper] = totals[size + 1 :]
    hessian[np.diag_indices(size)] = (hessian.diagonal() + penalised) * (
        1 + _DAMPING
    ) + np.finfo(float).tiny
    free = slice(size if descent.fit_intercept else size - 1)
    scale = np.sqrt(hessian.diagonal())[free]
    step = np.zeros(size)
    step[free] = (
        -np.linalg.solve(
            hessian[free, free] / np.outer(scale, scale), gradient[free] / scale
        )
        / scale
    )
    promised = abs(gradient @ step) / 2
    if promised <= CONVERGENCE_TOLERANCE * objective:
        return replace(descent, point=tried + step, converged=True)
    return replace(descent, point=tried, step=step, objective=objective)


def _compute_backtrack_fraction(rise: float, slope: float) -> float:
    """The share of a failed step to try next, given how far the objective rose and its slope at the step's end.

    The objective is convex, so nothing is gained beyond the place where the tangent at the end climbs past the old
    value. An outlier can put that place very near the start, which halving would need many passes to find.
    """
    return max(1 - rise / slope, _MIN_STEP_FRACTION) / 2 if slope > rise else 1 / 2


def _score_subsets(
    models: Sequence[LogisticModel], subsets: Sequence[int], block: TrainingBlock
) -> Iterator[pa.RecordBatch]:
    for number, (model, subset) in enumerate(zip(models, subsets)):
        rows = block.members(subset)
        scores = model.predict(block.values[rows])
        yield pa.record_batch(
            {
                "fit": np.full(len(rows), number),
                "label": block.labels[rows],
                "score": scores,
            }
        )


class LogisticTrainer(Trainer):
    """Settings: ``c`` (1), ``class_weight`` (``none`` or ``balanced``) and ``fit_intercept`` (true).

    Every fit runs to its minimum, or fails with a ``ConvergenceError``.
    """

    name = "logistic"

    def __init__(self, training: TrainingSet):
        super().__init__(training)
        self._anchors: dict[tuple, np.ndarray] = {}

    @property
    def fits_per_pass(self) -> int:
        return max(1, _HESSIAN_CELLS_PER_PASS // (self.training.width + 1) ** 2)

    def prepare(self, fits: Sequence[FitSpec]) -> None:
        """Fits that differ only in ``c`` lie close together, so they all start from one solution with ``c`` = 1."""
        starts = (self._start(fit.subset, **{**fit.settings, "c": 1.0}) for fit in fits)
        missing = [
            *{
                _warm_start_key(start): start
                for start in starts
                if _warm_start_key(start) not in self._anchors
            }.values()
        ]
        for first in range(0, len(missing), self.fits_per_pass):
            self._anchors |= {
                _warm_start_key(end): end.point
                for end in self._descend(missing[first:][: self.fits_per_pass])
            }

    def fit(self, fits: Sequence[FitSpec]) -> list[LogisticModel]:
        ends = self._descend([self._start(fit.subset, **fit.settings) for fit in fits])
        return [LogisticModel(end.point[:-1], float(end.point[-1])) for end in ends]

    def scores(
        self, models: Sequence[LogisticModel], subsets: Sequence[int]
    ) -> DataFrame:
        score = partial(_score_subsets, models, subsets)
        return self.training.blocks.rows(score, "fit bigint, label int, score double")

    def _start(
        self,
        subset: int,
        c: float = 1.0,
        class_weight: str = "none",
        fit_intercept: bool = True,
    ) -> _NewtonState:
        if class_weight not in CLASS_WEIGHTS:
            raise ValueError(
                f"Unknown class weight {class_weight!r}; choose from {', '.join(CLASS_WEIGHTS)}"
            )
        if c <= 0:
            raise ValueError("The inverse penalty c must be positive")
        self.training.require_both_classes(subset)
        counts = self.training.class_counts[subset]
        weights = (
            compute_balanced_weights(counts)
            if class_weight == "balanced"
            else {0: 1.0, 1: 1.0}
        )
        origin = np.zeros(self.training.width + 1)
        start = _NewtonState(
            subset,
            c * np.array([weights[0], weights[1]]),
            fit_intercept,
            origin,
            origin,
        )
        return replace(start, point=self._anchors.get(_warm_start_key(start), origin))

    def _descend(self, starts: Sequence[_NewtonState]) -> list[_NewtonState]:
        descents, passes = dict(enumerate(starts)), 0
        while active := {
            number: descent
            for number, descent in descents.items()
            if not descent.converged
        }:
            if passes == MAX_PASSES:
                raise ConvergenceError(
                    f"{len(active)} logistic fits did not converge in {passes} passes"
                )
            descents |= self.training.blocks.aggregate(
                partial(_compute_loss_and_derivatives, active),
                partial(_update_newton_state, active),
            )
            passes += 1
        return list(descents.values())


def _warm_start_key(descent: _NewtonState) -> tuple:
    """What a fit shares with those whose solution is nearly the same."""
    return (
        descent.subset,
        descent.fit_intercept,
        f"{descent.loss_weights[1] / descent.loss_weights[0]:.1f}",
    )

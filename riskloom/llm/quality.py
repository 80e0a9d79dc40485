"""Quality filtering: heuristic rules, then a calibrated logistic regression on hashed word and character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    length,
    lit,
    pmod,
    xxhash64,
)

from riskloom.llm.batches import (
    TokenizedTexts,
    make_batch_udf,
    iter_bounded_slices,
    ngram_hashes,
)
from riskloom.llm.expressions import text_or_empty, unique_column_name
from riskloom.llm.text_measures import compute_text_metrics
from riskloom.sources.workspace import ship_package

WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 3)
FEATURE_BITS = 18
MAX_TRAINING_ROWS = 5_000
MAX_TRAINING_CHARS = 20_000_000
FOLDS = 3
LOSS_WEIGHT = 10

_TOLERANCE = 1e-3
_ASSESSMENT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, probability double, grade string"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``keep_from`` and ``high_from`` apply to the calibrated probability that a text is good."""

    min_words: int = 50
    max_repeat_percent: int = 50
    keep_from: float = 0.5
    high_from: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Linear model over n-gram hash buckets that predicts the calibrated log odds that a text is good."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        margins = np.array(
            [
                self.weights[buckets] @ values
                for buckets, values in _extract_features(texts, words)
            ]
        )
        return _sigmoid(margins + self.intercept)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_chars: int = MAX_TRAINING_CHARS,
) -> QualityModel | None:
    """Train on untruncated labelled texts, sampled in id hash order until ``max_rows`` or ``max_chars`` is reached.

    One model is fitted per cross-validation fold. The models are averaged, then calibrated by Platt scaling on the
    out-of-fold margins. Duplicate texts share a fold. Labels other than 0 and 1, labels without a document and ids with
    conflicting labels are ignored, and ids are deduplicated. Returns None if any fold's training set does not contain
    both classes.
    """
    ship_package(docs.sparkSession)
    mean_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    valid_labels = mean_labels.where(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(
        F.max(text_or_empty("text")).alias("text")
    )
    preceding_chars = F.sum(length("text")).over(
        Window.orderBy(xxhash64("doc_id"))
    ) - length("text")
    sample = texts.withColumn("earlier", preceding_chars).where(
        col("earlier") < max_chars
    )
    per_fold = sample.select(
        "label", "text", explode(lit(list(range(FOLDS)))).alias("fold")
    )
    per_fold = per_fold.withColumn(
        "unseen", pmod(xxhash64("text"), lit(FOLDS)) == col("fold")
    )
    schema = "terms array<double>, margins array<double>, labels array<double>"
    fold_results = (
        per_fold.groupBy("fold").applyInArrow(_fit_fold, schema).dropna().toArrow()
    )
    if fold_results.num_rows < FOLDS:
        return None
    coefs, margins, held_out_labels = (
        column.combine_chunks().flatten().to_numpy() for column in fold_results.columns
    )
    slope, intercept = platt_scaling(margins, held_out_labels)
    scaled_coefs = slope * coefs.reshape(FOLDS, -1).mean(axis=0)
    return QualityModel(scaled_coefs[:-1], scaled_coefs[-1] + intercept)


def assess_quality(
    docs: DataFrame, model: QualityModel | None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``compute_text_metrics`` counts, ``base_failed``, ``kept``, ``probability`` and ``grade`` to every row.

    A text fails the base rules if it is too short or too repetitive; null and empty texts are too short. Any other
    text is kept if its probability reaches the threshold. The grade is ``rejected``, ``fair`` or ``high``.
    Without a model the probability is null and only the base rules apply. Columns with these names are overwritten.
    Each row is scored independently on its full text, so duplicates are preserved and empty input gives empty output.
    """
    temp_col = unique_column_name(docs, "verdict")
    scored = _with_assessment(docs, temp_col, model, rules)
    return scored.withColumns(
        {
            field: col(temp_col)[field]
            for field in scored.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def filter_quality_documents(
    docs: DataFrame, model: QualityModel | None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with the input columns unchanged."""
    temp_col = unique_column_name(docs, "verdict")
    return (
        _with_assessment(docs, temp_col, model, rules)
        .where(col(temp_col)["kept"])
        .drop(temp_col)
    )


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log odds, using smoothed targets (Platt, 1999)."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    design, coefs = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return np.logaddexp(0, design @ candidate).sum() - targets @ (
            design @ candidate
        )

    while True:
        probs = _sigmoid(design @ coefs)
        step = np.linalg.lstsq(
            design.T * (probs * (1 - probs)) @ design, design.T @ (targets - probs)
        )[0]
        best_coefs = min(
            (coefs + step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(coefs) - loss(best_coefs) < 1e-9:
            return float(best_coefs[0]), float(best_coefs[1])
        coefs = best_coefs


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _extract_features(
    texts: pa.Array, words: TokenizedTexts
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a unit-norm sparse vector per text: n-gram buckets and the square roots of their relative frequencies."""
    word_hashes = words.hashes()
    for text, (start, end) in zip(texts.to_pylist(), pairwise(words.offsets)):
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        word_ngrams = [ngram_hashes(word_hashes[start:end], n) for n in WORD_ORDERS]
        hashes = np.concatenate(
            word_ngrams + [ngram_hashes(code_points, n) for n in CHARACTER_ORDERS]
        )
        buckets, counts = np.unique(
            (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32),
            return_counts=True,
        )
        yield buckets, np.sqrt(counts / len(hashes))


def _fit_fold(sample: pa.Table) -> pa.Table:
    """Fit on one fold's training rows and return the weights and intercept with the held-out margins and labels."""
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    labels = sample["label"].to_numpy()
    held_out = sample["unseen"].to_numpy()
    result = dict.fromkeys(("terms", "margins", "labels"))
    if len(set(labels[~held_out])) == 2:
        # Append a constant feature of 1, whose weight is the intercept.
        vectors = [
            (
                np.append(buckets, np.int32(1 << FEATURE_BITS)),
                np.append(values, 1).astype(np.float32),
            )
            for texts in iter_bounded_slices(sample["text"].combine_chunks())
            for buckets, values in _extract_features(texts, TokenizedTexts.of(texts))
        ]
        coefs = _fit_logistic(list(compress(vectors, ~held_out)), labels[~held_out])
        margins = [
            coefs[buckets] @ values for buckets, values in compress(vectors, held_out)
        ]
        result = {"terms": coefs, "margins": margins, "labels": labels[held_out]}
    return pa.table(
        {
            name: pa.array([values], pa.list_(pa.float64()))
            for name, values in result.items()
        }
    )


def _fit_logistic(
    vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression by dual coordinate ascent.

    The objective is half the squared norm of the weights plus ``LOSS_WEIGHT`` times the log loss. At the optimum the
    weights are a sum of the feature vectors, each scaled in proportion to its residual. Every update moves one dual
    variable towards its row's residual, with a step size that always improves the dual (Shalev-Shwartz and Zhang, 2013).
    """
    coefs = np.zeros((1 << FEATURE_BITS) + 1)
    dual_coefs = np.zeros(len(labels))
    rng, max_violation = np.random.default_rng(0), 1.0
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for row in rng.permutation(len(labels)):
            buckets, values = vectors[row]
            violation = (
                labels[row] - _sigmoid(coefs.take(buckets) @ values) - dual_coefs[row]
            )
            max_violation = max(max_violation, abs(violation))
            if abs(violation) > _TOLERANCE / 2:
                step = violation / (1 + LOSS_WEIGHT / 2)
                dual_coefs[row] += step
                coefs[buckets] += LOSS_WEIGHT * step * values
    return coefs


def _with_assessment(
    docs: DataFrame, output_col: str, model: QualityModel | None, rules: QualityRules
) -> DataFrame:
    assess_udf = make_batch_udf(
        docs.sparkSession,
        functools.partial(_assess_batch, model, rules),
        _ASSESSMENT_SCHEMA,
    )
    return docs.withColumn(output_col, assess_udf(text_or_empty("text")))


def _assess_batch(
    model: QualityModel | None, rules: QualityRules, texts: pa.Array
) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    metrics = compute_text_metrics(texts, words)
    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | too_repetitive
    probs = model.probabilities(texts, words) if model else np.full(len(texts), np.nan)
    rejected = base_failed | (probs < rules.keep_from)
    assessment = {
        "base_failed": base_failed,
        "kept": ~rejected,
        "probability": pa.array(probs, from_pandas=True),
        "grade": np.select(
            [rejected, probs >= rules.high_from], ["rejected", "high"], "fair"
        ),
    }
    return pa.record_batch(metrics | assessment).to_struct_array()

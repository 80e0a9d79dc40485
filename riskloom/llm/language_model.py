"""Train a causal self-attention language model on a full corpus and score texts with it.

Training runs for one epoch, split into a few rounds of local SGD. In each round Spark partitions a subset of the texts
across replicas, each replica trains its own copy of the weights, and Spark averages the results.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, pmod, struct, xxhash64

from riskloom.llm.attention import ForwardPass, NetworkShape, Windows, log_probabilities
from riskloom.llm.batches import make_batch_udf, iter_bounded_slices, byte_view
from riskloom.llm.bpe import BytePairCodec, encode_packed
from riskloom.llm.expressions import text_or_empty
from riskloom.llm.tables import stored
from riskloom.llm.word_frequencies import SMOOTHING, count_words, score_words
from riskloom.session import exempt_modules_from_collection
from riskloom.sources.workspace import ship_package

WINDOWS_PER_BATCH = 375
WINDOWS_PER_SCORING_BATCH = 6_000
WEIGHTS_PER_SLICE = 1024

_MOMENTUM = 0.9
_SQUARE_MOMENTUM = 0.99
_LEAST_SCALE = 1e-3

# Packed ids benefit little from dictionary encoding or higher compression levels.
_SUBWORD_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class TrainingPlan:
    """Settings for one training epoch. Each round doubles the number of texts and lowers the learning rate."""

    shape: NetworkShape = NetworkShape()
    rounds: int = 4
    learning_rate: float = 0.03
    tokens_per_replica: int = 1_000_000
    max_replicas: int = 1024
    seed: int = 0


def token_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the smallest integer dtype that fits all vocabulary ids and the boundary token id after them."""
    return np.min_scalar_type(vocabulary_size)


@dataclass(frozen=True)
class LanguageModel:
    """Network weights and each token's embedding row and output leaf. The last token marks a text's start and end.

    Every token seen in training has its own embedding and output leaf. Only unseen tokens share the last embedding and
    leaf. They split that leaf's probability equally, so the probabilities of all tokens sum to one.
    """

    shape: NetworkShape
    weights: np.ndarray
    rows: np.ndarray
    leaves: np.ndarray
    log_share_of_leaf: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, shape: NetworkShape, seed: int = 0
    ) -> LanguageModel:
        """Create an untrained model that predicts the smoothed unigram distribution."""
        if len(counts) < shape.branching**2:
            raise ValueError("The output has more leaves than there are tokens")
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        smoothed = counts + SMOOTHING
        n_embeddings = min(int(np.count_nonzero(counts)) + 1, len(counts))
        shape = replace(shape, embeddings=max(n_embeddings, shape.branching**2))
        rows = np.minimum(ranks, shape.embeddings - 1)
        leaves = rows.astype(np.min_scalar_type(shape.embeddings))
        leaf_counts = np.bincount(leaves, smoothed)
        weights = shape.initial_weights(leaf_counts / leaf_counts.sum(), seed)
        return cls(shape, weights, rows, leaves, np.log(smoothed / leaf_counts[leaves]))

    def log10_probabilities(self, packed_ids: pa.Array) -> pa.Array:
        """Return the sum of conditional log10 token probabilities for each text, including its end token."""
        windows = self._windows(packed_ids)
        window_scores = np.empty(len(windows.tokens))
        for start in range(0, len(window_scores), WINDOWS_PER_SCORING_BATCH):
            batch = slice(start, start + WINDOWS_PER_SCORING_BATCH)
            tokens = windows.tokens[batch]
            log_probs = self.log_share_of_leaf.take(tokens[:, -self.shape.stride :])
            log_probs += log_probabilities(
                self.shape, self.weights, *self._places(tokens)
            )
            window_scores[batch] = (log_probs * windows.counted[batch]).sum(axis=1)
        return pa.array(np.bincount(windows.texts, window_scores) / math.log(10))

    def train_replica(
        self, lr: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run Adam over every window of the input texts, and yield the weight deltas with the number of tokens seen.

        Deltas are yielded in slices so that tasks can average them in parallel. They are zero for unseen tokens.
        """
        exempt_modules_from_collection()
        weights = self.weights.copy()
        steps = 0
        n_tokens = 0
        exp_avg, exp_avg_sq = np.zeros((2, len(weights)), weights.dtype)
        for texts in (
            chunk for batch in batches for chunk in iter_bounded_slices(batch["ids"])
        ):
            windows = self._windows(texts)
            n_tokens += windows.counted.sum()
            order = np.random.default_rng(steps).permutation(len(windows.tokens))
            for start in range(0, len(order), WINDOWS_PER_BATCH):
                batch = order[start : start + WINDOWS_PER_BATCH]
                gradient = self._forward(weights, windows.tokens[batch]).gradient(
                    windows.counted[batch]
                )
                steps += 1
                weights -= _adam_step(
                    gradient,
                    exp_avg,
                    exp_avg_sq,
                    lr * math.sqrt(1 - _SQUARE_MOMENTUM**steps),
                )
        if steps:
            offsets = np.arange(0, len(weights), WEIGHTS_PER_SLICE)
            deltas = np.split(weights - self.weights, offsets[1:])
            yield pa.record_batch(
                {
                    "start": offsets,
                    "change": deltas,
                    "n_tokens": [float(n_tokens)] * len(offsets),
                }
            )

    def _windows(self, packed_ids: pa.Array) -> Windows:
        boundary_id = len(self.rows) - 1
        offsets, data = byte_view(packed_ids)
        ids = data.view(token_id_dtype(boundary_id))
        return Windows.over(ids, offsets // ids.itemsize, boundary_id, self.shape)

    def _forward(self, weights: np.ndarray, tokens: np.ndarray) -> ForwardPass:
        return ForwardPass(self.shape, weights, *self._places(tokens))

    def _places(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.rows.take(tokens[:, :-1]), self.leaves.take(
            tokens[:, -self.shape.stride :]
        )


def _adam_step(
    gradient: np.ndarray, exp_avg: np.ndarray, exp_avg_sq: np.ndarray, lr: float
) -> np.ndarray:
    """Update both moment estimates in place and return the step. ``gradient`` is overwritten as scratch space."""
    step = gradient - exp_avg
    exp_avg += np.multiply(step, 1 - _MOMENTUM, out=step)
    gradient *= gradient
    gradient -= exp_avg_sq
    exp_avg_sq += np.multiply(gradient, 1 - _SQUARE_MOMENTUM, out=gradient)
    denominator = np.sqrt(exp_avg_sq, out=gradient)
    denominator += _LEAST_SCALE
    return np.divide(np.multiply(exp_avg, lr, out=step), denominator, out=step)


def train_language_model(
    encoded: DataFrame, vocabulary_size: int, plan: TrainingPlan = TrainingPlan()
) -> LanguageModel:
    """Train on every token in a DataFrame of ``doc_id`` and ``ids``, packed as ``token_id_dtype(vocabulary_size)``.

    The input is scanned once per round, and the result does not depend on its partitioning. Empty input gives a
    uniform distribution over tokens.
    """
    ship_package(encoded.sparkSession)
    count_fn = functools.partial(_count_tokens, vocabulary_size)
    totals = (
        encoded.select("ids")
        .mapInArrow(count_fn, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), vocabulary_size + 1
    )
    model = LanguageModel.from_counts(counts, plan.shape, plan.seed)

    n_buckets = 2**plan.rounds - 1
    hashed = encoded.select(
        "ids", xxhash64("doc_id", crc32("ids"), lit(plan.seed)).alias("draw")
    )
    for round_idx in range(plan.rounds):
        subset = hashed.where(
            (pmod("draw", lit(n_buckets)) + 1).between(
                2**round_idx, 2 ** (round_idx + 1) - 1
            )
        )
        n_replicas = min(
            1 + int(counts.sum() * 2**round_idx / n_buckets / plan.tokens_per_replica),
            plan.max_replicas,
        )
        train_fn = functools.partial(
            model.train_replica, plan.learning_rate * (1 - round_idx / plan.rounds)
        )
        partitioned = subset.repartition(n_replicas, "draw").sortWithinPartitions(
            "draw"
        )
        deltas = partitioned.mapInArrow(
            train_fn, "start bigint, change array<float>, n_tokens double"
        )
        weighted_mean = Summarizer.mean(array_to_vector(col("change")), col("n_tokens"))
        weights = model.weights.copy()
        # Shuffle the slices before aggregating, because a partial mean is several times the size of a slice.
        for start, delta in (
            deltas.repartition("start").groupBy("start").agg(weighted_mean).collect()
        ):
            weights[start : start + len(delta)] += delta.toArray()
        model = replace(model, weights=weights)
    return model


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    codec: BytePairCodec,
    plan: TrainingPlan = TrainingPlan(),
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score the full text of every document.

    Returns ``doc_id``, ``held_out``, the word baseline's ``n_tokens``, ``n_known``, ``train_tokens`` and
    ``base_score``, then the model's ``score`` (log10 probability), ``n_subwords`` and per-subword ``perplexity``.

    A null or empty text is scored as just its end token, and a null ``held_out`` is treated as false. Duplicate rows
    are kept for both training and scoring. Extra columns are ignored. Empty input gives an empty result.
    """
    docs = docs.select(
        "doc_id",
        text_or_empty("text").alias("text"),
        held_out.eqNullSafe(True).alias("held_out"),
    )
    counts = count_words(docs.where(~col("held_out")))
    baseline = score_words(docs, counts)

    encoded = encode_packed(docs, codec, token_id_dtype(codec.size))
    encoded = encoded.select(
        "doc_id", xxhash64("text").alias("text_hash"), "held_out", "ids"
    )
    encoded = stored(encoded, "subwords", _SUBWORD_PARQUET_OPTIONS)
    model = train_language_model(encoded.where(~col("held_out")), codec.size, plan)
    score_udf = make_batch_udf(docs.sparkSession, model.log10_probabilities, "double")
    # A struct join key is null-safe, so rows with a null id still match.
    join_key = struct("doc_id", "text_hash").alias("key")
    n_subwords = (
        (length("ids") / token_id_dtype(codec.size).itemsize + 1)
        .cast("bigint")
        .alias("n_subwords")
    )
    scores = encoded.select(
        join_key, "held_out", score_udf("ids").alias("score"), n_subwords
    ).dropDuplicates(["key"])
    return (
        baseline.select(join_key, "*")
        .join(scores, "key")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            lit(counts.n_tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
            "n_subwords",
            F.pow(lit(10), -col("score") / col("n_subwords")).alias("perplexity"),
        )
    )


def _count_tokens(
    vocabulary_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(vocabulary_size + 1, np.int64)
    for texts in (
        chunk for batch in batches for chunk in iter_bounded_slices(batch["ids"])
    ):
        counts += np.bincount(
            byte_view(texts)[1].view(token_id_dtype(vocabulary_size)),
            minlength=len(counts),
        )
        counts[-1] += len(texts)
    yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

"""Test the attention network against a reference model and numerical gradients, and corpus scores against brute force."""

import math
import random
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm import attention, language_model, queries
from riskloom.llm.attention import ForwardPass, NetworkShape, Windows
from riskloom.llm.language_model import (
    LanguageModel,
    TrainingPlan,
    score_corpus,
    train_language_model,
)
from riskloom.llm.word_frequencies import count_words, score_words
from tests.llm.support import generate_text, table

SHAPE = NetworkShape(context=6, stride=4, embeddings=10, width=4, hidden=5, branching=3)
BOUNDARY_TOKEN_ID = 12


def packed(*texts):
    return pa.array([bytes(ids) for ids in texts])


def make_random_model():
    model = LanguageModel.from_counts(np.arange(BOUNDARY_TOKEN_ID + 1.0), SHAPE)
    return replace(
        model, weights=np.random.default_rng(0).normal(0, 0.7, len(model.weights))
    )


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def hierarchical_softmax(groups, leaves, hidden):
    group_size = math.ceil(len(leaves) / len(groups))
    group_leaves = np.split(leaves, range(group_size, len(leaves), group_size))
    return np.concatenate(
        [
            prob * softmax(w @ hidden)
            for prob, w in zip(softmax(groups @ hidden), group_leaves)
        ]
    )


def next_token_probabilities(model, context_ids):
    weights = model.shape.unpack(model.weights)
    embedded = (
        weights["token"][model.rows[context_ids]]
        + weights["position"][: len(context_ids)]
    )
    attended = softmax(embedded @ weights["query"] @ embedded[-1]) @ embedded
    hidden = np.append(
        1,
        np.maximum(embedded[-1] @ weights["own"] + attended @ weights["attended"], 0)[
            1:
        ],
    )
    head = hierarchical_softmax(weights["group"], weights["leaf"], hidden)
    leaf_probs = np.append(
        head[:-1],
        head[-1]
        * hierarchical_softmax(weights["tail_group"], weights["tail_leaf"], hidden),
    )
    return leaf_probs[model.leaves] * np.exp(model.log_share_of_leaf)


def score_unigram_baseline(train_texts, texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for tokens in map(tokenize, texts):
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), pytest.approx(score)


def test_windows_predict_each_token_and_end_of_text_once():
    texts = [list(range(length)) for length in (0, 3, 4, 11, 1)]
    offsets = np.cumsum([0, *map(len, texts)])
    windows = Windows.over(np.array(sum(texts, [])), offsets, BOUNDARY_TOKEN_ID, SHAPE)
    for text_index, ids in enumerate(texts):
        mask = windows.texts == text_index
        assert windows.tokens[mask, -SHAPE.stride :][
            windows.counted[mask]
        ].tolist() == [*ids, BOUNDARY_TOKEN_ID]


def test_each_prediction_uses_more_than_half_the_default_context():
    shape, ids = NetworkShape(), np.arange(100)
    windows = Windows.over(ids, np.array([0, len(ids)]), len(ids), shape)
    for window, position in zip(*np.nonzero(windows.counted)):
        *context_ids, token = windows.tokens[
            window, : shape.context - shape.stride + position + 2
        ]
        assert set(ids[:token][-(shape.context // 2 + 1) :]) <= set(context_ids)


def test_batched_scores_match_autoregressive_reference():
    model = make_random_model()
    texts = [
        random.Random(n).choices(range(BOUNDARY_TOKEN_ID), k=n) for n in (0, 3, 4, 2000)
    ]
    expected = []
    for ids in texts:
        padded = [BOUNDARY_TOKEN_ID] * 3 + ids + [BOUNDARY_TOKEN_ID]
        log_prob = 0
        for position in range(len(ids) + 1):
            probs = next_token_probabilities(
                model, padded[position - position % SHAPE.stride : position + 3]
            )
            assert probs.sum() == pytest.approx(1)
            log_prob += math.log10(probs[padded[position + 3]])
        expected.append(log_prob)
    assert model.log10_probabilities(packed(*texts)).to_pylist() == pytest.approx(
        expected
    )


def test_scoring_uses_about_one_matmul_per_group_and_matches_training_pass(monkeypatch):
    model = make_random_model()
    text = packed(random.Random(0).choices(range(BOUNDARY_TOKEN_ID), k=20_000))
    windows = model._windows(text)
    expected = model._forward(model.weights, windows.tokens).log_probabilities()[
        windows.counted
    ].sum() / math.log(10)
    instances = []
    softmax_cls = attention._TwoLevelSoftmax
    monkeypatch.setattr(
        attention,
        "_TwoLevelSoftmax",
        lambda *args: instances.append(softmax_cls(*args)) or instances[-1],
    )
    assert model.log10_probabilities(text).to_pylist() == pytest.approx(
        [expected], rel=1e-12
    )
    assert sum(len(instance.spans) for instance in instances) < 20


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    model = make_random_model()
    shape, weights = model.shape, model.weights
    rows = rng.integers(0, 13, (7, 6))
    leaves = rng.integers(0, 13, (7, 4))
    loss_mask = rng.random((7, 4)) < 0.8

    def loss(perturbed_weights):
        return -(
            ForwardPass(shape, perturbed_weights, rows, leaves).log_probabilities()
            * loss_mask
        ).sum()

    numerical = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        ForwardPass(shape, weights, rows, leaves).gradient(loss_mask),
        numerical,
        atol=1e-5,
    )


@pytest.mark.parametrize("width", [3, 16])
def test_embedding_gradients_accumulate_over_repeated_tokens(width):
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 5, (7, 6))
    updates = rng.random((7, 6, width), np.float32)
    actual, expected = np.zeros((2, 5, width), np.float32)
    attention._scatter_add_rows(actual, rows, updates)
    np.add.at(expected, rows, updates)
    np.testing.assert_array_equal(actual, expected)


def test_adam_step_matches_formula_and_allocates_one_vector():
    gradient, first_moment, second_moment = np.random.default_rng(3).random(
        (3, 100_000)
    )
    expected = (
        0.5
        * (0.9 * first_moment + 0.1 * gradient)
        / (np.sqrt(0.99 * second_moment + 0.01 * gradient**2) + 1e-3)
    )
    tracemalloc.start()
    step = language_model._adam_step(gradient, first_moment, second_moment, 0.5)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(step, expected, rtol=1e-12)
    assert peak < 1.5 * step.nbytes


@pytest.mark.parametrize("n_seen", [576, 3000, 49_409])
def test_each_seen_token_has_unique_embedding_and_leaf(n_seen):
    counts = np.random.default_rng(0).permutation(
        np.maximum(n_seen - np.arange(49_409.0), 0)
    )
    model = LanguageModel.from_counts(counts, NetworkShape())
    for indices in (model.rows, model.leaves):
        assert (np.bincount(indices)[indices[counts > 0]] == 1).all()


def test_predicts_rare_tokens_from_context():
    rng, pairs = random.Random(0), [[8, 10], [9, 11]]
    texts = [
        [n for _ in range(20) for n in rng.choices(range(8), k=8) + rng.choice(pairs)]
        for _ in range(3000)
    ]
    counts = np.append(np.bincount(np.ravel(texts)), len(texts))
    model = LanguageModel.from_counts(counts, replace(SHAPE, width=16, hidden=16))
    (update_batch,) = model.train_replica(
        0.03, [pa.record_batch({"ids": packed(*texts)})]
    )
    model = replace(
        model, weights=model.weights + update_batch["change"].flatten().to_numpy()
    )
    suffixes = [*pairs, [8, 11], [9, 10]]
    scores = model.log10_probabilities(
        packed(*([*range(8), *suffix] * 10 for suffix in suffixes))
    ).to_numpy()
    assert (scores[:2].min() - scores[2:].max()) / 10 > 1


def test_averaged_replicas_learn_attention_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = [rng.choices(range(8), k=2) * 200 for _ in range(2500)]
    encoded_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "ids": packed(*texts)})
    )
    plan = TrainingPlan(
        replace(SHAPE, width=16, hidden=16), rounds=2, tokens_per_replica=250_000
    )
    model = train_language_model(encoded_df, BOUNDARY_TOKEN_ID, plan)
    alternating_score, random_score = model.log10_probabilities(
        packed([3, 5] * 50, rng.choices(range(8), k=100))
    ).to_pylist()
    # The previous token is uninformative here, so without attention the per-token loss would be log10(8), about 0.9.
    assert alternating_score / 100 > -0.2 and random_score / 100 < -0.9
    repartitioned_model = train_language_model(
        encoded_df.repartition(3), BOUNDARY_TOKEN_ID, plan
    )
    np.testing.assert_allclose(repartitioned_model.weights, model.weights, atol=1e-3)


def test_rare_words_are_scored_via_join(spark):
    texts = [generate_text(n, 60) for n in range(40)] + ["É é A a " + "x" * 100] * 2
    counts = count_words(table(spark, enumerate(texts[10:])), broadcast_words=30)
    rows = (
        score_words(table(spark, enumerate(texts)), counts).orderBy("doc_id").collect()
    )
    assert 0 < counts.frequent.num_rows <= 30
    scores = [
        (row.n_tokens, row.n_known, counts.n_tokens, row.base_score) for row in rows
    ]
    assert scores == list(score_unigram_baseline(texts[10:], texts))


def test_score_corpus_handles_edge_case_rows(spark, codec):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(4, 200_000)),
        (5, "held out id"),
    ]
    docs = table(spark, rows).withColumns(
        dict.fromkeys(["ids", "score", "held_out"], lit("extra"))
    )
    result = score_corpus(docs, col("doc_id") == 5, codec).orderBy("doc_id").collect()
    texts = [text for _, text in rows]
    assert [row[:2] for row in result] == [(doc_id, doc_id == 5) for doc_id, _ in rows]
    assert [row[2:6] for row in result] == list(
        score_unigram_baseline(texts[:-1], texts)
    )
    assert all(-math.inf < row.score < 0 for row in result) and result[
        1
    ].score == pytest.approx(result[2].score)


def test_score_corpus_handles_empty_training_set_and_empty_input(spark, codec):
    row = score_corpus(
        table(spark, [(1, "a b")]), lit(True), codec, TrainingPlan(rounds=1)
    ).first()
    assert row[2:6] == (3, 0, 0, 0) and row.perplexity == pytest.approx(
        codec.size + 1, rel=1e-4
    )
    assert (
        score_corpus(
            table(spark, []), lit(False), codec, TrainingPlan(rounds=1)
        ).collect()
        == []
    )


def test_scores_full_corpus_and_beats_unigram_on_held_out_set(
    spark, small_folder, tokenizer
):
    docs = (
        pq.read_table(f"{small_folder}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in docs["doc_id"]]
    train_texts, test_texts = (
        [text for text, flag in zip(docs["text"], held_out) if flag == split]
        for split in (False, True)
    )
    rows = (
        queries.compute_language_model_scores(spark, small_folder)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.held_out for row in rows] == held_out
    assert [row[2:6] for row in rows] == list(
        score_unigram_baseline(train_texts, docs["text"])
    )

    counts = (
        np.bincount(
            [n for text in train_texts for n in tokenizer.encode(text).ids],
            minlength=49_409,
        )
        + 0.5
    )
    unigram_score = sum(
        np.log10(counts[tokenizer.encode(text).ids] / counts.sum()).sum()
        for text in test_texts
    )
    assert sum(row.score for row in rows if row.held_out) > 0.85 * unigram_score

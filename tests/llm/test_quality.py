"""Test quality metrics against brute force, and the quality classifier on held-out labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from riskloom.llm import queries
from riskloom.llm.batches import TokenizedTexts
from riskloom.llm.quality import (
    assess_quality,
    filter_quality_documents,
    platt_scaling,
    train_quality_model,
)
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.text_measures import compute_text_metrics
from tests.llm.support import generate_text, table

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
WORD_PATTERN = re.compile("[^\x20\x09-\x0d]+")


def plain_measures(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_corrupted_text(seed):
    """Generate synthetic text corrupted with symbol noise."""
    return generate_text(seed, 80).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    docs = table(
        spark,
        [
            (n, generate_corrupted_text(n) if n % 2 else generate_text(n, 80))
            for n in range(60)
        ]
        + [(0, generate_text(0, 80)), (60, None)],
    )
    labels = [(n, 1 - n % 2) for n in range(60)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (60, 0),
        (99, 0),
        (4, 7),
    ]
    return train_quality_model(
        docs.withColumn("label", lit("extra")), table(spark, labels, LABEL_SCHEMA)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("aé#|   \n\n\t\r\x0b\x1c\xa0🙂", max_size=60), min_size=1, max_size=5
    )
)
def test_text_metrics_match_brute_force(texts):
    array = pa.array(["before", *texts])[1:]
    assert list(
        zip(*compute_text_metrics(array, TokenizedTexts.of(array)).values())
    ) == list(map(plain_measures, texts))


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=50_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(1 - 3 * margins))
    assert platt_scaling(margins, labels.astype(float)) == pytest.approx(
        (3, -1), abs=0.1
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(
    spark, small_folder
):
    docs, labels = (
        read_corpus_table(spark, small_folder, name) for name in ("documents", "labels")
    )
    fitted_model = train_quality_model(docs, labels.where("doc_id % 3 != 0"))
    held_out_df = docs.join(labels.where("doc_id % 3 = 0"), "doc_id")
    rows = assess_quality(held_out_df, fitted_model).where("NOT base_failed").collect()
    assert {row.quality for row in rows} == {0, 1}
    assert np.mean([row.kept == row.quality for row in rows]) >= 0.98
    assert np.mean([(row.probability - row.quality) ** 2 for row in rows]) < 0.02


def test_applies_base_rules_and_handles_edge_case_rows(spark, model):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    cases = [
        (1, None, False),
        (2, "", False),
        (3, generate_text(3, 49), False),
        (4, generate_text(4, 50), True),
        (4, generate_text(4, 50), True),
        (None, half_repeated, True),
        (
            5,
            f"{generate_text(1, 15)} {generate_text(2, 29)} {generate_text(1, 15)}",
            False,
        ),
        (6, generate_corrupted_text(600), False),
        (7, generate_text(7, 400_000), True),
    ]
    docs = table(spark, [case[:2] for case in cases]).withColumns(
        dict.fromkeys(["kept", "Verdict"], lit("extra"))
    )
    assert [
        row.kept for row in assess_quality(docs, model).select("kept").collect()
    ] == [case[2] for case in cases]
    filtered_rows = filter_quality_documents(docs, model).collect()
    assert list(map(tuple, filtered_rows)) == [
        (doc_id, text, "extra", "extra") for doc_id, text, passes in cases if passes
    ]
    assert assess_quality(table(spark, []), model).collect() == []


def test_falls_back_to_base_rules_when_a_class_is_missing(spark):
    docs = table(spark, [(n, generate_corrupted_text(n)) for n in range(9)])
    assert train_quality_model(docs, table(spark, [], LABEL_SCHEMA)) is None
    assert (
        train_quality_model(
            docs, table(spark, [(n, 1) for n in range(9)], LABEL_SCHEMA)
        )
        is None
    )
    assert (
        train_quality_model(
            docs,
            table(spark, [(n, n % 2) for n in range(9)], LABEL_SCHEMA),
            max_chars=1,
        )
        is None
    )
    assert {
        (row.kept, row.probability) for row in assess_quality(docs, None).collect()
    } == {(True, None)}


def test_full_corpus_metrics_match_brute_force(spark, tiny_folder):
    texts = dict(
        read_corpus_table(spark, tiny_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.assess_document_quality(spark, tiny_folder).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: plain_measures(text) for doc_id, text in texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)

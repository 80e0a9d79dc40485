"""A word unigram model over an unbounded vocabulary, used as a baseline for the neural language model.

Texts are ASCII-lowercased and split on ASCII whitespace. Every text also has one end token.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from riskloom.llm.batches import (
    TokenizedTexts,
    make_batch_udf,
    iter_bounded_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    lookup_indices,
    prepare_workers,
)
from riskloom.llm.expressions import text_or_empty
from riskloom.llm.tables import stored
from riskloom.session import exempt_modules_from_collection

SMOOTHING = 0.5
MAX_BROADCAST_WORDS = 400_000
MAX_BROADCAST_WORD_BYTES = 64

_SLICES_PER_SUM = 16
_PARTIAL_SCORE_SCHEMA = (
    "n_words bigint, n_frequent bigint, gain double, rare array<string>"
)


@dataclass(frozen=True)
class WordCounts:
    """A word frequency table and the corpus totals needed to convert counts to probabilities."""

    table: DataFrame
    frequent: pa.Table
    n_texts: int
    n_tokens: int
    n_distinct: int


def count_words(
    docs: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS
) -> WordCounts:
    """Count all words in the corpus, and collect up to ``broadcast_words`` short, frequent words to the driver."""
    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(text_or_empty("text")).mapInArrow(
        _compute_partial_counts, "word string, count bigint"
    )
    counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    bucket = floor(log2("count"))
    histogram = sorted(
        counts.groupBy(bucket).agg(count("word"), F.sum("count")).collect(),
        reverse=True,
    )
    within_limit = np.cumsum([words for _, words, _ in histogram]) <= broadcast_words
    top_buckets = [
        bucket_id for (bucket_id, _, _), fits in zip(histogram, within_limit) if fits
    ]
    frequent = counts.where(
        bucket.isin(top_buckets) & (octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    ).toArrow()
    n_texts = docs.count()
    n_tokens = sum(tokens for _, _, tokens in histogram)
    n_distinct = sum(words for _, words, _ in histogram)
    return WordCounts(
        counts,
        frequent.combine_chunks(),
        n_texts,
        n_tokens + n_texts,
        n_distinct + (n_texts > 0),
    )


def score_words(docs: DataFrame, counts: WordCounts) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_tokens``, ``n_known`` and the log10 probability ``base_score`` per row.

    A token seen c times has probability (c + 0.5) / (N + 0.5 (V + 1)). Frequent words use a map-side lookup and only
    the rest are joined to the counts, which avoids join skew. A null or empty text is scored as just the end token.
    """
    text = text_or_empty("text")
    score_udf = make_batch_udf(
        docs.sparkSession,
        functools.partial(_score_frequent_words, counts.frequent),
        _PARTIAL_SCORE_SCHEMA,
    )
    partial_scores = docs.select(
        "doc_id", xxhash64(text).alias("text_hash"), score_udf(text).alias("found")
    )
    row_id = monotonically_increasing_id().alias("row")
    partial_scores = stored(
        partial_scores.select(row_id, "doc_id", "text_hash", "found.*"), "word-scores"
    )
    rare_scores = (
        partial_scores.select("row", explode("rare").alias("word"))
        .join(counts.table.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            count("word").alias("n_rare"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("rare_gain"),
        )
    )
    # A token's score is the out-of-vocabulary log probability plus a count-dependent gain.
    oov_log_prob = math.log10(
        SMOOTHING / (counts.n_tokens + SMOOTHING * (counts.n_distinct + 1))
    )
    gain = (
        col("gain")
        + coalesce("rare_gain", lit(0))
        + math.log10(1 + counts.n_texts / SMOOTHING)
    )
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "text_hash",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_frequent") + coalesce("n_rare", lit(0)) + min(counts.n_texts, 1)).alias(
            "n_known"
        ),
        ((col("n_words") + 1) * oov_log_prob + gain).alias("base_score"),
    )


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts across slices, which is several times cheaper than sending each slice's to the JVM."""
    exempt_modules_from_collection()
    slices = (
        TokenizedTexts.of(pc.ascii_lower(texts))
        for batch in batches
        for texts in iter_bounded_slices(batch.column(0))
    )
    counts = (
        pa.table({"word": words.spellings, "count": np.bincount(words.codes)})
        for words in slices
    )
    while tables := list(islice(counts, _SLICES_PER_SUM)):
        aggregated = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from aggregated.rename_columns(["word", "count"]).to_batches()


def _score_frequent_words(frequent: pa.Table, texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    counts = np.append(frequent["count"].to_numpy(), 0)[
        lookup_indices(words.spellings, frequent["word"])
    ]
    is_rare = (counts == 0)[words.codes]
    rare_offsets = lengths_to_offsets(is_rare)[words.offsets]
    gains = np.bincount(
        offsets_to_segment_ids(words.offsets),
        np.log10(1 + counts / SMOOTHING)[words.codes],
        len(texts),
    )
    columns = {
        "n_words": np.diff(words.offsets),
        "n_frequent": np.diff(words.offsets - rare_offsets),
        "gain": gains.astype(np.float64),
        "rare": pa.ListArray.from_arrays(
            rare_offsets, words.spellings.take(words.codes[is_rare])
        ),
    }
    return pa.record_batch(columns).to_struct_array()

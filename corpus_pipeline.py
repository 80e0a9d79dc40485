"""Turn raw documents into packed training sequences: quality filtering, near-deduplication, PII masking and packing.

Each stage takes the session, the previous stage's output and the input table directory. All stages except the last
preserve their input columns, regardless of column names. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.packing import pack_pieces
from riskloom.llm.pii import mask_pii
from riskloom.llm.quality import filter_quality_documents
from riskloom.llm.queries import (
    build_checksummed_pieces,
    train_quality_model_from_labels,
)
from riskloom.llm.tables import read_corpus_table, stored


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or by a model trained on the labels in ``sf_dir``.

    Null and empty texts are dropped. Each row is evaluated only on its full text, so duplicate rows get the same
    result and nulls in other columns have no effect.
    """
    return filter_quality_documents(
        docs, train_quality_model_from_labels(spark, sf_dir)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. One row is kept per duplicate id, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``.

    No rows are dropped. A null text stays null and has a null length.
    """
    return mask_pii(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence of at most 4096 tokens.

    All rows are packed, including duplicates and rows with a null id. A null or empty text produces only the end
    token, and long texts are split.
    """
    return pack_pieces(build_checksummed_pieces(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("pii", mask),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

"""Queries that apply the corpus operators to full input tables. Each takes a SparkSession and the input folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from riskloom.llm.bpe import BytePairCodec, decode_ids, encode_texts
from riskloom.llm.jaccard_join import jaccard_join
from riskloom.llm.language_model import score_corpus
from riskloom.llm.packing import split_into_pieces, pack_pieces
from riskloom.llm.pii import BASE_KINDS, detect_pii
from riskloom.llm.quality import QualityModel, assess_quality, train_quality_model
from riskloom.llm.style_tree import extract_main_text
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.top_k import quantize, top_k_by_inner_product

END_OF_DOCUMENT = 1


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def train_quality_model_from_labels(
    spark: SparkSession, folder: str
) -> QualityModel | None:
    """Train the quality model on the labelled documents in ``folder``."""
    return train_quality_model(
        _texts(spark, folder), read_corpus_table(spark, folder, "labels")
    )


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces no longer than one sequence and add a CRC-32 of each piece's token ids."""
    return split_into_pieces(docs, BytePairCodec.load(), END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("ids")
    )


def extract_page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def find_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector whose id is divisible by 50, find the top five other vectors by quantized inner product."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k_by_inner_product(vectors, vectors.where(col("vec_id") % 50 == 0), k=5)


def summarise_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise PII per document: counts and a digest of the base-kind spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detect_pii(_texts(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("top_score"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    return pack_pieces(build_checksummed_pieces(_texts(spark, folder)).drop("ids"))


def assess_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics, quality probability and filter decision."""
    return assess_quality(
        _texts(spark, folder), train_quality_model_from_labels(spark, folder)
    ).drop("text")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    codec = BytePairCodec.load()
    return decode_ids(
        encode_texts(_texts(spark, folder), codec).drop("text"), codec
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def cluster_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(_texts(spark, folder)).drop("text_hash")


def compute_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with language models trained on an 80% split of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_corpus(_texts(spark, folder), held_out, BytePairCodec.load())

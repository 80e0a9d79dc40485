"""Test best-two-fit bin packing against a sequential reference implementation."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from riskloom.llm import queries
from riskloom.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_sequences,
)
from tests.llm.support import generate_text, table
from tests.support import collect_sorted_rows


def reference_best_two_fit(lengths, capacity):
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        while len(current_bin) > 1:
            smallest = min(current_bin)
            pairs = [
                p
                for p in combinations(unpacked, 2)
                if smallest < sum(p) <= capacity - sum(current_bin) + smallest
            ]
            if not pairs:
                break
            current_bin.remove(smallest)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                unpacked.remove(length)
                current_bin.append(length)
            unpacked = sorted([*unpacked, smallest], reverse=True)
        bins.append(Counter(current_bin))
    return bins


def plan_bins(lengths, capacity):
    patterns = plan_sequences(
        np.bincount(np.array(lengths, int), minlength=capacity + 1)
    )
    return [Counter(pattern) for pattern, repeats in patterns for _ in range(repeats)]


def assert_contiguous_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *starts, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == starts and end <= capacity
    return sequences


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 9)), max_size=9))
def test_plan_matches_sequential_best_two_fit(counts):
    lengths = [length for length, count in counts for _ in range(count)]
    assert plan_bins(lengths, 30) == reference_best_two_fit(lengths, 30)


def test_replacing_smallest_piece_reduces_sequence_count():
    assert plan_bins([5, 4, 4, 3, 2, 2], 10) == [Counter([5, 3, 2]), Counter([4, 4, 2])]


def test_pack_pieces_matches_plan_regardless_of_partitioning(spark):
    length = when(col("id") % 3 == 0, 17).otherwise(pmod(xxhash64("id"), lit(64)) + 1)
    pieces = spark.range(6000).select(
        col("id").alias("doc_id"), lit(0).alias("piece"), length.alias("length")
    )
    pieces = pieces.withColumns(
        dict.fromkeys(["offset", "rank", "row", "shard"], lit("extra"))
    )
    packed_df = pack_pieces(pieces, 64)
    sequences = assert_contiguous_sequences(packed_df.collect(), 64)
    bins = [
        Counter(piece.length for piece in sequence) for sequence in sequences.values()
    ]
    assert bins == plan_bins([row.length for row in pieces.collect()], 64)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(pieces.repartition(3), 64)
    )


def test_edge_case_documents_round_trip_through_packing(spark, codec, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(4, 5000)),
        (5, "a " * 31),
    ]
    packed_df = pack_pieces(
        split_into_pieces(table(spark, rows).withColumn("ids", lit(0)), codec, 1, 32),
        32,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    expected = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.start == 32 * row.piece
        restored[row.doc_id].extend(
            sequences[row.sequence_id][row.offset : row.offset + row.length]
        )
    for doc_id, text in rows:
        expected[doc_id].extend([*tokenizer.encode(text or "").ids, 1])
    assert restored == expected


def test_handles_empty_input_and_rejects_oversized_pieces(spark, codec):
    assert pack_pieces(split_into_pieces(table(spark, []), codec, 1)).collect() == []
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)


def test_packs_full_corpus_with_near_optimal_sequence_count(
    spark, small_folder, tokenizer
):
    expected = set()
    for doc in pq.read_table(f"{small_folder}/documents.parquet").to_pylist():
        ids = np.array([*tokenizer.encode(doc["text"]).ids, 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.add(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    rows = queries.pack_documents(spark, small_folder).collect()
    assert {row[:5] for row in rows} == expected
    assert (
        len(assert_contiguous_sequences(rows, 4096))
        <= sum(row.length for row in rows) // 4096 + 2
    )

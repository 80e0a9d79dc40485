"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which has one entry per
possible length regardless of corpus size. Spark then ranks the pieces within each length and joins them to their slots
in the plan. The result matches a sequential packing of the whole corpus, with no waste at partition boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.bpe import BytePairCodec, encode_packed
from riskloom.llm.tables import stored
from riskloom.sources.literal import create_local_dataframe

SEQUENCE_CAPACITY = 4096
ID_TYPE = np.dtype("<u4")
SHARDS_PER_LENGTH = 1024

_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, each bigint, first_sequence bigint, first_offset bigint"


def split_into_pieces(
    docs_df: DataFrame,
    codec: BytePairCodec,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split only the documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null
    or empty text yields one piece containing only ``end_id``. Duplicate rows each produce their own pieces, null
    document ids are preserved, and other columns are ignored.
    """
    encoded_df = encode_packed(docs_df.select("doc_id", "text"), codec, ID_TYPE)
    terminated_df = encoded_df.select(
        "doc_id", concat("ids", lit(np.array(end_id, ID_TYPE).tobytes())).alias("ids")
    )
    max_bytes = capacity * ID_TYPE.itemsize
    pieces = transform(
        sequence(lit(1), F.length("ids"), lit(max_bytes)),
        lambda pos: substring("ids", pos, max_bytes),
    )
    return terminated_df.select(
        "doc_id", posexplode(pieces).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on a DataFrame with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously. Ties between equal lengths are broken by a hash of
    ``doc_id`` and ``piece``, so the result does not depend on partitioning. Empty input gives an empty result. Raises
    ``ValueError`` if any length is null or outside the range 1 to ``capacity``.
    """
    shard = pmod(xxhash64("doc_id", "piece"), lit(SHARDS_PER_LENGTH)).alias("shard")
    sharded_df = stored(
        pieces_df.drop("sequence_id", "offset").select(
            struct("*").alias("row"), "length", shard
        ),
        "pieces",
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        sharded_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        histogram[length] = count
    slots_df = create_local_dataframe(
        pieces_df.sparkSession, _plan_slots(histogram), _SLOT_SCHEMA
    )

    # Lengths can be heavily skewed, so rank within each shard and add the shard's offset.
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets_df = (
        sharded_df.groupBy("length", "shard")
        .count()
        .select("length", "shard", shard_offset.alias("earlier"))
    )
    rank_in_shard = (
        row_number().over(
            Window.partitionBy("length", "shard").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked_df = sharded_df.join(
        shard_offsets_df.hint("shuffle_hash"), ["length", "shard"]
    ).withColumn("rank", col("earlier") + rank_in_shard)
    packed_df = ranked_df.join(broadcast(slots_df), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return packed_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ordered ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece)).alias(
        "ids"
    )
    doc_ids = col("parts.doc_id").alias("doc_ids")
    offsets = col("parts.offset").alias("offsets")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, doc_ids, offsets)
    )


def plan_sequences(histogram: np.ndarray) -> Iterator[tuple[dict[int, int], int]]:
    """Run best-two-fit on a length histogram, yielding each pattern (piece counts by length) and its repeat count.

    A pattern repeats until too few pieces of one of its lengths remain, so there are only a few patterns per length.
    """
    unpacked = histogram.copy()
    while unpacked.any():
        remaining = unpacked.copy()
        free_space = len(histogram) - 1
        while len(candidate_lengths := np.flatnonzero(remaining[: free_space + 1])):
            longest = candidate_lengths[-1]
            num_pieces = min(remaining[longest], free_space // longest)
            remaining[longest] -= num_pieces
            free_space -= num_pieces * longest
        min_remaining = remaining.copy()
        while free_space and (unpacked - remaining).sum() > 1:
            shortest = np.flatnonzero(unpacked - remaining)[0]
            pair = _find_best_fit_pair(remaining, free_space + shortest)
            if sum(pair) <= shortest:
                break
            np.subtract.at(remaining, pair, 1)
            min_remaining = np.minimum(min_remaining, remaining)
            remaining[shortest] += 1
            free_space -= sum(pair) - shortest
        pattern = unpacked - remaining
        lengths = np.flatnonzero(pattern)[::-1]
        repeats = 1 + int((min_remaining[lengths] // pattern[lengths]).min())
        unpacked -= repeats * pattern
        yield dict(zip(lengths.tolist(), pattern[lengths].tolist())), repeats


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the two remaining lengths that best fill ``free_space``, or an empty list if no pair fits.

    Ties go to the most balanced pair, which saves short pieces for later.
    """
    lengths = np.flatnonzero(remaining[: free_space + 1])
    partner_idx = lengths.searchsorted(free_space - lengths, side="right") - 1
    candidates = np.flatnonzero(
        partner_idx >= np.arange(len(lengths)) + (remaining[lengths] < 2)
    )[::-1]
    if not len(candidates):
        return []
    best_idx = candidates[
        (lengths[candidates] + lengths[partner_idx[candidates]]).argmax()
    ]
    return [lengths[best_idx], lengths[partner_idx[best_idx]]]


def _plan_slots(histogram: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, with its rank range, pieces per sequence, first sequence id and offset."""
    next_rank, sequence_id = [0] * len(histogram), 0
    for pattern, repeats in plan_sequences(histogram):
        offset = 0
        for length, num_pieces in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + num_pieces * repeats, num_pieces, sequence_id, offset
            next_rank[length] += num_pieces * repeats
            offset += num_pieces * length
        sequence_id += repeats

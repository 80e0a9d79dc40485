"""Jaccard similarity self-join on word shingles, and near-duplicate removal.

1. Documents with identical shingle sets are deduplicated into one node, so duplicates add no further work.
2. The LSH forest connects nodes into candidate groups. Texts outside any group are not read again.
3. Each group is split into blocks of bounded size, and each block pair is verified with exact intersection counts.
4. Each task reduces its verified edges to a count per node and a spanning forest, so no pairs are shuffled.

Aggregates are checkpointed before they are joined back, so adaptive query execution can split skewed partitions.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    signum,
    struct,
    xxhash64,
)

from riskloom.llm.batches import (
    make_batch_udf,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)
from riskloom.llm.components import connected_components, local_connected_components
from riskloom.llm.expressions import text_or_empty, unique_column_name
from riskloom.llm.lsh_forest import SKETCH_SCHEMA, LSHForest
from riskloom.llm.tables import stored
from riskloom.sources.workspace import materialize

TEXTS_PER_BLOCK = 512
# A text with more shingles than this occupies more than one slot in a block.
SHINGLES_PER_SLOT = 2048

_ROW_KEY = ["doc_id", "text_hash"]
_SHINGLES_PER_PRODUCT = 4096


def jaccard_join(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``n_copies`` and ``text_hash`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the forest's threshold.
    ``n_links`` counts a document's neighbours, of which ``n_copies`` have an identical shingle set. ``class_id`` is the
    smallest id in its connected component. Every link is verified, and each is found with at least the target recall.

    Null texts are treated as empty, and all empty texts are duplicates. A text shorter than one shingle matches only
    texts with the same words. Long texts are not truncated. Rows are deduplicated by id, keeping the text with the
    largest hash. Rows with a null id are dropped. Extra columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    ).dropna()
    texts = texts.withColumn("text_hash", xxhash64("text"))
    sketch_udf = make_batch_udf(docs.sparkSession, forest.sketch, SKETCH_SCHEMA)
    sketches = texts.select(*_ROW_KEY, sketch_udf("text").alias("sketch"))
    sketches = stored(sketches.select(*_ROW_KEY, "sketch.*"), "sketches")

    canonical_text = F.max(struct("text_hash", "size", "fingerprint")).alias("text")
    unique_docs = materialize(
        sketches.groupBy("doc_id").agg(canonical_text).select("doc_id", "text.*")
    )
    groups = unique_docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), count("doc_id").alias("copies")
    )
    members = materialize(
        unique_docs.join(materialize(groups), "fingerprint").drop("fingerprint")
    )
    nodes = members.where("doc_id = node")
    signatures = (
        sketches.select(*_ROW_KEY, "signature")
        .dropDuplicates(_ROW_KEY)
        .join(nodes.select(*_ROW_KEY, "node"), _ROW_KEY)
    )
    grouped = nodes.join(
        connected_components(
            forest.candidate_edges(signatures, _count_sets_by_probe_step(sketches))
        ),
        "node",
    )
    block_fraction = greatest(col("size") / SHINGLES_PER_SLOT, lit(1)) / texts_per_block
    candidates = _with_block_count(
        materialize(grouped.withColumn("room", block_fraction))
    )

    shingle_udf = make_batch_udf(
        docs.sparkSession,
        functools.partial(_build_shingle_lists, forest),
        "array<bigint>",
    )
    candidate_texts = texts.join(
        candidates.hint("shuffle_hash"), _ROW_KEY
    ).dropDuplicates(_ROW_KEY)
    sets = stored(
        candidate_texts.select(
            "node",
            "copies",
            "root",
            "room",
            "blocks",
            shingle_udf("text").alias("shingles"),
        ),
        "sets",
    )
    regrouped = sets.where("blocks = 1").unionByName(
        _split_groups(sets.where("blocks > 1"), forest.threshold)
    )
    verified = materialize(_verify_candidates(regrouped, forest.threshold))

    components = connected_components(
        verified.select(col("node").alias("a"), col("hub").alias("b"))
    )
    clusters = components.join(
        materialize(components.groupBy("root").agg(F.min("node").alias("class_id"))),
        "root",
    )
    link_counts = (
        verified.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(clusters, "node")
    )
    return members.join(materialize(link_counts), "node", "left").select(
        "doc_id",
        coalesce("class_id", "node").alias("class_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        (col("copies") - 1).alias("n_copies"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` cluster, with all columns unchanged.

    Rows with a null id belong to no cluster and are always kept.
    """
    key = ["doc_id", unique_column_name(docs, "text_hash")]
    canonical = (
        jaccard_join(docs, forest)
        .where("doc_id = class_id")
        .select("doc_id", col("text_hash").alias(key[1]))
    )
    deduplicated = docs.withColumn(
        key[1], xxhash64(text_or_empty("text"))
    ).dropDuplicates(key)
    canonical_docs = deduplicated.join(
        canonical.hint("shuffle_hash"), key, "left_semi"
    ).drop(key[1])
    return docs.where(col("doc_id").isNull()).unionByName(canonical_docs)


def _count_sets_by_probe_step(sketches: DataFrame) -> dict[int, int]:
    """Count distinct shingle sets per probe step. The result has at most one entry per tree and depth."""
    return dict(
        sketches.groupBy("probe_step").agg(count_distinct("fingerprint")).collect()
    )


def _build_shingle_lists(forest: LSHForest, texts: pa.Array) -> pa.ListArray:
    sets = list(forest.shingles(texts))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, sets))), np.concatenate(sets).view(np.int64)
    )


def _with_block_count(nodes: DataFrame) -> DataFrame:
    """Add a ``blocks`` column with the number of blocks each node's group needs."""
    return nodes.join(
        materialize(nodes.groupBy("root").agg(ceil(F.sum("room")).alias("blocks"))),
        "root",
    )


def _split_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """Split large groups by prefix filtering, since shared boilerplate can group unrelated texts together.

    With shingles sorted by ascending document frequency, two linked sets overlap within their first n - ceil(t n) + 1
    shingles. Regrouping on these prefixes therefore loses no links, while frequent boilerplate stops connecting texts.
    """
    if sets.isEmpty():
        return sets
    size = F.size("shingles")
    prefix_len = (size - ceil(threshold * size - 1e-9) + 1).alias("leading")
    postings = sets.select("node", prefix_len, "shingles").select(
        "node", "leading", explode("shingles").alias("shingle")
    )
    doc_freqs = postings.groupBy("shingle").agg(
        count("node").alias("holders"), F.min("node").alias("hub")
    )
    postings_with_freq = postings.join(
        materialize(doc_freqs.where("holders > 1")), "shingle", "left"
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(asc_nulls_first("holders"), "shingle")
    )
    prefixes = postings_with_freq.withColumn("rank", rank).where("rank <= leading")
    components = connected_components(
        prefixes.select(col("node").alias("a"), col("hub").alias("b"))
    )
    regrouped = (
        sets.select("node", "room")
        .join(components, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    return sets.drop("root", "room", "blocks").join(
        _with_block_count(materialize(regrouped)), "node"
    )


def _verify_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ``links`` count and local component representative (``hub``) per block pair and linked ``node``."""
    n_blocks = col("blocks")
    blocked = sets.withColumn("block", pmod(xxhash64("node"), n_blocks))
    replicated = blocked.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
    tile = least("block", "other") * n_blocks + greatest("block", "other")
    side = signum(col("block") - col("other")).cast("int")
    tiles = replicated.select(
        "root", tile.alias("tile"), side.alias("side"), "node", "copies", "shingles"
    )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    schema = "node bigint, links bigint, hub bigint"
    return tiles.groupBy("root", "tile").applyInArrow(
        lambda members: _verify_tile(members, ratio), schema
    )


def _verify_tile(members: pa.Table, threshold: Fraction) -> pa.Table:
    nodes, copies, sides = (
        members[name].to_numpy() for name in ("node", "copies", "side")
    )
    sets = members["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    intersection = np.zeros((len(left), len(right)), np.int64)
    for incidence in _iter_incidence_matrices(sets.flatten().to_numpy(), sizes):
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    union = sizes[left, None] + sizes[right] - intersection
    a, b = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    a, b = left[a], right[b]
    is_unique_pair = (sides[a] != 0) | (a < b)
    a, b = a[is_unique_pair], b[is_unique_pair]
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, np.concatenate([a, b]), copies[np.concatenate([b, a])])
    has_links = link_counts > 0
    roots = nodes[local_connected_components(len(nodes), a, b)]
    return pa.table(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "hub": roots[has_links],
        }
    )


def _iter_incidence_matrices(
    shingles: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the binary set-by-shingle incidence matrix in column chunks, skipping shingles that occur only once."""
    order = shingles.argsort()
    run_starts = run_start_mask(shingles[order])
    is_shared = ~(run_starts & np.append(run_starts[1:], True))
    rows = offsets_to_segment_ids(lengths_to_offsets(sizes))[order[is_shared]]
    cols = np.cumsum(run_starts[is_shared]) - 1
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(cols // _SHINGLES_PER_PRODUCT)), len(cols)]
    ):
        incidence = np.zeros((len(sizes), cols[end - 1] - cols[start] + 1), np.float32)
        incidence[rows[start:end], cols[start:end] - cols[start]] = 1
        yield incidence

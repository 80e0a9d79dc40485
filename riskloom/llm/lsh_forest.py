"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) that generates near-duplicate candidates.

Each tree labels a text with its own sequence of MinHash values. Sorted by label, the texts form that tree's prefix
trie, where each trie node is a contiguous run of rows. Matching starts at full depth and shortens the prefix one tree
at a time until the target recall is reached.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit, substring

from riskloom.llm.batches import TokenizedTexts, byte_view, ngram_hashes, run_start_mask
from riskloom.llm.tables import stored

SKETCH_SCHEMA = "fingerprint binary, size bigint, probe_step bigint, signature binary"

_DIGIT_DTYPE = np.dtype(">u2")
_SHINGLES_PER_PASS = 1024


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest configured by Jaccard similarity threshold, shingle size, target recall, tree count and depth."""

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99999
    trees: int = 32
    depth: int = 7

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct word shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words = TokenizedTexts.of(texts)
        word_hashes = words.hashes()
        shingle_hashes = ngram_hashes(word_hashes, self.shingle_words)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                yield ngram_hashes(word_hashes[start:end], end - start)
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : end - self.shingle_words + 1]
                )
                yield sorted_hashes[run_start_mask(sorted_hashes)]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle set fingerprint and size, MinHash signature (all tree labels) and ``probe_step``.

        The probe is the text's worst-case match: a subset of its shingles just large enough to reach the threshold.
        ``probe_step`` is the number of prefix-shortening steps needed for the two to collide in at least one tree.
        """
        multipliers = (
            ngram_hashes(
                np.arange(self.trees * self.depth + 1, dtype=np.uint64), 2
            ).astype(np.uint32)
            | 1
        )
        probe_minhashes, rest_minhashes = np.empty(
            (2, len(texts), len(multipliers)), np.uint32
        )
        fingerprints, sizes = [], []
        for row, shingles in enumerate(self.shingles(texts)):
            # The high bits determine the sort order, so the permuted low bits are independent of the probe split.
            values = shingles.astype(np.uint32) | 1
            probe_size = math.ceil(self.threshold * len(shingles) - 1e-9)
            probe_minhashes[row], rest_minhashes[row] = _compute_minhashes(
                values[:probe_size], multipliers
            ), _compute_minhashes(values[probe_size:], multipliers)
            fingerprints.append(xxhash.xxh3_128_digest(shingles))
            sizes.append(len(shingles))
        match_depths = np.logical_and.accumulate(
            (probe_minhashes <= rest_minhashes).reshape(-1, self.trees, self.depth),
            axis=2,
        ).sum(axis=2)
        steps = (
            (
                (self.depth - 1 - match_depths) * self.trees
                + np.arange(1, self.trees + 1)
            )
            .min(axis=1)
            .clip(0)
        )
        signatures = [
            row.tobytes()
            for row in (np.minimum(probe_minhashes, rest_minhashes) >> 1).astype(
                _DIGIT_DTYPE
            )
        ]
        columns = {
            "fingerprint": fingerprints,
            "size": sizes,
            "probe_step": steps,
            "signature": signatures,
        }
        return pa.record_batch(columns).to_struct_array()

    def prefix_lengths(self, probe_steps: Mapping[int, int]) -> np.ndarray:
        """Return the prefix length to match in each tree, given the corpus's histogram of probe steps.

        Prefixes are shortened until both the empirical probe recall and the theoretical collision probability of a
        pair exactly at the threshold reach the target recall.
        """
        lengths = np.full(self.trees, self.depth)
        total_probes = sum(probe_steps.values())
        matched_probes = 0
        for step in range(self.trees * (self.depth - 1) + 1):
            matched_probes += probe_steps.get(step, 0)
            if (
                matched_probes >= self.target_recall * total_probes
                and 1 - np.prod(1 - self.threshold**lengths) >= self.target_recall
            ):
                return lengths
            lengths[step % self.trees] -= 1
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall} at {self.threshold}"
        )

    def candidate_edges(
        self, sketches_df: DataFrame, probe_steps: Mapping[int, int]
    ) -> DataFrame:
        """Return edges (``a``, ``b``) connecting the ``node`` ids that share a prefix, one edge per member.

        The tries are range partitioned by label and id, so a skewed prefix is spread over many tasks. The first and
        last runs of a batch may continue in other batches, so they are linked by prefix afterwards.
        """
        lengths = self.prefix_lengths(probe_steps)
        label_size = self.depth * _DIGIT_DTYPE.itemsize
        labels = array(
            *(
                concat(
                    lit(np.array(tree, _DIGIT_DTYPE).tobytes()),
                    substring("signature", 1 + tree * label_size, label_size),
                )
                for tree in range(self.trees)
            )
        )
        entries_df = sketches_df.select(explode(labels).alias("label"), "node")
        tries_df = entries_df.repartitionByRange("label", "node").sortWithinPartitions(
            "label"
        )
        edges_df = tries_df.mapInArrow(
            functools.partial(_link_runs, lengths),
            "a bigint, b bigint, open_prefix binary",
        )
        edges_df = stored(edges_df, "forest-edges")
        min_hub = F.min("a").over(Window.partitionBy("open_prefix")).alias("b")
        boundary_edges_df = edges_df.where(col("open_prefix").isNotNull()).select(
            "a", min_hub
        )
        return edges_df.select("a", "b").union(boundary_edges_df)


def _compute_minhashes(values: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum under each permutation. Multiplying by an odd number permutes the odd 32-bit integers."""
    minhashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_PASS):
        np.minimum(
            minhashes,
            (values[start : start + _SHINGLES_PER_PASS, None] * multipliers).min(
                axis=0
            ),
            out=minhashes,
        )
    return minhashes


def _link_runs(
    lengths: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        nodes = batch["node"].to_numpy()
        labels = byte_view(batch["label"])[1].view(_DIGIT_DTYPE).reshape(len(nodes), -1)
        prefixes = np.where(
            np.arange(labels.shape[1]) <= lengths[labels[:, :1]], labels, 0
        )
        run_starts = np.flatnonzero(
            np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1))
        )
        hubs = np.repeat(
            np.minimum.reduceat(nodes, run_starts),
            np.diff(run_starts, append=len(nodes)),
        )
        edges = pa.record_batch(
            {"a": hubs, "b": nodes, "open_prefix": pa.nulls(len(nodes), pa.binary())}
        )
        yield edges.filter(nodes != hubs)
        boundary_rows = [0, -1]
        yield pa.record_batch(
            {
                "a": hubs[boundary_rows],
                "b": hubs[boundary_rows],
                "open_prefix": list(map(bytes, prefixes[boundary_rows])),
            }
        )

"""Vectorized byte-pair encoding (BPE) merges over batches of words, using a contiguous rank array."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

SHORT_WORD = 96
TOMBSTONE_ID = -1

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """A vocabulary's BPE merge rules in rank order, mapping each pair of token ids to its merged id."""

    def __init__(self, rules: Mapping[tuple[int, int], int]):
        self._pairs = pd.Index(
            [left << 32 | right for left, right in rules], dtype=np.int64
        )
        self._results = np.array(list(rules.values()), np.int32)

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Apply merges in place to the words delimited by ``offsets``, lowest rank first and leftmost on ties.

        Afterwards the first symbol of each token holds the token id, and its other symbols hold ``TOMBSTONE_ID``.
        """
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= SHORT_WORD
        self._merge_short_words(symbols, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            self._merge_long_word(symbols[start : start + length])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).astype(np.int32)
        return np.where(ranks < 0, _NO_MERGE, ranks).reshape(left.shape)

    def _merge_short_words(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words in bulk, storing each as a row of token boundaries and a row of adjacent-pair ranks.

        Each merge shortens a row by one, so processing words from longest to shortest keeps all rows the same width.
        """
        max_width = int(lengths.max(initial=1))
        bounds = np.empty((0, max_width), np.int64)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_bounds = starts[lengths == width, None] + np.arange(width)
            bounds = np.vstack([bounds, new_bounds])
            ranks = np.vstack(
                [
                    ranks,
                    self._ranks(
                        symbols[new_bounds[:, :-1]], symbols[new_bounds[:, 1:]]
                    ),
                ]
            )
            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ranks)), positions]
            rows = np.flatnonzero(min_ranks != _NO_MERGE)
            positions = positions[rows]
            symbols[bounds[rows, positions]] = self._results[min_ranks[rows]]
            symbols[bounds[rows, positions + 1]] = TOMBSTONE_ID
            bounds = _delete_per_row(bounds[rows], positions + 1)
            ranks = _delete_per_row(ranks[rows], positions)
            for neighbours in (positions - 1, positions):
                row_idx = np.flatnonzero((neighbours >= 0) & (neighbours < width - 2))
                pair_idx = neighbours[row_idx]
                ranks[row_idx, pair_idx] = self._ranks(
                    symbols[bounds[row_idx, pair_idx]],
                    symbols[bounds[row_idx, pair_idx + 1]],
                )

    def _merge_long_word(self, symbols: np.ndarray) -> None:
        """Merge one long word using a min-heap of ranks, since rescanning it after each merge would be quadratic."""
        tokens, length = symbols.tolist(), len(symbols)
        ranks = [*self._ranks(symbols[:-1], symbols[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = (
                int(self._results[rank]),
                TOMBSTONE_ID,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                ranks[left] = _NO_MERGE
                if (
                    next_pos[left] < length
                    and (pair := tokens[left] << 32 | tokens[next_pos[left]])
                    in self._pairs
                ):
                    ranks[left] = self._pairs.get_loc(pair)
                    heapq.heappush(heap, (ranks[left], left))
        symbols[:] = tokens


def _delete_per_row(rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
    width = rows.shape[1]
    return rows[np.arange(width) != positions[:, None]].reshape(len(rows), width - 1)

"""Text metrics: exact counts of words, symbols, duplicate lines and repeated phrases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 3


def compute_text_metrics(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute word, character, symbol and repetition counts for each text.

    ``word_chars`` counts the code points inside words. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    """
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    word_lengths = pc.utf8_length(words.spellings).to_numpy()[words.codes]
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(lengths_to_offsets(word_lengths)[words.offsets]),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
            np.int64,
        ),
        "n_dup_lines": np.array(list(map(_count_duplicate_lines, raw_texts)), np.int64),
        "n_repeat_words": np.diff(
            lengths_to_offsets(_repeated_phrase_mask(words))[words.offsets]
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_phrase_mask(words: TokenizedTexts) -> np.ndarray:
    text_ids = offsets_to_segment_ids(words.offsets)
    starts = np.flatnonzero(
        text_ids[: 1 - PHRASE_WORDS] == text_ids[PHRASE_WORDS - 1 :]
    )
    # Factorize after each word to keep the phrase ids small and collision-free.
    phrase_ids = text_ids[starts]
    for offset in range(PHRASE_WORDS):
        phrase_ids, _ = pd.factorize(
            phrase_ids * len(words.spellings) + words.codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(phrase_ids)[phrase_ids] > 1]
    mask = np.zeros(len(text_ids), bool)
    mask[repeated_starts[:, None] + np.arange(PHRASE_WORDS)] = True
    return mask

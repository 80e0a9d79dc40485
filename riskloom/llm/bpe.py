"""Byte-pair encoding (BPE) and decoding that match the output of the ``tokenizers`` library.

Words are split by the vocabulary file's own normalizer and pre-tokenizer, so Unicode is handled exactly as configured.
``merges.MergeTable`` applies the merges. A task caches both steps for each distinct whitespace-delimited chunk.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
from collections.abc import Collection, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from tokenizers import Tokenizer

from riskloom.llm.batches import (
    make_batch_udf,
    binary_array,
    byte_view,
    lengths_to_offsets,
)
from riskloom.llm.expressions import text_or_empty
from riskloom.llm.merges import TOMBSTONE_ID, MergeTable

DEFAULT_VOCABULARY = "word_bpe_49k.json"
CHUNK_CACHE_SIZE = 200_000

# Byte-level vocabularies map these bytes to the same code point, and all other bytes to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# In a pre-tokenized word, each added token is a single placeholder character, starting at this code point.
_FIRST_PLACEHOLDER = 512
# Latin, Greek and Cyrillic. No two of these letters combine under Unicode normalization.
_COMMON_SCRIPTS = range(0x530)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SPACE, _DOUBTFUL, _OTHER, _LETTER, _PUNCTUATION = range(5)


class BytePairCodec:
    """Codec for a byte-level BPE vocabulary in the ``tokenizers`` JSON format. Words must end at whitespace."""

    def __init__(self, description: str):
        config = json.loads(description)
        _validate_tokenizer_config(config)
        model = config["model"]
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self.size = max((vocab | added).values()) + 1
        self._merges = MergeTable(
            {
                (vocab[left], vocab[right]): vocab[left + right]
                for left, right in merge_pairs
            }
        )

        tokenizer = Tokenizer.from_str(description)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})"
        )
        self._stand_ins = {
            token: chr(_FIRST_PLACEHOLDER + i) for i, token in enumerate(added)
        }
        self._inner_ids, self._final_ids = np.zeros(
            (2, _FIRST_PLACEHOLDER + len(added)), np.int32
        )
        for char in _CHAR_TO_BYTE:
            self._inner_ids[ord(char)], self._final_ids[ord(char)] = (
                vocab[char],
                vocab[char + suffix],
            )
        self._final_ids[_FIRST_PLACEHOLDER:] = list(added.values())
        self._byte_kinds = _byte_kinds(added)
        self._known_chunks = self._known_ids = pa.array([], pa.large_binary())
        self._learn_plain_words()

        self._decodes_bytes = config["decoder"] is not None
        token_bytes: list[bytes | None] = [None] * self.size
        for token, token_id in (vocab | added).items():
            is_byte_level = self._decodes_bytes and token not in added
            token_bytes[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())

    @classmethod
    def load(cls, path: str | None = None) -> BytePairCodec:
        """Load a vocabulary file. Defaults to the 49k word vocabulary in the ``TOKENIZER_DIR`` directory."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_text("utf-8")
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Added tokens in the text are recognised, but no special tokens are inserted."""
        offsets, data = byte_view(texts)
        chunk_offsets = self._cuts(offsets, data)
        n_cached = len(self._known_chunks)
        chunks = pa.concat_arrays(
            [self._known_chunks, binary_array(chunk_offsets, data)]
        ).dictionary_encode()
        new_chunks = (
            chunks.dictionary[n_cached:]
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_chunks(new_chunks)])
        # Frequent chunks tend to appear early, so cache the first ones seen.
        self._known_chunks, self._known_ids = (
            chunks.dictionary[:CHUNK_CACHE_SIZE],
            ids[:CHUNK_CACHE_SIZE],
        )
        id_offsets, packed = byte_view(ids.take(chunks.indices[n_cached:]))
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(chunk_offsets, offsets)] // 4,
            packed.view(np.int32),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including added tokens. Null and unknown ids are skipped.

        With a byte-level decoder the text is reconstructed; without one, the tokens are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        )
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))
        rows = pa.ListArray.from_arrays(
            offsets[lengths_to_offsets(ids.value_lengths().to_numpy())],
            tokens.drop_null(),
        )
        joined = pc.binary_join(rows, b"" if self._decodes_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _cuts(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return chunk boundaries that never split a word: before its leading space and its trailing punctuation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        kinds = self._byte_kinds[data]
        current_kinds, next_kinds = kinds[:-1], kinds[1:]
        is_boundary[: len(current_kinds)] = (current_kinds == _SPACE) & (
            next_kinds >= _OTHER
        )
        is_boundary[1 : len(current_kinds) + 1] |= (current_kinds == _LETTER) & (
            next_kinds == _PUNCTUATION
        )
        # A text's trailing space is not the leading space of the next text's first word.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _words(self, chunk: str) -> list[str]:
        words = []
        for i, part in enumerate(self._added.split(chunk)):
            if i % 2:
                words.append(self._stand_ins[part])
            else:
                part = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words.extend(
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(part)
                )
        return words

    def _learn_plain_words(self) -> None:
        """Precompute how common letters are pre-tokenized inside a word, so most chunks can take a fast path."""
        letters = {
            letter: self._words(f"a{letter}a")
            for letter in map(chr, _COMMON_SCRIPTS)
            if letter.isalpha()
        }
        letters = {
            letter: words[0][1:-1]
            for letter, words in letters.items()
            if len(words) == 1
        }
        spaces = {space: self._words(f"{space}a") for space in string.whitespace}
        spaces = {
            space: words[0][:-1] for space, words in spaces.items() if len(words) == 1
        }
        self._plain_word = re.compile(f"(?:{'|'.join(spaces)})?[{''.join(letters)}]+")
        self._plain_spelling = str.maketrans(letters | spaces)

    def _encode_chunks(self, chunks: Iterable[str]) -> pa.Array:
        words, chunk_offsets = [], [0]
        for chunk in chunks:
            if self._plain_word.fullmatch(chunk):
                words.append(chunk.translate(self._plain_spelling))
            else:
                words.extend(self._words(chunk))
            chunk_offsets.append(len(words))
        word_offsets = lengths_to_offsets(list(map(len, words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids[code_points]
        symbols[word_offsets[1:] - 1] = self._final_ids[
            code_points[word_offsets[1:] - 1]
        ]
        self._merges.merge(symbols, word_offsets)
        is_token = symbols != TOMBSTONE_ID
        return binary_array(
            lengths_to_offsets(is_token)[word_offsets[chunk_offsets]], symbols[is_token]
        )


def _byte_kinds(added_tokens: Collection[str]) -> np.ndarray:
    """Build the byte classification table for chunking. No boundary may fall inside or just before an added token."""
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[list(string.ascii_letters.encode())] = _LETTER
    kinds[
        [ord(char) for char in string.punctuation if char not in "".join(added_tokens)]
    ] = _PUNCTUATION
    kinds[
        [*_MULTIBYTE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
    ] = _DOUBTFUL
    kinds[list(string.whitespace.encode())] = _SPACE
    return kinds


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("Only byte-level BPE vocabularies are supported")
    if (config["decoder"] or last_step)["type"] != "ByteLevel":
        raise ValueError("Only the byte-level decoder is supported")
    if any(re.search(r"\s", token["content"]) for token in config["added_tokens"]):
        raise ValueError("Added tokens must not hold white space")
    unsupported_options = [
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "add_prefix_space",
    ]
    unsupported_options += [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    for section in (model, last_step, *config["added_tokens"]):
        if enabled := [option for option in unsupported_options if section.get(option)]:
            raise ValueError(f"The vocabulary uses the unsupported option {enabled[0]}")


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add the token ids of each text, without truncation, replacing any existing ``output_col`` column.

    Null and empty texts yield empty lists. Rows are encoded independently, so duplicates and empty input are preserved.
    """
    return docs.withColumn(
        output_col,
        make_batch_udf(docs.sparkSession, codec.encode, "array<int>")(
            text_or_empty(text_col)
        ),
    )


def encode_packed(
    docs: DataFrame,
    codec: BytePairCodec,
    id_type: np.dtype,
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Encode like ``encode_texts``, but pack each text's token ids into one binary value of ``id_type`` integers."""
    encode_udf = make_batch_udf(
        docs.sparkSession,
        functools.partial(_encode_packed_batch, codec, id_type),
        "binary",
    )
    return docs.withColumn(output_col, encode_udf(text_or_empty(text_col)))


def _encode_packed_batch(
    codec: BytePairCodec, id_type: np.dtype, texts: pa.Array
) -> pa.Array:
    ids = codec.encode(texts)
    return binary_array(
        ids.offsets.to_numpy(), ids.values.to_numpy().astype(id_type)
    ).cast(pa.binary())


def decode_ids(
    docs: DataFrame,
    codec: BytePairCodec,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode token ids into ``output_col``, replacing any existing column. A null list decodes to an empty string."""
    decode_udf = make_batch_udf(docs.sparkSession, codec.decode, "string")
    return docs.withColumn(output_col, decode_udf(coalesce(ids_col, array())))

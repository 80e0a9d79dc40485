"""Shared codec and tokenizer fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from riskloom.llm.bpe import DEFAULT_VOCABULARY, BytePairCodec


@pytest.fixture(scope="session")
def codec():
    return BytePairCodec.load()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )

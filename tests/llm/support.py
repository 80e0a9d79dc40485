"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

_SYLLABLES = "ba be do fi gu ka le mi no pa re si ta ve zo än éo".split()


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from tuples."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def generate_words(seed, num_words):
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    """Generate synthetic text with ``num_words`` words."""
    return " ".join(generate_words(seed, num_words))

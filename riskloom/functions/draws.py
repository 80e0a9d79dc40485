"""Deterministic pseudo-random expressions based on a seed and an integer key.

Unlike ``rand()``, the results are stable across row reordering, repartitioning and task retries.
"""

from __future__ import annotations

_MANTISSA_BITS = 53


def random_sort_key(key: str, seed: int, stream: int = 0) -> str:
    """Generate a random bigint sort key. The 64-bit to 64-bit hash is one-to-one, so distinct keys never collide."""
    return f"xxhash64({seed}L, {stream}L, CAST({key} AS BIGINT))"


def uniform(key: str, seed: int, stream: int = 0) -> str:
    """Generate a uniformly distributed double in [0, 1)."""
    bits = f"shiftrightunsigned({random_sort_key(key, seed, stream)}, {64 - _MANTISSA_BITS})"
    return f"({bits} / {2**_MANTISSA_BITS}D)"


def choice(key: str, num_options: int, seed: int, stream: int = 0) -> str:
    """Generate a random bigint from 0 to ``num_options - 1``, inclusive."""
    return f"pmod({random_sort_key(key, seed, stream)}, {num_options}L)"

"""Golomb-Rice coding of sorted whole numbers, with numpy."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, low_bits: int) -> tuple[bytes, bytes]:
    """Ascending numbers as two bit strings: the differences' high parts in unary, and their ``low_bits`` low bits."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    ends = np.cumsum((steps >> low_bits).astype(np.int64) + 1) - 1
    high = np.zeros(ends[-1] + 1 if len(ends) else 0, np.uint8)
    high[ends] = 1
    low = (steps[:, None] >> np.arange(low_bits, dtype=values.dtype)) & 1
    return np.packbits(high).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def decode(high: bytes, low: bytes, n: int, low_bits: int) -> np.ndarray:
    """The ``n`` numbers that ``encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))[:n]
    bits = np.unpackbits(np.frombuffer(low, np.uint8))[:n * low_bits].reshape(n, low_bits).astype(np.uint64)
    steps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    return np.cumsum((steps << np.uint64(low_bits)) + (bits << np.arange(low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64), dtype=np.uint64)

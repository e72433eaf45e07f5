"""Golomb-Rice coding of sorted fingerprints, on whole numpy arrays.

A gap between neighbours is its quotient by 2**k, written as that many zeros
and a one, and its remainder in k bits. Quotients and remainders are kept as
two bit streams, so both are read without a loop over the values.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Pack sorted distinct values from 0 up to 2**62."""
    n = len(values)
    if not n:
        return b""
    gaps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    k = max(0, int(np.log2(max(1.0, gaps.mean() * 0.69))))
    ends = np.cumsum((gaps >> k) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    low = (gaps[:, None] >> np.arange(k) & 1).astype(np.uint8)
    head = np.array([n, k, len(unary)], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(low).tobytes()


def decode(packed: bytes) -> np.ndarray:
    """The values given to ``encode``."""
    if not packed:
        return np.empty(0, np.int64)
    n, k, size = (int(x) for x in np.frombuffer(packed, "<i8", 3))
    split = 24 + -(-size // 8)
    bits = np.frombuffer(packed, np.uint8)
    quotients = np.diff(np.flatnonzero(np.unpackbits(bits[24:split], count=size)), prepend=-1) - 1
    low = np.unpackbits(bits[split:], count=n * k).reshape(n, k).astype(np.int64)
    return np.cumsum((quotients << k) + (low << np.arange(k)).sum(axis=1))

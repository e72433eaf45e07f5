"""Sets of word shingles as 64-bit hashes, for whole Arrow batches at a time.

The words of all texts are hashed together on the bytes of the batch: a
word's polynomial is the difference of two prefix sums. A shingle mixes the
hashes of its words by their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words in a shingle.
WORDS = 5
#: Bytes of text that are hashed together, unless a single text is longer.
BLOCK = 2 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _rng.integers(1, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_GAP = np.zeros(256, bool)
_GAP[[32, *range(9, 14)]] = True
_BYTE[_GAP] = 0


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]))


_up, _down = _powers(_BASE, 0), _powers(1, 0)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, its distinct shingle hashes in ascending order.

    A-Z are lower-cased; words are runs of bytes other than space and tab to
    carriage return. Fewer than five words make one shingle, none make none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK, "right")) - 1)
        yield from _block(data[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last


def _block(data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    global _up, _down
    size = len(data)
    if len(_up) <= size:
        _up, _down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    word = ~_GAP[data]
    edge = np.zeros(size + 1, bool)
    edge[ends] = True
    before = np.concatenate([[False], word[:-1]]) if size else word
    after = np.concatenate([word[1:], [False]]) if size else word
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    stops = np.flatnonzero(word & (~after | edge[1:])) + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * _up[:size], dtype=np.uint64)])
    words = _mixed((sums[stops] - sums[starts]) * _down[starts])
    bounds = np.searchsorted(starts, ends)
    joined = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for place in range(WORDS):
        joined += words[place:place + len(joined)] * _PLACE[place]
    joined = _mixed(joined)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= WORDS:
            own = np.sort(joined[a:b - WORDS + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif b > a:
            yield _mixed((words[a:b] * _PLACE[:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)

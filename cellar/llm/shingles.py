"""Hashes of word shingles, computed for many texts at once.

Words are runs of characters other than space and the ASCII line and tab
characters. A text of fewer words than a shingle has one shingle of all of them.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_CHUNK = 1 << 20


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base, and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, b)]), dtype=np.uint64)
                 for b in (_BASE, inverse))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_hashes(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes, shingles per row) for one stretch of rows after the other."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    ends = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
    row = 0
    while row < len(binary):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + _CHUNK, "right")) - 1)
        yield row, *_hash_stretch(data[ends[row]:ends[last]], ends[row:last + 1] - ends[row], words)
        row = last


def _hash_stretch(data: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    solid = ~SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    before = np.concatenate([[False], solid])
    after = np.concatenate([solid, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    stops = np.flatnonzero(before & (~after | edge))
    power, inverse = _powers(max(_CHUNK, 1 << int(len(data)).bit_length()))
    total = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * power[:len(data)], dtype=np.uint64)])
    hashed = _mixed((total[stops] - total[starts]) * inverse[starts])
    first = np.searchsorted(starts, ends)  # index of each row's first word
    count = np.diff(first)
    padded = np.concatenate([hashed, np.zeros(words, np.uint64)])
    place = np.arange(len(hashed))
    room = np.repeat(first[1:], count) - place  # words from here to the end of the row
    size = np.repeat(count, count)
    joined = np.zeros(len(hashed), np.uint64)
    for i in range(words):
        joined += np.where(room > i, padded[place + i], np.uint64(0)) * power[2 * i + 1]
    kept = (room >= words) | ((size < words) & (room == size))
    return _mixed(joined[kept]), np.where(count >= words, count - words + 1, np.minimum(count, 1))

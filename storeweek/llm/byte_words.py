"""Finding and hashing the words of many texts at once, on their UTF-8 bytes.

A word is a stretch of bytes of one class.  Classes that hold either all bytes
from 0x80 on or none of them never cut through a character.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FACTOR = 0x9E3779B97F4A7C15 | 5
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts in a row: where each begins and ends, its text's number and its hash."""

    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """Which bytes belong to words."""
    found = np.zeros(256, bool)
    found[np.frombuffer(pattern_bytes, np.uint8)] = True
    return found


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (one entry more than texts); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    run = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return run, at - at[0]


def _power(factor: int, n: int) -> np.ndarray:
    """Powers of an odd number modulo 2^64, kept for later calls."""
    if factor not in _powers or len(_powers[factor]) < n:
        steps = np.full(max(n, 1 << 20), factor, np.uint64)
        steps[0] = 1
        _powers[factor] = np.cumprod(steps, dtype=np.uint64)
    return _powers[factor][:n]


def words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> Words:
    """All words of the texts that ``bounds`` cuts ``data`` into."""
    held = np.concatenate([[False], inside[data], [False]])
    begins, ends = held[1:-1] & ~held[:-2], held[1:-1] & ~held[2:]
    cut = bounds[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    begins[cut], ends[cut - 1] = held[1:-1][cut], held[1:-1][cut - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _power(_FACTOR, len(data)), out=total[1:])
    back = _power(pow(_FACTOR, -1, 1 << 64), len(data))
    h = mixed((total[end] - total[begin]) * back[begin])
    return Words(begin, end, np.searchsorted(bounds, begin, "right") - 1, h)


def gram_hashes(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within one text, and the number of each one's first word."""
    n = max(0, len(found.hash) - k + 1)
    h = np.full(n, k, np.uint64)
    for i in range(k):
        h = h * _STEP + found.hash[i : i + n]
    at = np.flatnonzero(found.text[:n] == found.text[k - 1 : k - 1 + n])
    return mixed(h[at]), at

"""Sorted integers in little space, searchable in a memory-mapped file.

Each number is cut in two. Lower parts are stored as they are; upper parts are
a bit row in which every number is a one and every step of the upper part a
zero. The zeros lead to the stretch of numbers that share an upper part, and
the lower parts are searched within it.
"""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def encode(keys: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Lower width, lower parts, bit row and zeros before each word of it, for sorted distinct uint64 ``keys``."""
    top, n = int(keys[-1]), len(keys)
    choices = []
    for bits in {8, 16, 32, max(1, (top // n).bit_length())}:
        kind = next(d for d in (np.uint8, np.uint16, np.uint32, np.uint64) if np.dtype(d).itemsize * 8 >= bits)
        choices.append((np.dtype(kind).itemsize * 8 * n + 1.5 * (n + (top >> bits)), bits, kind))
    _, width, kind = min(choices, key=lambda c: c[0])
    upper = (keys >> np.uint64(width)).astype(np.int64)
    row = np.zeros(-(-(n + int(upper[-1]) + 1) // 64) * 64, np.uint8)
    row[upper + np.arange(n)] = 1
    words = np.packbits(row, bitorder="little").view(np.uint64)
    zeros = np.zeros(len(words), np.uint64)
    zeros[1:] = np.cumsum(64 - np.bitwise_count(words[:-1]).astype(np.uint64))
    return width, (keys & np.uint64((1 << width) - 1)).astype(kind), words, zeros


def _zero_at(words: np.ndarray, zeros: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Place of the zero with this number, counted from 0."""
    word = np.searchsorted(zeros, number, side="right") - 1
    left, bits, place = number - zeros[word], ~words[word], word.astype(np.uint64) * np.uint64(64)
    for half in (32, 16, 8, 4, 2, 1):
        half = np.uint64(half)
        low = np.bitwise_count(bits & ((_ONE << half) - _ONE)).astype(np.uint64)
        skip = (left >= low).astype(np.uint64)
        left -= low * skip
        bits >>= half * skip
        place += half * skip
    return place


def find(width: int, lower: np.ndarray, words: np.ndarray, zeros: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each of ``keys`` (uint64) in the sorted numbers, -1 if it is not among them."""
    upper = keys >> np.uint64(width)
    inside = upper <= zeros[-1] + np.bitwise_count(~words[-1]) - _ONE
    upper = np.where(inside, upper, np.uint64(0))
    begin = np.where(upper > 0, _zero_at(words, zeros, np.maximum(upper, _ONE) - _ONE) - np.maximum(upper, _ONE) + _ONE, np.uint64(0)).astype(np.int64)
    end = (_zero_at(words, zeros, upper) - upper).astype(np.int64)
    sought = (keys & np.uint64((1 << width) - 1)).astype(lower.dtype)
    # Successor search among the numbers with the same upper part.
    low, high = begin, end.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        smaller = lower[middle] < sought[open_]
        low[open_[smaller]] = middle[smaller] + 1
        high[open_[~smaller]] = middle[~smaller]
        open_ = open_[low[open_] < high[open_]]
    hit = inside & (low < end)
    hit[hit] = lower[low[hit]] == sought[hit]
    return np.where(hit, low, -1)
